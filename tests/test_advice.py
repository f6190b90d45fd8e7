"""Tests for windows, device plans and savings on inputs small enough to verify by hand."""

from datetime import date, datetime

import pytest
from pyspark.sql import DataFrame

from loadshift.operators import savings, windows
from loadshift.operators.confidence import bootstrap_window_confidence
from loadshift.operators.flags import with_flags
from loadshift.operators.planner import with_observation
from loadshift.plans.advice import process_device_plans, estimate_charging_savings
from loadshift.queries.advice import rank_windows
from loadshift.queries.models import recommendation_confidence
from loadshift.sources.tables import create_small_df
from tests import rows as r

SUMMER_OFFSET = 2


def make_day_profile(spark, hours: dict[int, dict]) -> DataFrame:
    """Build a daily profile from per-hour price, carbon, cheap low-carbon count and observation count."""
    defaults = {"price": 0.2, "carbon": 300.0, "good": 0, "seen": 1}
    rows = (
        {**defaults, **overrides, "hour": hour} for hour, overrides in hours.items()
    )
    return create_small_df(
        spark,
        [
            (
                "A-1",
                x["hour"],
                x["price"],
                x["carbon"],
                x["good"],
                x["seen"],
                x["good"] / x["seen"],
            )
            for x in rows
        ],
        "zone_code string, hour_local int, avg_price double, avg_carbon double, "
        "cheap_low_carbon_hours bigint, observed_hours bigint, cheap_low_carbon_rate double",
    )


def make_full_day(**overrides: dict[int, float]) -> dict[int, dict]:
    return {
        hour: {
            name: by_hour[hour]
            for name, by_hour in overrides.items()
            if hour in by_hour
        }
        for hour in range(24)
    }


def test_ranking_uses_pooled_rate_and_scoring_uses_mean_hourly_rate(spark):
    profile_df = make_day_profile(
        spark, {0: {"good": 1}, 1: {"seen": 3}, 2: {"seen": 3}, 3: {"seen": 3}}
    )
    assert windows.recommended_window(profile_df).first().cheap_low_carbon_rate == 0.1
    assert r.values(windows.score_windows(profile_df), "good_rate") == [0.25]


def test_missing_hour_excludes_windows_from_scoring_but_not_ranking(spark):
    profile_df = make_day_profile(spark, {hour: {} for hour in range(24) if hour != 13})
    assert windows.score_windows(profile_df).count() == 17
    assert r.values(
        windows.rank_windows(profile_df, top=24), "window_rank", "window_start"
    ) == [(n + 1, n) for n in range(21)]


def test_selects_best_window_per_priority(spark):
    night = range(0, 4)
    noon = range(10, 14)
    late = range(20, 24)
    prices = dict.fromkeys(night, 0.0) | dict.fromkeys(noon, 0.05)
    carbon_values = dict.fromkeys(late, 100.0) | dict.fromkeys(noon, 150.0)
    best_df = windows.best_windows(
        make_day_profile(spark, make_full_day(price=prices, carbon=carbon_values))
    )
    assert r.values(best_df, "priority", "window_label") == [
        ("Balanced", "10:00–14:00"),
        ("Lowest carbon", "20:00–24:00"),
        ("Lowest cost", "00:00–04:00"),
    ]


def test_balanced_window_is_selected_by_rate_when_price_is_constant(spark):
    profile_df = make_day_profile(spark, make_full_day(carbon={2: 1.0}, good={17: 1}))
    assert (
        windows.best_windows(profile_df, priorities=[windows.BALANCED])
        .first()
        .window_start
        == 14
    )


def test_tie_breaking_ignores_floating_point_error(spark):
    rounding_boundary = 0.1000000005
    prices = {3: rounding_boundary - 1e-16, 9: rounding_boundary + 1e-16}
    profile_df = make_day_profile(spark, make_full_day(price=prices, carbon={9: 299.0}))
    assert (
        windows.best_windows(profile_df, priorities=[windows.LOWEST_COST], size=1)
        .first()
        .window_start
        == 9
    )


def test_rejects_invalid_window_size(spark):
    with pytest.raises(ValueError, match="1 to 24 hours"):
        windows.rank_windows(make_day_profile(spark, {}), size=25)


def test_pairing_requires_each_charging_hour_exactly_once_per_date(spark):
    required = [hour - SUMMER_OFFSET for hour in (12, 13, 14, 15, 18, 19, 20, 21)]
    days = (
        [*required, 3],
        required[1:],
        [*required, required[0]],
        [*required[1:], required[-1]],
    )
    times = [
        24 * day + time for day, day_hours in enumerate(days) for time in day_hours
    ]
    paired_df = savings.paired_rows(r.table(spark, "hourly_data", map(r.hour, times)))
    assert r.values(paired_df, "timestamp_utc") == [r.at(time) for time in required]


def test_annual_impact_of_midday_charging(spark, folder):
    period_metrics = {"midday": (0.032704, 300.0), "evening": (0.198163, 450.0)}
    hourly_rows = [
        r.hour(hour - SUMMER_OFFSET, *period_metrics[period])
        for period, local_hours in savings.CHARGING_PERIODS.items()
        for hour in local_hours
    ]
    segment = {
        "segment_id": 1,
        "zone_code": "A-1",
        "charge_kwh": 20.0,
        "charges_per_week": 2,
        "households": 10_000,
    }
    segments_df = r.table(spark, "charging_segments", [segment])
    impact = estimate_charging_savings(
        r.table(spark, "hourly_data", hourly_rows), segments_df, folder
    ).first()
    assert (impact.annual_kwh, impact.household_kg, impact.segment_tonnes) == (
        2080,
        312,
        3120,
    )
    assert impact.household_eur == pytest.approx(344.15, abs=0.005)


def make_plan(plan_id: int, day: date, hour: int, **overrides) -> dict:
    return {
        "plan_id": plan_id,
        "zone_code": "A-1",
        "date_local": day,
        "hour_local": hour,
        **overrides,
    }


def test_ambiguous_dst_hour_uses_earliest_available_observation(spark):
    first = datetime(2024, 10, 27, 0)
    second = datetime(2024, 10, 27, 1)
    spring_rows = [r.hour(datetime(2024, 3, 31, hour)) for hour in range(3)]
    hourly_df = r.table(
        spark,
        "hourly_data",
        [r.hour(first), r.hour(second), r.hour(second, zone="B-1"), *spring_rows],
    )
    plans = [
        make_plan(1, first.date(), 2),
        make_plan(2, first.date(), 2, zone_code="B-1"),
        make_plan(3, date(2024, 3, 31), 2),
    ]
    result_df = with_observation(r.table(spark, "device_plans", plans * 2), hourly_df)
    assert r.values(result_df, "plan_id", "timestamp_utc") == [
        (1, first),
        (2, second),
        (3, None),
    ]


def test_matches_observations_in_time_zone_with_half_hour_offset(spark):
    hourly_df = r.table(spark, "hourly_data", map(r.hour, range(24)))
    plans_df = r.table(spark, "device_plans", [make_plan(1, r.MONDAY.date(), 14)])
    assert with_observation(
        plans_df, hourly_df, "Asia/Kolkata"
    ).first().timestamp_utc == r.at(9)


def test_plans_are_labelled_or_quarantined_with_reason(spark, folder):
    day = r.MONDAY.date()
    rows = [
        *(r.hour(n) for n in range(4)),
        r.hour(17, price=0.35, carbon=200.0),
        r.hour(0, zone="B-1"),
    ]
    plans = [
        make_plan(1, day, 19, device="EV charging"),
        make_plan(2, day, 3),
        make_plan(3, day, 19, energy_kwh=100.5),
        make_plan(4, day, 12),
        make_plan(5, day, 2, zone_code="B-1"),
    ]
    result_df = process_device_plans(
        r.table(spark, "device_plans", plans),
        r.table(spark, "hourly_data", rows),
        folder,
    )
    assert r.values(result_df, "plan_id", "verdict", "cost_label", "carbon_label") == [
        (1, "one", "€5.00 lower cost", "2.00 kg higher carbon"),
        (2, "neither", "No cost difference", "No carbon difference"),
    ]
    quarantined_df = spark.read.parquet(f"{folder}/priced_plans/outcome=quarantined")
    reasons = dict(r.values(quarantined_df, "plan_id", "reason"))
    assert reasons == {3: "energy_out_of_range", 4: "no_observation", 5: "no_window"}


def test_chart_flags_per_priority_and_fixed_windows(spark):
    profile_df = make_day_profile(
        spark, make_full_day(price={3: 0.1, 4: 0.1}, carbon={13: 100.0, 14: 100.0})
    )
    chart_df = windows.priority_chart(
        profile_df, [windows.LOWEST_COST, windows.LOWEST_CARBON], size=2
    )
    assert chart_df.count() == 48
    assert r.values(
        chart_df.where("is_recommended"),
        "priority",
        "hour_local",
        "avg_carbon",
        "window_label",
    ) == [
        ("Lowest carbon", 13, 100, "13:00–15:00"),
        ("Lowest carbon", 14, 100, "13:00–15:00"),
        ("Lowest cost", 3, 300, "03:00–05:00"),
        ("Lowest cost", 4, 300, "03:00–05:00"),
    ]
    assert r.values(
        windows.mark_recommended_hours(profile_df, range(12, 16)).where(
            "is_recommended"
        ),
        "hour_local",
    ) == [12, 13, 14, 15]


def test_bootstrap_win_share_matches_majority_probability(spark):
    """Two dates favour 05:00 and one favours 09:00, which gets a majority of three draws with probability 7/27."""
    hourly_rows = [
        r.hour(
            24 * day + hour - SUMMER_OFFSET,
            *((0.1, 100.0) if hour == best_hour else (0.2, 300.0)),
            zone=zone,
        )
        for day, best_hour in enumerate((5, 5, 9))
        for hour in (5, 9)
        for zone in ("A-1", "B-1")
    ]
    shares_df = bootstrap_window_confidence(
        with_flags(r.table(spark, "hourly_data", hourly_rows)), size=1
    )
    winners = r.values(
        shares_df.where("win_share > 0"),
        "window_start",
        "date_count",
        "is_recommended",
        "win_share",
    )
    assert winners[::2] == winners[1::2]
    assert winners[::2] == [
        (5, 3, True, pytest.approx(20 / 27, abs=0.04)),
        (9, 3, False, pytest.approx(7 / 27, abs=0.04)),
    ]
    assert shares_df.count() == 48


def test_confidence_flags_top_ranked_window_as_recommended(spark, awkward_dir):
    shares_df = recommendation_confidence(spark, awkward_dir)
    top_ranked_df = rank_windows(spark, awkward_dir).where("window_rank = 1")
    key_cols = "zone_code", "window_start"
    assert r.values(shares_df.where("is_recommended"), *key_cols) == r.values(
        top_ranked_df, *key_cols
    )
    totals = r.values(shares_df.groupBy("zone_code").sum("win_share"), "sum(win_share)")
    assert totals == pytest.approx([1] * len(totals))
