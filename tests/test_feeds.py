from datetime import datetime, timedelta, timezone

import pytest

from loadshift.operators import generation
from loadshift.operators.alignment import (
    align_feeds,
    aggregate_complete_carbon_hours,
    summarise_feed_overlap,
    partial_aggregate_schema,
    build_partial_aggregates,
)
from loadshift.operators.feeds import (
    TimeRange,
    get_lookback_ranges,
    measurement_columns,
    filter_by_time_range,
)
from tests import rows as r
from tests.rows import NAN, at

CARBON = "carbon_intensity_gco2_kwh"


def test_keeps_only_hours_with_exactly_four_valid_carbon_readings(spark):
    by_hour = {
        0: [1.0] * 3,
        1: [1.0, 2.0, 3.0, 4.0],
        2: [1.0] * 5,
        3: [1.0, 1.0, None, 1.0],
        4: [2.0] * 4 + [NAN],
    }
    readings = [
        r.raw(hour + 0.9, **{CARBON: value})
        for hour, values in by_hour.items()
        for value in values
    ]
    hourly_df = aggregate_complete_carbon_hours(
        r.table(spark, "raw_carbon_intensity", readings)
    )
    assert r.values(hourly_df, "timestamp_utc", CARBON) == [(at(1), 2.5), (at(4), 2.0)]


def test_hourly_mix_averages_each_production_type_before_summing(spark):
    readings = [
        *(
            r.make_reading(n / 4, "Solar", value)
            for n, value in enumerate([10.0, None, 30.0, NAN])
        ),
        *(r.make_reading(n / 4, "Fossil Gas", 50.0) for n in range(4)),
        r.make_reading(0, "Other renewable", 10.0),
        r.make_reading(1, "Solar", None),
    ]
    mix_df = generation.hourly_mix(
        generation.get_latest_revisions(r.table(spark, "generation_readings", readings))
    )
    assert r.values(
        mix_df,
        "type_count",
        "total_generation",
        "renewable_generation",
        "renewable_share",
    ) == [
        (0, 0, 0, None),
        (3, 80, 20, 0.25),
    ]


def test_production_types_map_to_unique_column_names():
    columns = generation.map_types_to_columns(
        ["Solar", "solar", "SOLAR", "Tidal\nWind", "Tidal Wind", "zone_code", ""]
    )
    assert (
        len({name.lower() for name in [*columns.values(), "zone_code", ""]})
        == len(columns) + 2
    )
    renewable_types = {
        type_name
        for type_name, column in columns.items()
        if generation.is_renewable_column(column)
    }
    assert renewable_types == {"Solar", "Tidal\nWind", "Tidal Wind"}


def test_counts_duplicates_without_join_fan_out(spark):
    copies = 40_000
    tables = r.make_raw_hour(0)
    feeds = r.make_raw_feeds(
        spark,
        tables
        | {name: tables[name] * copies for name in ("raw_prices", "raw_weather")},
    )
    overlap = summarise_feed_overlap(feeds).first()
    assert (overlap.joined_rows, overlap.quarantined_rows, overlap.loaded_rows) == (
        copies**2,
        copies**2,
        0,
    )


def test_duplicate_price_violates_uniqueness_unless_value_is_missing(spark):
    duplicates = {
        "raw_prices": [r.raw(0, electricity_price=NAN), r.raw(1, electricity_price=0.1)]
    }
    aligned_df = align_feeds(
        r.make_raw_feeds(
            spark, r.merged(r.make_raw_hour(0), r.make_raw_hour(1), duplicates)
        )
    )
    assert r.values(aligned_df, "timestamp_utc", "complete_rows", "reason") == [
        (at(0), 1, None),
        (at(1), 2, "unique_hour"),
    ]


def test_partial_aggregates_match_declared_schema(spark):
    feeds = r.make_raw_feeds(spark, r.make_raw_hour(0))
    assert dict(build_partial_aggregates(feeds).dtypes) == partial_aggregate_schema(
        measurement_columns(feeds["generation"])
    )


def test_computes_lookback_range_per_feed():
    def utc(*fields: int) -> datetime:
        return datetime(2025, *fields, tzinfo=timezone.utc)

    time_ranges = get_lookback_ranges(
        datetime(2025, 10, 30, 10, 30, tzinfo=timezone(timedelta(hours=1)))
    )
    assert (
        time_ranges["prices"]
        == time_ranges["weather"]
        == TimeRange(utc(8, 1), utc(10, 31))
    )
    assert time_ranges["generation"] == TimeRange(utc(7, 31, 23), utc(10, 29, 23))
    assert time_ranges["carbon"] == TimeRange(utc(8, 1, 9, 30), utc(10, 30, 9, 30))


def test_time_range_includes_start_and_excludes_end(spark):
    feed_df = r.table(spark, "raw_prices", map(r.raw, (0.99, 1, 1, 1.99, 2, "unknown")))
    time_range = TimeRange(*(at(hour).replace(tzinfo=timezone.utc) for hour in (1, 2)))
    assert r.values(filter_by_time_range(feed_df, time_range), "time_text") == [
        r.to_iso(1),
        r.to_iso(1),
        r.to_iso(1.99),
    ]


def test_rejects_naive_datetimes():
    with pytest.raises(ValueError, match="no time zone"):
        get_lookback_ranges(at(0))
    with pytest.raises(ValueError, match="no time zone"):
        TimeRange(at(0).replace(tzinfo=timezone.utc), at(1))
