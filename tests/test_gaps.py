"""Tests comparing the bitmap operators with reference results computed from Python sets of hours."""

import random

import pytest

from loadshift.forecasting.splits import Timeline
from loadshift.operators import gaps
from tests import rows as r
from tests.rows import at


@pytest.fixture(scope="module")
def stored() -> dict[str, set[int]]:
    rng = random.Random(0)
    hours_by_zone = {
        f"Z-{n}": {hour for hour in range(n, 400 - 7 * n) if rng.random() > n / 150}
        for n in range(30)
    }
    return hours_by_zone | {
        "far-apart": {*range(30), *range(20_000, 20_023)},
        "single": {63},
    }


@pytest.fixture(scope="module")
def hourly(spark, stored):
    return r.table(
        spark,
        "hourly_data",
        (r.hour(hour, zone=zone) for zone, hours in stored.items() for hour in hours),
    )


def find_complete_window_ends(hours: set[int], length: int) -> list[int]:
    return [hour for hour in hours if hours.issuperset(range(hour - length + 1, hour))]


def test_missing_hours(hourly, stored):
    missing_by_zone = {
        zone: set(range(min(hours), max(hours))) - hours
        for zone, hours in stored.items()
    }
    expected = [
        (zone, at(hour), len(hours))
        for zone, hours in missing_by_zone.items()
        for hour in hours
    ]
    assert r.values(
        gaps.missing_hours(hourly), "zone_code", "timestamp_utc", "zone_missing_hours"
    ) == sorted(expected)


@pytest.mark.parametrize("length", [1, 24, 64])
def test_latest_consecutive_hours(hourly, stored, length):
    window_ends = {
        zone: max(find_complete_window_ends(hours, length), default=None)
        for zone, hours in stored.items()
    }
    expected = [
        (zone, at(end - offset), max(stored[zone]) - end)
        for zone, end in window_ends.items()
        if end is not None
        for offset in range(length)
    ]
    result_df = gaps.get_latest_consecutive_hours(hourly, length)
    assert r.values(result_df, "zone_code", "timestamp_utc", "stale_hours") == sorted(
        expected
    )


def test_holdout_flag(hourly, stored):
    expected = [
        (zone, at(hour))
        for zone, hours in stored.items()
        for hour in sorted(hours)[len(hours) * 7 // 10 :]
    ]
    holdout_df = gaps.with_holdout_flag(hourly, 0.7).where("is_held_out")
    assert r.values(holdout_df, "zone_code", "timestamp_utc") == sorted(expected)


def test_timeline_from_history(hourly, stored):
    timeline = Timeline.of_history(hourly)
    expected = {
        at(hour)
        for hours in stored.values()
        for hour in find_complete_window_ends(hours, 25)
    }
    assert [timeline.hour(index) for index in range(len(timeline))] == sorted(expected)
