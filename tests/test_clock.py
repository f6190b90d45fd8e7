from datetime import date, datetime, timezone
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from loadshift.functions.clock import (
    WEEKDAYS,
    LocalClock,
    truncate_to_hour,
    parse_iso_time,
)
from tests import rows as r

TEN_AM_UTC = datetime(2025, 10, 26, 10)

TIMESTAMP_CASES = {
    "2025-10-26T10:00": TEN_AM_UTC,
    "2025-10-26T10:00Z": TEN_AM_UTC,
    "2025-10-26 10:00:00+00:00": TEN_AM_UTC,
    "2025-10-26T15:30+05:30": TEN_AM_UTC,
    "2025-10-25T23:15:00.000-10:45": TEN_AM_UTC,
    "2025-10-26T10:00:00.123456789Z": TEN_AM_UTC.replace(microsecond=123456),
    "2024-02-29T23:59:59": datetime(2024, 2, 29, 23, 59, 59),
    # This wall-clock time falls in a DST gap in the test session's time zone.
    "2025-10-05T02:15": datetime(2025, 10, 5, 2, 15),
    # Synthetic malformed timestamps, expected to parse to null.
    **dict.fromkeys(
        (
            None,
            "",
            "2025-10-26",
            " 2025-10-26T10:00",
            "2025-10-26T10:00\n",
            "2025-10-26t10:00",
            "2025-10-26T10:00 UTC",
            "2025-10-26T10:00+0100",
            "2025-10-26T10:00+24:00",
            "2025-10-26T10:00.5",
            "2025-02-29T10:00",
            "2025-10-26T24:00",
            "2025-10-26T10:00:60",
            "٢٠٢٥-10-26T10:00",
        )
    ),
}


def test_parses_only_valid_iso_timestamps(spark):
    raw_df = r.table(spark, "raw_prices", map(r.raw, TIMESTAMP_CASES))
    assert (
        dict(raw_df.select("time_text", parse_iso_time(F.col("time_text"))).collect())
        == TIMESTAMP_CASES
    )


def test_truncate_to_hour_floors_before_and_after_epoch(spark):
    times = [
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(2024, 6, 3, 4),
        datetime(2024, 6, 3, 4, 0, 0, 1),
    ]
    result_df = r.table(spark, "hourly_data", map(r.hour, times)).select(
        truncate_to_hour(F.col("timestamp_utc")).alias("t")
    )
    assert r.values(result_df, "t") == [
        time.replace(minute=0, second=0, microsecond=0) for time in times
    ]


@pytest.mark.parametrize(
    "zone", ["Europe/Amsterdam", "Asia/Kolkata", "America/St_Johns"]
)
def test_local_clock_matches_zoneinfo_for_full_year(spark, zone):
    times = [r.at(n, datetime(2024, 1, 1)) for n in range(366 * 24)]
    result_df = r.table(spark, "hourly_data", map(r.hour, times)).withColumns(
        LocalClock(zone).calendar()
    )

    def make_expected_row(time: datetime) -> tuple[datetime, datetime, date, int, str]:
        local_time = (
            time.replace(tzinfo=timezone.utc)
            .astimezone(ZoneInfo(zone))
            .replace(tzinfo=None)
        )
        return (
            time,
            local_time,
            local_time.date(),
            local_time.hour,
            WEEKDAYS[local_time.weekday()],
        )

    assert r.values(result_df, "timestamp_utc", *LocalClock().calendar()) == [
        make_expected_row(time) for time in times
    ]
