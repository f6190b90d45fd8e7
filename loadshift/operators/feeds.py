"""Transformations for raw feeds, which have a zone, a timestamp string and any number of measurement columns."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, time, timedelta, timezone
from functools import cache
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadshift.functions.clock import LOCAL_TIME_ZONE, parse_iso_time, time_literal
from loadshift.functions.numeric import count_true, nan_as_null, sum_non_null
from loadshift.operators.relational import union_by_name, with_column_evaluated_once
from loadshift.schemas import TIME, TIME_TEXT, ZONE, quoted

Feeds = Mapping[str, DataFrame]

LOOKBACK_DAYS = 90


@cache
def _parse_timestamp() -> Column:
    return parse_iso_time(F.col(TIME_TEXT))


def measurement_columns(feed_df: DataFrame) -> list[str]:
    """Return a feed's column names, excluding the zone and timestamp columns."""
    return [name for name in feed_df.columns if name not in (ZONE, TIME_TEXT, TIME)]


def with_timestamps(feed_df: DataFrame) -> DataFrame:
    """Add ``timestamp_utc`` (null if the string cannot be parsed) and replace NaN with null."""
    measurements = (
        nan_as_null(name).alias(name) for name in measurement_columns(feed_df)
    )
    return with_column_evaluated_once(
        feed_df.select(ZONE, TIME_TEXT, *measurements), TIME, _parse_timestamp()
    )


def to_raw_feed(df: DataFrame, time_column: str = TIME) -> DataFrame:
    """Convert timestamped rows to the raw feed schema, formatting the timestamp as a UTC string."""
    time_text = F.concat(F.col(time_column).cast("string"), F.lit("+00:00")).alias(
        TIME_TEXT
    )
    return df.select(
        ZONE,
        time_text,
        *(quoted(name) for name in df.columns if name not in (ZONE, time_column)),
    )


def union_feeds(feeds: Feeds) -> DataFrame:
    """Union all feeds, with a parsed timestamp and the count and sum of measurements for each row."""

    def compute_row_stats(name: str, feed_df: DataFrame) -> DataFrame:
        measurements = [
            F.col(quoted(column)) for column in measurement_columns(feed_df)
        ]
        return with_timestamps(feed_df).select(
            F.lit(name).alias("feed"),
            ZONE,
            TIME_TEXT,
            TIME,
            F.lit(len(measurements)).alias("cells"),
            count_true(value.isNotNull() for value in measurements).alias(
                "filled_cells"
            ),
            sum_non_null(measurements).alias("cell_sum"),
        )

    return union_by_name(
        compute_row_stats(name, feed_df) for name, feed_df in feeds.items()
    )


def compute_control_totals(feeds: Feeds) -> DataFrame:
    """Compute control totals per feed and zone: row count, time range, and the count and sum of measurements."""
    non_null_count = F.sum("filled_cells")
    return (
        union_feeds(feeds)
        .groupBy("feed", ZONE)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col(TIME).isNull()).alias("unreadable_times"),
            F.min(TIME).alias("first_time"),
            F.max(TIME).alias("last_time"),
            (F.sum("cells") - non_null_count).alias("missing_cells"),
            non_null_count.alias("value_count"),
            F.when(non_null_count > 0, F.sum("cell_sum")).alias("value_sum"),
        )
    )


def _to_utc(timestamp: datetime) -> datetime:
    if timestamp.utcoffset() is None:
        raise ValueError(
            f"{timestamp.isoformat()} has no time zone, so it names no instant"
        )
    return timestamp.astimezone(timezone.utc)


@dataclass(frozen=True)
class TimeRange:
    """The half-open interval ``[start, end)``. Both bounds must be timezone-aware."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if _to_utc(self.start) > _to_utc(self.end):
            raise ValueError("A horizon cannot end before it starts")

    def contains(self, timestamp: Column) -> Column:
        """Return whether the timestamp is within the range, or null if the timestamp is null."""
        start, end = (
            time_literal(_to_utc(bound).replace(tzinfo=None))
            for bound in (self.start, self.end)
        )
        return (timestamp >= start) & (timestamp < end)

    def hours(self) -> range:
        """Return the epoch hours that overlap the range."""
        return range(
            math.floor(self.start.timestamp() / 3600),
            math.ceil(self.end.timestamp() / 3600),
        )


def get_lookback_ranges(
    as_of: datetime, days: int = LOOKBACK_DAYS, time_zone: str = LOCAL_TIME_ZONE
) -> dict[str, TimeRange]:
    """Return the time range for which each feed is published at ``as_of``.

    Prices and weather cover whole UTC days, including the current one. Generation ends at the
    most recent local midnight, and carbon ends at ``as_of``.
    """
    now = _to_utc(as_of)
    lookback = timedelta(days=days)
    local_tz = ZoneInfo(time_zone)
    utc_midnight = datetime.combine(now.date(), time(), timezone.utc)
    local_midnight = _to_utc(
        datetime.combine(now.astimezone(local_tz).date(), time(), local_tz)
    )
    full_day_range = TimeRange(
        utc_midnight - lookback, utc_midnight + timedelta(days=1)
    )
    return {
        "prices": full_day_range,
        "weather": full_day_range,
        "generation": TimeRange(local_midnight - lookback, local_midnight),
        "carbon": TimeRange(now - lookback, now),
    }


def filter_by_time_range(feed_df: DataFrame, time_range: TimeRange) -> DataFrame:
    """Return the rows with a parseable timestamp within the time range, otherwise unchanged."""
    parsed_df = with_column_evaluated_once(feed_df, TIME, _parse_timestamp())
    return parsed_df.where(time_range.contains(F.col(TIME))).drop(TIME)


def build_time_range_report(
    feeds: Feeds, time_ranges: Mapping[str, TimeRange]
) -> DataFrame:
    """Report per feed and zone how many rows :func:`filter_by_time_range` keeps and drops, and the kept time span."""
    ts = F.col(TIME)
    ts_in_range = F.coalesce(
        *(
            F.when((F.col("feed") == name) & time_ranges[name].contains(ts), ts)
            for name in feeds
        )
    )
    return (
        union_feeds(feeds)
        .withColumn("kept", ts_in_range)
        .groupBy("feed", ZONE)
        .agg(
            F.count("kept").alias("kept_rows"),
            F.count_if(F.isnull("kept")).alias("dropped_rows"),
            F.min("kept").alias("first_time"),
            F.max("kept").alias("last_time"),
        )
    )
