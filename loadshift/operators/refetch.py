"""Gap detection to find the time ranges that must be refetched from each feed."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadshift.functions.clock import (
    epoch_hour_to_timestamp,
    epoch_hour,
    truncate_to_hour,
)
from loadshift.operators.alignment import CARBON_READINGS_PER_HOUR, HOURLY_FEEDS
from loadshift.operators.feeds import Feeds, TimeRange
from loadshift.operators.relational import union_by_name
from loadshift.schemas import TIME, ZONE


def refetch_requests(
    readings: Feeds, zones_df: DataFrame, horizons: Mapping[str, TimeRange]
) -> DataFrame:
    """Return one request per zone, feed and maximal range of consecutive missing hours in the feed's horizon.

    ``blocked_hours`` counts the hours in a gap that all other feeds cover, so that only this feed is missing.
    Gaps are derived from adjacent covered hours, so the cost scales with the readings, not with the missing hours.
    """
    feed = F.col("feed")
    covering_feeds = F.col("covering")
    feed_hours_df = _covered_hours(readings, horizons).withColumn(
        "feed", F.explode(F.lit(list(readings)))
    )
    is_covered = F.array_contains(covering_feeds, feed)
    in_horizon = F.coalesce(
        *(
            F.when(feed == feed_name, _is_in_hour_range(horizons[feed_name].hours()))
            for feed_name in readings
        )
    )
    is_blocked = (
        ~is_covered & (F.size(covering_feeds) == len(readings) - 1) & in_horizon
    )
    coverage_df = feed_hours_df.where(is_covered | is_blocked).select(
        ZONE, "feed", "hour", is_covered.alias("is_covered")
    )

    sentinels = [
        F.struct(
            F.lit(feed_name).alias("feed"),
            F.lit(hour).alias("hour"),
            F.lit(True).alias("is_covered"),
        )
        for feed_name in readings
        for hour in (
            horizons[feed_name].hours().start - 1,
            horizons[feed_name].hours().stop,
        )
    ]
    feed_window = Window.partitionBy(ZONE, "feed").orderBy("hour")
    with_sentinels_df = coverage_df.unionByName(
        zones_df.select(ZONE).distinct().select(ZONE, F.inline(F.array(*sentinels)))
    )
    covered_df = with_sentinels_df.withColumn(
        "blocked", F.count_if(~F.col("is_covered")).over(feed_window)
    ).where("is_covered")
    gap_start = F.lag("hour").over(feed_window) + 1
    return covered_df.select(
        ZONE,
        "feed",
        epoch_hour_to_timestamp(gap_start).alias("request_start"),
        epoch_hour_to_timestamp(F.col("hour")).alias("request_end"),
        (F.col("hour") - gap_start).alias("missing_hours"),
        (F.col("blocked") - F.lag("blocked").over(feed_window)).alias("blocked_hours"),
    ).where("missing_hours > 0")


def _is_in_hour_range(hours: range) -> Column:
    return F.col("hour").between(hours.start, hours.stop - 1)


def _covered_hours(readings: Feeds, horizons: Mapping[str, TimeRange]) -> DataFrame:
    """List the feeds covering each zone and hour that has at least one valid reading."""

    def select_valid_readings(feed_name: str) -> DataFrame:
        valid_df = (
            readings[feed_name]
            .dropna()
            .where(horizons[feed_name].contains(F.col(TIME)))
        )
        aligned_df = (
            valid_df.where(F.col(TIME) == truncate_to_hour(F.col(TIME)))
            if feed_name in HOURLY_FEEDS
            else valid_df
        )
        return aligned_df.select(
            ZONE, epoch_hour(F.col(TIME)).alias("hour"), F.lit(feed_name).alias("feed")
        )

    def get_name_if_covered(feed_name: str) -> Column:
        reading_count = F.count_if(F.col("feed") == feed_name)
        return F.when(
            (
                reading_count == CARBON_READINGS_PER_HOUR
                if feed_name == "carbon"
                else reading_count > 0
            ),
            feed_name,
        )

    covering_feeds = F.array_compact(
        F.array(*map(get_name_if_covered, readings))
    ).alias("covering")
    return (
        union_by_name(map(select_valid_readings, readings))
        .groupBy(ZONE, "hour")
        .agg(covering_feeds)
    )
