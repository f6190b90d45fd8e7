"""Price and carbon intensity profiles by local hour, weekday and date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadshift.functions.clock import (
    HOURS_PER_DAY,
    LOCAL_TIME_ZONE,
    WEEKDAYS,
    LocalClock,
    weekday_name,
)
from loadshift.operators.flags import GOOD_HOUR_FLAG
from loadshift.operators.quantiles import Quantile, group_quantiles
from loadshift.operators.relational import fill_missing_slots, rank_with_tolerance
from loadshift.schemas import CARBON, ZONE_KEY, PRICE, RENEWABLE_SHARE, ZONE

CHEAPEST_HOURS = 6
TREND_DAYS = 7

_PRICE_STAT_COLUMNS = (
    "observations",
    "avg_price",
    "median_price",
    "avg_renewable_share",
)


def hourly_profile(
    flagged_df: DataFrame, local_hour: Column, keys: Sequence[str] = ZONE_KEY
) -> DataFrame:
    """Aggregate each group by local hour into the profile (at most 24 rows) that all recommendations use."""
    return flagged_df.groupBy(*keys, local_hour.alias("hour_local")).agg(
        F.count("*").alias("observed_hours"),
        F.avg(PRICE).alias("avg_price"),
        F.avg(CARBON).alias("avg_carbon"),
        F.avg(RENEWABLE_SHARE).alias("avg_renewable_share"),
        F.sum(GOOD_HOUR_FLAG).alias("cheap_low_carbon_hours"),
        F.avg(GOOD_HOUR_FLAG).alias("cheap_low_carbon_rate"),
    )


def price_by_hour(
    hourly: DataFrame,
    num_cheapest: int = CHEAPEST_HOURS,
    time_zone: str = LOCAL_TIME_ZONE,
    largest_zone: int | None = None,
) -> DataFrame:
    """Compute the mean and median price per zone and local hour, ranked by ascending mean price."""
    stats_df = _aggregate_price_stats(
        hourly, "hour_local", LocalClock(time_zone).hour, largest_zone
    )
    ranked_df = rank_with_tolerance(
        stats_df, ZONE_KEY, [F.col("avg_price")], "hour_local", "price_rank"
    )
    is_cheapest = (F.col("price_rank") <= num_cheapest).alias("is_cheapest")
    return ranked_df.select(
        ZONE, "hour_local", *_PRICE_STAT_COLUMNS, "price_rank", is_cheapest
    )


def price_by_weekday(
    hourly: DataFrame, time_zone: str = LOCAL_TIME_ZONE, largest_zone: int | None = None
) -> DataFrame:
    """Compute each zone's mean and median price for all seven local weekdays, numbered from Monday."""
    return _fill_missing_weekdays(
        _aggregate_price_stats(
            hourly, "weekday_number", LocalClock(time_zone).weekday, largest_zone
        )
    )


def price_heatmap(hourly: DataFrame, time_zone: str = LOCAL_TIME_ZONE) -> DataFrame:
    """Pivot each zone's mean price into seven local weekday rows and hour columns ``h00`` to ``h23``."""
    clock = LocalClock(time_zone)
    local_time_df = hourly.withColumns(
        {"weekday_number": clock.weekday, "hour_local": clock.hour}
    )
    pivoted_df = (
        local_time_df.groupBy(ZONE, "weekday_number")
        .pivot("hour_local", list(range(HOURS_PER_DAY)))
        .avg(PRICE)
    )
    return _fill_missing_weekdays(
        pivoted_df.withColumnsRenamed(
            {str(hour): f"h{hour:02d}" for hour in range(HOURS_PER_DAY)}
        )
    )


def daily_price_trend(hourly: DataFrame, time_zone: str = LOCAL_TIME_ZONE) -> DataFrame:
    """Compute the mean price and its trailing seven-day average for every local date in a zone's date range.

    Dates without data have a null mean, and days are weighted equally regardless of their hour count. Hours
    are aggregated first, so the window processes at most 366 rows per zone and calendar year.
    """
    day_number = LocalClock(time_zone).day_number
    daily_df = hourly.groupBy(ZONE, day_number.alias("observed_day")).agg(
        F.avg(PRICE).alias("mean")
    )
    next_observed_day = F.lead("observed_day").over(
        Window.partitionBy(ZONE).orderBy("observed_day")
    )
    date_spine_df = (
        daily_df.withColumn("until", F.coalesce(next_observed_day - 1, "observed_day"))
        .withColumn("day", F.explode(F.sequence("observed_day", "until")))
        .withColumn(
            "daily_avg_price",
            F.when(F.col("day") == F.col("observed_day"), F.col("mean")),
        )
    )
    trailing_window = (
        Window.partitionBy(ZONE).orderBy("day").rangeBetween(1 - TREND_DAYS, 0)
    )
    return date_spine_df.select(
        ZONE,
        F.date_from_unix_date("day").alias("date_local"),
        "daily_avg_price",
        F.avg("daily_avg_price").over(trailing_window).alias("seven_day_avg"),
    )


def _aggregate_price_stats(
    hourly: DataFrame, slot_col: str, slot_expr: Column, largest_zone: int | None
) -> DataFrame:
    stats_df = group_quantiles(
        hourly.withColumn(slot_col, slot_expr),
        (ZONE, slot_col),
        {"median_price": Quantile(PRICE, 0.5)},
        F.count("*").alias("observations"),
        F.avg(PRICE).alias("avg_price"),
        F.avg(RENEWABLE_SHARE).alias("avg_renewable_share"),
        largest_group=largest_zone,
    )
    return stats_df.select(ZONE, slot_col, *_PRICE_STAT_COLUMNS)


def _fill_missing_weekdays(weekday_df: DataFrame) -> DataFrame:
    value_cols = weekday_df.drop(ZONE, "weekday_number").columns
    filled_df = fill_missing_slots(
        weekday_df, ZONE_KEY, "weekday_number", len(WEEKDAYS)
    )
    weekday_label = weekday_name(F.col("weekday_number")).alias("weekday_name")
    return filled_df.select(ZONE, "weekday_number", weekday_label, *value_cols)
