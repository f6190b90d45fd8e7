"""Build the dashboard tables, mostly from flagged hourly rows.

Metrics that are also published as SQL views are defined once as SQL expressions and shared with those views.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadshift.functions.clock import LOCAL_TIME_ZONE, WEEKDAYS, LocalClock
from loadshift.operators.flags import FLAG_COLUMNS, GOOD_HOUR_FLAG, flag_totals
from loadshift.operators.relational import top_n_per_group
from loadshift.schemas import (
    CARBON,
    EXTRACT_SCHEMA,
    HOUR_KEY,
    MEASURES,
    ZONE_KEY,
    PRICE,
    RADIATION,
    RENEWABLE_SHARE,
    TIME,
    WIND,
    ZONE,
)

PREVIEW_ROWS = 10
PREFERRED_HOUR = 14

# Weekday numbers start at 0 for Sunday.
UTC_CALENDAR = (
    f"date({TIME}) AS date_utc",
    f"hour({TIME}) AS hour_utc",
    f"dayofweek({TIME}) - 1 AS weekday_number_utc",
    f"get(array{WEEKDAYS}, weekday({TIME})) AS weekday_name_utc",
)

DAILY_AGGREGATES = (
    "count(*) AS observed_hours",
    f"avg({PRICE}) AS avg_price",
    f"min({PRICE}) AS min_price",
    f"max({PRICE}) AS max_price",
    f"avg({RENEWABLE_SHARE}) AS avg_renewable_share",
    f"avg({CARBON}) AS avg_{CARBON}",
    f"avg({WIND}) AS avg_{WIND}",
    f"avg({RADIATION}) AS avg_{RADIATION}",
    f"sum({GOOD_HOUR_FLAG}) AS cheap_low_carbon_hours",
)

HOUR_OF_DAY_AGGREGATES = (
    "count(*) AS observed_hours",
    f"avg({PRICE}) AS avg_price",
    f"avg({RENEWABLE_SHARE}) AS avg_renewable_share",
    f"avg({CARBON}) AS avg_{CARBON}",
    f"sum({GOOD_HOUR_FLAG}) AS cheap_low_carbon_hours",
    f"avg({GOOD_HOUR_FLAG}) AS cheap_low_carbon_rate",
)


def hourly_dashboard(flagged_df: DataFrame) -> DataFrame:
    """Return each hour with its UTC calendar columns, measures and flags."""
    return flagged_df.selectExpr(*HOUR_KEY, *UTC_CALENDAR, *MEASURES, *FLAG_COLUMNS)


def daily_summary(flagged_df: DataFrame) -> DataFrame:
    """Aggregate price, renewable share, carbon and weather metrics by zone and UTC date."""
    return (
        hourly_dashboard(flagged_df)
        .groupBy(ZONE, "date_utc")
        .agg(*map(F.expr, DAILY_AGGREGATES))
    )


def hour_of_day_summary(flagged_df: DataFrame) -> DataFrame:
    """Aggregate price, renewable share, carbon and the good-hour rate by zone and UTC hour of day."""
    return (
        hourly_dashboard(flagged_df)
        .groupBy(ZONE, "hour_utc")
        .agg(*map(F.expr, HOUR_OF_DAY_AGGREGATES))
    )


def dashboard_extract(
    flagged_df: DataFrame, time_zone: str = LOCAL_TIME_ZONE
) -> DataFrame:
    """Build the extract for dashboard tools. The ``clean`` flags are legacy aliases that workbooks still use."""
    extra_flags = {
        "is_clean": F.col("is_low_carbon"),
        "is_cheap_and_clean": F.col(GOOD_HOUR_FLAG),
        "is_negative_price": (F.col(PRICE) < 0).cast("int"),
    }
    return flagged_df.withColumns(
        LocalClock(time_zone).calendar() | extra_flags
    ).select(*EXTRACT_SCHEMA)


def compute_headline_metrics(
    flagged_df: DataFrame, time_zone: str = LOCAL_TIME_ZONE
) -> DataFrame:
    """Compute the overall averages, local date range and flag totals for each zone."""
    return flagged_df.groupBy(ZONE).agg(
        F.count("*").alias("observed_hours"),
        F.avg(PRICE).alias("avg_price"),
        F.avg(CARBON).alias("avg_carbon"),
        F.avg(RENEWABLE_SHARE).alias("avg_renewable_share"),
        LocalClock(time_zone, F.min(TIME)).date.alias("first_date_local"),
        LocalClock(time_zone, F.max(TIME)).date.alias("last_date_local"),
        *flag_totals(),
        F.avg(GOOD_HOUR_FLAG).alias("cheap_and_low_carbon_share"),
    )


def get_earliest_hours(hourly_df: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the earliest ``limit`` hours for each zone."""
    earliest_df = top_n_per_group(hourly_df, ZONE_KEY, [TIME], limit, "hour_rank")
    return earliest_df.select(ZONE, "hour_rank", TIME, *MEASURES)


def get_top_good_hours(flagged_df: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return each zone's cheapest hours with both flags set, breaking ties by higher renewable share, then time."""
    good_hours_df = flagged_df.where(F.col(GOOD_HOUR_FLAG) == 1)
    ranked_df = top_n_per_group(
        good_hours_df,
        ZONE_KEY,
        [PRICE, F.desc(RENEWABLE_SHARE), TIME],
        limit,
        "hour_rank",
    )
    return ranked_df.select(
        ZONE,
        "hour_rank",
        TIME,
        PRICE,
        RENEWABLE_SHARE,
        CARBON,
        WIND,
        RADIATION,
        *FLAG_COLUMNS,
    )


def get_latest_days(daily_df: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the latest ``limit`` rows of :func:`daily_summary` for each zone."""
    latest_df = top_n_per_group(
        daily_df, ZONE_KEY, [F.desc("date_utc")], limit, "day_rank"
    )
    return latest_df.select(
        ZONE, "date_utc", "day_rank", *daily_df.drop(ZONE, "date_utc").columns
    )


def get_available_hours(
    hourly_df: DataFrame, time_zone: str = LOCAL_TIME_ZONE
) -> DataFrame:
    """Return the options for a date and hour picker: each local date, ranked newest first, with its hours.

    The default hour is ``PREFERRED_HOUR`` if available, and otherwise the middle available hour. Hours are
    aggregated by date first, so the ranking window processes at most 366 rows per zone and calendar year.
    """
    daily_df = (
        hourly_df.withColumns(LocalClock(time_zone).calendar())
        .groupBy(ZONE, "date_local")
        .agg(F.expr("bit_or(shiftleft(1, hour_local))").alias("hour_bits"))
        .withColumn(
            "hours_local",
            F.expr("filter(sequence(0, 23), h -> getbit(hour_bits, h) = 1)"),
        )
    )
    hours = F.col("hours_local")
    middle_hour = F.get(hours, (F.size(hours) / 2).cast("int"))
    default_hour = F.when(
        F.array_contains(hours, PREFERRED_HOUR), PREFERRED_HOUR
    ).otherwise(middle_hour)
    date_rank = F.row_number().over(
        Window.partitionBy(ZONE).orderBy(F.desc("date_local"))
    )
    return daily_df.select(
        ZONE,
        "date_local",
        date_rank.alias("date_rank"),
        hours,
        default_hour.alias("default_hour"),
    )
