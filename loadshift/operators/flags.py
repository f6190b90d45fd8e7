"""Flag hours that are cheap or low-carbon relative to their own zone's history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadshift.functions.clock import LOCAL_TIME_ZONE, LocalClock
from loadshift.functions.labels import hour_status, advantage_label
from loadshift.operators.quantiles import (
    Quantile,
    group_quantiles,
    with_group_quantiles,
)
from loadshift.schemas import CARBON, HOUR_KEY, ZONE_KEY, PRICE, ZONE

FIRST_QUARTILE = 0.25

PRICE_THRESHOLD = "cheap_price_threshold"
CARBON_THRESHOLD = "low_carbon_threshold_gco2_kwh"
THRESHOLD_COLUMNS = (PRICE_THRESHOLD, CARBON_THRESHOLD)

GOOD_HOUR_FLAG = "is_cheap_and_low_carbon"
FLAG_COLUMNS = ("is_cheap", "is_low_carbon", GOOD_HOUR_FLAG)


def threshold_quantiles(q: float = FIRST_QUARTILE) -> dict[str, Quantile]:
    """Return the quantile definitions for the price and carbon intensity thresholds."""
    return {PRICE_THRESHOLD: Quantile(PRICE, q), CARBON_THRESHOLD: Quantile(CARBON, q)}


def compute_thresholds(
    hourly_df: DataFrame, keys: Sequence[str] = ZONE_KEY, q: float = FIRST_QUARTILE
) -> DataFrame:
    """Compute each group's row count and exact thresholds for cheap and low-carbon hours."""
    return group_quantiles(
        hourly_df, keys, threshold_quantiles(q), F.count("*").alias("observed_hours")
    )


def flag_sql(tolerance: float = 0.0) -> dict[str, str]:
    """Return SQL for the three 0/1 flags, for rows with threshold columns. Thresholds are inclusive."""
    is_cheap = f"{PRICE} <= {PRICE_THRESHOLD} + {tolerance}D"
    is_low_carbon = f"{CARBON} <= {CARBON_THRESHOLD} + {tolerance}D"
    conditions = (is_cheap, is_low_carbon, f"{is_cheap} AND {is_low_carbon}")
    return {
        flag: f"int({condition})" for flag, condition in zip(FLAG_COLUMNS, conditions)
    }


def apply_thresholds(df: DataFrame, tolerance: float = 0.0) -> DataFrame:
    """Add the flags to rows with threshold columns. Flags are null where the thresholds are null."""
    return df.withColumns(
        {flag: F.expr(sql) for flag, sql in flag_sql(tolerance).items()}
    )


def with_flags(
    hourly_df: DataFrame,
    keys: Sequence[str] = ZONE_KEY,
    q: float = FIRST_QUARTILE,
    tolerance: float = 0.0,
    largest_group: int | None = None,
) -> DataFrame:
    """Add the per-group thresholds and the resulting flags to each row.

    Set ``tolerance`` if the measures are computed averages, so that floating-point error cannot put
    two equal values on opposite sides of a threshold.
    """
    return apply_thresholds(
        with_group_quantiles(hourly_df, keys, threshold_quantiles(q), largest_group),
        tolerance,
    )


def flag_totals() -> list[Column]:
    """Return aggregates for ``cheap_hours``, ``low_carbon_hours`` and ``cheap_and_low_carbon_hours``."""
    return [
        F.sum(flag).alias(f"{flag.removeprefix('is_')}_hours") for flag in FLAG_COLUMNS
    ]


def pooled_flag_totals(hourly_df: DataFrame, q: float = FIRST_QUARTILE) -> DataFrame:
    """Compute global thresholds across all zones and count the hours in each zone that meet them."""
    global_thresholds = compute_thresholds(hourly_df, keys=(), q=q).first()
    threshold_cols = {
        name: F.lit(global_thresholds[name]).cast("double")
        for name in THRESHOLD_COLUMNS
    }
    return (
        apply_thresholds(hourly_df.withColumns(threshold_cols))
        .groupBy(ZONE, *THRESHOLD_COLUMNS)
        .agg(F.count("*").alias("observed_hours"), *flag_totals())
    )


def classify_hours(
    flagged_df: DataFrame, time_zone: str = LOCAL_TIME_ZONE
) -> DataFrame:
    """Label each hour by whether it was a good time to use electricity."""
    is_cheap = F.col("is_cheap")
    is_low_carbon = F.col("is_low_carbon")
    return flagged_df.withColumns(LocalClock(time_zone).calendar()).select(
        *HOUR_KEY,
        "date_local",
        "hour_local",
        hour_status(is_cheap, is_low_carbon).alias("status"),
        advantage_label(is_cheap, is_low_carbon).alias("advantage"),
    )
