"""Annual household and fleet savings from shifting load from the evening to midday."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadshift.functions.clock import LOCAL_TIME_ZONE, LocalClock
from loadshift.functions.numeric import nan_as_null
from loadshift.operators.relational import join_lookup
from loadshift.schemas import CARBON, HOUR_KEY, ZONE_KEY, PRICE, ZONE

Periods = Mapping[str, Sequence[int]]

# The local hours compared for EV charging and for a household's flexible load.
CHARGING_PERIODS: Periods = {"midday": (12, 13, 14, 15), "evening": (18, 19, 20, 21)}
HOUSEHOLD_PERIODS: Periods = {"midday": (14,), "evening": (19,)}

# An example household's flexible devices: kWh per run and runs per week.
EXAMPLE_HOUSEHOLD = {
    "Dishwasher": (1.0, 7),
    "Washing machine": (1.0, 4),
    "Dryer": (2.5, 3),
    "EV charging": (40.0, 1),
}
EXAMPLE_WEEKLY_KWH = sum(kwh * runs for kwh, runs in EXAMPLE_HOUSEHOLD.values())

WEEKS_PER_YEAR = 52
GRAMS_PER_KG = 1000
KG_PER_TONNE = 1000
DRIVING_KM_PER_KG = 7

PERIOD_MEANS = ("midday_price", "evening_price", "midday_carbon", "evening_carbon")


def filter_period_rows(
    hourly: DataFrame, periods: Periods, time_zone: str = LOCAL_TIME_ZONE
) -> DataFrame:
    """Keep rows whose local hour falls in one of the periods, adding the period's name as ``day_period``."""
    period_name = F.coalesce(
        *(
            F.when(F.col("hour_local").isin(*hours), name)
            for name, hours in periods.items()
        )
    )
    return (
        hourly.withColumns(LocalClock(time_zone).calendar())
        .where(
            F.col("hour_local").isin(
                *(hour for hours in periods.values() for hour in hours)
            )
        )
        .select(
            *HOUR_KEY,
            "date_local",
            "hour_local",
            period_name.alias("day_period"),
            PRICE,
            CARBON,
        )
    )


def paired_rows(
    hourly: DataFrame,
    periods: Periods = CHARGING_PERIODS,
    time_zone: str = LOCAL_TIME_ZONE,
) -> DataFrame:
    """Apply :func:`filter_period_rows`, keeping only dates on which a zone has every period hour exactly once.

    Means over these rows cover the same dates, so missing data cannot bias the comparison between periods.
    """
    required_hours = {hour for hours in periods.values() for hour in hours}
    date_window = Window.partitionBy(ZONE, "date_local")
    distinct_hour_count = F.bit_count(
        F.bit_or(F.expr("shiftleft(1, hour_local)")).over(date_window)
    )
    is_paired = (distinct_hour_count == len(required_hours)) & (
        F.count("*").over(date_window) == len(required_hours)
    )
    period_df = filter_period_rows(hourly, periods, time_zone)
    return (
        period_df.withColumn("is_paired", is_paired)
        .where("is_paired")
        .drop("is_paired")
    )


def compute_period_means(period_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each zone's row-weighted mean price and carbon intensity for the midday and evening periods."""
    mean_aggs = (
        F.avg(F.when(F.col("day_period") == period, F.col(measure))).alias(
            f"{period}_{name}"
        )
        for name, measure in (("price", PRICE), ("carbon", CARBON))
        for period in ("midday", "evening")
    )
    return period_df.groupBy(ZONE).agg(*mean_aggs, *extra_aggs)


def paired_means(paired_df: DataFrame) -> DataFrame:
    """Apply :func:`compute_period_means` to paired rows, adding row and distinct date counts."""
    return compute_period_means(
        paired_df,
        F.count("*").alias("paired_rows"),
        F.count_distinct("date_local").alias("paired_dates"),
    )


def compute_charging_impact(segments_df: DataFrame, means_df: DataFrame) -> DataFrame:
    """Compute each segment's annual euro and carbon savings, per household and in total."""
    annual_kwh = nan_as_null("charge_kwh") * F.col("charges_per_week") * WEEKS_PER_YEAR
    saving_eur = annual_kwh * (F.col("evening_price") - F.col("midday_price"))
    saving_kg = (
        annual_kwh * (F.col("evening_carbon") - F.col("midday_carbon")) / GRAMS_PER_KG
    )
    return join_lookup(segments_df, means_df, ZONE_KEY, "segment_id", "left").select(
        "segment_id",
        ZONE,
        F.coalesce("paired_dates", F.lit(0)).alias("paired_dates"),
        *PERIOD_MEANS,
        annual_kwh.alias("annual_kwh"),
        saving_eur.alias("household_eur"),
        saving_kg.alias("household_kg"),
        (saving_eur * F.col("households")).alias("segment_eur"),
        (saving_kg * F.col("households") / KG_PER_TONNE).alias("segment_tonnes"),
    )


def load_shift_columns(weekly_kwh: Column) -> dict[str, Column]:
    """Build columns for a load's weekly cost and emissions per period, and the annual savings from shifting it."""
    weekly_cost = {
        period: weekly_kwh * F.col(f"{period}_price") for period in HOUSEHOLD_PERIODS
    }
    weekly_carbon_kg = {
        period: weekly_kwh * F.col(f"{period}_carbon") / GRAMS_PER_KG
        for period in HOUSEHOLD_PERIODS
    }
    annual_saving_kg = WEEKS_PER_YEAR * (
        weekly_carbon_kg["evening"] - weekly_carbon_kg["midday"]
    )
    return {
        "evening_cost": weekly_cost["evening"],
        "midday_cost": weekly_cost["midday"],
        "evening_kg": weekly_carbon_kg["evening"],
        "midday_kg": weekly_carbon_kg["midday"],
        "annual_saving_eur": WEEKS_PER_YEAR
        * (weekly_cost["evening"] - weekly_cost["midday"]),
        "annual_saving_kg": annual_saving_kg,
        "driving_km": DRIVING_KM_PER_KG * annual_saving_kg,
    }


def household_savings(
    loads_df: DataFrame,
    hourly: DataFrame,
    periods: Periods = HOUSEHOLD_PERIODS,
    time_zone: str = LOCAL_TIME_ZONE,
) -> DataFrame:
    """Compute :func:`load_shift_columns` per household and zone, ignoring loads with missing or negative amounts."""
    kwh_per_run = nan_as_null("kwh_per_run")
    runs_per_week = F.col("runs_per_week")
    households_df = (
        loads_df.where(
            F.col(ZONE).isNotNull() & (kwh_per_run >= 0) & (runs_per_week >= 0)
        )
        .groupBy("household_id", ZONE)
        .agg(F.sum(kwh_per_run * runs_per_week).alias("weekly_kwh"))
    )
    means_df = compute_period_means(filter_period_rows(hourly, periods, time_zone))
    savings_exprs = load_shift_columns(F.col("weekly_kwh"))
    savings_df = join_lookup(
        households_df, means_df, ZONE_KEY, "household_id", "left"
    ).withColumns(savings_exprs)
    return savings_df.select("household_id", ZONE, "weekly_kwh", *savings_exprs)
