"""Queries for load-shifting savings by device plan, household and charging segment."""

from pyspark.sql import DataFrame, SparkSession

from loadshift.operators import planner, savings
from loadshift.operators.recommendations import build_typical_day_profile
from loadshift.operators.windows import best_windows
from loadshift.plans.advice import process_device_plans, estimate_charging_savings
from loadshift.schemas import ZONE
from loadshift.sources.scratch import create_scratch_dir
from loadshift.sources.tables import read_hourly, read_table


def lookup_local_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored observation for each plan's local date and hour."""
    plans_df = read_table(spark, data_dir, "device_plans").select(
        "plan_id", ZONE, "date_local", "hour_local"
    )
    return planner.with_observation(plans_df, read_hourly(spark, data_dir))


def complete_paired_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the midday and evening rows for dates on which both periods are complete."""
    return savings.paired_rows(read_hourly(spark, data_dir))


def paired_period_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average midday and evening price and carbon intensity per zone, over dates with both periods complete."""
    return savings.paired_means(complete_paired_rows(spark, data_dir))


def paired_window_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each segment's annual cost and carbon savings from charging EVs at midday."""
    segments_df = read_table(spark, data_dir, "charging_segments")
    return estimate_charging_savings(
        read_hourly(spark, data_dir), segments_df, create_scratch_dir(spark, "impact")
    )


def household_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each household's annual savings from shifting its flexible load from 19:00 to 14:00."""
    return savings.household_savings(
        read_table(spark, data_dir, "household_loads"), read_hourly(spark, data_dir)
    )


def device_shift_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plan's savings from running its device in the best window instead of the requested hour."""
    plans_df = read_table(spark, data_dir, "device_plans")
    savings_df = process_device_plans(
        plans_df, read_hourly(spark, data_dir), create_scratch_dir(spark, "plans")
    )
    return savings_df.drop("household_id", "cost_label", "carbon_label")


def refused_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plans that cannot be priced, with their rejection reasons."""
    return (
        _priced_plans(spark, data_dir)
        .dropna(subset="reason")
        .select("plan_id", ZONE, "reason")
    )


def shift_savings_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up plan savings by market and priority, with subtotals and a grand total."""
    return planner.aggregate_savings(_priced_plans(spark, data_dir))


def _priced_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    hourly_df = read_hourly(spark, data_dir)
    return planner.compute_plan_savings(
        read_table(spark, data_dir, "device_plans"),
        hourly_df,
        best_windows(build_typical_day_profile(hourly_df)),
    )
