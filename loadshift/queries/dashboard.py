"""Dashboard queries: thresholds, flagged hours, summaries and previews."""

from pyspark.sql import DataFrame, SparkSession

from loadshift.operators import dashboard, flags
from loadshift.sources.tables import read_hourly


def quartile_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's exact quartile thresholds for cheap and low-carbon hours."""
    return flags.compute_thresholds(read_hourly(spark, data_dir))


def pooled_quartile_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact thresholds pooled across all zones, and how often each zone meets them."""
    return flags.pooled_flag_totals(read_hourly(spark, data_dir))


def hourly_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hourly rows with their UTC calendar columns and flags."""
    return dashboard.hourly_dashboard(_read_flagged_hours(spark, data_dir))


def daily_summary_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily price, carbon, renewable share and weather metrics per zone."""
    return dashboard.daily_summary(_read_flagged_hours(spark, data_dir))


def hourly_summary_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price, carbon and the cheap low-carbon rate by UTC hour of day."""
    return dashboard.hour_of_day_summary(_read_flagged_hours(spark, data_dir))


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headline KPIs and flag totals per zone."""
    return dashboard.compute_headline_metrics(_read_flagged_hours(spark, data_dir))


def first_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's ten earliest hourly rows as a preview."""
    return dashboard.get_earliest_hours(read_hourly(spark, data_dir))


def top_good_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's ten cheapest hours among those flagged as both cheap and low-carbon."""
    return dashboard.get_top_good_hours(_read_flagged_hours(spark, data_dir))


def latest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summary for each zone's ten most recent days."""
    return dashboard.get_latest_days(daily_summary_utc(spark, data_dir))


def classify_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each hourly row by whether it was a good time to use electricity."""
    return flags.classify_hours(_read_flagged_hours(spark, data_dir))


def available_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available local dates and hours per zone, with a default hour for each date."""
    return dashboard.get_available_hours(read_hourly(spark, data_dir))


def _read_flagged_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return flags.with_flags(read_hourly(spark, data_dir))
