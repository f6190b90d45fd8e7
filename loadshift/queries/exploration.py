"""Exact and approximate queries on price patterns, distributions and relationships."""

from pyspark.sql import DataFrame, SparkSession

from loadshift.forecasting import metrics
from loadshift.operators import profiles, sketches, statistics
from loadshift.plans.report import explore
from loadshift.schemas import MEASURES
from loadshift.sources.scratch import create_scratch_dir
from loadshift.sources.tables import read_hourly, read_table


def exploratory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per zone summarising price patterns, correlations, the best window and household savings."""
    return explore(read_hourly(spark, data_dir), create_scratch_dir(spark, "report"))


def price_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and median price by local hour and flag each zone's six cheapest hours."""
    return profiles.price_by_hour(read_hourly(spark, data_dir))


def price_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and median price and mean renewable share by local weekday."""
    return profiles.price_by_weekday(read_hourly(spark, data_dir))


def price_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean price with local weekdays as rows and local hours as columns."""
    return profiles.price_heatmap(read_hourly(spark, data_dir))


def daily_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean price by local date and its trailing seven-day average."""
    return profiles.daily_price_trend(read_hourly(spark, data_dir))


def negative_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of negative prices and the mean and median price per zone."""
    return statistics.price_overview(read_hourly(spark, data_dir))


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each of the seven measures per zone."""
    return statistics.describe(read_hourly(spark, data_dir), MEASURES)


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms of price and renewable share per zone."""
    return statistics.histograms(
        read_hourly(spark, data_dir), statistics.HISTOGRAM_BINS
    )


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of price, carbon intensity and renewable share per zone."""
    return statistics.correlations(read_hourly(spark, data_dir))


def linear_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit least-squares regressions of price on carbon and of carbon on renewable share per zone."""
    return statistics.linear_trends(read_hourly(spark, data_dir))


def trend_confidence_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 95% confidence bands for each zone's two regression lines."""
    return statistics.trend_bands(read_hourly(spark, data_dir))


def price_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag-1 price autocorrelation per zone, pairing each hour with the previous clock hour."""
    return metrics.price_autocorrelation(read_hourly(spark, data_dir))


def approx_quartile_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate cheap-price and low-carbon thresholds per zone, per market and overall."""
    return sketches.approximate_thresholds(read_hourly(spark, data_dir))


def approx_generation_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range and approximate quartiles of raw generation values per market and production type."""
    return sketches.generation_quartiles(
        read_table(spark, data_dir, "generation_readings")
    )


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily coverage of the generation feed as a quick completeness check."""
    return sketches.daily_coverage(read_table(spark, data_dir, "generation_readings"))
