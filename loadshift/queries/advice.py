"""Queries that recommend when to use electricity."""

from pyspark.sql import DataFrame, SparkSession

from loadshift.operators import recommendations, windows
from loadshift.operators.flags import with_flags
from loadshift.plans.advice import advise, export_chart
from loadshift.plans.load import write_extract
from loadshift.schemas import ZONE
from loadshift.sources.scratch import create_scratch_dir
from loadshift.sources.tables import read_hourly, read_table


def rank_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main recommendation: each zone's top six four-hour windows for cheap, low-carbon usage."""
    return windows.rank_windows(hourly_profile(spark, data_dir))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's typical price, carbon, renewable share and cheap low-carbon rate by local hour."""
    return recommendations.build_typical_day_profile(read_hourly(spark, data_dir))


def advice_from_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dashboard extract and use it to select the best window per zone and priority."""
    return advise(
        spark,
        write_extract(
            read_hourly(spark, data_dir), create_scratch_dir(spark, "advice")
        ),
    )


def balanced_window_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every fully observed four-hour window, weighting price and carbon equally."""
    metrics = (
        "avg_price",
        "avg_carbon",
        "good_rate",
        "price_norm",
        "carbon_norm",
        "balanced_score",
    )
    return windows.score_windows(hourly_profile(spark, data_dir)).select(
        ZONE, "window_start", "window_end", *metrics
    )


def weekday_best_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best four-hour window per zone, weekday and priority."""
    return recommendations.weekday_best_windows(
        with_flags(read_hourly(spark, data_dir))
    )


def recommended_hours_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export chart data to CSV and return it: mean price by local hour, inside and outside the recommended window."""
    return export_chart(
        read_hourly(spark, data_dir), create_scratch_dir(spark, "chart")
    )


def priority_hours_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data per priority: mean price and carbon by local hour, with the best window flagged."""
    return windows.priority_chart(hourly_profile(spark, data_dir))


def market_time_best_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's recommended window in its market's local time zone."""
    markets = read_table(spark, data_dir, "power_markets")
    return recommendations.market_time_windows(
        with_flags(read_hourly(spark, data_dir)), markets
    )


def weekly_recommendation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the recommendation as of each Monday with a 90-day lookback, to show how it changes over time."""
    return recommendations.weekly_history(read_hourly(spark, data_dir))


def window_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest whether the window recommended from older data is still cheaper and lower-carbon on newer data."""
    return recommendations.backtest_window(read_hourly(spark, data_dir))
