"""Queries for price model training, evaluation, feature importance and scoring, plus bootstrap resampling."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadshift.forecasting import importance, linear, metrics, outlook, selection
from loadshift.forecasting.features import TARGET_TIME, build_feature_matrix
from loadshift.forecasting.models import (
    GradientBoostingCandidate,
    ModelCandidate,
    RandomForestCandidate,
)
from loadshift.forecasting.selection import Experiment
from loadshift.forecasting.splits import train_test_split
from loadshift.operators.confidence import bootstrap_window_confidence
from loadshift.operators.flags import with_flags
from loadshift.operators.relational import repartition_by_row_count
from loadshift.plans import forecast
from loadshift.schemas import ZONE_KEY
from loadshift.sources.scratch import materialize, create_scratch_dir
from loadshift.sources.tables import read_hourly
from loadshift.streaming.hours import LiveForecast
from loadshift.streaming.inputs import backfill


def linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast test set prices with a linear model pooled across all zones."""
    return linear.pooled_forecast(*train_test_split(read_hourly(spark, data_dir)))


def forecast_first_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data of actual prices and linear and persistence forecasts for each zone's first test week."""
    return metrics.get_first_week_residuals(linear_forecast(spark, data_dir))


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of the linear model's test residuals across all zones, in 30 equal-width bins."""
    return metrics.residual_histogram(
        materialize(linear_forecast(spark, data_dir), "forecasts")
    )


def forecast_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-zone error metrics for the pooled linear model, overall and for the first test week."""
    return forecast.diagnose_linear_model(
        read_hourly(spark, data_dir), create_scratch_dir(spark, "diagnostics")
    )


def zone_linear_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate linear model per zone and return its test metrics."""
    return linear.score_zone_models(
        materialize(build_feature_matrix(read_hourly(spark, data_dir)), "features")
    )


def recursive_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively forecast one day ahead per zone, using each hour's prediction as input to the next."""
    return outlook.recursive_forecast(read_hourly(spark, data_dir))


def random_forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast test set prices with a random forest trained on all zones."""
    return _fit_and_forecast(spark, data_dir, RandomForestCandidate())


def boosted_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast test set prices with gradient-boosted trees trained on all zones."""
    return _fit_and_forecast(spark, data_dir, GradientBoostingCandidate())


def next_hour_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the boosted model, then forecast the next hour for each zone."""
    hourly_df = read_hourly(spark, data_dir)
    scratch_dir = create_scratch_dir(spark, "scoring")
    return forecast.score_next_hour(
        hourly_df, forecast.train_model(hourly_df, scratch_dir), scratch_dir
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by the increase in the boosted model's test error when each is permuted."""
    split = _create_experiment(spark, data_dir).test
    return importance.permutation_importance(
        GradientBoostingCandidate().fit(split.training), split.held_out
    )


def boosting_round_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and validation error per boosting round, to help choose the number of trees."""
    return selection.learning_curve(_create_experiment(spark, data_dir))


def model_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three candidate models using expanding-window cross-validation."""
    return selection.compare_models(_create_experiment(spark, data_dir))


def boosted_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare twelve boosting configurations on expanding-window folds, with test metrics for the best."""
    return selection.tune_boosting(_create_experiment(spark, data_dir))


def price_forecast_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank two baselines, three candidate models and the tuned boosted model on the holdout set."""
    return forecast.rank_models(
        read_hourly(spark, data_dir), create_scratch_dir(spark, "leaderboard")
    )


def monthly_forecast_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each month's prices with a boosted model trained on the preceding 90 days."""
    return forecast.retrain_monthly(
        read_hourly(spark, data_dir), create_scratch_dir(spark, "retraining")
    )


def stream_price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then score later hours as a stream and record errors once actuals arrive."""
    scratch_dir = create_scratch_dir(spark, "live")
    training_set = _create_experiment(spark, data_dir).test.training
    max_target_time = training_set.rows.agg(F.max(TARGET_TIME)).first()[0]
    job = LiveForecast(
        spark,
        scratch_dir,
        forecast.save_model(training_set, scratch_dir),
        max_target_time + timedelta(hours=1),
    )
    return job.catch_up(backfill(spark, data_dir, "hourly_data", scratch_dir))


def recommendation_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often each window ranks first in its zone across 1,000 bootstrap samples of observed dates."""
    return bootstrap_window_confidence(
        with_flags(repartition_by_row_count(read_hourly(spark, data_dir), ZONE_KEY))
    )


def _create_experiment(spark: SparkSession, data_dir: str) -> Experiment:
    return Experiment(read_hourly(spark, data_dir))


def _fit_and_forecast(
    spark: SparkSession, data_dir: str, candidate: ModelCandidate
) -> DataFrame:
    split = _create_experiment(spark, data_dir).test
    return split.forecast(candidate.fit(split.training))
