"""Queries for forecasting features, splits, preprocessing and baselines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadshift.forecasting import features, metrics
from loadshift.forecasting.features import (
    HISTORY_FEATURES,
    LAST_PRICE,
    TARGET,
    TARGET_TIME,
)
from loadshift.forecasting.splits import Timeline, assign_folds, train_test_split
from loadshift.operators.statistics import kernel_density
from loadshift.plans.forecast import standardize_features
from loadshift.schemas import HOUR_KEY, ZONE
from loadshift.sources.scratch import materialize, create_scratch_dir
from loadshift.sources.tables import read_hourly


def lag_and_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next-hour target, lag features and rolling statistics for every stored hour."""
    history_df = features.with_history_features(read_hourly(spark, data_dir))
    return history_df.select(*HOUR_KEY, TARGET_TIME, TARGET, *HISTORY_FEATURES)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the matrix of 17 features and the next-hour target price, without look-ahead leakage."""
    return features.build_feature_matrix(read_hourly(spark, data_dir))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feature matrix chronologically into training and test rows, using one cutoff for all zones."""
    split = Timeline.of_history(read_hourly(spark, data_dir)).test_split()
    return feature_matrix(spark, data_dir).select(
        ZONE, TARGET_TIME, TARGET, split.side().alias("split_name")
    )


def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training rows to four expanding-window cross-validation folds."""
    folds = Timeline.of_history(read_hourly(spark, data_dir)).folds()
    return assign_folds(feature_matrix(spark, data_dir), folds).select(
        "fold_index", ZONE, TARGET_TIME, "fold_role"
    )


def baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the persistence and mean baselines on the test set, per zone and overall."""
    return metrics.evaluate_baselines(*train_test_split(read_hourly(spark, data_dir)))


def impute_and_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardize features using training statistics, so that hours after a gap can be scored."""
    return standardize_features(
        read_hourly(spark, data_dir), create_scratch_dir(spark, "scaling")
    )


def residual_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of the persistence baseline's residuals on the test set."""
    _, test_df = train_test_split(read_hourly(spark, data_dir))
    residuals_df = test_df.select((F.col(TARGET) - F.col(LAST_PRICE)).alias("residual"))
    return kernel_density(materialize(residuals_df, "residuals"), "residual")
