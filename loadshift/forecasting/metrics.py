"""Forecast error metrics, baseline forecasts and residual diagnostics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadshift.forecasting.features import (
    LAST_PRICE,
    TARGET,
    TARGET_TIME,
    with_history_features,
)
from loadshift.functions.labels import ALL
from loadshift.functions.numeric import pearson, is_non_constant
from loadshift.operators.relational import top_n_per_group
from loadshift.operators.statistics import QUARTILES, describe, histograms
from loadshift.schemas import HOUR_KEY, ZONE_KEY, PRICE, ZONE

PREDICTED = "predicted"
WEEK_HOURS = 168
RESIDUAL_BINS = 30

MEAN_BASELINE = "Mean baseline"
PERSISTENCE_BASELINE = "Persistence baseline (last price)"


def rmse(predicted: Column, actual_col: str = TARGET) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    error = F.col(actual_col) - predicted
    return F.sqrt(F.avg(error * error))


def error_metrics(predicted: Column) -> list[Column]:
    """Return ``rmse``, ``mae`` and ``r2`` aggregates. ``r2`` can be negative and is null for a constant target."""
    error = F.col(TARGET) - predicted
    r2 = F.when(
        is_non_constant(TARGET),
        1 - F.try_divide(F.avg(error * error), F.var_pop(TARGET)),
    )
    return [
        rmse(predicted).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        r2.alias("r2"),
    ]


def baseline_forecasts(mean_target: float | None) -> dict[str, Column]:
    """Return the training-mean and persistence (last price) baselines, keyed by name."""
    return {
        MEAN_BASELINE: F.lit(mean_target).cast("double"),
        PERSISTENCE_BASELINE: F.col(LAST_PRICE),
    }


def evaluate_baselines(train_df: DataFrame, holdout_df: DataFrame) -> DataFrame:
    """Compute each baseline's error metrics on the holdout set, per zone and overall."""
    mean_target = train_df.agg(F.avg(TARGET)).first()[0]
    forecasts = (
        F.struct(F.lit(name).alias("model_name"), prediction.alias(PREDICTED))
        for name, prediction in baseline_forecasts(mean_target).items()
    )
    return (
        holdout_df.select(ZONE, TARGET, F.inline(F.array(*forecasts)))
        .groupingSets([[ZONE, "model_name"], ["model_name"]], ZONE, "model_name")
        .agg(F.count("*").alias("test_rows"), *error_metrics(F.col(PREDICTED)))
        .fillna(ALL, ZONE)
    )


def residuals(predictions_df: DataFrame) -> DataFrame:
    """Return each hour's actual price, persistence and model forecasts, and residual (actual minus predicted)."""
    return predictions_df.select(
        ZONE,
        TARGET_TIME,
        F.col(TARGET).alias("actual"),
        F.col(LAST_PRICE).alias("persistence"),
        PREDICTED,
        (F.col(TARGET) - F.col(PREDICTED)).alias("residual"),
    )


def residual_histogram(residuals_df: DataFrame, bins: int = RESIDUAL_BINS) -> DataFrame:
    """Compute a histogram of :func:`residuals` pooled across all zones."""
    return histograms(residuals_df, {"residual": bins}, keys=()).drop("column_name")


def get_first_week_residuals(residuals_df: DataFrame) -> DataFrame:
    """Return each zone's earliest 168 rows (one week) of :func:`residuals`, regardless of time gaps."""
    return top_n_per_group(
        residuals_df, ZONE_KEY, [TARGET_TIME], WEEK_HOURS, "hour_rank"
    )


def zone_diagnostics(residuals_df: DataFrame, first_week_df: DataFrame) -> DataFrame:
    """Summarize :func:`residuals` per zone, with model and persistence RMSE over :func:`get_first_week_residuals`."""
    residual_stats_df = describe(
        residuals_df, ["residual"], spread_by=TARGET_TIME
    ).select(
        ZONE,
        F.col("value_count").alias("test_rows"),
        *(
            F.col(name).alias(f"residual_{name.removesuffix('_value')}")
            for name in (
                "mean_value",
                "std_value",
                "min_value",
                *QUARTILES,
                "max_value",
            )
        ),
    )
    first_week_rmse_df = first_week_df.groupBy(ZONE).agg(
        rmse(F.col(PREDICTED), "actual").alias("first_week_rmse"),
        rmse(F.col("persistence"), "actual").alias("first_week_persistence_rmse"),
    )
    return residual_stats_df.join(first_week_rmse_df, ZONE)


def price_autocorrelation(hourly_df: DataFrame) -> DataFrame:
    """Compute each zone's price autocorrelation at a one-hour lag, which the persistence baseline relies on."""
    features_df = with_history_features(hourly_df.select(*HOUR_KEY, PRICE))
    pairs_df = features_df.withColumn(
        "earlier", F.when(F.isnotnull(TARGET), F.col(PRICE))
    )
    return pairs_df.groupBy(ZONE).agg(
        F.count(TARGET).alias("pair_count"),
        pearson("earlier", TARGET).alias("lag_1_autocorrelation"),
    )
