"""Forecasts for hours that have not come yet."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadshift.forecasting.features import (
    LAST_PRICE,
    ROLLING_MEAN,
    TARGET_TIME,
    cyclical_calendar_features,
    build_feature_matrix,
    get_latest_features,
)
from loadshift.forecasting.linear import fit_linear
from loadshift.forecasting.metrics import PREDICTED
from loadshift.functions.clock import HOURS_PER_DAY, hours
from loadshift.operators.gaps import get_latest_consecutive_hours
from loadshift.schemas import PRICE, TIME, ZONE

# The features that can be worked out from the clock and from earlier predictions alone.
RECURSIVE_FEATURES = ("hour_sin", "hour_cos", LAST_PRICE, "price_lag_24", ROLLING_MEAN)


def forecast_next_hour(model: PipelineModel, hourly: DataFrame) -> DataFrame:
    """Per zone, the model's price for the hour after its latest full day of consecutive hours."""
    return model.transform(get_latest_features(hourly)).select(
        ZONE,
        TARGET_TIME,
        F.col(LAST_PRICE).alias("last_price"),
        "stale_hours",
        PREDICTED,
    )


def recursive_forecast(hourly: DataFrame, steps: int = HOURS_PER_DAY) -> DataFrame:
    """Forecast several hours per zone with a pooled linear model, feeding each prediction back in.

    The recursion is a fold within each zone's single row, so more steps take no more jobs.
    """
    line = fit_linear(build_feature_matrix(hourly), RECURSIVE_FEATURES)

    def extend(prices: Column, offset: Column) -> Column:
        last_day = F.slice(prices, -HOURS_PER_DAY, HOURS_PER_DAY)
        features = {
            **cyclical_calendar_features(F.col(TARGET_TIME) + hours(offset)),
            LAST_PRICE: F.element_at(prices, -1),
            "price_lag_24": F.element_at(prices, -HOURS_PER_DAY),
            ROLLING_MEAN: F.aggregate(
                last_day, F.lit(0.0), lambda total, price: total + price
            )
            / HOURS_PER_DAY,
        }
        terms = (weight * features[name] for name, weight in line.weights.items())
        return F.array_append(prices, sum(terms, F.lit(line.intercept)))

    known = F.sort_array("last_day")[PRICE].cast("array<double>")
    prices = F.aggregate(F.sequence(F.lit(0), F.lit(steps - 1)), known, extend)
    predictions = F.posexplode_outer(F.slice(prices, -steps, steps)).alias(
        "offset", PREDICTED
    )
    return (
        get_latest_consecutive_hours(hourly, HOURS_PER_DAY)
        .groupBy(ZONE)
        .agg(
            (F.max(TIME) + hours(1)).alias(TARGET_TIME),
            F.collect_list(F.struct(TIME, PRICE)).alias("last_day"),
        )
        .select(ZONE, TARGET_TIME, predictions)
        .select(
            ZONE,
            (F.col("offset") + 1).alias("step_number"),
            (F.col(TARGET_TIME) + hours(F.col("offset"))).alias(TARGET_TIME),
            PREDICTED,
        )
    )
