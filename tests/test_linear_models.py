"""Tests comparing linear forecasts with NumPy reference models fitted on the SQL feature matrix."""

from zoneinfo import ZoneInfo

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from loadshift.forecasting.features import FEATURES, build_feature_matrix
from loadshift.forecasting.outlook import RECURSIVE_FEATURES
from loadshift.queries import models
from loadshift.queries.features_sql import FEATURE_MATRIX, with_split
from tests import rows as r
from tests.comparison import run_sql

KEY = ["zone_code", "target_timestamp"]
HOUR = pd.Timedelta(hours=1)


@pytest.fixture(scope="module", params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def matrix(data_dir) -> pd.DataFrame:
    return (
        run_sql(f"SELECT * FROM {with_split(FEATURE_MATRIX)}", data_dir)
        .to_pandas()
        .sort_values(KEY)
    )


@pytest.fixture(scope="module")
def held_out(matrix) -> pd.DataFrame:
    test_df = matrix[matrix.split_name == "test"]
    predicted = fit_least_squares(matrix[matrix.split_name == "train"], FEATURES)(
        test_df[list(FEATURES)].to_numpy(float)
    )
    return test_df.assign(
        predicted=predicted, residual=test_df.target_price - predicted
    )


def fit_least_squares(train_df: pd.DataFrame, feature_cols):
    """Fit minimum-norm least squares on standardized features and return a prediction function."""
    x = train_df[list(feature_cols)].to_numpy(float)
    y = train_df.target_price.to_numpy()
    scale = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), np.inf)
    weights = np.linalg.lstsq((x - x.mean(axis=0)) / scale, y - y.mean(), rcond=1e-9)[0]
    return lambda x_new: y.mean() + (x_new - x.mean(axis=0)) / scale @ weights


def root_mean_square(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def test_pooled_forecast(spark, data_dir, held_out):
    result_df = (
        models.linear_forecast(spark, data_dir).toArrow().to_pandas().sort_values(KEY)
    )
    assert result_df[KEY].values.tolist() == held_out[KEY].values.tolist()
    np.testing.assert_allclose(
        result_df[["actual", "persistence", "predicted", "residual"]],
        held_out[["target_price", "price_lag_1", "predicted", "residual"]],
        atol=1e-9,
    )


def test_diagnostics(spark, data_dir, held_out):
    actual = {
        zone: metrics
        for zone, *metrics in models.forecast_diagnostics(spark, data_dir).collect()
    }
    assert set(actual) == set(held_out.zone_code)
    for zone, zone_df in held_out.groupby("zone_code"):
        week_df = zone_df.head(168)
        week_rmses = map(
            root_mean_square,
            (week_df.residual, week_df.target_price - week_df.price_lag_1),
        )
        np.testing.assert_allclose(
            np.array(actual[zone], float),
            [*zone_df.residual.describe(), *week_rmses],
            atol=1e-9,
        )


def test_chart_data(spark, data_dir, held_out):
    week_df = models.forecast_first_week(spark, data_dir)
    assert r.values(week_df, *KEY) == list(
        held_out.groupby("zone_code").head(168)[KEY].itertuples(index=False)
    )
    bins = r.values(
        models.residual_histogram(spark, data_dir), "bin_index", "hour_count"
    )
    assert bins == list(enumerate(np.histogram(held_out.residual, 30)[0]))


def test_per_zone_models(spark, data_dir, matrix):
    actual = {
        zone: metrics
        for zone, *metrics in models.zone_linear_forecasts(spark, data_dir).collect()
    }
    assert set(actual) == set(matrix.zone_code)
    assert any(rmse is not None for _, _, rmse, *_ in actual.values())
    for zone, zone_df in matrix.groupby("zone_code"):
        train_df = zone_df[: len(zone_df) * 4 // 5]
        test_df = zone_df[len(zone_df) * 4 // 5 :]
        scores = [None] * 3
        if len(train_df) >= 168:
            errors = test_df.target_price - fit_least_squares(train_df, FEATURES)(
                test_df[list(FEATURES)].to_numpy(float)
            )
            r2 = (
                1 - np.mean(errors**2) / test_df.target_price.var(ddof=0)
                if test_df.target_price.nunique() > 1
                else None
            )
            scores = [root_mean_square(errors), errors.abs().mean(), r2]
        expected = [
            len(train_df),
            len(test_df),
            *scores,
            root_mean_square(test_df.target_price - test_df.price_lag_1),
        ]
        assert actual[zone] == pytest.approx(expected, abs=1e-9)


def test_recursive_forecast(spark, data_dir, matrix):
    predict = fit_least_squares(matrix, RECURSIVE_FEATURES)
    expected = {}
    for zone, zone_df in (
        run_sql("SELECT * FROM hourly_data", data_dir).to_pandas().groupby("zone_code")
    ):
        price_by_time = dict(zip(zone_df.timestamp_utc, zone_df.electricity_price))
        origin = max(
            (
                t
                for t in price_by_time
                if all(t - n * HOUR in price_by_time for n in range(24))
            ),
            default=None,
        )
        if origin is None:
            continue
        prices = [price_by_time[origin - n * HOUR] for n in range(23, -1, -1)]
        for step in range(1, 25):
            target_time = origin + step * HOUR
            angle = (
                2
                * np.pi
                * target_time.tz_localize("UTC")
                .astimezone(ZoneInfo("Europe/Amsterdam"))
                .hour
                / 24
            )
            features = [
                np.sin(angle),
                np.cos(angle),
                prices[-1],
                prices[-24],
                np.mean(prices[-24:]),
            ]
            prices.append(predict(np.array(features)))
            expected[zone, step, target_time.to_pydatetime()] = prices[-1]

    actual = {
        tuple(key): value
        for *key, value in models.recursive_day_forecast(spark, data_dir).collect()
    }
    assert actual == pytest.approx(expected, abs=1e-9)
