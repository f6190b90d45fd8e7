"""Tests for the registered model queries, using full-size ensembles on synthetic data with a known signal."""

import numpy as np
import pandas as pd
import pytest
from loadshift.forecasting.models import (
    GradientBoostingCandidate,
    RandomForestCandidate,
)
from loadshift.queries import Query, models
from tests import rows as r
from tests.rows import at

NUM_ZONES = 24


def generate_autoregressive_hours(zone: int) -> list[dict]:
    """Generate hourly prices as a random walk plus daily seasonality that the persistence baseline misses."""
    hours = np.arange(150 + zone)
    prices = (
        0.05 * np.sin(hours * np.pi / 12)
        + np.random.default_rng(zone).normal(0, 0.003, len(hours)).cumsum()
    )
    return [
        r.hour(at(int(hour)), float(price), zone=f"A-{zone}")
        for hour, price in zip(hours, prices)
    ]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Yield a query runner that caches fits, so each model is trained only once per split."""
    data_dir = tmp_path_factory.mktemp("planted")
    model_cache = {}
    hourly_rows = [
        row for zone in range(NUM_ZONES) for row in generate_autoregressive_hours(zone)
    ]
    r.write_table(data_dir / "hourly_data.parquet", "hourly_data", hourly_rows)

    def memoize(fit):
        def cached_fit(candidate, training):
            if (candidate, training.size) not in model_cache:
                model_cache[candidate, training.size] = fit(candidate, training)
            return model_cache[candidate, training.size]

        return cached_fit

    def run_query(query: Query) -> pd.DataFrame:
        return query(spark, str(data_dir)).toArrow().to_pandas()

    with pytest.MonkeyPatch.context() as patch:
        for candidate_cls in (GradientBoostingCandidate, RandomForestCandidate):
            patch.setattr(candidate_cls, "fit", memoize(candidate_cls.fit))
        yield run_query


def test_grid_search_reports_test_rmse_only_for_best_of_twelve_candidates(run):
    report_df = run(models.boosted_grid_search)
    assert (
        len(report_df.drop_duplicates(["tree_count", "learning_rate", "max_depth"]))
        == len(report_df)
        == 12
    )
    assert report_df.index[report_df.is_best].tolist() == [report_df.cv_rmse.idxmin()]
    assert report_df.test_rmse.notna().equals(report_df.is_best)


def test_training_rmse_decreases_monotonically_over_boosting_rounds(run):
    curve_df = run(models.boosting_round_curve).sort_values(
        "round_number", ignore_index=True
    )
    assert curve_df.round_number.tolist() == list(range(1, 201))
    assert curve_df.train_rmse.is_monotonic_decreasing
    assert curve_df.train_rmse[0] > 2 * curve_df.train_rmse[20]
    assert curve_df.index[curve_df.is_best].tolist() == [
        curve_df.validation_rmse.idxmin()
    ]


def test_price_lag_1_has_highest_permutation_importance(run):
    ranking_df = run(models.permutation_importance).sort_values("importance_rank")
    assert (len(ranking_df), ranking_df.feature_name.iloc[0]) == (17, "price_lag_1")


def test_next_hour_forecasts_correlate_with_last_price(run):
    forecasts_df = run(models.next_hour_scoring)
    assert forecasts_df.zone_code.nunique() == len(forecasts_df) == NUM_ZONES
    assert forecasts_df.predicted.corr(forecasts_df.last_price) > 0.7


def test_streaming_forecasts_match_batch_plus_one_unobserved_hour_per_zone(run):
    stream_df, batch_df = (
        run(query).sort_values(["zone_code", "target_timestamp"], ignore_index=True)
        for query in (models.stream_price_forecast, models.boosted_forecast)
    )
    pd.testing.assert_frame_equal(
        stream_df.dropna(ignore_index=True), batch_df, check_like=True
    )
    assert len(stream_df) == len(batch_df) + NUM_ZONES
