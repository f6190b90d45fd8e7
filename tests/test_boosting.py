"""Tests for gradient boosting correctness and Spark job counts, using random features."""

import uuid

import numpy as np
import pyarrow as pa
import pytest
from loadshift.forecasting.features import FEATURES, TARGET, TARGET_TIME
from loadshift.forecasting.models import (
    GradientBoostingCandidate,
    RandomForestCandidate,
    TrainingSet,
    fit_all,
    fit_boosted,
)

NUM_ROWS = 600
FEATURE_VALUES = (
    np.random.default_rng(0).integers(1, 9, (len(FEATURES), NUM_ROWS)).astype(float)
)
PRICES = (
    FEATURE_VALUES[5] * FEATURE_VALUES[8]
    + 3 * FEATURE_VALUES[16]
    + np.random.default_rng(1).normal(size=NUM_ROWS)
)


@pytest.fixture(scope="module")
def training(spark) -> TrainingSet:
    columns = {
        "zone_code": ["A-1"] * NUM_ROWS,
        TARGET_TIME: np.arange(NUM_ROWS),
        TARGET: PRICES,
        **dict(zip(FEATURES, FEATURE_VALUES)),
    }
    return TrainingSet(spark.createDataFrame(pa.table(columns)))


def count_jobs(spark, action) -> int:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def fit_brute_force_tree(
    features: np.ndarray, residuals: np.ndarray, depth: int
) -> np.ndarray:
    """Fit a regression tree by exhaustive split search on the raw rows and return its predictions."""
    predictions = np.full(len(residuals), residuals.mean())
    splits = (
        [
            feature <= threshold
            for feature in features
            for threshold in np.unique(feature)[:-1]
        ]
        if depth
        else []
    )
    if splits:
        left_mask = min(
            splits,
            key=lambda split: sum(
                residuals[mask].var() * mask.sum() for mask in (split, ~split)
            ),
        )
        for mask in (left_mask, ~left_mask):
            predictions[mask] = fit_brute_force_tree(
                features[:, mask], residuals[mask], depth - 1
            )
    return predictions


def test_jointly_fitted_models_match_brute_force_reference(training):
    first_half = training.where(training.rows[TARGET_TIME] < NUM_ROWS // 2)
    fit_specs = [
        (GradientBoostingCandidate(0.1, 3, 23), training),
        (GradientBoostingCandidate(0.3, 2, 12), first_half),
        (GradientBoostingCandidate(0.5, 1, 14), training),
    ]
    for (candidate, train_set), model in zip(fit_specs, fit_boosted(fit_specs)):
        features = FEATURE_VALUES[:, : train_set.size]
        prices = PRICES[: train_set.size]
        expected = np.full(train_set.size, prices.mean())
        for _ in range(candidate.tree_count):
            expected += candidate.learning_rate * fit_brute_force_tree(
                features, prices - expected, candidate.max_depth
            )
        actual = (
            model.transform(train_set.rows).toArrow().sort_by(TARGET_TIME)["predicted"]
        )
        np.testing.assert_allclose(actual, expected, rtol=1e-9)


def test_additional_candidates_do_not_add_spark_jobs(spark, training):
    fit_specs = [
        (GradientBoostingCandidate(rate, 3, 10), training)
        for rate in (0.03, 0.05, 0.1, 0.2)
    ]
    assert count_jobs(spark, lambda: fit_boosted(fit_specs)) < 40


def test_fit_runs_fewer_spark_jobs_than_tree_levels(spark, training):
    assert (
        count_jobs(spark, lambda: GradientBoostingCandidate(0.03, 3, 30).fit(training))
        < 3 * 30
    )


def test_boosted_models_share_spark_jobs_in_mixed_candidate_list(spark, training):
    fit_specs = [
        (candidate, training)
        for candidate in (
            GradientBoostingCandidate(0.1, 3, 20),
            RandomForestCandidate(2, 1),
            GradientBoostingCandidate(0.2, 3, 19),
        )
    ]
    models = []
    assert count_jobs(
        spark, lambda: models.extend(fit_all([*fit_specs, fit_specs[0]]))
    ) < 2 * (20 + 19)
    assert [len(models[index].stages[0].parts()[2]) for index in (0, 2, 3)] == [
        20,
        19,
        20,
    ]
    assert len(models[1].stages[0].trees) == 2
