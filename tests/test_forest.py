"""Tests for random forest correctness and Spark job counts, using random features."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from loadshift.forecasting.features import FEATURES, TARGET, TARGET_TIME
from loadshift.forecasting.models import SEED, RandomForestCandidate, TrainingSet
from tests.comparison import assert_same_rows
from tests.test_boosting import PRICES, NUM_ROWS, FEATURE_VALUES, count_jobs

MULTIPLIERS = np.random.PCG64(SEED).random_raw(200) | np.uint64(1)


@pytest.fixture(scope="module")
def training(spark) -> TrainingSet:
    columns = {
        "zone_code": ["A-1"] * NUM_ROWS,
        TARGET_TIME: np.arange(NUM_ROWS),
        TARGET: PRICES,
        **dict(zip(FEATURES, FEATURE_VALUES)),
    }
    return TrainingSet(spark.createDataFrame(pa.table(columns)))


def test_save_and_load_preserves_predictions_with_large_max_bins(
    training, setting, folder
):
    setting("spark.loadshift.forest.maxBins", 300)
    train_df = training.rows.withColumn("wind_speed", F.col(TARGET))
    model = RandomForestCandidate(tree_count=2, max_depth=5).fit(TrainingSet(train_df))
    model.save(f"{folder}/forest")
    predictions_df = PipelineModel.load(f"{folder}/forest").transform(train_df)
    assert_same_rows(predictions_df, model.transform(train_df))
    assert predictions_df.corr(TARGET, "predicted") > 0.99


def test_deeper_splits_on_strongest_feature_do_not_add_spark_jobs(spark, training):
    step_col = F.col(TARGET_TIME) % 16 + 1.0
    train_set = TrainingSet(
        training.rows.withColumns({"wind_speed": step_col, TARGET: step_col})
    )
    models = []
    shallow_jobs, deep_jobs = (
        count_jobs(
            spark, lambda: models.append(RandomForestCandidate(3, depth).fit(train_set))
        )
        for depth in (2, 4)
    )
    assert deep_jobs == shallow_jobs
    assert {tree.depth for tree in models[1].stages[-1].trees} == {4}
