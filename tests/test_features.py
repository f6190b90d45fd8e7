import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loadshift.errors import ReconciliationError
from loadshift.forecasting.features import (
    BLOCK_HOURS,
    FEATURES,
    TARGET_TIME,
    build_feature_matrix,
    with_history_features,
)
from loadshift.forecasting.splits import Timeline, assign_folds, require_time_order
from loadshift.functions.clock import epoch_hour_to_datetime
from loadshift.schemas import PRICE, TIME, ZONE
from tests import rows as r
from tests.comparison import assert_same_rows, get_physical_plan
from tests.rows import at


def make_targets_df(spark, hours):
    return r.table(spark, "hourly_data", map(r.hour, hours)).withColumnRenamed(
        "timestamp_utc", TARGET_TIME
    )


def test_feature_row_requires_25_consecutive_hours(spark):
    hourly_df = r.table(spark, "hourly_data", (r.hour(n) for n in range(60) if n != 30))
    assert r.values(build_feature_matrix(hourly_df), TARGET_TIME) == [
        at(n) for n in (*range(24, 30), *range(55, 60))
    ]


def test_lag_and_rolling_features_span_block_boundaries(spark):
    start_hour = 233 * BLOCK_HOURS - 40
    hourly_df = r.table(
        spark,
        "hourly_data",
        (r.hour(epoch_hour_to_datetime(start_hour + n), price=n) for n in range(80)),
    )
    actual = r.values(
        build_feature_matrix(hourly_df),
        "target_price",
        "price_lag_1",
        "price_lag_24",
        "price_rolling_mean_24",
    )
    assert actual == [(n, n - 1, n - 24, n - 12.5) for n in range(24, 80)]


def test_features_do_not_leak_future_data(spark):
    history = r.generate_realistic_hours("A-1", map(at, range(40)))

    def build_features(seed: int):
        hourly_df = r.table(
            spark,
            "hourly_data",
            history + r.generate_realistic_hours("A-1", map(at, range(40, 60)), seed),
        )
        return (
            build_feature_matrix(hourly_df)
            .select(TARGET_TIME, *FEATURES)
            .orderBy(TARGET_TIME)
            .limit(17)
        )

    assert_same_rows(build_features(1), build_features(2), tolerance=0)


def test_split_cutoff_is_based_on_distinct_hours(spark):
    targets_df = make_targets_df(spark, [*range(0, 3150, 3), *[0] * 500])
    assert Timeline.of(targets_df).test_split().cut == at(840 * 3)


def test_folds_use_expanding_window_and_exclude_test_set(spark):
    targets_df = make_targets_df(spark, range(29))
    sizes_df = (
        assign_folds(targets_df, Timeline.of(targets_df).folds())
        .groupBy("fold_role", "fold_index")
        .count()
    )
    assert [
        count for *_, count in r.values(sizes_df, "fold_role", "fold_index", "count")
    ] == [7, 11, 15, 19, 4, 4, 4, 4]


@pytest.mark.parametrize("hours", [0, 6])
def test_insufficient_history_produces_no_folds(spark, hours):
    targets_df = make_targets_df(spark, range(hours))
    assert assign_folds(targets_df, Timeline.of(targets_df).folds()).count() == 0


def test_rejects_overlapping_training_and_holdout_periods(spark):
    require_time_order(make_targets_df(spark, [1, 2]), make_targets_df(spark, [3]))
    with pytest.raises(ReconciliationError):
        require_time_order(make_targets_df(spark, [1, 3]), make_targets_df(spark, [3]))


def test_rolling_price_stats_match_sliding_window_without_using_one(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    times = [
        epoch_hour_to_datetime(233 * BLOCK_HOURS - 60 + n)
        for n in range(150)
        if n != 90
    ]
    rows = [
        *r.generate_realistic_hours("A-1", times),
        *r.generate_realistic_hours("B-1", times, seed=1),
    ]
    for row in [rows[40], *rows[160:190]]:
        row[PRICE] = None
    history_df = with_history_features(r.table(spark, "hourly_data", rows))
    assert "stddev" not in get_physical_plan(history_df)

    window_24h = Window.partitionBy(ZONE).orderBy(TIME).rowsBetween(-23, 0)
    expected_cols = {
        name: F.when(F.col("has_full_day"), agg_fn(PRICE).over(window_24h))
        for name, agg_fn in {
            "price_rolling_mean_24": F.avg,
            "price_rolling_std_24": F.stddev_samp,
        }.items()
    }
    for predicate in ("true", "hour(timestamp_utc) % 5 = 0"):
        assert_same_rows(
            history_df.where(predicate),
            history_df.withColumns(expected_cols).where(predicate),
            tolerance=0,
        )
