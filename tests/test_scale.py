"""Tests for query plan properties that matter with large tables and skewed keys."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from loadshift.forecasting.features import with_history_features
from loadshift.operators.relational import join_lookup
from loadshift.queries import (
    advice,
    all_queries,
    dashboard,
    features,
    ingestion,
    savings,
    savings_sql,
)
from loadshift.schemas import CARBON, PRICE, TIME, ZONE
from loadshift.sources.scratch import get_checkpoint_dir
from tests import rows as r
from tests.comparison import assert_same_rows, get_physical_plan, run_sql

BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"


def largest_task_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def as_if_large(setting):
    setting(BROADCAST_SETTING, -1)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (advice.rank_windows, 1),
        (advice.weekday_best_windows, 1),
        (advice.weekly_recommendation_history, 2),
        (dashboard.latest_days, 1),
        (features.feature_matrix, 1),
        (ingestion.feed_overlap, 2),
    ],
)
def test_shuffle_count(spark, awkward_dir, query, shuffles):
    assert get_physical_plan(query(spark, awkward_dir)).count("Exchange ") == shuffles


def test_rank_windows_prunes_unused_columns(spark, awkward_dir, setting):
    setting("spark.sql.maxMetadataStringLength", 1000)
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_physical_plan(advice.rank_windows(spark, awkward_dir)),
    )
    assert re.findall(r"(\w+):", read_schema) == [ZONE, TIME, PRICE, CARBON]


def test_filters_and_limits_are_pushed_down(spark, awkward_dir):
    assert "EqualTo(measure_name" in get_physical_plan(
        ingestion.generation_mix_hourly(spark, awkward_dir)
    )
    assert "EqualTo(feed,carbon)" in get_physical_plan(
        ingestion.decode_carbon(spark, awkward_dir)
    )
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_physical_plan(dashboard.first_hours(spark, awkward_dir)),
    )


def test_payload_body_is_parsed_once(spark, awkward_dir):
    assert (
        get_physical_plan(ingestion.decode_carbon(spark, awkward_dir)).count(
            "parseJson"
        )
        == 1
    )


def test_lookup_join_distributes_skewed_key(spark, as_if_large):
    skewed_df = spark.range(10_000).selectExpr("id", "if(id % 10 = 0, id, 0) AS key")
    joined_df = join_lookup(
        skewed_df, spark.range(100).selectExpr("id AS key", "1 AS found"), ["key"], "id"
    )
    assert joined_df.count() == 9_010
    assert largest_task_share(joined_df) < 0.3


@pytest.mark.parametrize(("keys", "is_broadcast"), [(10, True), (100_000, False)])
def test_lookup_is_broadcast_only_when_actual_size_is_within_threshold(
    spark, setting, keys, is_broadcast
):
    setting(BROADCAST_SETTING, 20_000)
    df = spark.range(100_000).selectExpr("id", f"id % {keys} AS key")
    joined_df = join_lookup(df, df.groupBy("key").count(), ["key"], "id")
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
    assert joined_df.count() == 100_000


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (savings.household_savings, savings_sql.HOUSEHOLD_SAVINGS),
        (savings.device_shift_savings, savings_sql.DEVICE_SHIFT_SAVINGS),
    ],
    ids=["households", "plans"],
)
def test_salted_joins_match_reference_sql(spark, awkward_dir, as_if_large, query, sql):
    assert_same_rows(query(spark, awkward_dir), run_sql(sql, awkward_dir))


def test_history_features_for_large_zone_are_distributed_across_tasks(
    spark, as_if_large
):
    hourly_df = spark.range(100_000).selectExpr(
        "'A-1' AS zone_code",
        "TIMESTAMP_NTZ '2000-01-01' + INTERVAL 1 HOUR * id AS timestamp_utc",
        "double(id) AS electricity_price",
    )
    assert (
        largest_task_share(with_history_features(hourly_df).where("target_price > 0"))
        < 0.3
    )


def test_aqe_splits_skewed_partition_in_local_hour_lookup(
    spark, folder, setting, as_if_large
):
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    r.write_table(
        f"{folder}/hourly_data.parquet", "hourly_data", map(r.hour, range(24))
    )
    skewed_key = {"zone_code": "A-1", "date_local": r.MONDAY.date(), "hour_local": 19}
    for part in range(4):
        device_plans = ({"plan_id": 4 * n + part, **skewed_key} for n in range(2_000))
        r.write_table(
            f"{folder}/device_plans.parquet/{part}.parquet",
            "device_plans",
            device_plans,
        )

    result_df = savings.lookup_local_hour(spark, folder)
    assert len(result_df.collect()) == 8_000
    assert "skew=true" in get_physical_plan(result_df)


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    "name",
    [
        "approx_quartile_thresholds",
        "approx_generation_quartiles",
        "approx_feed_coverage",
    ],
)
def test_approx_queries_preserve_scan_parallelism_and_merge_by_bundle(
    spark, sample_dir, name
):
    plan = get_physical_plan(all_queries()[name](spark, sample_dir))
    assert "Coalesce" not in plan
    assert re.search(r"Exchange hashpartitioning\(.*_bundle", plan)
