"""General-purpose join, ranking and union helpers that handle skewed keys."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadshift.functions.numeric import TOLERANCE
from loadshift.session import get_int_setting
from loadshift.sources.scratch import materialize

NUM_SALT_BUCKETS = 32

ROWS_PER_TASK_SETTING = "spark.loadshift.shuffle.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 400_000

_MIN_ROWS_PER_TASK = 10_000
_TASKS_PER_MERGE_GROUP = 1024


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a lookup table with one row per join key.

    Lookups grow with the number of zones, so a lookup is only broadcast if it is within the session's
    broadcast threshold. If Spark's size estimate is too high, as it is for any aggregate of a large
    table, the lookup is materialized to get its actual size. If it is still too large, the join keys are
    salted with a hash of ``spread_by``. Each side then has its own shuffle, which is the plan shape
    that adaptive query execution needs to split skewed partitions further.

    Without join keys, the lookup is a single row that is collected and added as literal columns.
    """
    if not join_keys:
        lookup_row = lookup_df.first()
        return df.withColumns(
            {
                name: F.lit(lookup_row[name]).cast(dtype)
                for name, dtype in lookup_df.dtypes
            }
        )
    if _can_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    materialized_df = materialize(lookup_df, "lookup")
    if _can_broadcast(materialized_df):
        return df.join(F.broadcast(materialized_df), list(join_keys), how)
    salted_df = df.withColumn(
        "_salt", F.pmod(F.hash(spread_by), F.lit(NUM_SALT_BUCKETS))
    )
    salted_lookup_df = materialized_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1)))
    )
    return salted_df.join(
        salted_lookup_df.hint("merge"), [*join_keys, "_salt"], how
    ).drop("_salt")


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values. Nulls sort lowest.

    Uses an aggregate rather than a window, so duplicates are reduced map-side before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *value_cols)).alias("_winner")
    )
    return latest_df.select(*keys, "_winner.*").select(*df.columns)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so an entire group is never shuffled to one task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)


def rank_with_tolerance(
    df: DataFrame,
    keys: Sequence[str],
    criteria: Sequence[Column],
    slot_col: str,
    rank_col: str,
) -> DataFrame:
    """Rank each group's rows from 1 by ascending criteria, which must be non-null.

    Values within the tolerance are tied. Ties are broken by the next criterion, and finally by the lowest
    ``slot_col``. Rounding the criteria would not work, as it can separate two equal means. Each group is
    sorted in memory, so ``slot_col`` must have low cardinality, such as hour of day or weekday.
    """
    criteria_by_name = {
        f"criterion_{index}": criterion for index, criterion in enumerate(criteria)
    }
    diffs = (f"a.{name} - b.{name}" for name in criteria_by_name)
    when_clauses = " ".join(
        f"WHEN abs({diff}) > {TOLERANCE} THEN int(sign({diff}))" for diff in diffs
    )
    sort_sql = f"array_sort(entries, (a, b) -> CASE {when_clauses} ELSE a.{slot_col} - b.{slot_col} END)"

    row_struct = F.struct(*(name for name in df.columns if name not in keys))
    entry = F.struct(
        slot_col,
        *(criterion.alias(name) for name, criterion in criteria_by_name.items()),
        row_struct.alias("row"),
    )
    grouped_df = df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    return grouped_df.selectExpr(*keys, f"posexplode({sort_sql})").selectExpr(
        *keys, f"pos + 1 AS {rank_col}", "col.row.*"
    )


def fill_missing_slots(
    df: DataFrame, keys: Sequence[str], slot_col: str, num_slots: Column | int
) -> DataFrame:
    """Add a null-filled row for each slot in 0 to ``num_slots - 1`` that a group lacks. Assumes few slots."""
    value_struct = F.struct(
        *(name for name in df.columns if name not in (*keys, slot_col))
    )
    grouped_df = df.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct(slot_col, value_struct))).alias(
            "_slots"
        )
    )
    exploded_df = grouped_df.withColumn(
        slot_col, F.explode(F.sequence(F.lit(0), F.lit(num_slots) - 1))
    )
    filled_df = exploded_df.withColumn(
        "_figures", F.try_element_at("_slots", F.col(slot_col))
    )
    return filled_df.select(*keys, slot_col, "_figures.*")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    Predicate pushdown inlines a projected expression into every pushed filter, but Spark does not push down
    filters on a generator's output.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a batch scan before expensive per-row work, unless it already has more partitions than cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.isStreaming or df.rdd.getNumPartitions() > parallelism
        else df.repartition(parallelism)
    )


def compute_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that meets the rows-per-task setting and, given enough rows, uses all cores."""
    min_partitions = row_count / get_int_setting(
        spark, ROWS_PER_TASK_SETTING, DEFAULT_ROWS_PER_TASK
    )
    return max(
        math.ceil(min_partitions),
        min(spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_TASK),
        1,
    )


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Repartition by key, scaling the partition count with the row count to keep per-task sorts from growing.

    Downstream windows, joins and aggregates that include the keys need no extra shuffle. Rows are
    counted eagerly, unless ``row_count`` gives an upper bound.
    """
    return df.repartition(
        compute_num_partitions(
            df.sparkSession, df.count() if row_count is None else row_count
        ),
        *keys,
    )


def aggregate_in_two_stages(
    df: DataFrame,
    keys: Sequence[str],
    agg_specs: Mapping[str, tuple[Column, Callable[[str], Column]]],
) -> DataFrame:
    """Aggregate each group using ``agg_specs``, which maps output names to (partial aggregate, merge function).

    A hot key receives a sketch from every scan task. These are first merged per bucket of input partitions,
    so no single task has to merge them all.
    """
    partial_aggs = (
        partial_agg.alias(name) for name, (partial_agg, _) in agg_specs.items()
    )
    merge_group_id = F.floor(F.spark_partition_id() / _TASKS_PER_MERGE_GROUP)
    partial_df = (
        df.withColumn("_bundle", merge_group_id)
        .groupBy(*keys, "_bundle")
        .agg(*partial_aggs)
    )
    return partial_df.groupBy(*keys).agg(
        *(merge_fn(name).alias(name) for name, (_, merge_fn) in agg_specs.items())
    )


def _can_broadcast(df: DataFrame) -> bool:
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
