"""Global running totals and salting for skewed keys."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F

from loadshift.llm.scratch import ScratchTables
from loadshift.operators.relational import join_lookup
from loadshift.sources.tables import create_small_df


def with_running_total(
    df: DataFrame,
    output_col: str,
    amount: Column,
    order_by: Sequence[Column | str],
    scratch: ScratchTables | None = None,
) -> DataFrame:
    """Add an inclusive running total of the integer ``amount``. The ``order_by`` ordering must have no ties.

    Rows are range-partitioned and each partition is summed independently, offset by the total of the preceding
    partitions. One value per partition is collected and broadcast. Pass ``scratch`` to discard the materialised
    partitions later.
    """
    scratch = scratch or ScratchTables("ranges")
    partitioned = scratch.store(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    totals = dict(sorted(partitioned.groupBy("_range").agg(F.sum(amount)).collect()))
    offsets = list(zip(totals, accumulate(totals.values(), initial=0)))
    offsets_df = create_small_df(df.sparkSession, offsets, "_range int, _before long")
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_total = F.col("_before") + F.sum(amount).over(window)
    return partitioned.join(F.broadcast(offsets_df), "_range").select(
        *df.columns, running_total.alias(output_col)
    )


def cogroup(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> PandasCogroupedOps:
    """Cogroup two DataFrames by ``keys``. Columns are re-aliased to avoid ambiguity when both share a lineage."""
    return (
        left.toDF(*left.columns)
        .groupBy(*keys)
        .cogroup(right.toDF(*right.columns).groupBy(*keys))
    )


@dataclass(frozen=True)
class Salts:
    """The number of salt buckets for each hot key. Unlisted keys use a single bucket, 0."""

    key: str
    hot: DataFrame

    @classmethod
    def measure(cls, df: DataFrame, key: str, load: Column, max_load: int) -> "Salts":
        """Compute how many buckets each key needs to keep the total ``load`` per bucket roughly within ``max_load``."""
        bucket_counts = df.groupBy(key).agg(
            F.ceil(F.sum(load) / max_load).cast("int").alias("_parts")
        )
        return cls(key, ScratchTables("salts").store(bucket_counts.where("_parts > 1")))

    def deal(
        self, df: DataFrame, row_hash: Column, salt_col: str = "salt"
    ) -> DataFrame:
        """Assign each row to one of its key's salt buckets using ``row_hash``."""
        joined = join_lookup(
            df.withColumn(salt_col, row_hash), self.hot, [self.key], salt_col, "left"
        )
        return joined.withColumn(
            salt_col, F.pmod(salt_col, F.coalesce("_parts", F.lit(1))).cast("int")
        ).drop("_parts")

    def copy(self, df: DataFrame, salt_col: str = "salt") -> DataFrame:
        """Replicate each row to all of its key's salt buckets."""
        all_salts = F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1)
        return (
            df.join(self.hot, self.key, "left")
            .withColumn(salt_col, F.explode(all_salts))
            .drop("_parts")
        )


def cogroup_in_blocks(
    members: DataFrame,
    probes: DataFrame,
    key: str,
    row_hash: Column,
    max_members: int,
    max_probes: int,
) -> PandasCogroupedOps:
    """Cogroup in salted blocks so that each probe-member pair with the same key appears in exactly one group.

    Rows are assigned by ``row_hash`` to blocks of up to about ``max_members`` members and ``max_probes`` probes.
    """
    member_salts = Salts.measure(members, key, F.lit(1), max_members)
    probe_salts = Salts.measure(probes, key, F.lit(1), max_probes)
    return cogroup(
        probe_salts.copy(
            member_salts.deal(members, row_hash, "member_block"), "probe_block"
        ),
        member_salts.copy(
            probe_salts.deal(probes, row_hash, "probe_block"), "member_block"
        ),
        [key, "member_block", "probe_block"],
    )
