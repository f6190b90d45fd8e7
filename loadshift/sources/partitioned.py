"""Partitioned Parquet tables that are updated by rewriting only the affected partitions."""

import math
import re
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadshift.errors import SchemaError
from loadshift.operators.relational import compute_num_partitions
from loadshift.schemas import TIME, ZONE, ColumnTypes, to_ddl
from loadshift.session import get_int_setting
from loadshift.sources import files
from loadshift.sources.tables import create_small_df

PERIOD_SETTING = "spark.loadshift.tables.periodDays"
ZONE_BUCKETS_SETTING = "spark.loadshift.tables.zoneBuckets"
DEFAULT_PERIOD_DAYS = 28
DEFAULT_ZONE_BUCKETS = 4

CombineFn = Callable[[DataFrame], DataFrame]

_BATCH_COLUMN = "micro_batch"
_SLICES_PER_TASK = 4
_PARTITION_COLUMN_PATTERN = re.compile(
    r"(?:period_of_(\d+)_days)?_?(?:zone_bucket_of_(\d+))?"
)


@dataclass(frozen=True)
class Partitioning:
    """Partition spec with an optional time period of ``days`` days and ``buckets`` hash buckets on the zone.

    Both are encoded in one integer partition column that sorts chronologically. The column name includes the
    period length and bucket count, so the spec can be inferred from an existing table.
    """

    days: int | None
    buckets: int
    time: str = TIME

    @property
    def column(self) -> str:
        period = [f"period_of_{self.days}_days"] if self.days else []
        bucket = (
            [f"zone_bucket_of_{self.buckets}"] if self.buckets > 1 or not period else []
        )
        return "_".join(period + bucket)

    def number(self) -> Column:
        """Return an expression for each row's partition value."""
        bucket = F.pmod(F.xxhash64(ZONE), F.lit(self.buckets))
        return (self._period() * self.buckets + bucket if self.days else bucket).cast(
            "int"
        )

    def period_start(self) -> Column:
        """Return an expression for the start timestamp of each row's period."""
        return F.date_from_unix_date((self._period() * self.days).cast("int")).cast(
            "timestamp_ntz"
        )

    def label(self, df: DataFrame) -> DataFrame:
        """Add the partition column."""
        return df.withColumn(self.column, self.number())

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add the partition column and shuffle by it. The rebalance hint splits skewed partitions across tasks."""
        return self.label(df).hint("rebalance", self.column)

    def as_stored(self, column: str) -> "Partitioning":
        """Return a copy with the period length and bucket count parsed from an existing partition column name."""
        match = _PARTITION_COLUMN_PATTERN.fullmatch(column)
        if not match or bool(match[1]) != bool(self.days):
            raise SchemaError(
                f"The table is partitioned by {column}, which is not like {self.column}"
            )
        return replace(
            self, days=match[1] and int(match[1]), buckets=int(match[2] or 1)
        )

    def _period(self) -> Column:
        return F.floor(F.unix_date(F.col(self.time).cast("date")) / self.days)


def get_period_partitioning(spark: SparkSession, time_col: str = TIME) -> Partitioning:
    """Return a partitioning by period and zone bucket, for new tables whose changes cluster in time."""
    return replace(
        get_zone_partitioning(spark),
        days=get_int_setting(spark, PERIOD_SETTING, DEFAULT_PERIOD_DAYS),
        time=time_col,
    )


def get_zone_partitioning(spark: SparkSession) -> Partitioning:
    """Return a partitioning by zone bucket only, for new tables with a few rows per zone."""
    return Partitioning(
        None, get_int_setting(spark, ZONE_BUCKETS_SETTING, DEFAULT_ZONE_BUCKETS)
    )


class PartitionedTable:
    """A plain partitioned Parquet directory that any tool can read. Concurrent writers are not supported.

    An existing table keeps its original period length and bucket count. Updates are staged in their final
    layout and published by renaming, so rows are written once and an interruption loses no data. A replaced
    partition is deleted if this instance wrote it; one from an earlier run is archived under ``_replaced``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: ColumnTypes,
        partitioning: Partitioning,
    ):
        self.spark = spark
        self.path = path
        self.layout = schema
        entries = files.list_dir(spark, path) + files.glob_paths(
            spark, f"{path}/_staging", "*/*=*"
        )
        partition_col = next(
            (
                name.rpartition("/")[2].partition("=")[0]
                for name in entries
                if "=" in name
            ),
            None,
        )
        self.partitioning = (
            partitioning.as_stored(partition_col) if partition_col else partitioning
        )
        self._published: dict[int, list[str]] = {}

    def partitions(self) -> set[int]:
        """Return the table's existing partition values."""
        return _parse_partition_values(files.list_dir(self.spark, self.path))

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition values for the rows in ``df``."""
        return {
            row[0] for row in df.select(self.partitioning.number()).distinct().collect()
        }

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the whole table or only the given partitions. Files in pruned partitions are never listed."""
        existing = self.partitions()
        selected = existing if partitions is None else existing.intersection(partitions)
        return self._read([self._folder(partition) for partition in sorted(selected)])

    def read_batch(self, partitions: Collection[int], batch_id: int) -> DataFrame:
        """Read a micro-batch from the partitions that :meth:`append_once` returned for it."""
        return self._read(
            [
                f"{self._folder(partition)}/{_BATCH_COLUMN}={batch_id}"
                for partition in sorted(partitions)
            ]
        )

    def write(self, df: DataFrame, mode: str = "overwrite") -> None:
        """Overwrite or append to the partitions present in ``df``, leaving other partitions unchanged."""
        self._write(df, self.path, mode, {})

    def seed(self, build_df: Callable[[], DataFrame]) -> None:
        """Recover any interrupted update and run the initial load if it has not completed. Never undoes a merge."""
        self._finish_interrupted_update()
        if not self._is_done("seed"):
            self.write(build_df())
            self._mark_done("seed")

    def merge(self, changes_df: DataFrame, combine: CombineFn) -> None:
        """Rewrite the affected partitions by applying ``combine`` to the union of their rows and ``changes_df``."""
        self.update(
            self.partitions_of(changes_df),
            lambda existing_df: combine(
                existing_df.union(changes_df.select(*self.layout))
            ),
        )

    def merge_by_zone(
        self,
        changes_df: DataFrame,
        combine: Callable[[DataFrame, Sequence[str]], DataFrame],
    ) -> None:
        """Like :meth:`merge`, but shuffle the existing rows only once for both the combine and the write.

        ``combine`` must also group by the columns passed to it, which are constant within a zone and period.
        The changes are pre-aggregated with ``combine`` so that many versions of one row do not cause skew.
        """
        partitions = self.partitions_of(changes_df)

        def merge_changes(existing_df: DataFrame) -> DataFrame:
            num_tasks = compute_num_partitions(
                self.spark, existing_df.count() + changes_df.count()
            )
            num_slices = (
                math.ceil(_SLICES_PER_TASK * (num_tasks - 1) / len(partitions)) or 1
            )
            shuffle_key = self.partitioning.number().cast("long") * num_slices + F.pmod(
                F.hash(ZONE), F.lit(num_slices)
            )
            union_df = existing_df.union(
                combine(changes_df, ()).select(*self.layout)
            ).withColumn("_slice", shuffle_key)
            return combine(union_df.repartition(num_tasks, "_slice"), ["_slice"])

        self.update(partitions, merge_changes, is_gathered=True)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert the rows in ``df``, replacing existing rows that match on ``keys``."""
        new_df = df.select(*self.layout)
        self.update(
            self.partitions_of(new_df),
            lambda existing_df: existing_df.join(
                new_df, list(keys), "anti"
            ).unionByName(new_df),
        )

    def update(
        self,
        partitions: Collection[int],
        transform: CombineFn,
        is_gathered: bool = False,
    ) -> None:
        """Overwrite the given partitions with ``transform`` applied to their rows, even if some become empty.

        Set ``is_gathered`` to skip the rebalance when each task already holds rows from only a few partitions.
        """
        self._finish_interrupted_update()
        if not partitions:
            return
        name = uuid.uuid4().hex
        staging_path = f"{self.path}/_staging/{name}"
        self._write(
            transform(self.read(partitions)),
            staging_path,
            "errorifexists",
            {},
            is_gathered,
        )
        for empty_partition in self.partitions().intersection(
            partitions
        ) - _parse_partition_values(files.list_dir(self.spark, staging_path)):
            files.make_dirs(self.spark, self._folder(empty_partition, staging_path))
        files.mark_complete(self.spark, staging_path)
        self._publish(name, is_own=True)
        files.delete_own(self.spark, staging_path)

    def append_once(self, df: DataFrame, batch_id: int) -> set[int]:
        """Append a micro-batch idempotently and return the partitions that have a subdirectory for it."""
        self._finish_interrupted_update()
        batch = f"{_BATCH_COLUMN}={batch_id}"
        if not self._is_done(batch):
            self._write(df, self.path, "overwrite", {_BATCH_COLUMN: F.lit(batch_id)})
            self._mark_done(batch)
        return _parse_partition_values(
            files.glob_paths(self.spark, self.path, f"*=*/{batch}")
        )

    def compact(
        self, partitions: Collection[int], combine: CombineFn, min_batches: int
    ) -> None:
        """Rewrite each given partition with ``combine`` if it contains at least ``min_batches`` micro-batches."""
        to_compact = {
            p
            for p in partitions
            if sum(name.startswith(_BATCH_COLUMN) for name in self._entries(p))
            >= min_batches
        }
        self.update(to_compact, combine)

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_small_df(self.spark, [], to_ddl(self.layout))
        return self.spark.read.schema(to_ddl(self.layout)).parquet(
            *paths, recursiveFileLookup=True
        )

    def _write(
        self,
        df: DataFrame,
        path: str,
        mode: str,
        subpartition_cols: dict[str, Column],
        is_gathered: bool = False,
    ) -> None:
        apply_partitioning = (
            self.partitioning.label if is_gathered else self.partitioning.arrange
        )
        partitioned_df = apply_partitioning(df.select(*self.layout)).withColumns(
            subpartition_cols
        )
        writer = partitioned_df.write.partitionBy(
            self.partitioning.column, *subpartition_cols
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(path, mode)

    def _finish_interrupted_update(self) -> None:
        for name in files.list_dir(self.spark, f"{self.path}/_staging"):
            if files.is_complete(self.spark, f"{self.path}/_staging/{name}"):
                self._publish(name, is_own=False)

    def _publish(self, name: str, is_own: bool) -> None:
        """Move the remaining staged partitions into the table. Safe to retry after an interruption."""
        staging_path = f"{self.path}/_staging/{name}"
        existing = self.partitions()
        for partition in sorted(
            _parse_partition_values(files.list_dir(self.spark, staging_path))
        ):
            partition_path = self._folder(partition)
            if self._published.pop(partition, None) == self._entries(partition):
                files.delete_own(self.spark, partition_path)
            elif partition in existing:
                files.move(
                    self.spark,
                    partition_path,
                    self._folder(partition, f"{self.path}/_replaced/{name}"),
                )
            files.move(
                self.spark, self._folder(partition, staging_path), partition_path
            )
            if is_own:
                self._published[partition] = self._entries(partition)

    def _entries(self, partition: int) -> list[str]:
        return files.list_dir(self.spark, self._folder(partition))

    def _is_done(self, label: str) -> bool:
        return files.is_complete(self.spark, f"{self.path}/_done/{label}")

    def _mark_done(self, label: str) -> None:
        files.mark_complete(self.spark, f"{self.path}/_done/{label}")

    def _folder(self, partition: int, root: str | None = None) -> str:
        return f"{root or self.path}/{self.partitioning.column}={partition}"


def _parse_partition_values(paths: Sequence[str]) -> set[int]:
    return {
        int(path.partition("/")[0].partition("=")[2]) for path in paths if "=" in path
    }
