"""Base classes for streaming jobs, providing a job directory, checkpointing and exactly-once updates."""

from abc import ABC, abstractmethod
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from loadshift.functions.clock import epoch_hour
from loadshift.schemas import TIME, ZONE, ColumnTypes
from loadshift.sources.partitioned import PartitionedTable, Partitioning

COMPACT_AFTER_BATCHES = 24


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in one directory and resumes from it on restart."""

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.folder = job_dir

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``5 minutes``; without one, process available input and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.writer(stream_df)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()


class MicroBatchJob(StreamJob):
    """A streaming job that updates its tables with ``foreachBatch``.

    Spark replays the uncommitted micro-batch after a restart, so :meth:`apply` must be idempotent.
    """

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.apply)

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    def table(
        self, name: str, schema: ColumnTypes, partitioning: Partitioning
    ) -> PartitionedTable:
        """Return the named partitioned table in the job directory."""
        return PartitionedTable(
            self.spark, f"{self.folder}/{name}", schema, partitioning
        )

    def set_aside(self, df: DataFrame, name: str, batch_id: int) -> None:
        """Write rows to a side output, in a per-batch directory that is overwritten on replay."""
        df.write.mode("overwrite").parquet(
            f"{self.folder}/{name}/micro_batch={batch_id}"
        )


class IncrementalAggregationJob(MicroBatchJob):
    """A job whose output is computed from partial aggregates that can be merged in any order.

    Each micro-batch appends its partial aggregates to ``state`` exactly once, and the output is recomputed only for
    the zones and hours in that batch. A state partition is compacted once it has accumulated many batches.
    """

    state: PartitionedTable
    output: PartitionedTable
    compact_after = COMPACT_AFTER_BATCHES

    @abstractmethod
    def summarize(self, batch_df: DataFrame) -> DataFrame:
        """Compute the partial aggregates that a micro-batch appends to the state table."""

    @abstractmethod
    def combine(self, partials_df: DataFrame) -> DataFrame:
        """Merge partial aggregates."""

    @abstractmethod
    def derive(self, state_df: DataFrame) -> DataFrame:
        """Compute output rows from the merged state of a subset of zones and hours."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_partitions = self.state.append_once(self.summarize(batch_df), batch_id)
        if affected_partitions:
            self.refresh(
                affected_partitions,
                self.state.read_batch(affected_partitions, batch_id),
            )
            self.state.compact(affected_partitions, self.combine, self.compact_after)

    def refresh(self, partitions: set[int], appended_df: DataFrame) -> None:
        """Update the output after partial aggregates were appended to the given state partitions."""
        updates_df = self.derive(
            self.combine(self.summaries_for(partitions, appended_df))
        ).select(*self.output.layout)
        changed_keys_df = self._changed(appended_df)
        is_stale = _dependency_key(self.output) == F.col("changed")
        self.output.update(
            partitions,
            lambda existing_df: existing_df.join(
                changed_keys_df, is_stale, "anti"
            ).union(updates_df),
        )

    def summaries_for(self, partitions: set[int], appended_df: DataFrame) -> DataFrame:
        """Read all stored partial aggregates for the zones and hours in ``appended_df``."""
        return self.state.read(partitions).join(
            self._changed(appended_df),
            _dependency_key(self.state) == F.col("changed"),
            "semi",
        )

    def result(self) -> DataFrame:
        return self.output.read()

    def output_table(
        self, name: str, schema: ColumnTypes, time_column: str = TIME
    ) -> PartitionedTable:
        """Return an output table with the same partitioning as the state table."""
        return self.table(
            name, schema, replace(self.state.partitioning, time=time_column)
        )

    def _changed(self, appended_df: DataFrame) -> DataFrame:
        return appended_df.select(
            _dependency_key(self.state).alias("changed")
        ).distinct()


def _dependency_key(table: PartitionedTable) -> Column:
    """Return the key a row's output depends on: zone and hour, or only zone if the table is not partitioned by time."""
    hour = (
        epoch_hour(F.col(table.partitioning.time))
        if table.partitioning.days
        else F.lit(0)
    )
    return F.struct(ZONE, hour.alias("hour"))
