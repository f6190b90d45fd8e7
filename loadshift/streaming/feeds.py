"""Streaming jobs that turn landed responses and raw feed rows into readings and hourly aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from loadshift.functions.clock import truncate_to_hour, hours
from loadshift.operators.alignment import (
    merge_partial_aggregates,
    validate_hours,
    carbon_hours,
    filter_complete_hours,
    partial_aggregate_schema,
)
from loadshift.operators.feeds import with_timestamps
from loadshift.operators.generation import (
    READING_KEY,
    REVISION_ORDER,
    filter_actual_readings,
    hourly_mix,
)
from loadshift.operators.payloads import FETCH_ORDER, decode_payloads, unpivot_measures
from loadshift.operators.relational import repartition_by_row_count, keep_latest
from loadshift.schemas import (
    CARBON,
    HOUR_KEY,
    HOURLY_SCHEMA,
    PRODUCTION_TYPES,
    RENEWABLE_GENERATION,
    RENEWABLE_SHARE,
    TABLES,
    TIME,
    TOTAL_GENERATION,
    ZONE,
    ZONE_HOUR_SCHEMA,
    double_columns,
)
from loadshift.sources.partitioned import get_period_partitioning
from loadshift.sources.scratch import cached
from loadshift.streaming.job import MicroBatchJob, IncrementalAggregationJob

REVISION_HOURS = 48


class PayloadIngest(MicroBatchJob):
    """Decode incoming payloads and upsert the latest value of each reading.

    Rejected payloads are written to ``quarantine``. An older fetch never overwrites a newer one.
    """

    KEY = (ZONE, "measure_name", TIME)
    LAYOUT = {
        ZONE: "string",
        "measure_name": "string",
        TIME: "timestamp_ntz",
        "reading_value": "double",
        "payload_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "element_index": "int",
    }

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.readings = self.table(
            "readings", self.LAYOUT, get_period_partitioning(spark)
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return super().writer(decode_payloads(stream_df))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as decoded_df:
            self.set_aside(
                decoded_df.where("reason IS NOT NULL"), "quarantine", batch_id
            )
            changes_df = unpivot_measures(decoded_df.where("reason IS NULL"))
            self.readings.merge(
                changes_df, lambda df: keep_latest(df, self.KEY, FETCH_ORDER)
            )

    def result(self) -> DataFrame:
        return self.readings.read().drop("element_index")


class GenerationMix(IncrementalAggregationJob):
    """Incrementally update the hourly generation mix as readings are revised.

    Readings fetched more than ``revision_hours`` after their event time are counted and written to
    ``late_readings``, but excluded from the mix. Lateness depends on ``fetched_at`` and ``reading_time``,
    not on processing time.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, revision_hours: int = REVISION_HOURS
    ):
        super().__init__(spark, base_dir)
        self.is_late = F.col("fetched_at") > F.col("reading_time") + hours(
            revision_hours
        )
        counter_schema = {"late_rows": "bigint"}
        reading_schema = {
            name: TABLES["generation_readings"][name]
            for name in (*READING_KEY, *REVISION_ORDER)
        }
        self.state = self.table(
            "readings",
            reading_schema | counter_schema,
            get_period_partitioning(spark, "reading_time"),
        )
        mix_schema = (
            ZONE_HOUR_SCHEMA
            | counter_schema
            | double_columns(TOTAL_GENERATION, RENEWABLE_GENERATION, RENEWABLE_SHARE)
        )
        self.output = self.output_table("hourly_mix", mix_schema)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.set_aside(
            filter_actual_readings(batch_df).where(self.is_late),
            "late_readings",
            batch_id,
        )
        super().apply(batch_df, batch_id)

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        """Null out the fetch time and value of late readings so they rank last and do not affect averages."""
        masked_columns = {
            name: F.when(~self.is_late, F.col(name)) for name in REVISION_ORDER
        }
        return filter_actual_readings(batch_df).withColumns(
            {"late_rows": self.is_late.cast("long"), **masked_columns}
        )

    def combine(self, partials_df: DataFrame) -> DataFrame:
        keys = [*READING_KEY, TIME] if TIME in partials_df.columns else READING_KEY
        aggregated_df = partials_df.groupBy(*keys).agg(
            F.max(F.struct(*REVISION_ORDER)).alias("newest"),
            F.sum("late_rows").alias("late_rows"),
        )
        return aggregated_df.select(*keys, "newest.*", "late_rows")

    def summaries_for(self, partitions: set[int], appended_df: DataFrame) -> DataFrame:
        """Return the state rows for the affected hours.

        A single shuffle by zone and hour is reused for the join, revision deduplication, averages and their sums.
        """
        hour = truncate_to_hour(F.col("reading_time")).alias(TIME)
        join_inputs = (
            self.state.read(partitions).select("*", hour),
            appended_df.select(ZONE, hour).distinct(),
        )
        row_count = join_inputs[0].count()
        readings_df, affected_hours_df = (
            repartition_by_row_count(df, HOUR_KEY, row_count) for df in join_inputs
        )
        # Use an inner join: Spark would push a semi join below the repartition and shuffle the readings twice.
        return readings_df.join(affected_hours_df.hint("shuffle_hash"), list(HOUR_KEY))

    def derive(self, aggregated_df: DataFrame) -> DataFrame:
        return hourly_mix(aggregated_df, counters=["late_rows"])


class CarbonHours(IncrementalAggregationJob):
    """Track which hours have all four carbon readings. Redelivered readings are deduplicated."""

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.state = self.table(
            "readings",
            ZONE_HOUR_SCHEMA | double_columns(CARBON),
            get_period_partitioning(spark),
        )
        output_schema = ZONE_HOUR_SCHEMA | {
            "reading_count": "bigint",
            "is_complete": "boolean",
            CARBON: "double",
        }
        self.output = self.output_table("carbon_hours", output_schema)

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        return with_timestamps(batch_df).dropna(subset=[TIME, CARBON])

    def combine(self, partials_df: DataFrame) -> DataFrame:
        return partials_df.distinct()

    def derive(self, aggregated_df: DataFrame) -> DataFrame:
        return carbon_hours(aggregated_df)


class HourlyFeedJoin(IncrementalAggregationJob):
    """Join four independently arriving feeds into validated hourly records.

    The input is ``build_partial_aggregates`` applied to the four streams. An hour is emitted once all feeds have
    data for it and it passes validation. A later row can update it, or retract it by adding a second price.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        generation_columns: Sequence[str] = tuple(PRODUCTION_TYPES.values()),
    ):
        super().__init__(spark, base_dir)
        self.generation_columns = generation_columns
        self.state = self.table(
            "tallies",
            partial_aggregate_schema(generation_columns),
            get_period_partitioning(spark),
        )
        self.output = self.output_table("validated_hours", HOURLY_SCHEMA)

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        return merge_partial_aggregates(batch_df.dropna(subset=TIME))

    def combine(self, partials_df: DataFrame) -> DataFrame:
        return merge_partial_aggregates(partials_df)

    def derive(self, aggregated_df: DataFrame) -> DataFrame:
        return filter_complete_hours(
            validate_hours(aggregated_df, self.generation_columns)
        ).where("reason IS NULL")
