"""Streaming jobs on hourly data: upserts, status labels, gap detection, features, forecasts and recommendations."""

from dataclasses import replace
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from loadshift.forecasting.features import (
    LOOKBACK_HOURS,
    PRICE_FEATURES,
    TARGET_TIME,
    cyclical_calendar_features,
    with_history_features,
)
from loadshift.forecasting.metrics import PREDICTED, residuals
from loadshift.functions.clock import (
    HOURS_PER_DAY,
    LOCAL_TIME_ZONE,
    LocalClock,
    epoch_hour_to_timestamp,
    epoch_hour,
    hours,
    time_literal,
)
from loadshift.functions.labels import hour_status
from loadshift.operators.corrections import (
    to_change_records,
    validate_staged,
    resolve_versions,
)
from loadshift.operators.flags import apply_thresholds, compute_thresholds
from loadshift.operators.gaps import (
    BITMAP_SCHEMA,
    find_gap_runs,
    build_hour_bitmaps,
    merge_period_gaps,
    merge_bitmaps,
    get_boundary_gaps,
)
from loadshift.operators.relational import (
    repartition_by_row_count,
    join_lookup,
    union_by_name,
)
from loadshift.operators.windows import (
    LOWEST_CARBON,
    LOWEST_COST,
    WINDOW_HOURS,
    select_best_by_priority,
    window_means,
)
from loadshift.schemas import (
    CARBON,
    HOURLY_SCHEMA,
    ZONE_KEY,
    PRICE,
    TIME,
    ZONE,
    ZONE_HOUR_SCHEMA,
    to_ddl,
    double_columns,
)
from loadshift.sources import files
from loadshift.sources.partitioned import (
    PartitionedTable,
    get_period_partitioning,
    get_zone_partitioning,
)
from loadshift.sources.scratch import cached
from loadshift.sources.tables import write_result
from loadshift.streaming.job import MicroBatchJob, StreamJob, IncrementalAggregationJob


class HourlyUpsert(MicroBatchJob):
    """Upsert a stream of staged rows into a change-tracked hourly table. Invalid rows go to ``quarantine``."""

    def __init__(self, spark: SparkSession, job_dir: str, table: PartitionedTable):
        super().__init__(spark, job_dir)
        self.hours = table

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        validated_df = validate_staged(batch_df)
        self.set_aside(validated_df.where("reason IS NOT NULL"), "quarantine", batch_id)
        self.hours.merge_by_zone(
            to_change_records(validated_df.where("reason IS NULL")), resolve_versions
        )

    def result(self) -> DataFrame:
        return self.hours.read().select(*HOURLY_SCHEMA, "staged_id")


class HourAdvice(StreamJob):
    """Classify each valid staged row against its zone's historical thresholds.

    The thresholds are saved on the first run, so the advice stays consistent across restarts.
    """

    LAYOUT = {
        "staged_id": "bigint",
        **ZONE_HOUR_SCHEMA,
        "is_cheap": "int",
        "is_low_carbon": "int",
        "status": "string",
    }

    def __init__(self, spark: SparkSession, job_dir: str, history_df: DataFrame):
        super().__init__(spark, job_dir)
        self.history = history_df

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        valid_df = validate_staged(stream_df).where("reason IS NULL")
        flagged_df = apply_thresholds(
            join_lookup(valid_df, self._limits(), ZONE_KEY, "staged_id", "left")
        )
        advice_df = flagged_df.withColumn(
            "status", hour_status(F.col("is_cheap"), F.col("is_low_carbon"))
        )
        return (
            advice_df.select(*self.LAYOUT)
            .writeStream.format("parquet")
            .option("path", f"{self.folder}/advice")
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(to_ddl(self.LAYOUT)).parquet(
            f"{self.folder}/advice"
        )

    def _limits(self) -> DataFrame:
        path = f"{self.folder}/limits"
        if files.is_complete(self.spark, path):
            return self.spark.read.parquet(path)
        thresholds_df = write_result(
            compute_thresholds(self.history), self.folder, "limits"
        )
        files.mark_complete(self.spark, path)
        return thresholds_df


class GapMonitor(IncrementalAggregationJob):
    """Track the gaps in each zone's hourly data; a backfilled hour shortens or splits a gap.

    Gaps are partitioned by period, so a new hour never rewrites older history. The ranges before a period's first
    hour and after its last are stored as two open-ended gaps, which :meth:`result` merges across periods.
    """

    PERIOD = {ZONE: "string", "period_start": "timestamp_ntz"}
    GAP = {"gap_start": "timestamp_ntz", "gap_end": "timestamp_ntz"}

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.state = self.table(
            "hours_seen",
            self.PERIOD | BITMAP_SCHEMA,
            get_period_partitioning(spark, "period_start"),
        )
        self.output = self.output_table(
            "open_gaps", self.PERIOD | self.GAP, "period_start"
        )

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        period_start = replace(self.state.partitioning, time=TIME).period_start()
        return build_hour_bitmaps(
            batch_df.withColumn("period_start", period_start), list(self.PERIOD)
        )

    def combine(self, partials_df: DataFrame) -> DataFrame:
        return merge_bitmaps(partials_df, list(self.PERIOD))

    def derive(self, state_df: DataFrame) -> DataFrame:
        return union_by_name(
            [
                find_gap_runs(state_df, list(self.PERIOD)),
                get_boundary_gaps(state_df, list(self.PERIOD)),
            ]
        )

    def result(self) -> DataFrame:
        return merge_period_gaps(self.output.read(), "period_start")


class RollingWindowJob(IncrementalAggregationJob):
    """Base class for jobs whose output for an hour depends on the preceding 23 hours and the following hour."""

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        return batch_df

    def combine(self, partials_df: DataFrame) -> DataFrame:
        return partials_df.distinct()

    def refresh(self, partitions: set[int], appended_df: DataFrame) -> None:
        """Recompute the zone-days affected by the appended hours, using only the days they depend on."""
        with cached(
            repartition_by_row_count(
                _get_days_in_range(appended_df, -1, LOOKBACK_HOURS),
                ZONE_KEY,
                appended_df.count(),
            )
        ) as affected_days_df:
            required_days_df = _get_days_in_range(
                affected_days_df, -LOOKBACK_HOURS, HOURS_PER_DAY
            )
            # Keep the day column so that deduplication can reuse the join's partitioning without another shuffle.
            history_df = self.combine(
                _filter_by_days(
                    self.state.read(self.state.partitions_of(required_days_df)),
                    required_days_df,
                    "semi",
                )
            )
            updates_df = _filter_by_days(
                self.derive(history_df.drop("day")), affected_days_df, "semi"
            ).select(*self.output.layout, "day")
            affected_partitions = self.output.partitions_of(affected_days_df)
            self.output.update(
                affected_partitions,
                lambda existing_df: _filter_by_days(
                    existing_df, affected_days_df, "anti"
                ).unionByName(updates_df),
            )


class RollingPrices(RollingWindowJob):
    """Maintain rolling price features for every hour with a full day of consecutive history."""

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.state = self.table(
            "prices",
            ZONE_HOUR_SCHEMA | double_columns(PRICE),
            get_period_partitioning(spark),
        )
        self.output = self.output_table(
            "price_features", ZONE_HOUR_SCHEMA | double_columns(*PRICE_FEATURES)
        )

    def derive(self, state_df: DataFrame) -> DataFrame:
        return with_history_features(state_df).where("has_full_day")


class LiveForecast(RollingWindowJob):
    """Forecast each zone's next hour with a saved model as soon as a full day of history is available.

    ``actual`` and ``residual`` are null until the data for the target hour arrives.
    """

    FIGURES = double_columns("actual", "persistence", PREDICTED, "residual")

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        model_path: str,
        first_target: datetime = datetime.min,
    ):
        super().__init__(spark, job_dir)
        self.model = PipelineModel.load(model_path)
        self.first_target = first_target
        self.state = self.table("hours", HOURLY_SCHEMA, get_period_partitioning(spark))
        self.output = self.output_table(
            "forecasts",
            ZONE_HOUR_SCHEMA | {TARGET_TIME: "timestamp_ntz"} | self.FIGURES,
        )

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.where(
            F.col(TIME) + hours(HOURS_PER_DAY) >= time_literal(self.first_target)
        )

    def derive(self, state_df: DataFrame) -> DataFrame:
        features_df = (
            with_history_features(state_df)
            .where("has_full_day")
            .withColumns(cyclical_calendar_features(F.col(TARGET_TIME)))
        )
        return residuals(self.model.transform(features_df)).withColumn(
            TIME, F.col(TARGET_TIME) - hours(1)
        )

    def result(self) -> DataFrame:
        return self.output.read().drop(TIME)


class BestWindows(IncrementalAggregationJob):
    """Maintain each zone's lowest-cost and lowest-carbon windows from running sums for its 24 local hours."""

    SUMS = {
        ZONE: "string",
        "hour_local": "int",
        "hours": "bigint",
        **double_columns(PRICE, CARBON),
    }
    LAYOUT = {
        ZONE: "string",
        "priority": "string",
        "window_start": "int",
        "window_label": "string",
        "avg_price": "double",
        "avg_carbon": "double",
        "observed_hours": "bigint",
    }

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        size: int = WINDOW_HOURS,
        time_zone: str = LOCAL_TIME_ZONE,
    ):
        super().__init__(spark, job_dir)
        self.size = size
        self.time_zone = time_zone
        self.state = self.table("hour_sums", self.SUMS, get_zone_partitioning(spark))
        self.output = self.output_table("best_windows", self.LAYOUT)

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        return self.combine(
            batch_df.withColumns(
                {"hour_local": LocalClock(self.time_zone).hour, "hours": F.lit(1)}
            )
        )

    def combine(self, partials_df: DataFrame) -> DataFrame:
        sum_exprs = (F.sum(name).alias(name) for name in ("hours", PRICE, CARBON))
        return partials_df.groupBy(ZONE, "hour_local").agg(*sum_exprs)

    def derive(self, state_df: DataFrame) -> DataFrame:
        profile_df = state_df.withColumns(
            {
                "avg_price": F.col(PRICE) / F.col("hours"),
                "avg_carbon": F.col(CARBON) / F.col("hours"),
                "zone_hours": F.sum("hours").over(Window.partitionBy(ZONE)),
            }
        )
        windows_df = window_means(
            profile_df, ZONE_KEY, self.size, F.max("zone_hours").alias("observed_hours")
        )
        complete_windows_df = windows_df.where(F.col("hours_seen") == self.size)
        return select_best_by_priority(
            complete_windows_df, ZONE_KEY, (LOWEST_COST, LOWEST_CARBON)
        )


def _get_days_in_range(df: DataFrame, start_offset: int, end_offset: int) -> DataFrame:
    """Return the distinct zone-days (as UTC midnights) from ``start_offset`` to ``end_offset`` hours after any row."""
    epoch_days = F.sequence(
        *(
            F.floor((F.col("hour") + offset) / HOURS_PER_DAY)
            for offset in (start_offset, end_offset)
        )
    )
    epoch_hours_df = df.select(ZONE, epoch_hour(F.col(TIME)).alias("hour"))
    days_df = epoch_hours_df.select(ZONE, F.explode(epoch_days).alias("day")).distinct()
    return days_df.select(
        ZONE, epoch_hour_to_timestamp(F.col("day") * HOURS_PER_DAY).alias(TIME)
    )


def _filter_by_days(df: DataFrame, days_df: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join ``df`` with ``days_df`` on zone and day, keeping the added ``day`` column."""
    day = F.col(TIME).cast("date").alias("day")
    return df.select("*", day).join(days_df.select(ZONE, day), [ZONE, "day"], how)
