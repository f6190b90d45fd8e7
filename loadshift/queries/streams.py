"""Queries that backfill a streaming job from a stored table and return its result."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loadshift.concurrency import run_concurrently
from loadshift.operators.alignment import build_partial_aggregates
from loadshift.plans.corrections import init_corrected_table
from loadshift.schemas import RAW_FEED_TABLES
from loadshift.sources.scratch import create_scratch_dir
from loadshift.sources.tables import read_hourly
from loadshift.streaming.feeds import (
    CarbonHours,
    GenerationMix,
    HourlyFeedJoin,
    PayloadIngest,
)
from loadshift.streaming.hours import (
    BestWindows,
    GapMonitor,
    HourAdvice,
    HourlyUpsert,
    RollingPrices,
)
from loadshift.streaming.inputs import backfill
from loadshift.streaming.job import StreamJob


def stream_payload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse incoming payloads and return the latest value of each price, weather and carbon reading."""
    return _run_backfill(
        PayloadIngest(spark, create_scratch_dir(spark, "payloads")),
        data_dir,
        "feed_payloads",
    )


def stream_generation_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly generation mix, accepting revisions for 48 hours and routing late data separately."""
    return _run_backfill(
        GenerationMix(spark, create_scratch_dir(spark, "mix")),
        data_dir,
        "generation_readings",
    )


def stream_carbon_complete_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours that have all four carbon readings, handling duplicate and out-of-order input."""
    return _run_backfill(
        CarbonHours(spark, create_scratch_dir(spark, "carbon")),
        data_dir,
        "raw_carbon_intensity",
    )


def stream_hourly_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join four independently arriving feed streams into validated hourly rows."""
    job = HourlyFeedJoin(spark, create_scratch_dir(spark, "assembly"))
    tasks = {
        feed: partial(backfill, spark, data_dir, table, job.folder)
        for feed, table in RAW_FEED_TABLES.items()
    }
    return job.catch_up(build_partial_aggregates(run_concurrently(spark, tasks)))


def stream_hourly_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of corrections and new hourly rows into a stored copy of the history."""
    scratch_dir = create_scratch_dir(spark, "upsert")
    job = HourlyUpsert(
        spark,
        scratch_dir,
        init_corrected_table(spark, read_hourly(spark, data_dir), scratch_dir),
    )
    return _run_backfill(job, data_dir, "hourly_staging")


def stream_hour_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each incoming hourly row against its zone's historical thresholds."""
    job = HourAdvice(
        spark, create_scratch_dir(spark, "advice"), read_hourly(spark, data_dir)
    )
    return _run_backfill(job, data_dir, "hourly_staging")


def stream_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track gaps in each zone's hourly data, updating them as new and backfilled rows arrive."""
    return _run_backfill(
        GapMonitor(spark, create_scratch_dir(spark, "gaps")), data_dir, "hourly_data"
    )


def stream_rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag and rolling price features for live forecasting once a zone has 24 consecutive hours."""
    return _run_backfill(
        RollingPrices(spark, create_scratch_dir(spark, "features")),
        data_dir,
        "hourly_data",
    )


def stream_best_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each zone's lowest-cost and lowest-carbon four-hour windows as hourly rows arrive."""
    return _run_backfill(
        BestWindows(spark, create_scratch_dir(spark, "windows")),
        data_dir,
        "hourly_data",
    )


def _run_backfill(job: StreamJob, data_dir: str, table: str) -> DataFrame:
    return job.catch_up(backfill(job.spark, data_dir, table, job.folder))
