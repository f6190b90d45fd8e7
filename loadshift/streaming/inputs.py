"""Streaming sources for the input tables: files arriving in a directory, or a replay of a stored table."""

import math

from pyspark.sql import DataFrame, SparkSession

from loadshift.schemas import TABLES, to_ddl
from loadshift.session import get_int_setting
from loadshift.sources import files
from loadshift.sources.tables import read_table, table_path

BATCH_BYTES_SETTING = "spark.loadshift.streams.maxBatchBytes"
DEFAULT_BATCH_BYTES = 8 << 30
BACKFILL_BATCHES = 3

_FILES_PER_BATCH = 6


def read_parquet_stream(
    spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in ``source_dir``, using the named table's schema.

    Micro-batches are limited by ``files_per_batch`` if given, and otherwise by the session's byte limit.
    """
    rate_limit = (
        ("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else ("maxBytesPerTrigger", _get_max_batch_bytes(spark))
    )
    return (
        spark.readStream.schema(to_ddl(TABLES[table]))
        .option(*rate_limit)
        .parquet(source_dir)
    )


def backfill(
    spark: SparkSession,
    data_dir: str,
    table: str,
    work_dir: str,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Replay a stored table in at least ``batches`` micro-batches to backfill a new streaming job.

    Micro-batches consist of whole files, so a table with too few is first split into smaller files, once, in
    ``work_dir``. Other tables are streamed in place. For large tables, micro-batches are limited by bytes.
    """
    df = read_table(spark, data_dir, table)
    source_dir = table_path(data_dir, table)
    if len(df.inputFiles()) < max(batches, 2):
        source_dir = table_path(f"{work_dir}/backfill", table)
        if not files.is_complete(spark, source_dir):
            rows_per_file = math.ceil(df.count() / (batches * _FILES_PER_BATCH))
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                source_dir, "overwrite"
            )
            files.mark_complete(spark, source_dir)
        df = read_table(spark, f"{work_dir}/backfill", table)
    file_system, hadoop_path = files.resolve_path(spark, source_dir)
    if file_system.getContentSummary(
        hadoop_path
    ).getLength() > batches * _get_max_batch_bytes(spark):
        return read_parquet_stream(spark, source_dir, table)
    return read_parquet_stream(
        spark, source_dir, table, max(len(df.inputFiles()) // batches, 1)
    )


def _get_max_batch_bytes(spark: SparkSession) -> int:
    return get_int_setting(spark, BATCH_BYTES_SETTING, DEFAULT_BATCH_BYTES)
