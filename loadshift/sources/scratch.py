"""Scratch directories on shared storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from loadshift.session import is_local_mode
from loadshift.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# For short-lived tables, a Parquet dictionary larger than the CPU cache costs more time than it saves.
_DICTIONARY_BYTES = 16 << 10


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it on the context if needed. Must be configured outside local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="loadshift-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a uniquely named directory on shared storage that is deleted on application exit."""
    scratch_dir = (
        f"{get_checkpoint_dir(spark).rstrip('/')}/loadshift-{label}-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = files.resolve_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to a scratch Parquet table and read it back, so it is computed only once.

    This truncates lineage, survives executor loss and preserves column pruning for downstream reads.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, label)}/rows"
    rows.write.option("parquet.dictionary.page.size", _DICTIONARY_BYTES).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but preserve partitioning and ordering at the cost of column pruning."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions within the block, and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
