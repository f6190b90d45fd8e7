"""Manage temporary tables on shared storage for the intermediate results of multi-step jobs."""

from pyspark.sql import DataFrame

from loadshift.sources import files
from loadshift.sources.scratch import create_scratch_dir

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchTables:
    """Track a job's scratch tables. Any that are not discarded are deleted when the application exits."""

    def __init__(self, purpose: str) -> None:
        self._purpose = purpose
        self._folders: dict[DataFrame, str] = {}

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a Parquet table that survives executor loss, and clean up its shuffle files.

        A materialized aggregate also gets a separate shuffle when joined back to its input, which adaptive
        query execution (AQE) needs in order to split that join's skewed partitions.
        """
        spark = df.sparkSession
        scratch_dir = create_scratch_dir(spark, self._purpose)
        previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        try:
            df.write.parquet(f"{scratch_dir}/rows")
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
        table = spark.read.schema(df.schema).parquet(f"{scratch_dir}/rows")
        self._folders[table] = scratch_dir
        return table

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables returned by :meth:`store`. They must not be read afterwards."""
        for table in tables:
            files.delete_own(table.sparkSession, self._folders.pop(table))

    def discard_all(self) -> None:
        """Delete all remaining tables."""
        self.discard(*self._folders)
