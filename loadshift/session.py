"""SparkSession builder for the CLI, and helpers for reading any session's configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE size the partitions of cached plans by data volume, as it does for other shuffles.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Readings compress to a few bytes per row, so even a small file is worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "loadshift", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's default settings; the caller configures master and resources.

    Results do not depend on these settings, so the library also works with any other session.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in a single process."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_int_setting(spark: SparkSession, key: str, default: int) -> int:
    """Return a session config value as an integer, or ``default`` if it is unset."""
    return int(spark.conf.get(key, str(default)))
