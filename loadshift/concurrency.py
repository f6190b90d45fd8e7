"""Submit independent Spark jobs concurrently, so that none is blocked by another's straggler tasks."""

from collections.abc import Callable, Hashable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from loadshift.session import get_int_setting

CONCURRENCY_SETTING = "spark.loadshift.concurrentJobs"
DEFAULT_CONCURRENCY = 12

Name = TypeVar("Name", bound=Hashable)
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, jobs: Mapping[Name, Callable[[], Result]]
) -> dict[Name, Result]:
    """Submit the jobs in the given order, under the caller's job group, and return their results.

    On failure, running jobs finish and pending jobs are cancelled.
    """
    pool = ThreadPoolExecutor(
        get_int_setting(spark, CONCURRENCY_SETTING, DEFAULT_CONCURRENCY)
    )
    try:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
        return {name: future.result() for name, future in futures.items()}
    finally:
        pool.shutdown(cancel_futures=True)
