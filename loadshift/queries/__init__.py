"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

Queries that run a full job write to a new scratch directory on shared storage. Call the functions in
``loadshift.plans`` or ``loadshift.streaming`` to choose the location and retain the output.

Each module has a matching ``*_sql`` module with equivalent DuckDB SQL, used by the tests.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    "ingestion",
    "storage",
    "quality",
    "dashboard",
    "exploration",
    "advice",
    "savings",
    "features",
    "streams",
    "models",
)


def all_queries() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    modules = (
        import_module(f"{__name__}.{module_name}") for module_name in QUERY_MODULES
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
