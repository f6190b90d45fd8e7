"""Publish the analysis as SQL views and reconcile them against the hourly table.

The views are not materialized, so they always reflect the table's current rows.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadshift.concurrency import run_concurrently
from loadshift.functions.numeric import TOLERANCE
from loadshift.operators.dashboard import (
    DAILY_AGGREGATES,
    HOUR_OF_DAY_AGGREGATES,
    UTC_CALENDAR,
)
from loadshift.operators.flags import (
    THRESHOLD_COLUMNS,
    flag_sql,
    flag_totals,
    threshold_quantiles,
    compute_thresholds,
)
from loadshift.operators.quality import table_health
from loadshift.operators.quantiles import DEFAULT_MAX_GROUP_ROWS, MAX_GROUP_ROWS_SETTING
from loadshift.schemas import MEASURES, TIME, ZONE
from loadshift.session import get_int_setting
from loadshift.sources.catalog import HourlyTable, list_objects
from loadshift.sources.scratch import cached
from loadshift.sources.tables import write_result

THRESHOLDS_VIEW = "vw_analysis_thresholds"
DASHBOARD_VIEW = "vw_hourly_dashboard"
DAILY_VIEW = "vw_daily_summary_utc"
HOUR_OF_DAY_VIEW = "vw_hourly_summary_utc"

# Ten times the rank error of percentile_approx, so the bracket contains the exact quantile.
_BRACKET_MARGIN = 0.001

# With fewer rows, the bracket might not contain both values used to interpolate the quantile.
_MIN_BRACKETED_ROWS = 5000


def publish_and_reconcile(table: HourlyTable, output_dir: str) -> DataFrame:
    """Publish the views, write ``catalog_objects`` and ``table_health``, then write and return ``reconciliation``."""
    publish_views(table)
    results = run_concurrently(
        table.spark,
        {
            "objects": lambda: write_result(
                list_objects(table.spark, table.database), output_dir, "catalog_objects"
            ),
            "health": lambda: write_result(
                table_health(table.read()), output_dir, "table_health"
            ),
        },
    )
    with cached(table.spark.table(table.sibling(THRESHOLDS_VIEW))):
        return write_result(
            reconcile_views(table, results["health"]), output_dir, "reconciliation"
        )


def publish_views(table: HourlyTable) -> None:
    """Create or replace the four views in the table's database."""
    dashboard_view = table.sibling(DASHBOARD_VIEW)

    def build_summary_sql(grain: str, aggregates: tuple[str, ...]) -> str:
        return f"SELECT {ZONE}, {grain}, {', '.join(aggregates)} FROM {dashboard_view} GROUP BY {ZONE}, {grain}"

    definitions = {
        THRESHOLDS_VIEW: _thresholds_sql(table),
        DASHBOARD_VIEW: _dashboard_sql(table),
        DAILY_VIEW: build_summary_sql("date_utc", DAILY_AGGREGATES),
        HOUR_OF_DAY_VIEW: build_summary_sql("hour_utc", HOUR_OF_DAY_AGGREGATES),
    }
    for view, query in definitions.items():
        table.spark.sql(f"CREATE OR REPLACE VIEW {table.sibling(view)} AS {query}")


def reconcile_views(table: HourlyTable, health: DataFrame) -> DataFrame:
    """Compare view metrics with the table's ``health`` metrics per zone, reporting mismatches without raising."""

    def aggregate_by_zone(view: str, *aggregates: Column) -> DataFrame:
        return table.spark.table(table.sibling(view)).groupBy(ZONE).agg(*aggregates)

    expected_cols = {name: f"expected_{name}" for name in THRESHOLD_COLUMNS}
    zone_metrics = [
        health.select(ZONE, "total_rows", "unique_hours"),
        table.spark.table(table.sibling(THRESHOLDS_VIEW)).select(
            ZONE, *THRESHOLD_COLUMNS
        ),
        aggregate_by_zone(
            DASHBOARD_VIEW, F.count("*").alias("dashboard_rows"), *flag_totals()
        ),
        aggregate_by_zone(
            DAILY_VIEW, F.sum("observed_hours").alias("daily_view_hours")
        ),
        aggregate_by_zone(
            HOUR_OF_DAY_VIEW, F.sum("observed_hours").alias("hourly_view_hours")
        ),
        compute_thresholds(table.read())
        .select(ZONE, *THRESHOLD_COLUMNS)
        .withColumnsRenamed(expected_cols),
    ]
    count_cols = (
        "unique_hours",
        "dashboard_rows",
        "daily_view_hours",
        "hourly_view_hours",
    )
    checks = [
        *(f"{name} = total_rows" for name in count_cols),
        *(
            f"abs({name} - {expected_col}) <= {TOLERANCE}"
            for name, expected_col in expected_cols.items()
        ),
        "cheap_and_low_carbon_hours > 0",
    ]
    joined = reduce(lambda left, right: left.join(right, ZONE, "left"), zone_metrics)
    passed = F.expr(f"coalesce({' AND '.join(checks)}, false)")
    return joined.withColumn("checks_passed", passed).drop(*expected_cols.values())


def _thresholds_sql(table: HourlyTable) -> str:
    """Build a single SQL statement that computes exact quartiles per zone.

    ``percentile`` buffers a zone's distinct values in memory. For large zones, values are first clamped to
    a narrow bracket around the quartile, which reduces cardinality without changing the result. The
    brackets are joined on zone and hour of day, with the hour acting as a salt for skewed zones.
    """
    quantiles = threshold_quantiles()
    bracket_exprs = ", ".join(
        f"percentile_approx({column}, array({q - _BRACKET_MARGIN}, {q + _BRACKET_MARGIN})) AS around_{name}"
        for name, (column, q) in quantiles.items()
    )
    threshold_exprs = ", ".join(
        f"percentile(least(greatest({column}, around_{name}[0]), around_{name}[1]), {q}) "
        f"FILTER (WHERE {column} IS NOT NULL) AS {name}"
        for name, (column, q) in quantiles.items()
    )
    return f"""
        WITH brackets AS (
            SELECT {ZONE}, {bracket_exprs} FROM {table.name} GROUP BY {ZONE}
            HAVING count(*) > {get_int_setting(table.spark, MAX_GROUP_ROWS_SETTING, DEFAULT_MAX_GROUP_ROWS)}
                AND count(*) > {_MIN_BRACKETED_ROWS}
        ),
        salted AS (SELECT *, explode(sequence(0, 23)) AS hour_utc FROM brackets),
        hours AS (SELECT *, hour({TIME}) AS hour_utc FROM {table.name})
        SELECT {ZONE}, count(*) AS observed_hours, {threshold_exprs}
        FROM hours LEFT JOIN salted USING ({ZONE}, hour_utc)
        GROUP BY {ZONE}
    """


def _dashboard_sql(table: HourlyTable) -> str:
    """Build the dashboard view SQL, salting the thresholds join with hour of day to handle skewed zones."""
    flag_exprs = ", ".join(f"{sql} AS {flag}" for flag, sql in flag_sql().items())
    return f"""
        WITH hours AS (
            SELECT {ZONE}, {TIME}, {", ".join(UTC_CALENDAR)}, {", ".join(MEASURES)} FROM {table.name}
        ),
        limits AS (
            SELECT *, explode(sequence(0, 23)) AS hour_utc FROM {table.sibling(THRESHOLDS_VIEW)}
        )
        SELECT hours.*, {flag_exprs}
        FROM hours JOIN limits ON hours.{ZONE} = limits.{ZONE} AND hours.hour_utc = limits.hour_utc
    """
