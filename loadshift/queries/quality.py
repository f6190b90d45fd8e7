"""Queries for data quality checks on staged rows and gap detection in the stored history."""

from pyspark.sql import DataFrame, SparkSession

from loadshift.operators import gaps, quality
from loadshift.sources.tables import read_hourly, read_table


def table_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a health summary of the staging table, with one row per zone."""
    return quality.table_health(_read_staging(spark, data_dir))


def duplicate_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate (zone, hour) keys in the staging table."""
    return quality.duplicate_hours(_read_staging(spark, data_dir))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows that would violate the target table's constraints, per zone and rule."""
    return quality.constraint_violations(_read_staging(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in the staging table per zone and column."""
    return quality.null_counts(_read_staging(spark, data_dir))


def coverage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each zone's staged rows: time range, duplicates, missing values and value ranges."""
    return quality.coverage_profile(_read_staging(spark, data_dir))


def missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly timestamps missing from each zone's history."""
    return gaps.missing_hours(read_hourly(spark, data_dir))


def gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's gaps, with one row per maximal run of consecutive missing hours."""
    return gaps.find_gap_runs(gaps.build_hour_bitmaps(read_hourly(spark, data_dir)))


def dense_hourly_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's history on a complete hourly time spine, with null measures for missing hours."""
    return gaps.fill_missing_hours(read_hourly(spark, data_dir))


def _read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hourly_staging")
