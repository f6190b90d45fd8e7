"""Queries that run the load, publish and correction jobs for the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from loadshift.plans import corrections, load, views
from loadshift.plans.chain import RecommendationPipeline
from loadshift.schemas import HOURLY_SCHEMA
from loadshift.sources.catalog import create_scratch_table
from loadshift.sources.csv_files import read_extract
from loadshift.sources.scratch import create_scratch_dir
from loadshift.sources.tables import read_hourly, read_raw_feeds, read_table


def hourly_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align and validate the raw feeds, overwrite the hourly table with the result, and read it back."""
    table = create_scratch_table(spark)
    load.load_hourly_table(read_raw_feeds(spark, data_dir), table, table.warehouse_dir)
    return table.read()


def dashboard_extract_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the flagged, local-time dashboard extract from the raw feeds, and read it back."""
    return read_extract(
        spark,
        load.export_dashboard(
            read_raw_feeds(spark, data_dir), create_scratch_dir(spark, "export")
        ),
    )


def analysis_views_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four analysis views and reconcile them against the underlying hourly table."""
    table = create_scratch_table(spark)
    table.create_if_absent()
    table.append(read_hourly(spark, data_dir))
    return views.publish_and_reconcile(table, table.warehouse_dir)


def feeds_to_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from raw feed payloads to each zone's recommended window."""
    table = create_scratch_table(spark)
    return RecommendationPipeline(
        spark, data_dir, table.warehouse_dir, table.database
    ).run("only")


def hourly_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged corrections into a stored copy of the history and label each row with its origin."""
    scratch_dir = create_scratch_dir(spark, "upsert")
    table = corrections.init_corrected_table(
        spark, read_hourly(spark, data_dir), scratch_dir
    )
    merged_df = corrections.merge_corrections(
        table, read_table(spark, data_dir, "hourly_staging"), scratch_dir
    )
    return merged_df.select(*HOURLY_SCHEMA, "staged_id", "row_origin")


def batch_load_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each staged batch and accept or reject it as a whole."""
    return corrections.validate_and_route_batches(
        read_table(spark, data_dir, "hourly_staging"), create_scratch_dir(spark, "gate")
    )


def daily_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily summary, refresh it with the staged corrections, and report which days changed."""
    return corrections.refresh_daily_summary(
        read_hourly(spark, data_dir),
        read_table(spark, data_dir, "hourly_staging"),
        create_scratch_dir(spark, "refresh"),
    )
