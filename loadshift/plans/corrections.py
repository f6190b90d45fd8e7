"""Jobs that validate staged batches, merge them into the hourly history and refresh the daily summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadshift.concurrency import run_concurrently
from loadshift.operators.corrections import (
    DAILY_METRICS_SCHEMA,
    DAY_KEY,
    TRACKED_HOURLY_SCHEMA,
    apply_corrections,
    to_change_records,
    to_tracked_schema,
    changed_days,
    validate_staged,
    compute_daily_metrics,
    resolve_versions,
    get_latest_corrections,
)
from loadshift.operators.quality import batch_verdicts
from loadshift.operators.relational import join_lookup
from loadshift.schemas import ZONE_KEY, TABLES, TIME, ZONE
from loadshift.sources.partitioned import PartitionedTable, get_period_partitioning
from loadshift.sources.quarantine import write_with_quarantine
from loadshift.sources.scratch import materialize
from loadshift.sources.tables import write_result


def init_corrected_table(
    spark: SparkSession, hourly: DataFrame, output_dir: str
) -> PartitionedTable:
    """Return the ``corrected_hours`` table, which is seeded from the hourly history and tracks row lineage."""
    table = PartitionedTable(
        spark,
        f"{output_dir}/corrected_hours",
        TRACKED_HOURLY_SCHEMA,
        get_period_partitioning(spark),
    )
    table.seed(lambda: to_tracked_schema(hourly))
    return table


def merge_corrections(
    table: PartitionedTable, staged: DataFrame, output_dir: str
) -> DataFrame:
    """Merge the latest valid staged row for each hour into a tracked table and return its contents.

    Invalid rows are written to ``staged_rows/outcome=quarantined``. Only partitions with a correction
    are rewritten, and the merge is idempotent.
    """
    valid = write_with_quarantine(
        validate_staged(staged), output_dir, "staged_rows"
    ).accepted
    table.merge_by_zone(to_change_records(valid), resolve_versions)
    return table.read().fillna("kept", "row_origin")


def validate_and_route_batches(staged: DataFrame, output_dir: str) -> DataFrame:
    """Route each batch as a whole to ``accepted_batches``, or to ``rejected_batches`` with its rejection reasons.

    Returns each batch's validation result and its row count in the accepted table. Both tables are
    upserted, so earlier batches are retained and existing rows are not duplicated.
    """
    spark = staged.sparkSession
    schema = TABLES["hourly_staging"]
    partitioning = get_period_partitioning(spark, "received_at")
    accepted = PartitionedTable(
        spark, f"{output_dir}/accepted_batches", schema, partitioning
    )
    rejected = PartitionedTable(
        spark,
        f"{output_dir}/rejected_batches",
        {**schema, "reason": "string"},
        partitioning,
    )

    batch_results = write_result(batch_verdicts(staged), output_dir, "batch_verdicts")
    with_reason = join_lookup(
        staged, batch_results.select("batch_id", "reason"), ["batch_id"], "staged_id"
    )
    run_concurrently(
        spark,
        {
            "accepted": lambda: accepted.upsert(
                with_reason.where("reason IS NULL"), ["staged_id"]
            ),
            "rejected": lambda: rejected.upsert(
                with_reason.where("reason IS NOT NULL"), ["staged_id"]
            ),
        },
    )
    written_counts = (
        accepted.read().groupBy("batch_id").agg(F.count("*").alias("written_rows"))
    )
    return (
        batch_results.drop("reason")
        .join(written_counts, "batch_id", "left")
        .fillna(0, "written_rows")
    )


def refresh_daily_summary(
    hourly: DataFrame, staged: DataFrame, output_dir: str
) -> DataFrame:
    """Incrementally refresh ``daily_summary`` from the corrections and return it with change metadata.

    A correction shifts its zone's quartiles, so it can change the flags of any day, but only in that zone.
    Only zones with a correction are recomputed, and only changed days are upserted. The first
    run seeds the summary from ``hourly``; after a full load, use a new ``output_dir``.
    If ``hourly`` already includes corrections, pass it in the tracked schema so older ones cannot overwrite them.
    """
    spark = hourly.sparkSession
    tracked = to_tracked_schema(hourly)
    summary = PartitionedTable(
        spark,
        f"{output_dir}/daily_summary",
        DAILY_METRICS_SCHEMA,
        get_period_partitioning(spark, "date_utc"),
    )
    summary.seed(lambda: compute_daily_metrics(tracked))

    latest_corrections = materialize(get_latest_corrections(staged), "corrections")
    affected = join_lookup(
        tracked, latest_corrections.select(ZONE).distinct(), ZONE_KEY, TIME, "left_semi"
    )
    updated_metrics = compute_daily_metrics(
        apply_corrections(affected, latest_corrections)
    )
    changes = write_result(
        changed_days(summary.read(), updated_metrics), output_dir, "changed_days"
    )
    summary.upsert(changes, DAY_KEY)

    change_metadata = changes.select(*DAY_KEY, "good_hours_before", "change_kind")
    hours_before = F.when(F.isnull("change_kind"), F.col("good_hours")).otherwise(
        F.col("good_hours_before")
    )
    enriched = (
        summary.read()
        .join(change_metadata, list(DAY_KEY), "left")
        .withColumn("good_hours_before", hours_before)
    )
    return enriched.fillna("same", "change_kind")
