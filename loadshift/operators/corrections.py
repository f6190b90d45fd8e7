"""Merge staged corrections into hourly history and detect the daily summaries that change."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadshift.operators.flags import GOOD_HOUR_FLAG, with_flags
from loadshift.operators.quality import violated_rules
from loadshift.operators.relational import keep_latest, union_by_name
from loadshift.schemas import (
    CARBON,
    HOUR_KEY,
    HOURLY_SCHEMA,
    MEASURES,
    PRICE,
    TIME,
    ZONE,
)

# Ordering columns that select the latest correction for an hour. Any correction supersedes an uncorrected row.
CORRECTION_ORDER = ("received_at", "staged_id")
TRACKED_HOURLY_SCHEMA = HOURLY_SCHEMA | {
    "received_at": "timestamp_ntz",
    "staged_id": "bigint",
    "row_origin": "string",
}

DAY_KEY = (ZONE, "date_utc")
DAILY_METRICS_SCHEMA = {
    ZONE: "string",
    "date_utc": "date",
    "observed_hours": "bigint",
    "avg_price": "double",
    "avg_carbon": "double",
    "good_hours": "bigint",
}


def validate_staged(staged_df: DataFrame) -> DataFrame:
    """Add ``reason``: the validation rules that a staged row violates, or null if it is valid."""
    return staged_df.withColumn("reason", violated_rules())


def to_change_records(valid_df: DataFrame) -> DataFrame:
    """Convert valid staged rows to the tracked schema, marked as inserts until matched to an existing hour."""
    return valid_df.withColumn("row_origin", F.lit("inserted")).select(
        *TRACKED_HOURLY_SCHEMA
    )


def to_tracked_schema(hourly_df: DataFrame) -> DataFrame:
    """Convert hourly rows to the tracked schema. Rows without lineage columns are treated as uncorrected."""
    if set(TRACKED_HOURLY_SCHEMA) <= set(hourly_df.columns):
        return hourly_df.select(*TRACKED_HOURLY_SCHEMA)
    lineage_cols = {
        name: F.lit(None).cast(TRACKED_HOURLY_SCHEMA[name]) for name in CORRECTION_ORDER
    }
    return hourly_df.withColumns(lineage_cols | {"row_origin": F.lit("kept")}).select(
        *TRACKED_HOURLY_SCHEMA
    )


def resolve_versions(versions: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the latest tracked row per zone and hour, regardless of arrival order or duplicates.

    ``within`` lists columns derived from zone and hour by which the input is already partitioned.
    """
    latest_df = versions.groupBy(*within, *HOUR_KEY).agg(
        F.max(F.struct(*CORRECTION_ORDER, *MEASURES)).alias("winner"),
        F.bool_and(F.col("row_origin").eqNullSafe("inserted")).alias("is_new"),
    )
    row_origin = (
        F.when(F.col("is_new"), "inserted")
        .when(F.isnull("staged_id"), "kept")
        .otherwise("updated")
    )
    return (
        latest_df.select("*", "winner.*")
        .withColumn("row_origin", row_origin)
        .select(*TRACKED_HOURLY_SCHEMA)
    )


def get_latest_corrections(staged_df: DataFrame) -> DataFrame:
    """Return the latest valid staged row for each zone and hour."""
    valid_df = validate_staged(staged_df).where("reason IS NULL")
    return keep_latest(
        valid_df.select(*HOURLY_SCHEMA, *CORRECTION_ORDER), HOUR_KEY, CORRECTION_ORDER
    )


def apply_corrections(tracked_df: DataFrame, corrections_df: DataFrame) -> DataFrame:
    """Upsert corrections into the tracked history, ignoring any that are older than the stored version."""
    join_keys = list(HOUR_KEY)
    versions_df = union_by_name(
        [
            tracked_df.join(corrections_df, join_keys, "semi"),
            to_change_records(corrections_df),
        ]
    )
    return union_by_name(
        [
            tracked_df.join(corrections_df, join_keys, "anti"),
            resolve_versions(versions_df),
        ]
    )


def compute_daily_metrics(tracked_df: DataFrame) -> DataFrame:
    """Aggregate metrics by zone and UTC date, and flag dates that contain a corrected hour."""
    return (
        with_flags(tracked_df)
        .groupBy(ZONE, F.col(TIME).cast("date").alias("date_utc"))
        .agg(
            F.count("*").alias("observed_hours"),
            F.avg(PRICE).alias("avg_price"),
            F.avg(CARBON).alias("avg_carbon"),
            F.sum(GOOD_HOUR_FLAG).alias("good_hours"),
            (F.count("staged_id") > 0).alias("is_corrected"),
        )
    )


def changed_days(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the rows of ``after_df`` that are new, corrected, or reflagged because the thresholds changed."""
    baseline_df = before_df.select(
        *DAY_KEY, F.col("good_hours").alias("good_hours_before")
    )
    change_kind = (
        F.when(F.isnull("good_hours_before"), "new")
        .when(F.col("is_corrected"), "corrected")
        .when(F.col("good_hours") != F.col("good_hours_before"), "reflagged")
    )
    compared_df = after_df.join(baseline_df, list(DAY_KEY), "left").withColumn(
        "change_kind", change_kind
    )
    return compared_df.dropna(subset="change_kind").drop("is_corrected")
