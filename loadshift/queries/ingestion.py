"""Queries on raw API payloads and feeds."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from loadshift.operators import alignment, feeds, generation, payloads
from loadshift.plans import ingest
from loadshift.schemas import CARBON, PRICE, RADIATION, TIME, TIME_TEXT, WIND, ZONE
from loadshift.sources.csv_files import read_feeds
from loadshift.sources.quarantine import write_with_quarantine
from loadshift.sources.scratch import create_scratch_dir
from loadshift.sources.tables import read_raw_feeds, read_table

DEFAULT_AS_OF = datetime(2025, 10, 30, 9, 30, tzinfo=timezone.utc)
LAST_FETCH = datetime(2026, 3, 30, 21, tzinfo=timezone.utc)

_READING_METADATA_COLUMNS = ("payload_id", "element_index", ZONE, "fetched_at", TIME)


def ingest_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the four raw feeds from the API responses and return control totals for the written files."""
    output_dir = create_scratch_dir(spark, "ingest")
    ingest.ingest_feeds(
        _read_payloads(spark, data_dir),
        read_table(spark, data_dir, "generation_readings"),
        output_dir,
    )
    return feeds.compute_control_totals(read_feeds(spark, output_dir)).select(
        ZONE, "feed", "row_count", "first_time", "last_time", "value_count", "value_sum"
    )


def feed_refetch_plan(
    spark: SparkSession, data_dir: str, as_of: datetime = LAST_FETCH
) -> DataFrame:
    """Return the time ranges to refetch for each feed and the number of hours blocked only by that feed."""
    source_dfs = _read_payloads(spark, data_dir), read_table(
        spark, data_dir, "generation_readings"
    )
    return ingest.plan_refetch(
        *source_dfs,
        feeds.get_lookback_ranges(as_of),
        create_scratch_dir(spark, "refetch")
    )


def decode_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode hourly wind speed and solar radiation from weather payloads with equal-length arrays."""
    return _read_decoded_feed(spark, data_dir, "weather").select(
        *_READING_METADATA_COLUMNS, WIND, RADIATION
    )


def decode_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode hourly prices from the daily price payloads."""
    return _read_decoded_feed(spark, data_dir, "prices").select(
        *_READING_METADATA_COLUMNS, PRICE
    )


def decode_carbon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid, complete life-cycle carbon readings from payloads that pass the audit."""
    decoded_df = payloads.decode_payloads(_read_payloads(spark, data_dir), ["carbon"])
    return decoded_df.where("reason IS NULL").select(
        "payload_id", TIME, ZONE, "fetched_at", CARBON
    )


def audit_carbon_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a validation result per carbon payload, so that invalid ones are reported without failing the run."""
    return payloads.audit_carbon(_read_payloads(spark, data_dir))


def actual_generation_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the latest generation per zone and timestamp into a column per standard type and one for all others."""
    return generation.pivot_production_types(
        _read_latest_generation(spark, data_dir), rest="unlisted_mw"
    )


def generation_mix_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly total generation, renewable generation and renewable share."""
    return generation.compute_latest_hourly_mix(
        read_table(spark, data_dir, "generation_readings")
    )


def raw_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw feeds as CSV, read them back with explicit schemas and return control totals for all rows."""
    output_dir = create_scratch_dir(spark, "feeds")
    ingest.write_feeds(read_raw_feeds(spark, data_dir), output_dir)
    return feeds.compute_control_totals(read_feeds(spark, output_dir)).drop(
        "value_count"
    )


def normalize_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's timestamp string and its UTC timestamp, which is null if parsing fails."""
    return feeds.union_feeds(read_raw_feeds(spark, data_dir)).select(
        "feed", ZONE, TIME_TEXT, TIME
    )


def lookback_filter(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Filter each raw feed to its 90-day lookback range and report kept and dropped row counts."""
    raw_feeds = read_raw_feeds(spark, data_dir)
    lookback_ranges = feeds.get_lookback_ranges(as_of)
    ingest.trim_feeds_to_horizons(
        raw_feeds, lookback_ranges, create_scratch_dir(spark, "lookback")
    )
    return feeds.build_time_range_report(raw_feeds, lookback_ranges)


def carbon_complete_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean carbon intensity for each hour that has all four quarter-hour readings."""
    return alignment.aggregate_complete_carbon_hours(
        read_table(spark, data_dir, "raw_carbon_intensity")
    )


def feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise, per zone, the overlap of the four feeds and the hours dropped by joins and validation."""
    return alignment.summarise_feed_overlap(read_raw_feeds(spark, data_dir))


def quarantined_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours that are complete in all four feeds but fail validation, with the rules they violate."""
    complete_hours_df = alignment.filter_complete_hours(
        alignment.align_feeds(read_raw_feeds(spark, data_dir))
    )
    return complete_hours_df.dropna(subset="reason").select(
        ZONE, TIME, "complete_rows", "reason"
    )


def _read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_payloads")


def _read_latest_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    return generation.get_latest_revisions(
        read_table(spark, data_dir, "generation_readings")
    )


def _read_decoded_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    decoded_df = payloads.decode_payloads(_read_payloads(spark, data_dir), [feed])
    return write_with_quarantine(
        decoded_df, create_scratch_dir(spark, feed), "decoded_payloads"
    ).accepted
