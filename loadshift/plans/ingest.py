"""Ingestion jobs: convert landed responses into four raw CSV feeds and plan refetch requests for gaps."""

from functools import partial

from pyspark.sql import DataFrame

from loadshift.concurrency import run_concurrently
from loadshift.operators.feeds import (
    Feeds,
    TimeRange,
    to_raw_feed,
    filter_by_time_range,
)
from loadshift.operators.generation import (
    get_latest_revisions,
    discover_type_columns,
    repartition_by_time,
    pivot_production_types,
)
from loadshift.operators.payloads import (
    FEED_MEASURES,
    decode_payloads,
    get_latest_readings,
)
from loadshift.operators.refetch import refetch_requests
from loadshift.schemas import TIME, ZONE
from loadshift.sources.csv_files import write_feed
from loadshift.sources.quarantine import write_with_quarantine
from loadshift.sources.scratch import materialize
from loadshift.sources.tables import write_result


def ingest_feeds(payloads: DataFrame, readings: DataFrame, output_dir: str) -> None:
    """Write the latest value of each reading to ``raw_prices`` and the other three feed directories.

    Rejected payloads and unparseable timestamps go to ``decoded_payloads/outcome=quarantined`` with a
    rejection reason. Each directory is fully overwritten, so a rerun leaves no partial or duplicate rows.
    """

    def ingest_payloads() -> None:
        decoded = write_with_quarantine(
            decode_payloads(payloads), output_dir, "decoded_payloads"
        ).accepted
        write_feeds(
            {
                feed: to_raw_feed(get_latest_readings(decoded, feed))
                for feed in FEED_MEASURES
            },
            output_dir,
        )

    def ingest_generation() -> None:
        pivoted = pivot_production_types(
            get_latest_revisions(repartition_by_time(readings)),
            discover_type_columns(readings),
        )
        write_feed(to_raw_feed(pivoted, "reading_time"), output_dir, "generation")

    run_concurrently(
        payloads.sparkSession,
        {"payloads": ingest_payloads, "generation": ingest_generation},
    )


def plan_refetch(
    payloads: DataFrame,
    readings: DataFrame,
    time_ranges: dict[str, TimeRange],
    output_dir: str,
) -> DataFrame:
    """Write ``refetch_requests`` for the periods in each feed's time range that the landed responses do not cover."""
    decoded = materialize(decode_payloads(payloads).where("reason IS NULL"), "decoded")
    latest_by_feed = {
        feed: get_latest_readings(decoded, feed) for feed in FEED_MEASURES
    }
    latest_by_feed["generation"] = get_latest_revisions(readings).withColumnRenamed(
        "reading_time", TIME
    )
    zones = payloads.select(ZONE).union(readings.select(ZONE))
    return write_result(
        refetch_requests(latest_by_feed, zones, time_ranges),
        output_dir,
        "refetch_requests",
    )


def write_feeds(feeds: Feeds, output_dir: str) -> None:
    """Write each raw feed to its CSV directory."""
    spark = next(iter(feeds.values())).sparkSession
    run_concurrently(
        spark,
        {name: partial(write_feed, df, output_dir, name) for name, df in feeds.items()},
    )


def trim_feeds_to_horizons(
    feeds: Feeds, time_ranges: dict[str, TimeRange], output_dir: str
) -> None:
    """Filter each raw feed to its time range and write the result."""
    write_feeds(
        {
            name: filter_by_time_range(df, time_ranges[name])
            for name, df in feeds.items()
        },
        output_dir,
    )
