"""Tests for batch job outputs, failure recovery and idempotency."""

from datetime import timezone
from pathlib import Path

import pytest

from loadshift.errors import ConstraintError
from loadshift.operators.alignment import align_feeds
from loadshift.operators.feeds import TimeRange
from loadshift.operators.generation import RENEWABLE_KEYWORDS
from loadshift.plans import corrections, ingest, load
from loadshift.plans.chain import RecommendationPipeline
from loadshift.plans.report import explore
from loadshift.queries import storage_sql
from loadshift.schemas import RAW_FEED_TABLES
from loadshift.sources.catalog import create_scratch_table
from loadshift.sources.csv_files import read_feed
from loadshift.sources.tables import read_hourly, read_table
from tests import rows as r
from tests.comparison import assert_same_rows, run_sql
from tests.failures import Stop, fail_once
from tests.rows import at, to_iso


def test_load_quarantines_invalid_rows_with_reasons(spark, folder):
    invalid_rows = {
        "raw_prices": [
            r.raw(1, electricity_price=0.7),
            *[r.raw("soon", electricity_price=0.5)] * 2,
        ]
    }
    feeds = r.make_raw_feeds(
        spark,
        r.merged(
            r.make_raw_hour(0),
            r.make_raw_hour(1),
            r.make_raw_hour(2, carbon=-1.0),
            invalid_rows,
        ),
    )

    assert load.load_hourly_table(feeds, create_scratch_table(spark), folder) == 1
    quarantined_df = spark.read.parquet(f"{folder}/aligned_hours/outcome=quarantined")
    assert r.values(
        quarantined_df, "timestamp_utc", "reason", "copies", "unreadable_row"
    ) == [
        (
            None,
            "unreadable_time",
            2,
            '{"feed":"prices","time_text":"soon","electricity_price":0.5}',
        ),
        (at(1), "unique_hour", 2, None),
        (at(2), "carbon_nonnegative", 1, None),
    ]
    conflicts_df = spark.read.parquet(f"{folder}/rival_feed_rows")
    assert r.values(conflicts_df, "feed", "electricity_price") == [
        ("prices", 0.1),
        ("prices", 0.7),
        ("weather", None),
    ]


def test_interrupted_pipeline_resumes_from_incomplete_stage(
    spark, awkward_dir, folder, monkeypatch
):
    def make_pipeline() -> RecommendationPipeline:
        """Create a pipeline with a fresh database to simulate the empty catalog of a new process."""
        return RecommendationPipeline(
            spark, awkward_dir, folder, create_scratch_table(spark).database
        )

    for stage in ("ingest", "export"):
        fail_once(monkeypatch, RecommendationPipeline, stage, after=True)
        with pytest.raises(Stop, match=stage):
            make_pipeline().run("monday")
    for completed_stage in ("ingest", "load"):
        fail_once(monkeypatch, RecommendationPipeline, completed_stage)

    assert_same_rows(
        make_pipeline().run("monday"),
        run_sql(storage_sql.FEEDS_TO_RECOMMENDATION, awkward_dir),
    )
    assert "uneven_arrays" in r.values(
        spark.read.parquet(f"{folder}/decoded_payloads/outcome=quarantined"), "reason"
    )
    with pytest.raises(Stop, match="ingest"):
        make_pipeline().run("tuesday")


def test_merge_corrections_is_idempotent(spark, awkward_dir, folder):
    staged_df = read_table(spark, awkward_dir, "hourly_staging")
    for updates_df in (staged_df.where("staged_id % 2 = 1"), staged_df, staged_df):
        table = corrections.init_corrected_table(
            spark, read_hourly(spark, awkward_dir), folder
        )
        merged_df = corrections.merge_corrections(table, updates_df, folder)

    assert_same_rows(
        merged_df.drop("received_at"), run_sql(storage_sql.HOURLY_UPSERT, awkward_dir)
    )
    reasons = dict(
        r.values(
            spark.read.parquet(f"{folder}/staged_rows/outcome=quarantined"),
            "staged_id",
            "reason",
        )
    )
    assert len(reasons) == 7
    assert (reasons[11], reasons[13]) == (
        "not_null",
        "carbon_nonnegative,total_positive",
    )


def test_batch_validation_preserves_earlier_batches_without_duplicates(spark, folder):
    initial_rows = [
        r.make_staged_row(1, 0),
        r.make_staged_row(2, 1),
        r.make_staged_row(3, 0, batch_id=2),
        r.make_staged_row(4, 0, batch_id=2, carbon=-1.0),
    ]
    new_rows = [r.make_staged_row(5, 0, batch_id=3)]
    for staged_rows in (initial_rows, initial_rows, new_rows):
        corrections.validate_and_route_batches(
            r.table(spark, "hourly_staging", staged_rows), folder
        )

    assert r.values(spark.read.parquet(f"{folder}/accepted_batches"), "staged_id") == [
        1,
        2,
        5,
    ]
    rejected_df = spark.read.parquet(f"{folder}/rejected_batches")
    assert r.values(rejected_df, "staged_id", "reason") == [
        (n, "unique_hour,carbon_nonnegative") for n in (3, 4)
    ]


def test_summary_refresh_reflags_on_threshold_change_and_is_idempotent(spark, folder):
    history = [r.hour(24 * day, price=day + 1.0) for day in range(4)] + [
        r.hour(0, zone="B-1")
    ]
    staged_rows = [
        r.make_staged_row(1, 72, price=0.0),
        r.make_staged_row(2, 96, price=0.0),
    ]

    def refresh():
        tables = r.table(spark, "hourly_data", history), r.table(
            spark, "hourly_staging", staged_rows
        )
        return corrections.refresh_daily_summary(*tables, folder)

    change_kinds = [
        kind for *_, kind in r.values(refresh(), "zone_code", "date_utc", "change_kind")
    ]
    assert change_kinds == ["reflagged", "same", "same", "corrected", "new", "same"]
    snapshot = spark.read.parquet(f"{folder}/daily_summary").toArrow()
    refresh()
    assert_same_rows(
        spark.read.parquet(f"{folder}/daily_summary"), snapshot, tolerance=0
    )


def test_explore_writes_tables_only_for_valid_input(spark, folder):
    with pytest.raises(ConstraintError, match="total_positive"):
        explore(
            r.table(spark, "hourly_data", [r.hour(0, total_generation=0.0)]), folder
        )
    assert not any(Path(folder).iterdir())

    explore(r.table(spark, "hourly_data", [r.hour(0)]), folder)
    outputs = {path.name for path in Path(folder).iterdir()}
    assert outputs == {
        "hourly_profile",
        "price_by_hour",
        "price_by_weekday",
        "daily_price_trend",
        "ranked_windows",
    }


def test_ingest_supports_high_cardinality_production_types(spark, folder):
    readings_df = r.table(
        spark,
        "generation_readings",
        (r.make_reading(0, f"Type {n}", float(n)) for n in range(1001)),
    )
    ingest.ingest_feeds(r.table(spark, "feed_payloads", []), readings_df, folder)
    (ingested_row,) = read_feed(spark, folder, "generation").collect()
    assert [ingested_row[f"Type {n}"] for n in range(1001)] == list(range(1001))


def test_renewable_keywords_are_configurable(spark):
    feeds = r.make_raw_feeds(spark, r.make_raw_hour(0))
    feeds["generation"] = feeds["generation"].selectExpr(
        "zone_code", "time_text", "1D AS hydro_lake", "3D AS peat"
    )
    assert r.values(align_feeds(feeds), "renewable_share") == [0.25]
    assert r.values(align_feeds(feeds, RENEWABLE_KEYWORDS), "renewable_share") == [0]


def test_refetch_requests_count_hours_blocked_by_single_feed(spark, folder):
    quarter_hour_series = r.series(*([to_iso(n / 4), 1] for n in range(11)))
    payloads = [
        r.make_payload(
            1,
            "prices",
            r.make_price_body((to_iso(0), 1), (to_iso(1), 1), (to_iso(2.5), 1)),
        ),
        r.make_payload(2, "prices", r.make_price_body((to_iso(1), None)), fetched=1),
        r.make_payload(
            3,
            "weather",
            r.make_weather_body(
                [to_iso(n) for n in range(4)], [1] * 4, [1, 1, 1, None]
            ),
        ),
        r.make_payload(4, "carbon", [r.make_footprint(quarter_hour_series)]),
    ]
    readings_df = r.table(
        spark,
        "generation_readings",
        (r.make_reading(n + 0.5, "Solar", 1.0) for n in range(9)),
    )
    time_ranges = dict.fromkeys(
        RAW_FEED_TABLES,
        TimeRange(*(at(n).replace(tzinfo=timezone.utc) for n in (0, 4))),
    )
    requests_df = ingest.plan_refetch(
        r.table(spark, "feed_payloads", payloads), readings_df, time_ranges, folder
    )
    assert r.values(
        requests_df,
        "feed",
        "request_start",
        "request_end",
        "missing_hours",
        "blocked_hours",
    ) == [
        ("carbon", at(2), at(4), 2, 0),
        ("prices", at(1), at(4), 3, 1),
        ("weather", at(3), at(4), 1, 0),
    ]
