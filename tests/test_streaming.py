"""Jobs are restarted each time new input lands, so each test also covers resuming from a checkpoint."""

from collections.abc import Callable
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from loadshift.operators.alignment import build_partial_aggregates
from loadshift.plans.corrections import init_corrected_table
from loadshift.schemas import CARBON, PRICE, RAW_FEED_TABLES, TIME
from loadshift.sources.partitioned import PERIOD_SETTING
from loadshift.streaming.feeds import (
    CarbonHours,
    GenerationMix,
    HourlyFeedJoin,
    PayloadIngest,
)
from loadshift.streaming.hours import (
    BestWindows,
    GapMonitor,
    HourAdvice,
    HourlyUpsert,
    LiveForecast,
    RollingPrices,
)
from loadshift.streaming.inputs import (
    BATCH_BYTES_SETTING,
    backfill,
    read_parquet_stream,
)
from loadshift.streaming.job import StreamJob
from tests import rows as r
from tests.failures import fail_once
from tests.rows import at, to_iso


@pytest.fixture
def land(spark, folder) -> Callable[[str, list[dict]], DataFrame]:
    """Provide a function that writes rows to a table's landing directory and returns a stream over it."""
    file_ids = count()

    def write_landing_file(table: str, rows: list[dict]) -> DataFrame:
        r.write_table(f"{folder}/landing/{table}/{next(file_ids)}.parquet", table, rows)
        return read_parquet_stream(
            spark, f"{folder}/landing/{table}", table, files_per_batch=1
        )

    return write_landing_file


def stop_and_resume(job: StreamJob, stream_df: DataFrame) -> DataFrame:
    with pytest.raises(StreamingQueryException, match="Stop"):
        job.catch_up(stream_df)
    return job.catch_up(stream_df)


def test_older_fetch_does_not_overwrite_newer_reading(spark, folder, land):
    job = PayloadIngest(spark, folder)
    job.catch_up(
        land(
            "feed_payloads",
            [r.make_payload(1, "prices", r.make_price_body((to_iso(0), 2)), fetched=5)],
        )
    )
    older_payload = r.make_payload(
        2, "prices", r.make_price_body((to_iso(0), 1), (to_iso(1), 1)), fetched=4
    )
    readings_df = job.catch_up(
        land(
            "feed_payloads",
            [older_payload, r.make_payload(3, "prices", None, fetched=9)],
        )
    )

    assert r.values(readings_df, TIME, "reading_value", "payload_id") == [
        (at(0), 2, 1),
        (at(1), 1, 2),
    ]
    assert r.values(
        spark.read.parquet(f"{folder}/quarantine"), "payload_id", "reason"
    ) == [(3, "not_json")]


def test_replayed_batch_counts_late_readings_once(spark, folder, land, monkeypatch):
    readings = [
        r.make_reading(0, "Solar", value, fetched)
        for value, fetched in ((1.0, 1), (2.0, 48), (3.0, 49))
    ]
    fail_once(monkeypatch, GenerationMix, "apply", after=True)
    mix_df = stop_and_resume(
        GenerationMix(spark, folder), land("generation_readings", readings)
    )

    assert r.values(mix_df, "total_generation", "late_rows") == [(2, 1)]
    assert r.values(spark.read.parquet(f"{folder}/late_readings"), "value_mw") == [3]


def test_redelivered_carbon_readings_are_deduplicated(spark, folder, land):
    job = CarbonHours(spark, folder)
    first, *others = r.make_raw_hour(0)["raw_carbon_intensity"]
    assert r.values(
        job.catch_up(land("raw_carbon_intensity", others)), "reading_count", CARBON
    ) == [(3, None)]
    rows_with_duplicates = [
        first,
        first | {"time_text": "2024-06-03 02:00+02:00"},
        *others,
    ]
    assert r.values(
        job.catch_up(land("raw_carbon_intensity", rows_with_duplicates)),
        "reading_count",
        CARBON,
    ) == [(4, 300)]


def test_hour_is_emitted_when_all_feeds_arrive_and_retracted_on_duplicate_price(
    spark, folder, land
):
    def ingest_rows(tables: dict[str, list[dict]]) -> list:
        streams = {
            feed: land(table, tables.get(table, []))
            for feed, table in RAW_FEED_TABLES.items()
        }
        return r.values(
            HourlyFeedJoin(spark, folder).catch_up(build_partial_aggregates(streams)),
            TIME,
        )

    raw_feeds = r.make_raw_hour(0)
    price_feed = {"raw_prices": raw_feeds.pop("raw_prices")}
    assert [
        ingest_rows(raw_feeds),
        ingest_rows(price_feed),
        ingest_rows(price_feed),
    ] == [[], [at(0)], []]


def test_corrections_apply_once_in_received_order(spark, folder, land, monkeypatch):
    def create_job() -> HourlyUpsert:
        history_df = r.table(spark, "hourly_data", [r.hour(0), r.hour(1)])
        return HourlyUpsert(
            spark, folder, init_corrected_table(spark, history_df, folder)
        )

    fail_once(monkeypatch, HourlyUpsert, "apply", after=True)
    stop_and_resume(
        create_job(),
        land(
            "hourly_staging",
            [
                r.make_staged_row(1, 0, received=9, price=9.0),
                r.make_staged_row(2, 1, carbon=-1.0),
            ],
        ),
    )
    stored_df = create_job().catch_up(
        land("hourly_staging", [r.make_staged_row(3, 0, received=8, price=8.0)])
    )

    assert r.values(stored_df, TIME, PRICE, "staged_id") == [
        (at(0), 9, 1),
        (at(1), 0.1, None),
    ]
    assert r.values(spark.read.parquet(f"{folder}/quarantine"), "staged_id") == [2]


def test_advice_keeps_initial_thresholds_across_restarts(spark, folder, land):
    for staged_id, historical_price in enumerate((0.5, 0.0)):
        history_df = r.table(
            spark, "hourly_data", [r.hour(0, price=historical_price, carbon=1.0)]
        )
        advice_df = HourAdvice(spark, folder, history_df).catch_up(
            land("hourly_staging", [r.make_staged_row(staged_id, 1)])
        )
    assert r.values(advice_df, "staged_id", "status") == [
        (0, "Mixed conditions"),
        (1, "Mixed conditions"),
    ]


def test_backfilled_hours_split_and_close_a_gap(spark, folder, land):
    def ingest_hours(hours) -> list:
        gaps_df = GapMonitor(spark, folder).catch_up(
            land("hourly_data", [r.hour(n) for n in hours])
        )
        return r.values(gaps_df, "gap_start", "missing_hours")

    assert ingest_hours([0, 200]) == [(at(1), 199)]
    assert ingest_hours([100]) == [(at(1), 99), (at(101), 99)]
    assert ingest_hours(range(200)) == []


def test_new_hour_does_not_rewrite_unaffected_periods_or_buckets(
    spark, folder, land, setting
):
    def list_stored_files() -> set[Path]:
        return {
            file
            for table in (job.state, job.output)
            for file in Path(table.path).glob("period*/**/*.parquet")
        }

    setting(PERIOD_SETTING, 1)
    job = GapMonitor(spark, folder)
    job.catch_up(
        land(
            "hourly_data",
            [r.hour(n, zone=f"A-{zone}") for n in (23, 24, 100) for zone in range(8)],
        )
    )
    files_before = list_stored_files()
    gaps_df = job.catch_up(land("hourly_data", [r.hour(30)]))

    assert len(job.output.partitions()) > 3
    assert (
        len(
            {
                part
                for file in files_before ^ list_stored_files()
                for part in file.parts
                if part.startswith("period")
            }
        )
        == 1
    )
    assert r.values(
        gaps_df.where("zone_code = 'A-1'"), "gap_start", "missing_hours"
    ) == [(at(25), 5), (at(31), 69)]
    assert gaps_df.count() == 9


def test_late_arriving_hour_completes_features_in_next_period(
    spark, folder, land, setting
):
    setting(PERIOD_SETTING, 1)
    job = RollingPrices(spark, folder)
    before_df = job.catch_up(
        land("hourly_data", [r.hour(n, price=n) for n in range(80) if n != 40])
    )
    assert r.values(before_df, "price_lag_1") == [*range(23, 40), *range(64, 80)]
    after_df = job.catch_up(land("hourly_data", [r.hour(40, price=40)]))
    assert r.values(after_df, "price_lag_1", "price_rolling_mean_24") == [
        (n, n - 11.5) for n in range(23, 80)
    ]


@pytest.mark.parametrize(
    ("owner", "step", "after"),
    [
        ("state", "_write", True),
        ("output", "_publish", False),
        ("state", "_publish", False),
        ("job", "apply", True),
    ],
    ids=["after appending", "while publishing", "while compacting", "after compacting"],
)
def test_running_sums_recover_after_failure(
    spark, folder, land, monkeypatch, owner, step, after
):
    job = BestWindows(spark, folder)
    job.compact_after = 1
    land("hourly_data", [r.hour(n, price=1.0) for n in range(4)])
    fail_once(monkeypatch, getattr(job, owner, job), step, after)
    windows_df = stop_and_resume(
        job, land("hourly_data", [r.hour(24 + n, price=2.0) for n in range(4)])
    )

    assert (
        r.values(windows_df, "window_label", "avg_price", "observed_hours")
        == [("02:00–06:00", 1.5, 8)] * 2
    )
    assert job.state.read().count() == 4


def test_backfill_runs_in_multiple_batches_and_is_not_reprocessed(
    spark, awkward_dir, folder
):
    for _ in range(2):
        GapMonitor(spark, folder).catch_up(
            backfill(spark, awkward_dir, "hourly_data", folder)
        )
        assert len(list(Path(folder, "progress", "commits").glob("[0-9]*"))) == 3


def test_backfill_streams_multi_file_table_without_copying(spark, folder):
    for hour in range(0, 12, 2):
        r.write_table(
            f"{folder}/hourly_data.parquet/{hour}.parquet",
            "hourly_data",
            [r.hour(hour)],
        )
    gaps_df = GapMonitor(spark, folder).catch_up(
        backfill(spark, folder, "hourly_data", folder, batches=2)
    )
    assert gaps_df.count() == 5
    assert not Path(folder, "backfill").exists()


def test_backfill_batches_are_split_by_byte_limit(spark, folder, setting):
    setting(BATCH_BYTES_SETTING, 100)
    for hour in range(3):
        r.write_table(
            f"{folder}/hourly_data.parquet/{hour}.parquet",
            "hourly_data",
            [r.hour(hour)],
        )
    GapMonitor(spark, folder).catch_up(
        backfill(spark, folder, "hourly_data", folder, batches=1)
    )
    assert len(list(Path(folder, "progress", "commits").glob("[0-9]*"))) == 3


def test_affected_days_are_computed_once_per_batch(spark, folder, land, monkeypatch):
    job = RollingPrices(spark, folder)
    rows_read = spark.sparkContext.accumulator(0)
    original_read_batch = job.state.read_batch

    @F.udf("string")
    def count_reads(zone):
        rows_read.add(1)
        return zone

    zone_col = count_reads.asNondeterministic()("zone_code")
    monkeypatch.setattr(
        job.state,
        "read_batch",
        lambda *args: original_read_batch(*args).withColumn("zone_code", zone_col),
    )
    assert (
        job.catch_up(
            land("hourly_data", [r.hour(n, price=n) for n in range(60)])
        ).count()
        == 37
    )
    assert rows_read.value == 60
