"""Check that jobs shuffle their large inputs only once, into partitions of bounded size."""

import re

from pyspark.sql import DataFrameWriter

from loadshift.operators.relational import ROWS_PER_TASK_SETTING
from loadshift.plans import ingest
from loadshift.plans.corrections import init_corrected_table
from loadshift.queries.models import recommendation_confidence
from loadshift.streaming.feeds import GenerationMix
from loadshift.streaming.hours import HourlyUpsert
from tests import rows as r
from tests.comparison import get_physical_plan

READINGS = [
    r.make_reading(hour, production_type, 1.0)
    for hour in range(25)
    for production_type in ("Solar", "Nuclear")
]


def shuffles(df) -> list[str]:
    """Return the keys and partition count of each hash shuffle, starting with the last shuffle."""
    exchanges = re.findall(
        r"Exchange hashpartitioning\((.*?)\), [A-Z]", get_physical_plan(df)
    )
    return [re.sub(r"#\d+L?", "", exchange) for exchange in exchanges]


def test_generation_mix_shuffles_stored_readings_once(spark, folder, setting):
    setting(ROWS_PER_TASK_SETTING, 5)
    job = GenerationMix(spark, folder)
    affected_partitions = job.state.append_once(
        job.summarize(r.table(spark, "generation_readings", READINGS)), 0
    )
    mix_df = job.derive(
        job.combine(
            job.summaries_for(
                affected_partitions, job.state.read_batch(affected_partitions, 0)
            )
        )
    )
    readings_shuffle, changed_hours_shuffle, *_ = shuffles(mix_df)

    assert readings_shuffle == changed_hours_shuffle == "zone_code, timestamp_utc, 10"
    assert r.values(mix_df, "total_generation") == [2] * 25


def test_resampling_partition_count_scales_with_row_count(spark, folder, setting):
    setting(ROWS_PER_TASK_SETTING, 24)
    for zone_count in (2, 12):
        hourly_rows = [
            r.hour(hour, zone=f"A-{zone}")
            for zone in range(zone_count)
            for hour in range(24)
        ]
        r.write_table(
            f"{folder}/{zone_count}/hourly_data.parquet", "hourly_data", hourly_rows
        )
        assert shuffles(recommendation_confidence(spark, f"{folder}/{zone_count}")) == [
            f"zone_code, {zone_count}"
        ]


def test_upsert_shuffles_stored_rows_once(spark, folder, setting, monkeypatch):
    def record_shuffles_and_write(writer, *args):
        shuffles_per_write.append(shuffles(writer._df))
        original_write(writer, *args)

    setting(ROWS_PER_TASK_SETTING, 10)
    history_df = r.table(
        spark,
        "hourly_data",
        [r.hour(hour, zone=f"A-{zone}") for zone in range(7) for hour in range(4)],
    )
    job = HourlyUpsert(spark, folder, init_corrected_table(spark, history_df, folder))
    shuffles_per_write = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", record_shuffles_and_write)
    job.apply(
        r.table(
            spark,
            "hourly_staging",
            [r.make_staged_row(n, 0, zone=f"A-{n % 7}") for n in range(14)],
        ),
        0,
    )

    assert shuffles_per_write[-1] == ["_slice, 5", "zone_code, timestamp_utc, 8"]
    assert r.values(job.result(), "staged_id") == [None] * 21 + list(range(7, 14))


def test_generation_ingestion_shuffles_once(spark, folder, setting, monkeypatch):
    setting(ROWS_PER_TASK_SETTING, 5)
    written_feeds = {}
    monkeypatch.setattr(
        ingest, "write_feed", lambda df, _, feed: written_feeds.update({feed: df})
    )
    ingest.ingest_feeds(
        r.table(spark, "feed_payloads", []),
        r.table(spark, "generation_readings", READINGS),
        folder,
    )
    assert shuffles(written_feeds["generation"]) == ["zone_code, reading_time, 10"]
