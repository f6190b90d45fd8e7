import re

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from loadshift import cli
from loadshift.sources.catalog import create_scratch_table
from loadshift.sources.csv_files import REQUIRED_EXTRACT_COLUMNS
from tests import rows as r


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda _name: spark)

    def run_cli(*arguments: str) -> str:
        cli.main(arguments)
        return capsys.readouterr().out

    return run_cli


def test_load_upsert_and_query_table(spark, run, folder):
    staged = {
        "hourly_staging": [
            r.make_staged_row(1, 0, price=0.5),
            r.make_staged_row(2, 5000, price=0.25),
        ]
    }
    for name, rows in (r.make_raw_hour(0) | staged).items():
        r.write_table(f"{folder}/{name}.parquet", name, rows)
    table = create_scratch_table(spark)
    common_args = (
        "--data",
        folder,
        "--output",
        folder,
        "--warehouse",
        table.warehouse_dir,
        "--database",
        table.database,
    )

    assert "Loaded 1 hours" in run("load", *common_args)
    assert "now has 2 hours" in run("upsert", *common_args)
    assert "0.75" in run(
        "sql", "SELECT sum(avg_price) FROM vw_daily_summary_utc", *common_args
    )


def test_advise_reads_exported_extract(run, sample_dir, folder):
    assert "rows" in run("export", "--data", sample_dir, "--output", folder)
    assert "Lowest carbon" in run(
        "advise", "--extract", f"{folder}/dashboard_extract", "--priority", "all"
    )


def test_advise_applies_options_to_extract_without_zone_column(run, tmp_path):
    metrics = {0: "0.3,0.5,100", 1: "0.2,0.5,200", 2: "0.1,0.5,300"}
    lines = (
        f"2024-06-03 0{n}:00:00,2024-06-03 0{n}:00:00,2024-06-03,{n},{values},0,0,0"
        for n, values in metrics.items()
    )
    extract_path = tmp_path / "extract.csv"
    extract_path.write_text("\n".join([",".join(REQUIRED_EXTRACT_COLUMNS), *lines]))
    advise_args = (
        "advise",
        "--extract",
        str(extract_path),
        "--window-hours",
        "2",
        "--priority",
    )

    assert "01:00–03:00" in run(*advise_args, "Lowest cost")
    assert re.search(
        "NL.*00:00–02:00", run(*advise_args, "Lowest carbon", "--zone", "NL")
    )


def test_chart_respects_time_zone_option(run, folder):
    r.write_table(f"{folder}/hourly_data.parquet", "hourly_data", [r.hour(0)])
    assert "09:00–10:00" in run(
        "hours", "--data", folder, "--window-hours", "1", "--time-zone", "Asia/Tokyo"
    )


def test_late_arriving_stale_correction_does_not_change_table_or_summary(
    spark, run, folder
):
    table = create_scratch_table(spark)
    table.replace(r.table(spark, "hourly_data", [r.hour(0)]))
    for received in (9, 8):
        data_dir = f"{folder}/{received}"
        staged_row = r.make_staged_row(
            10 - received, 0, received=received, price=float(received)
        )
        r.write_table(
            f"{data_dir}/hourly_staging.parquet", "hourly_staging", [staged_row]
        )
        common_args = (
            "--data",
            data_dir,
            "--output",
            folder,
            "--warehouse",
            table.warehouse_dir,
            "--database",
            table.database,
        )
        run("upsert", *common_args)
        run("refresh", *common_args)
    summary_df = spark.read.parquet(f"{folder}/daily_summary")
    assert (
        r.values(table.read(), "electricity_price")
        == r.values(summary_df, "avg_price")
        == [9]
    )


def test_hourly_data_round_trips_through_jdbc(spark, run, folder, monkeypatch):
    """Spark's JDBC reader and writer are patched to use a temp view instead of a real database."""

    def fake_jdbc_write(writer, _url, table, *_options) -> None:
        spark.createDataFrame(
            writer._df.collect(), writer._df.schema
        ).createOrReplaceTempView(table)

    monkeypatch.setattr(DataFrameWriter, "jdbc", fake_jdbc_write)
    monkeypatch.setattr(
        DataFrameReader,
        "jdbc",
        lambda _reader, _url, table, **_: spark.sql(f"SELECT * FROM {table}"),
    )
    for name, rows in r.make_raw_hour(0).items():
        r.write_table(f"{folder}/{name}.parquet", name, rows)
    jdbc_args = ("--jdbc-url", "jdbc:none", "--jdbc-table", "remote_hours")

    assert "Loaded 1 hours" in run(
        "load", "--data", folder, "--output", folder, *jdbc_args
    )
    assert "02:00–03:00" in run("hours", "--window-hours", "1", *jdbc_args)


@pytest.mark.parametrize(
    ("arguments", "written"),
    [
        (["ingest"], "raw_generation"),
        (["trim", "--as-of", "2024-06-04T00:00+02:00"], "trimmed_feeds/raw_prices"),
        (["gate"], "rejected_batches"),
        (["chart"], "recommended_hours"),
        (["plans"], "priced_plans"),
        (["impact"], "paired_means"),
        (["standardize"], "feature_scaling"),
        (["diagnose"], "first_test_week"),
    ],
)
def test_job_writes_to_output_directory(run, awkward_dir, tmp_path, arguments, written):
    run(*arguments, "--data", awkward_dir, "--output", str(tmp_path))
    assert (tmp_path / written).is_dir()
    assert (tmp_path / f"{arguments[0]}_result").is_dir()


def test_query_prints_and_writes_result(spark, run, awkward_dir, folder):
    assert "duplicate_count" in run(
        "query", "duplicate_hours", "--data", awkward_dir, "--output", folder
    )
    assert spark.read.parquet(f"{folder}/duplicate_hours_result").count() == 2


def test_stream_processes_available_data_and_terminates(run, folder):
    r.write_table(
        f"{folder}/hourly_data.parquet/monday.parquet",
        "hourly_data",
        map(r.hour, (0, 2, 5)),
    )
    assert "holds 2 rows" in run("stream", "gaps", "--data", folder, "--output", folder)


def test_failures_exit_with_error_message(run, awkward_dir):
    with pytest.raises(SystemExit, match="carbon_nonnegative .1 rows., not_null"):
        run("check", "--strict", "--data", awkward_dir)
    with pytest.raises(SystemExit, match="needs --output"):
        run("explore", "--data", awkward_dir)
