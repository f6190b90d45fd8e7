from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter, SparkSession

from loadshift.errors import ConstraintError, SchemaError, ReconciliationError
from loadshift.operators.alignment import align_feeds
from loadshift.plans import views
from loadshift.plans.ingest import write_feeds
from loadshift.queries import dashboard_sql
from loadshift.schemas import CARBON, HOUR_KEY, HOURLY_SCHEMA, PRICE, TIME
from loadshift.sources import csv_files, files
from loadshift.sources.batches import read_batches
from loadshift.sources.catalog import (
    HourlyTable,
    drop_scratch_databases,
    list_objects,
    create_scratch_table,
)
from loadshift.sources.jdbc import DatabaseTable
from loadshift.sources.partitioned import (
    PERIOD_SETTING,
    ZONE_BUCKETS_SETTING,
    PartitionedTable,
    get_period_partitioning,
    get_zone_partitioning,
)
from loadshift.sources.tables import read_hourly
from tests import rows as r
from tests.comparison import assert_same_rows, get_physical_plan, run_sql
from tests.failures import Stop, fail_once
from tests.rows import NAN, at

HOURS_PER_YEAR = 24 * 365


def hours(spark, *times: int, **overrides):
    return r.table(
        spark, "hourly_data", (r.hour(offset, **overrides) for offset in times)
    )


def list_data_files(path: str) -> set[Path]:
    return {
        file
        for file in Path(path).rglob("*.parquet")
        if not {"_staging", "_replaced"} & set(file.parts)
    }


@pytest.fixture
def partitioned(spark, folder) -> PartitionedTable:
    table = PartitionedTable(
        spark, folder, HOURLY_SCHEMA, get_period_partitioning(spark)
    )
    table.seed(lambda: hours(spark, 0, 1, HOURS_PER_YEAR))
    return table


def test_upsert_does_not_rewrite_unaffected_partitions(spark, partitioned):
    files_before = list_data_files(partitioned.path)
    partitioned.upsert(hours(spark, 1, 2, price=9.0), HOUR_KEY)
    partitioned.seed(lambda: hours(spark, 0, 1, HOURS_PER_YEAR))

    assert r.values(partitioned.read(), TIME, PRICE) == [
        (at(0), 0.1),
        (at(1), 9),
        (at(2), 9),
        (at(HOURS_PER_YEAR), 0.1),
    ]
    assert len(files_before & list_data_files(partitioned.path)) == 1
    assert spark.read.parquet(partitioned.path).count() == 4


@pytest.mark.parametrize("step", ["move", "delete_own"])
def test_partition_is_recovered_after_interrupted_overwrite(
    spark, partitioned, monkeypatch, step
):
    if step == "delete_own":
        partitioned.upsert(hours(spark, 0), HOUR_KEY)
    fail_once(monkeypatch, files, step, after=True)
    with pytest.raises(Stop):
        partitioned.upsert(hours(spark, 1, price=9.0), HOUR_KEY)
    assert r.values(partitioned.read(), TIME) == [at(HOURS_PER_YEAR)]

    partitioned.upsert(hours(spark, 2), HOUR_KEY)
    partitioned.upsert(hours(spark, 3), HOUR_KEY)
    assert r.values(partitioned.read(), TIME, PRICE) == [
        (at(n), 9 if n == 1 else 0.1) for n in (0, 1, 2, 3, HOURS_PER_YEAR)
    ]


def test_update_can_empty_partition(spark, partitioned):
    partitioned.update(partitioned.partitions(), lambda _: hours(spark, 5))
    assert r.values(partitioned.read(), TIME) == [at(5)]


def test_upsert_writes_once_and_deletes_only_files_from_current_run(
    spark, partitioned, monkeypatch
):
    files_before = {file.name for file in list_data_files(partitioned.path)}
    writes = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter, "parquet", lambda *args: writes.append(original_write(*args))
    )
    for price in (1.0, 2.0):
        partitioned.upsert(hours(spark, 1, price=price), HOUR_KEY)
    all_files = [file.name for file in Path(partitioned.path).rglob("*.parquet")]
    assert (len(writes), len(all_files)) == (2, 3)
    assert sum(name in files_before for name in all_files) == 2


def test_reopened_table_keeps_original_partitioning(spark, partitioned, setting):
    table = create_scratch_table(spark)
    table.create_if_absent()
    setting(PERIOD_SETTING, 3)
    setting(ZONE_BUCKETS_SETTING, 9)
    reopened = PartitionedTable(
        spark, partitioned.path, HOURLY_SCHEMA, get_period_partitioning(spark)
    )
    reopened.upsert(hours(spark, 1, price=9.0), HOUR_KEY)

    assert (
        reopened.partitioning
        == table.storage().partitioning
        == partitioned.partitioning
        != get_period_partitioning(spark)
    )
    assert r.values(reopened.read(), PRICE) == [0.1, 0.1, 9]
    with pytest.raises(SchemaError, match="zone_bucket_of_9"):
        PartitionedTable(
            spark, partitioned.path, HOURLY_SCHEMA, get_zone_partitioning(spark)
        )


@pytest.mark.parametrize("statement", ["CREATE TABLE", "DROP TABLE", "ALTER TABLE"])
def test_catalog_failure_during_load_preserves_existing_rows(
    spark, monkeypatch, statement
):
    table = create_scratch_table(spark)
    original_sql = SparkSession.sql
    table.replace(hours(spark, 0))

    def fail_on_statement(session, sql_text: str):
        if not sql_text.startswith(statement):
            return original_sql(session, sql_text)
        monkeypatch.setattr(SparkSession, "sql", original_sql)
        raise Stop(statement)

    monkeypatch.setattr(SparkSession, "sql", fail_on_statement)
    with pytest.raises(Stop):
        table.replace(hours(spark, 6))
    reregistered_table = HourlyTable(
        spark, table.warehouse_dir, f"{table.database}_again"
    )
    reregistered_table.create_if_absent()
    assert (
        r.values(table.read(), TIME)
        == r.values(reregistered_table.read(), TIME)
        == [at(0)]
    )
    assert r.values(list_objects(spark, table.database), "name") == ["hourly_data"]


def test_scratch_databases_are_dropped(spark):
    table = create_scratch_table(spark)
    table.create_if_absent()
    drop_scratch_databases()
    assert not spark.catalog.databaseExists(table.database)


def test_failed_load_preserves_existing_rows(spark, monkeypatch):
    table = create_scratch_table(spark)
    assert table.replace(hours(spark, 0, HOURS_PER_YEAR)) == 2

    with pytest.raises(ConstraintError) as exc_info:
        table.replace(hours(spark, 5, 5, renewable_share=1.5, wind_speed=NAN))
    assert exc_info.value.violations == {
        "unique_hour": 1,
        "not_null": 2,
        "share_range": 2,
    }
    fail_once(monkeypatch, PartitionedTable, "write", after=True)
    with pytest.raises(Stop):
        table.replace(hours(spark, 6))

    reregistered_table = HourlyTable(
        spark, table.warehouse_dir, f"{table.database}_again"
    )
    reregistered_table.create_if_absent()
    assert (
        r.values(table.read(), TIME)
        == r.values(reregistered_table.read(), TIME)
        == [at(0), at(HOURS_PER_YEAR)]
    )
    table.replace(hours(spark, 7))
    assert r.values(table.read(), TIME) == [at(7)]


def test_migration_adds_carbon_column_idempotently_and_preserves_rows(spark):
    table = create_scratch_table(spark)
    table.create_if_absent(
        {name: dtype for name, dtype in HOURLY_SCHEMA.items() if name != CARBON}
    )
    table.append(hours(spark, 0))

    assert [table.migrate(), table.migrate()] == [True, False]
    table.append(hours(spark, 1))
    assert table.read().columns == list(HOURLY_SCHEMA)
    assert r.values(table.read(), TIME, CARBON, "wind_speed") == [
        (at(0), None, 10),
        (at(1), 300, 10),
    ]


def test_views_are_listed_and_reflect_table_updates(spark, awkward_dir):
    table = create_scratch_table(spark)
    table.replace(hours(spark, 0))
    views.publish_views(table)
    views.publish_views(table)
    table.replace(read_hourly(spark, awkward_dir))

    sql_by_view = {
        views.THRESHOLDS_VIEW: dashboard_sql.QUARTILE_THRESHOLDS,
        views.DAILY_VIEW: dashboard_sql.DAILY_SUMMARY_UTC,
        views.DASHBOARD_VIEW: dashboard_sql.HOURLY_DASHBOARD,
        views.HOUR_OF_DAY_VIEW: dashboard_sql.HOURLY_SUMMARY_UTC,
    }
    catalog_objects = [
        tuple(row) for row in list_objects(spark, table.database).collect()
    ]
    assert catalog_objects == [
        ("hourly_data", "TABLE"),
        *((view, "VIEW") for view in sql_by_view),
    ]
    for view, sql in sql_by_view.items():
        assert_same_rows(
            spark.sql(f"SELECT * FROM {table.sibling(view)}"), run_sql(sql, awkward_dir)
        )


def test_thresholds_view_is_exact_for_large_zone(spark, setting):
    setting(PERIOD_SETTING, 10_000)
    row_count = 300_002
    measure_exprs = (
        f"double(id * 7 % {row_count}) AS {name}" for name in list(HOURLY_SCHEMA)[2:]
    )
    table = create_scratch_table(spark)
    table.create_if_absent()
    timestamp_expr = f"TIMESTAMP_NTZ '1990-01-01' + INTERVAL 1 HOUR * id AS {TIME}"
    table.append(
        spark.range(row_count).selectExpr(
            "'A-1' AS zone_code", timestamp_expr, *measure_exprs
        )
    )
    views.publish_views(table)
    assert tuple(spark.table(table.sibling(views.THRESHOLDS_VIEW)).first()) == (
        "A-1",
        row_count,
        75000.25,
        75000.25,
    )


def test_thresholds_view_scans_twice_and_includes_hour_in_join_key(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    table = create_scratch_table(spark)
    table.replace(hours(spark, 0))
    views.publish_views(table)
    plan_lines = get_physical_plan(
        spark.table(table.sibling(views.THRESHOLDS_VIEW))
    ).splitlines()
    assert sum("FileScan" in line for line in plan_lines) == 2
    assert ["hour_utc" in line for line in plan_lines if "Join" in line] == [True]


def test_large_csv_file_is_split_into_multiple_partitions(spark, folder, setting):
    path = csv_files.write_csv(
        spark.range(0, 100_000, 1, 1).selectExpr("id", "'a\\nb' AS text"),
        folder,
        "rows",
    )
    setting("spark.sql.files.maxPartitionBytes", "200k")
    df = csv_files.read_csv(spark, path, {"id": "bigint", "text": "string"})
    assert df.rdd.getNumPartitions() > 4
    assert r.values(df.groupBy("text").count(), "text", "count") == [("a\nb", 100_000)]


def test_feed_csv_round_trip_is_lossless(spark, folder):
    # The malformed text is synthetic test data.
    edge_case_rows = [
        r.raw('x,"y"\nz\r␛n', " a\\b ", electricity_price=0.1 + 0.2),
        r.raw(None, "", electricity_price=-5e-324),
    ]
    feeds = r.make_raw_feeds(
        spark,
        r.make_raw_hour(0, zone="#1")
        | {"raw_prices": edge_case_rows, "raw_weather": []},
    )
    write_feeds(feeds, folder)
    write_feeds(feeds, folder)
    for name, df in csv_files.read_feeds(spark, folder).items():
        assert_same_rows(df, feeds[name], tolerance=0)


def test_feed_with_mismatched_header_is_rejected(spark, folder):
    weather_df = r.make_raw_feeds(spark, r.make_raw_hour(0))["weather"]
    csv_files.write_feed(
        weather_df.select("zone_code", "time_text", "solar_radiation", "wind_speed"),
        folder,
        "weather",
    )
    with pytest.raises(SchemaError, match="expected"):
        csv_files.read_feed(spark, folder, "weather")


def test_read_zone_feeds_adds_zone_code(spark, tmp_path):
    timestamps = [f"2024-06-03 00:{minute:02d}:00+00:00" for minute in (0, 15, 30, 45)]
    lines_by_file = {
        "raw_prices": ["timestamp,electricity_price", f"{timestamps[0]},0.1"],
        "raw_weather": ["timestamp,wind_speed,solar_radiation", f"{timestamps[0]},3,0"],
        "raw_generation": [
            "timestamp,Fossil Gas,Wind Offshore,Other renewable",
            f"{timestamps[1]},60,20,",
        ],
        "raw_carbon_intensity": [
            f"timestamp,{CARBON}",
            *(f"{timestamp},300" for timestamp in timestamps),
        ],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(lines))
    aligned_df = align_feeds(csv_files.read_zone_feeds(spark, str(tmp_path), "NL"))
    assert r.values(aligned_df, *HOUR_KEY, "renewable_share", "complete_rows") == [
        ("NL", at(0), 0.25, 1)
    ]


def test_read_extract_raises_on_missing_path_or_columns(spark, folder):
    with pytest.raises(FileNotFoundError, match="nothing_here"):
        csv_files.read_extract(spark, f"{folder}/nothing_here")
    missing_columns = "date_local, hour_local, is_cheap, is_cheap_and_low_carbon, is_low_carbon, timestamp_local"
    with pytest.raises(SchemaError, match=missing_columns):
        csv_files.read_extract(
            spark, csv_files.write_csv(hours(spark, 0), folder, "extract")
        )


@pytest.mark.parametrize(
    "layout",
    [None, {"a": "double", "b": "double", "day": "int"}],
    ids=["found", "declared"],
)
def test_batches_are_unioned_by_column_name(spark, tmp_path, layout):
    for day, columns in {1: {"a": [1.0, 1.0]}, 2: {"b": [2.0], "a": [NAN]}}.items():
        (tmp_path / f"day={day}").mkdir()
        pq.write_table(pa.table(columns), tmp_path / f"day={day}" / "rows.parquet")
    unioned_df = read_batches(spark, str(tmp_path), layout)
    assert r.values(unioned_df, "day", "a", "b") == [
        (1, 1, None),
        (1, 1, None),
        (2, None, 2),
    ]


@pytest.mark.parametrize("connections", [1, 4])
def test_partitioned_jdbc_read_returns_each_row_once(spark, monkeypatch, connections):
    """Spark's JDBC reader is mocked, so no database is needed."""
    stored_df = hours(spark, *range(-5, 15))

    def mock_jdbc_read(_reader, _url, _table, predicates, properties):
        assert properties["preferTimestampNTZ"] == "true"
        assert len(predicates) == connections
        return stored_df.selectExpr(
            "*", f"explode(array({', '.join(predicates)})) AS is_in_slice"
        ).where("is_in_slice")

    monkeypatch.setattr(DataFrameReader, "jdbc", mock_jdbc_read)
    assert_same_rows(
        DatabaseTable("jdbc:none", connections=connections).read(spark, at(0), at(8)),
        stored_df,
    )


def test_jdbc_replace_validates_before_writing_and_reconciles_row_count(
    spark, monkeypatch
):
    """The mocked database always reports a row count of one."""
    writes = []
    monkeypatch.setattr(
        DataFrameWriter, "jdbc", lambda _writer, *args: writes.append(args)
    )
    monkeypatch.setattr(
        DataFrameReader, "jdbc", lambda *_args, **_kwargs: spark.range(1, 2)
    )
    with pytest.raises(ConstraintError):
        DatabaseTable("jdbc:none").replace(hours(spark, 0, carbon=-1.0))
    assert DatabaseTable("jdbc:none").replace(hours(spark, 0)) == 1
    assert [(mode, options["truncate"]) for _, _, mode, options in writes] == [
        ("overwrite", "true")
    ]
    with pytest.raises(ReconciliationError, match="Wrote 2"):
        DatabaseTable("jdbc:none").replace(hours(spark, 0, 1))
