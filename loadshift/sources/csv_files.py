"""CSV readers and writers for the four raw feeds and the dashboard extract."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from loadshift.concurrency import run_concurrently
from loadshift.errors import SchemaError
from loadshift.schemas import (
    CARBON,
    EXTRACT_SCHEMA,
    PRICE,
    RAW_FEED_TABLES,
    RAW_KEY_SCHEMA,
    RENEWABLE_SHARE,
    TABLES,
    TIME,
    TIME_TEXT,
    ZONE,
    ColumnTypes,
    to_ddl,
    double_columns,
    quoted,
)
from loadshift.sources import files

# Extract columns required to generate advice. All other columns are optional.
REQUIRED_EXTRACT_COLUMNS = (
    TIME,
    "timestamp_local",
    "date_local",
    "hour_local",
    PRICE,
    RENEWABLE_SHARE,
    CARBON,
    "is_cheap",
    "is_low_carbon",
    "is_cheap_and_low_carbon",
)

# Enable for external files with line breaks in quoted fields. Each file is then read by a single task.
MULTI_LINE_SETTING = "spark.loadshift.csv.multiLine"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Escape line breaks in strings so each record stays on one line and files remain splittable across tasks.
_LINE_BREAK_ESCAPES = (("␛", "␛e"), ("\n", "␛n"), ("\r", "␛r"))

_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def write_csv(rows: DataFrame, output_dir: str, name: str) -> str:
    """Write CSV with headers to ``output_dir/name``, overwriting existing output, and return the path."""
    path = f"{output_dir}/{name}"
    writer = _replace_in_string_columns(rows, _LINE_BREAK_ESCAPES).write.options(
        **_CSV_OPTIONS, timestampNTZFormat=_TIME_FORMAT
    )
    writer.mode("overwrite").csv(path)
    return path


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a CSV file or directory."""
    if not files.exists(spark, path):
        raise FileNotFoundError(
            f"There is no CSV data at {path}; run the job that writes it first"
        )
    return _reader(spark).csv(path).columns


def read_csv(spark: SparkSession, path: str, schema: ColumnTypes) -> DataFrame:
    """Read CSV with an explicit schema, failing on a header mismatch or malformed row."""
    df = (
        _reader(spark)
        .options(mode="FAILFAST", enforceSchema=False)
        .schema(to_ddl(schema))
        .csv(path)
    )
    df = _replace_in_string_columns(
        df, [(escaped, raw) for raw, escaped in reversed(_LINE_BREAK_ESCAPES)]
    )
    # Spark reads empty strings as null, but zone codes are never null.
    return df.withColumn(ZONE, F.coalesce(ZONE, F.lit(""))) if ZONE in schema else df


def write_feed(rows: DataFrame, output_dir: str, feed: str) -> str:
    """Write a raw feed as CSV and return its path."""
    return write_csv(rows, output_dir, RAW_FEED_TABLES[feed])


def read_feed(spark: SparkSession, feeds_dir: str, feed: str) -> DataFrame:
    """Read a raw feed. Generation infers its production types from the header; other feeds have fixed schemas."""
    return _read_measurements(
        spark, f"{feeds_dir}/{RAW_FEED_TABLES[feed]}", feed, RAW_KEY_SCHEMA
    )


def read_feeds(spark: SparkSession, feeds_dir: str) -> dict[str, DataFrame]:
    """Read the four raw feeds from a directory, keyed by feed name."""
    return run_concurrently(
        spark,
        {feed: partial(read_feed, spark, feeds_dir, feed) for feed in RAW_FEED_TABLES},
    )


def read_zone_feeds(
    spark: SparkSession, feeds_dir: str, zone: str
) -> dict[str, DataFrame]:
    """Read a single zone's feeds from files such as ``raw_prices.csv``, whose first column is ``timestamp``."""

    def read_zone_feed(feed: str, name: str) -> DataFrame:
        df = _read_measurements(
            spark, f"{feeds_dir}/{name}.csv", feed, {"timestamp": "string"}
        )
        return df.select(F.lit(zone).alias(ZONE), "*").withColumnRenamed(
            "timestamp", TIME_TEXT
        )

    return {feed: read_zone_feed(feed, name) for feed, name in RAW_FEED_TABLES.items()}


def read_extract(spark: SparkSession, path: str, zone: str | None = None) -> DataFrame:
    """Read the dashboard extract with typed columns, preserving the header's column order.

    The zone column is optional. If ``zone`` is given, filter on it, or add it as a literal if the column is missing.
    """
    header = read_header(spark, path)
    missing_columns = sorted(set(REQUIRED_EXTRACT_COLUMNS) - set(header))
    if missing_columns:
        raise SchemaError(
            f"The extract at {path} lacks these columns: {', '.join(missing_columns)}"
        )
    df = read_csv(
        spark, path, {name: EXTRACT_SCHEMA.get(name, "string") for name in header}
    )
    if zone is None:
        return df
    return (
        df.where(F.col(ZONE) == zone)
        if ZONE in header
        else df.withColumn(ZONE, F.lit(zone))
    )


def _reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=spark.conf.get(MULTI_LINE_SETTING, "false")
    )


def _replace_in_string_columns(
    rows: DataFrame, replacements: Sequence[tuple[str, str]]
) -> DataFrame:
    string_columns = {
        name: F.col(quoted(name))
        for name, data_type in rows.dtypes
        if data_type == "string"
    }
    for old, new in replacements:
        string_columns = {
            name: F.replace(column, F.lit(old), F.lit(new))
            for name, column in string_columns.items()
        }
    return rows.withColumns(string_columns)


def _read_measurements(
    spark: SparkSession, path: str, feed: str, key_schema: ColumnTypes
) -> DataFrame:
    header = read_header(spark, path)
    value_columns = [
        name for name in TABLES[RAW_FEED_TABLES[feed]] if name not in RAW_KEY_SCHEMA
    ]
    schema = {
        **key_schema,
        **double_columns(
            *(header[len(key_schema) :] if feed == "generation" else value_columns)
        ),
    }
    if header != list(schema):
        raise SchemaError(
            f"The {feed} feed at {path} has columns {header}, expected {list(schema)}"
        )
    return read_csv(spark, path, schema)
