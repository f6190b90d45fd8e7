"""Read Parquet input tables and write job results."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadshift.schemas import RAW_FEED_TABLES, TABLES, to_ddl


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under ``data_dir``. The path may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(table_path(data_dir, name))


def read_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the validated hourly history, the input to most analyses."""
    return read_table(spark, data_dir, "hourly_data")


def read_raw_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the four raw feed tables, keyed by feed name."""
    return {
        feed: read_table(spark, data_dir, name)
        for feed, name in RAW_FEED_TABLES.items()
    }


def write_result(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write a job result as Parquet to ``output_dir/name``, overwriting existing output, and read it back."""
    path = f"{output_dir}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so Spark does not need to start Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
