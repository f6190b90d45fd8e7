"""Reader for Parquet batches with schema evolution."""

from pyspark.sql import DataFrame, SparkSession

from loadshift.functions.numeric import nan_as_null
from loadshift.schemas import ColumnTypes, to_ddl, quoted


def read_batches(
    spark: SparkSession, path: str, schema: ColumnTypes | None = None
) -> DataFrame:
    """Union all Parquet batches under ``path`` by column name, keeping duplicates and replacing NaN with null.

    Columns missing from a batch are null for its rows, and ``column=value`` directories add partition
    columns. All batches are read in a single scan. Without an explicit schema, the batch schemas are
    merged, which requires a pass over the file footers.
    """
    if schema is None:
        df = spark.read.option("mergeSchema", True).parquet(path)
    else:
        df = (
            spark.read.schema(to_ddl(schema)).parquet(path).select(*map(quoted, schema))
        )
    return df.withColumns(
        {name: nan_as_null(name) for name, dtype in df.dtypes if dtype == "double"}
    )
