"""Read corpus tables and deduplicate them by ID."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadshift.operators.relational import keep_latest
from loadshift.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``embeddings`` or ``benchmark`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def deduplicate_by_id(df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Drop null IDs and deduplicate by ID, keeping the row that sorts highest on the remaining columns.

    Only the ID column is shuffled unless duplicates exist.
    """
    non_null_df = df.where(F.col(id_col).isNotNull())
    if non_null_df.groupBy(id_col).count().where("count > 1").isEmpty():
        return non_null_df
    return keep_latest(
        non_null_df, [id_col], [name for name in df.columns if name != id_col]
    )


def get_texts_by_id(documents: DataFrame) -> DataFrame:
    """Return ``(doc_id, text)`` with one row per ID and no nulls."""
    return deduplicate_by_id(
        documents.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    )
