"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from loadshift.sources.tables import create_small_df

# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "size",
    "words",
    "score",
    "spans",
    "salt",
    "rank",
    "start",
    "count",
    "weight",
    "_range",
    "a.b",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "Two Words",
    "ÄÖ nbsp İ 😀\x00nul  line\x85\x1c",
    "tie",
    "tie",
)


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary):x}" for _ in range(num_words))


def with_edge_case_texts(texts: Iterable[str | None]) -> dict[int, str | None]:
    """Return the texts plus ``EDGE_CASE_TEXTS``, keyed by IDs that start negative and exceed the 32-bit range."""
    return {
        (index - 2) * 1_000_000_007: text
        for index, text in enumerate([*texts, *EDGE_CASE_TEXTS])
    }


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CLASHING_COLUMNS))


def table(spark: SparkSession, texts: Mapping[int, str | None]) -> DataFrame:
    return create_small_df(spark, list(texts.items()), "doc_id long, text string")


def make_dirty_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    """Build a documents DataFrame, adding a duplicate row, a duplicate ID with null text, a null ID and extra columns."""
    first_row = next(iter(texts.items()))
    rows = [*texts.items(), first_row, (first_row[0], None), (None, first_row[1])]
    return with_clashing_columns(
        create_small_df(spark, rows, "doc_id long, text string")
    ).repartition(3)


def collect_by_id(df: DataFrame) -> dict[int, Row]:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def collect_values_by_id(df: DataFrame) -> dict[int, tuple]:
    return {key: tuple(row[1:]) for key, row in collect_by_id(df).items()}
