"""Build a training data mix from raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. Every stage except the last returns the ``documents`` columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadshift.llm.corpus import DOCUMENT_COLUMNS, deduplicate_by_id, read
from loadshift.llm.decontamination import find_overlap
from loadshift.llm.language_id import fit_language_model
from loadshift.llm.mixing import cyclic_weights, mix_sources
from loadshift.llm.pii import mask_pii
from loadshift.llm.queries import SOURCE_WEIGHTS
from loadshift.llm.scratch import ScratchTables
from loadshift.llm.simhash import drop_near_duplicates


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters or scores below 0.5 for every language.

    The model is trained on the labelled documents, so the result is empty if there are none. A document's own
    label is not a filter criterion and is preserved, even if null. Duplicate rows get the same result.
    """
    return fit_language_model(docs).keep_identified(
        docs.select(*DOCUMENT_COLUMNS), min_score=0.5
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row (lowest id) per near-duplicate cluster and drop null ids. Texts without words form one cluster."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=3
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows of ids with at least 5% of their words in benchmark n-grams. Null texts and null ids are kept."""
    overlap = find_overlap(docs, read(spark, sf_dir, "benchmark"), window=13)
    return overlap.drop_documents(docs.select(*DOCUMENT_COLUMNS), one_word_in=20)


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``. All rows are kept, and null texts stay null."""
    return mask_pii(docs.select(*DOCUMENT_COLUMNS)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def draw_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled copy, with ``epoch`` and ``mix_offset``. Drop null ids and texts without words."""
    deduplicated_df = deduplicate_by_id(docs.select(*DOCUMENT_COLUMNS))
    return deduplicated_df.join(
        mix_sources(
            deduplicated_df, cyclic_weights(SOURCE_WEIGHTS), max_epochs=3
        ).draws,
        "doc_id",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("pii", mask_people),
    ("source_mixing", draw_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet on shared storage."""
    scratch = ScratchTables("pipeline")
    docs = source_df = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_df = docs
        docs = scratch.store(stage(spark, docs, sf_dir))
        if previous_df is not source_df:
            scratch.discard(previous_df)
    return docs
