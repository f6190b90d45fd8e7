"""The corpus operators with production settings, as functions of ``(spark, data_dir)``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadshift.llm.corpus import read
from loadshift.llm.decontamination import find_overlap
from loadshift.llm.embedding_dedup import cluster_embeddings
from loadshift.llm.language_id import fit_language_model
from loadshift.llm.mixing import cyclic_weights, mix_sources
from loadshift.llm.pii import BASE_DETECTORS, find_pii
from loadshift.llm.pitman_yor import fit_pitman_yor
from loadshift.llm.simhash import cluster_by_simhash
from loadshift.llm.substring_dedup import remove_earlier_passages
from loadshift.llm.suffix_dedup import remove_repeats
from loadshift.llm.token_counts import TokenizerFile, count_tokens
from loadshift.sources.scratch import create_scratch_dir

SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    mixed = mix_sources(
        read(spark, data_dir, "documents"), cyclic_weights(SOURCE_WEIGHTS), max_epochs=3
    )
    return mixed.per_document().select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document log10 probabilities under a Pitman-Yor model and a unigram baseline, with a 1/7 holdout."""
    documents = read(spark, data_dir, "documents")
    held_out = _is_held_out(folds=7)
    model = fit_pitman_yor(documents.where(~held_out))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    scored = model.score(documents)
    return scored.select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def embedding_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label vectors with cosine similarity >= 0.93, marking each cluster's smallest ID as ``kept``."""
    clusters = cluster_embeddings(read(spark, data_dir, "embeddings"), threshold=0.93)
    return clusters.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count byte-level BPE tokens per document with a cold cache. The vocabulary is read from ``TOKENIZER_DIR``."""
    tokenizer = TokenizerFile.load(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    counts = count_tokens(
        read(spark, data_dir, "documents"),
        tokenizer,
        create_scratch_dir(spark, "token-cache"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats after removing passages of at least 50 words found in an earlier document."""
    deduplicated = remove_earlier_passages(
        read(spark, data_dir, "documents"), min_words=50
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's email addresses, IP addresses, card and phone numbers, and list all its PII spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(span_strings, ",")

    base_kinds = [detector.kind for detector in BASE_DETECTORS]
    return find_pii(read(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats after removing substrings of at least 400 bytes that are duplicated in the corpus."""
    deduplicated = remove_repeats(read(spark, data_dir, "documents"), min_bytes=400)
    n_spans = F.size("spans").cast("long").alias("n_spans")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = read(spark, data_dir, "documents")
    held_out = _is_held_out(folds=4)
    model = fit_language_model(documents.where(~held_out))
    return model.predict(documents).select("doc_id", held_out, "lang_pred", "score")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, flagging 5% overlap or more as contaminated."""
    overlap = find_overlap(
        read(spark, data_dir, "documents"),
        read(spark, data_dir, "benchmark"),
        window=13,
    )
    n_items = F.size("item_ids").cast("long").alias("n_items")
    digest = F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256")
    return overlap.report(one_word_in=20).select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated"
    )


def simhash_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose SimHash fingerprints of three-word shingles are within Hamming distance 3."""
    clusters = cluster_by_simhash(
        read(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def _is_held_out(folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % folds == 2).alias("held_out")
