"""Deduplicate passages that also occur in an earlier document, using matching statistics on suffix automata.

Matching every document against every shard of the corpus would take quadratic time, so the corpus is sharded by
content. Each document is split into overlapping passages, one per run of windows with the same anchor. All
occurrences of a window have the same anchor, so a passage is only matched against the automaton of its anchor's
shard, and is skipped if no other document has that anchor. Hashes are only used for routing; the automata compare
the actual words.

If the total size of the shards is small enough, their automata are broadcast and the passages are matched without
a shuffle. Otherwise, each shard is sent only to the tasks that match its passages.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadshift.llm.anchors import anchor_windows, sliding_uint64, hash_at_offsets, mix
from loadshift.llm.arrays import (
    flatten_bytes,
    group_indices,
    slice_batches_by_size,
    split_words,
)
from loadshift.llm.automaton import (
    SuffixAutomaton,
    build_automaton,
    matching_statistics,
)
from loadshift.llm.corpus import WORD_PATTERN, get_texts_by_id
from loadshift.llm.partitioning import Salts, cogroup
from loadshift.llm.scratch import ScratchTables
from loadshift.llm.spans import map_span_gaps, total_span_length, with_merged_spans

_SLICE_BYTES = 1 << 20
_STREAMED_PER_SHARD_WORD = 8
_SPAN_SCHEMA = "doc_id long, start int, end int"


def remove_earlier_passages(
    documents: DataFrame,
    min_words: int = 50,
    shard_words: int = 100_000,
    broadcast_words: int = 200_000,
) -> DataFrame:
    """Remove duplicate passages from ``(doc_id, text)`` rows and return ``(doc_id, n_words, n_removed, spans, kept)``.

    A word is removed if it is part of ``min_words`` consecutive words that also occur in an input document with
    a smaller id. ``spans`` holds the maximal removed ranges as zero-based word offsets with exclusive ends, and
    ``kept`` holds the remaining words joined by single spaces. Among identical texts, the one with the smallest id
    is kept intact, and repeats within a single document are not removed. Null and empty texts have no words, and
    long texts are not truncated. Rows are deduplicated by id and null ids are dropped; empty input returns no rows.

    Each automaton indexes about ``shard_words`` words. The automata are broadcast if they index at most
    ``broadcast_words`` words in total.
    """
    scratch = ScratchTables("passages")
    texts = get_texts_by_id(documents)
    anchors = scratch.store(_build_anchors(texts, min_words))
    doc_id_ranges = anchors.groupBy("route").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    doc_id_ranges = scratch.store(doc_id_ranges.where("first < last"))
    candidates = scratch.store(
        _extract_passages(texts, anchors.join(doc_id_ranges, "route"), min_words)
    )
    scratch.discard(anchors, doc_id_ranges)

    passages = candidates
    reference = scratch.store(_build_reference_passages(candidates))
    hot_routes = Salts.measure(reference, "route", F.col("size"), shard_words).hot
    if not hot_routes.isEmpty():
        passages = _split_into_windows(candidates, hot_routes, min_words)
        reference = scratch.store(_build_reference_passages(passages))
    later_passages = passages.where("NOT is_first")
    spans = scratch.store(
        _match_passages(
            later_passages, reference, min_words, shard_words, broadcast_words
        )
    )
    scratch.discard(candidates, reference)

    texts_with_spans = with_merged_spans(texts, spans).withColumn("words", _words())
    kept_words = F.flatten(
        map_span_gaps(
            F.size("words"), lambda start, length: F.slice("words", start, length)
        )
    )
    count_columns = F.size("words").cast("long").alias(
        "n_words"
    ), total_span_length().alias("n_removed")
    return texts_with_spans.select(
        "doc_id", *count_columns, "spans", F.array_join(kept_words, " ").alias("kept")
    )


def _words() -> Column:
    return F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)


def _build_anchors(texts: DataFrame, min_words: int) -> DataFrame:
    """Return each run of windows with its anchor's hash as ``route``. An anchor is one sixth of the window length."""
    anchor_words = max(min_words // 6, 1)

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_size(batches, "text", _SLICE_BYTES):
            words, lengths = split_words(batch["text"])
            offsets = np.concatenate([[0], np.cumsum(lengths)])
            routes = hash_at_offsets(
                _hash_words(words),
                np.arange(len(words) - anchor_words + 1),
                range(anchor_words),
            )
            anchors = anchor_windows(
                routes.view(np.uint64), offsets, min_words, min_words - anchor_words + 1
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(anchors.row),
                    "start": pa.array(anchors.first - offsets[anchors.row], pa.int32()),
                    "windows": pa.array(anchors.windows, pa.int32()),
                    "route": routes[anchors.anchor],
                }
            )

    return texts.mapInArrow(
        find_anchors, "doc_id long, start int, windows int, route long"
    )


def _hash_words(words: pa.StringArray) -> np.ndarray:
    """Hash each word by its length and its first and last eight bytes, which is sufficient for routing."""
    data, offsets = flatten_bytes(words)
    lengths = np.diff(offsets)
    packed = sliding_uint64(data)
    excess_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
    head = packed[offsets[:-1]] << excess_bits
    tail = packed[np.maximum(offsets[1:] - 8, offsets[:-1])] << excess_bits
    return mix(mix(head + lengths.astype(np.uint64)) + tail)


def _extract_passages(
    texts: DataFrame, anchors: DataFrame, min_words: int
) -> DataFrame:
    """Extract the words of each run with a shared anchor, flagging the first and last document with that anchor."""
    flags = (
        (F.col("doc_id") == F.col(bound)).alias(f"is_{bound}")
        for bound in ("first", "last")
    )
    run = F.struct(
        "start", (F.col("windows") + min_words - 1).alias("size"), "route", *flags
    )
    joined = texts.join(
        anchors.groupBy("doc_id").agg(F.sort_array(F.collect_list(run)).alias("runs")),
        "doc_id",
    )
    exploded = joined.withColumn("words", _words()).select(
        "doc_id", "words", F.inline("runs")
    )
    return exploded.withColumn(
        "words", F.array_join(F.slice("words", F.col("start") + 1, F.col("size")), " ")
    )


def _build_reference_passages(passages: DataFrame) -> DataFrame:
    """Return each distinct passage that a later document could duplicate, with its smallest document id."""
    return (
        passages.where("NOT is_last")
        .groupBy("route", "size", "words")
        .agg(F.min("doc_id").alias("doc_id"))
    )


def _split_into_windows(
    passages: DataFrame, hot_routes: DataFrame, min_words: int
) -> DataFrame:
    """If an anchor's distinct passages exceed the shard size, split them into windows routed by their own hashes."""
    skewed = passages.join(hot_routes, "route", "left_semi").withColumn(
        "words", F.split("words", " ")
    )
    skewed = skewed.withColumn(
        "skip", F.explode(F.sequence(F.lit(0), F.col("size") - min_words))
    )
    window = F.array_join(F.slice("words", F.col("skip") + 1, min_words), " ")
    skewed = skewed.withColumns(
        {
            "words": window,
            "start": F.col("start") + F.col("skip"),
            "size": F.lit(min_words),
        }
    )
    windows = skewed.withColumn("route", F.xxhash64("words")).drop("skip")
    return passages.join(hot_routes, "route", "left_anti").unionByName(windows)


def _match_passages(
    passages: DataFrame,
    reference: DataFrame,
    min_words: int,
    shard_words: int,
    broadcast_words: int,
) -> DataFrame:
    total_words = reference.agg(F.sum("size")).first()[0] or 0
    shard = F.pmod(F.xxhash64("route"), F.lit(total_words // shard_words + 1)).alias(
        "shard"
    )
    passages = passages.select(shard, "doc_id", "start", "size", "words")
    reference = reference.select(shard, "doc_id", "words")

    if total_words <= broadcast_words:
        shards = reference.toArrow()
        automata = {
            shard_id: tuple(_build_reference_automaton(shards.take(indices)))
            for shard_id, indices in group_indices(shards["shard"].to_numpy())
        }
        broadcast_automata = reference.sparkSession.sparkContext.broadcast(automata)

        def match_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _find_long_matches(batch, broadcast_automata.value.get, min_words)
                for batch in batches
            )

        return passages.where(F.col("shard").isin(*automata)).mapInArrow(
            match_batches, _SPAN_SCHEMA
        )

    def match_shard(shard_passages: pa.Table, shard_reference: pa.Table) -> pa.Table:
        automaton = _build_reference_automaton(shard_reference)
        return pa.table(
            _find_long_matches(shard_passages, lambda _: automaton, min_words)
        )

    salts = Salts.measure(
        passages, "shard", F.col("size"), _STREAMED_PER_SHARD_WORD * shard_words
    )
    cogrouped = cogroup(
        salts.deal(passages, F.xxhash64("doc_id", "start")),
        salts.copy(reference),
        ["shard", "salt"],
    )
    return cogrouped.applyInArrow(match_shard, _SPAN_SCHEMA)


def _build_reference_automaton(reference: pa.Table) -> SuffixAutomaton:
    passages = sorted(
        zip(reference["doc_id"].to_pylist(), reference["words"].to_pylist())
    )
    return build_automaton((doc_id, words.split(" ")) for doc_id, words in passages)


def _find_long_matches(
    passages: pa.Table | pa.RecordBatch,
    get_automaton: Callable[[int], SuffixAutomaton],
    min_words: int,
) -> pa.RecordBatch:
    columns = passages.select(["shard", "doc_id", "start", "words"]).to_pydict()
    spans = []
    for shard, doc_id, start, words in zip(*columns.values()):
        match_lengths = matching_statistics(
            get_automaton(shard), words.split(" "), before=doc_id
        )
        spans += [
            (doc_id, start + end - length, start + end)
            for end, length in _find_maximal_matches(match_lengths, min_words)
        ]
    doc_ids, starts, ends = np.array(spans, np.int64).reshape(-1, 3).T
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "start": starts.astype(np.int32),
            "end": ends.astype(np.int32),
        }
    )


def _find_maximal_matches(
    match_lengths: list[int], min_length: int
) -> Iterable[tuple[int, int]]:
    """Return ``(end, length)`` for each match of at least ``min_length`` words that the next word does not extend."""
    pairs = zip(match_lengths[min_length - 1 :], [*match_lengths[min_length:], 0])
    return [
        (end, length)
        for end, (length, next_length) in enumerate(pairs, min_length)
        if next_length <= length >= min_length
    ]
