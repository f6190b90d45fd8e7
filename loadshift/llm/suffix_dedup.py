"""Remove long duplicate substrings by sorting suffixes with distributed prefix doubling (Manber and Myers, 1993).

One row per byte would be many times the corpus size in each round, so the suffix array is sparse. Every window of
the minimum match length has an anchor within its first bytes, at the same offset for identical windows. Only the
suffixes at anchors are ranked, along with the positions needed to compute their ranks:

1. A position's initial rank is the fingerprint of the block that starts there. Anchors with a unique rank are dropped.
2. Each round pairs a position's rank with the rank one offset ahead, then sorts and reranks the pairs. Unique
   ranks are dropped and the offset doubles, until no ranks remain or another round would exceed the match length.
3. Anchors with equal ranks now share a core, a substring that all their windows contain. Comparing the bytes before
   and after the core determines whether each window is a duplicate, so matches have byte-level precision.

Fingerprints are 64-bit, and collisions only affect strings that are otherwise identical.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadshift.llm.anchors import anchor_windows, sliding_uint64, hash_at_offsets, mix
from loadshift.llm.arrays import flatten_bytes, ranges, runs, slice_batches_by_size
from loadshift.llm.corpus import get_texts_by_id
from loadshift.llm.scratch import ScratchTables
from loadshift.llm.spans import map_span_gaps, total_span_length, with_merged_spans

_SLICE_BYTES = 128 << 10
_BLOCKS_PER_CORE = 8
_MATCH_SCHEMA = "doc_id long, start int, end int, rank long, fingerprint long"


@dataclass(frozen=True)
class _WindowLengths:
    """Byte lengths of a window, the core that starts at its anchor, and the initial blocks for prefix doubling."""

    window: int

    @property
    def core(self) -> int:
        return 1 << (max(self.window * 2 // 3, 1).bit_length() - 1)

    @property
    def block(self) -> int:
        return max(self.core // _BLOCKS_PER_CORE, 1)

    @property
    def edge(self) -> int:
        return self.window - self.core


def remove_repeats(
    documents: DataFrame, min_bytes: int = 400, task_anchors: int = 4096
) -> DataFrame:
    """Remove duplicate substrings from ``(doc_id, text)`` and return ``(doc_id, n_bytes, n_removed, spans, kept)``.

    Texts are compared as UTF-8 bytes. A byte is removed if it is part of ``min_bytes`` consecutive bytes that also
    occur at any other position in the input, including overlapping positions in the same document. Every
    occurrence is removed, including the first. ``spans`` holds the maximal removed ranges as zero-based offsets
    with exclusive ends; ``kept`` is binary because a span boundary may split a character. Null and empty texts
    have no bytes, and long texts are not truncated. Rows are deduplicated by id and null ids are dropped; empty
    input returns no rows. Windows are compared in groups of about ``task_anchors`` anchors.
    """
    scratch = ScratchTables("suffixes")
    lengths = _WindowLengths(min_bytes)
    texts = get_texts_by_id(documents).withColumn("text", F.col("text").cast("binary"))
    anchors = scratch.store(_build_anchors(texts, lengths))
    duplicate_ranks = scratch.store(
        anchors.groupBy("rank").count().where("count > 1").drop("count")
    )
    candidates = scratch.store(
        anchors.join(duplicate_ranks, "rank", "left_semi").drop("rank")
    )
    scratch.discard(anchors, duplicate_ranks)
    segments = scratch.store(_with_text_segments(texts, candidates, lengths))
    cores = _rank_cores(segments, lengths, scratch)
    matches = scratch.store(
        _compare_core_windows(segments, cores, lengths, task_anchors)
    )
    scratch.discard(candidates, segments, cores)

    size = F.octet_length("text")
    kept_parts = map_span_gaps(
        size, lambda start, length: F.substr("text", start, length).cast("string")
    )
    kept_bytes = F.array_join(kept_parts, "").cast("binary").alias("kept")
    texts_with_spans = with_merged_spans(texts, _find_duplicate_spans(matches))
    return texts_with_spans.select(
        "doc_id",
        size.cast("long").alias("n_bytes"),
        total_span_length().alias("n_removed"),
        "spans",
        kept_bytes,
    )


def _build_anchors(texts: DataFrame, lengths: _WindowLengths) -> DataFrame:
    """Return anchors with initial ranks. Each represents ``windows`` windows, starting ``lead`` bytes before it."""
    excess_bits = np.uint64(8 * max(8 - lengths.block, 0))

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_size(batches, "text", _SLICE_BYTES):
            data, offsets = flatten_bytes(batch["text"])
            hashes = mix(sliding_uint64(data) << excess_bits)
            anchors = anchor_windows(hashes, offsets, lengths.window, lengths.edge + 1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(anchors.row),
                    "anchor": pa.array(
                        anchors.anchor - offsets[anchors.row], pa.int32()
                    ),
                    "lead": pa.array(anchors.anchor - anchors.first, pa.int32()),
                    "windows": pa.array(anchors.windows, pa.int32()),
                    "rank": hash_at_offsets(
                        hashes, anchors.anchor, range(0, lengths.block, 8)
                    ),
                }
            )

    return texts.mapInArrow(
        find_anchors, "doc_id long, anchor int, lead int, windows int, rank long"
    )


def _with_text_segments(
    texts: DataFrame, anchors: DataFrame, lengths: _WindowLengths
) -> DataFrame:
    """Add a ``piece`` column with the text segment covered by each anchor's windows."""
    anchor_list = F.sort_array(
        F.collect_list(F.struct("anchor", "lead", "windows"))
    ).alias("anchors")
    exploded = texts.join(anchors.groupBy("doc_id").agg(anchor_list), "doc_id").select(
        "doc_id", "text", F.inline("anchors")
    )
    segment = F.substr(
        "text",
        F.col("anchor") - F.col("lead") + 1,
        F.col("windows") + lengths.window - 1,
    )
    return exploded.withColumn("piece", segment).drop("text")


def _rank_cores(
    segments: DataFrame, lengths: _WindowLengths, scratch: ScratchTables
) -> DataFrame:
    """Return the anchors with a duplicate core, and its rank. Positions are keyed by anchor and ``shift`` from it."""
    shifted = segments.withColumn(
        "shift", F.explode(F.lit(list(range(0, lengths.core, lengths.block))))
    )
    block = F.substr("piece", F.col("lead") + F.col("shift") + 1, F.lit(lengths.block))
    ranks = initial_ranks = shifted.select(
        "doc_id", "anchor", "shift", F.xxhash64(block).alias("rank")
    )
    prefix_length = lengths.block
    while True:
        offset = min(prefix_length, lengths.core - prefix_length)
        pairs = scratch.store(_pair_ranks(ranks, offset))
        if ranks is not initial_ranks:
            scratch.discard(ranks)
        ranks = _rerank(pairs, scratch)
        prefix_length = prefix_length + offset
        if prefix_length == lengths.core or ranks.isEmpty():
            return ranks


def _pair_ranks(ranks: DataFrame, offset: int) -> DataFrame:
    """Pair each rank with the one ``offset`` bytes ahead. If either was unique, so is the pair, and it is dropped."""
    remainder = F.col("shift") % max(2 * offset, 1)
    halves = ranks.withColumns(
        {"past": remainder, "shift": F.col("shift") - remainder}
    ).repartition("doc_id")
    left, right = (
        F.max(F.when(F.col("past") == position, F.col("rank")))
        for position in (0, offset)
    )
    return (
        halves.groupBy("doc_id", "anchor", "shift")
        .agg(left.alias("left"), right.alias("right"))
        .dropna()
    )


def _rerank(pairs: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Assign new ranks to duplicate pairs in sort order. Identical pairs are aggregated before the sort."""
    duplicates = (
        pairs.groupBy("left", "right")
        .agg(F.count("*").alias("copies"))
        .where("copies > 1")
    )
    sorted_pairs = scratch.store(
        duplicates.orderBy("left", "right").withColumn(
            "rank", F.monotonically_increasing_id()
        )
    )
    ranks = scratch.store(
        pairs.join(sorted_pairs, ["left", "right"]).drop("left", "right")
    )
    scratch.discard(pairs, sorted_pairs)
    return ranks


def _compare_core_windows(
    segments: DataFrame, cores: DataFrame, lengths: _WindowLengths, task_anchors: int
) -> DataFrame:
    """Compare windows that share a core. Cores with too many occurrences for one task are split by salting."""

    def match_bucket(anchors: pa.Table) -> pa.Table:
        return _find_window_matches(anchors, lengths)

    before = F.substr("piece", F.lit(1), "lead")
    after = F.substr("piece", F.col("lead") + lengths.core + 1)
    ranked = (
        segments.withColumn("edges", F.concat(before, after))
        .drop("piece")
        .join(cores, ["doc_id", "anchor"])
    )
    salt_count = F.ceil(F.col("copies") / task_anchors)
    salt = F.pmod(F.xxhash64("doc_id", "anchor"), salt_count)
    bucket = F.pmod(
        F.xxhash64("rank", salt), F.lit(cores.count() // task_anchors + 1)
    ).alias("bucket")
    bucketed = ranked.select(
        bucket,
        "rank",
        (salt_count > 1).alias("is_split"),
        "doc_id",
        "anchor",
        "lead",
        "windows",
        "edges",
    )
    return bucketed.groupBy("bucket").applyInArrow(match_bucket, _MATCH_SCHEMA)


def _find_window_matches(anchors: pa.Table, lengths: _WindowLengths) -> pa.Table:
    """Return the spans of duplicate windows among these anchors, plus each distinct window of the salted cores."""
    rank, doc_id, anchor, lead, windows, is_split = (
        anchors[name].to_numpy()
        for name in ("rank", "doc_id", "anchor", "lead", "windows", "is_split")
    )
    anchor_index = np.repeat(np.arange(len(rank)), windows)
    start = ranges(anchor - lead, windows).astype(np.int32)
    fingerprint = _window_fingerprints(
        anchors["edges"].combine_chunks(), lead, windows, lengths.edge
    )
    fingerprint += mix(rank.view(np.uint64))[anchor_index]
    order = np.argsort(fingerprint)
    begin, end = runs(fingerprint[order], rank[anchor_index[order]])
    is_duplicate = np.zeros(len(order), bool)
    is_duplicate[order] = np.repeat(end - begin > 1, end - begin)

    def build_spans(
        first: np.ndarray, last: np.ndarray, span_fingerprints: pa.Array
    ) -> pa.Table:
        span = {
            "doc_id": doc_id[anchor_index[first]],
            "start": start[first],
            "end": start[last] + lengths.window,
        }
        return pa.table(
            {
                **span,
                "rank": rank[anchor_index[first]],
                "fingerprint": span_fingerprints,
            }
        )

    first, stop = runs(anchor_index, is_duplicate)
    first, last = first[is_duplicate[first]], stop[is_duplicate[first]] - 1
    pending = order[begin][is_split[anchor_index[order[begin]]]]
    confirmed = build_spans(first, last, pa.nulls(len(first), pa.int64()))
    return pa.concat_tables(
        [
            confirmed,
            build_spans(
                pending, pending, pa.array(fingerprint[pending].view(np.int64))
            ),
        ]
    )


def _window_fingerprints(
    edges: pa.BinaryArray, lead: np.ndarray, windows: np.ndarray, edge_length: int
) -> np.ndarray:
    """Compute tabulation hashes by summing random values keyed by each edge byte and its distance from the core."""
    data, offsets = flatten_bytes(edges)
    lookup_table = np.random.default_rng(0).bit_generator.random_raw(
        2 * edge_length * 256
    )
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(
        lookup_table[ranges(edge_length - lead, np.diff(offsets)) * 256 + data],
        out=prefix_sums[1:],
    )
    starts = ranges(offsets[:-1], windows)
    return prefix_sums[starts + edge_length] - prefix_sums[starts]


def _find_duplicate_spans(matches: DataFrame) -> DataFrame:
    """Union the duplicates within and across buckets. A bucket emits each salted window's fingerprint only once."""
    bucket_count = F.count("*").over(Window.partitionBy("rank", "fingerprint"))
    cross_bucket = (
        matches.where("fingerprint IS NOT NULL")
        .withColumn("parts", bucket_count)
        .where("parts > 1")
        .drop("parts")
    )
    return (
        matches.where("fingerprint IS NULL")
        .union(cross_bucket)
        .select("doc_id", "start", "end")
    )
