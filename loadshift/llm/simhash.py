"""Cluster near-duplicates by SimHash fingerprint (Charikar, 2002), using exact vantage-point tree search.

Fingerprints are deduplicated, then partitioned into shards by trees fitted on a bounded sample. A fingerprint
also probes every later shard whose boundary lies within its search radius. Each shard answers its probes with a
local tree and emits only star graphs with the same connectivity as its matching pairs. The sample affects the
partitioning but not the result.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadshift.llm.components import EDGE_SCHEMA, connected_components, contract_edges
from loadshift.llm.corpus import deduplicate_by_id, get_texts_by_id
from loadshift.llm.partitioning import Salts, cogroup_in_blocks
from loadshift.llm.scratch import ScratchTables
from loadshift.llm.vantage_tree import (
    build_shard_trees,
    find_pairs_within_radius,
    assign_shards,
)

HASH_SEED = 42

_SAMPLE_PER_SHARD = 64
_MAX_SAMPLE_SIZE = 1 << 20
_VOTE_BATCH_SIZE = (1 << 16) - 1


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash fingerprint of non-null text as a signed 64-bit integer.

    A bit is set if it is set in more than half the XXH64 hashes of the text's ASCII-lowercased word shingles.
    Text with fewer than ``shingle_words`` words forms a single shingle; text with no words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(value.as_py(), shingle_words) for value in texts],
            pa.int64(),
        )

    return fingerprint_udf(text.cast("binary"))


def cluster_by_simhash(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = 50_000,
) -> DataFrame:
    """Cluster ``(doc_id, text)`` rows and return ``(doc_id, fingerprint, component_id)``.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``, and
    ``component_id`` is the smallest ID in the connected component. Null, empty and blank texts have fingerprint 0
    and are clustered like any other. Long texts are not truncated. Rows are deduplicated by ID and null IDs are
    dropped; empty input yields no rows.
    """
    fingerprints = get_texts_by_id(documents).select(
        "doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint")
    )
    return cluster_fingerprints(
        ScratchTables("simhash").store(fingerprints), max_distance, shard_size
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each cluster from :func:`cluster_by_simhash`."""
    unique_docs = deduplicate_by_id(documents)
    duplicate_ids = (
        cluster_by_simhash(unique_docs, shingle_words, max_distance)
        .where("doc_id != component_id")
        .select("doc_id")
    )
    return unique_docs.join(
        ScratchTables("simhash").store(duplicate_ids), "doc_id", "left_anti"
    )


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Add ``component_id`` to ``(doc_id, fingerprint)`` rows. Each task holds about ``shard_size`` fingerprints."""
    scratch = ScratchTables("simhash")
    nodes = scratch.store(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("rows")
        )
    )
    edges = _find_edges(
        scratch.store(_route_to_shards(nodes.drop("rows"), max_distance, shard_size)),
        max_distance,
        shard_size,
    )
    joined = nodes.join(connected_components(edges), "node", "left")
    duplicate_nodes = joined.where("rows > 1 OR component_id IS NOT NULL")
    clusters = duplicate_nodes.select(
        "fingerprint", F.coalesce("component_id", "node").alias("component_id")
    )
    salts = Salts.measure(nodes, "fingerprint", F.col("rows"), shard_size)
    labelled = salts.deal(fingerprints, F.xxhash64("doc_id")).join(
        salts.copy(clusters), ["fingerprint", "salt"], "left"
    )
    return labelled.select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes)).view(np.int64)[0])


def _route_to_shards(nodes: DataFrame, radius: int, shard_size: int) -> DataFrame:
    """Route each node to its primary and probe shards, so every pair within ``radius`` shares at least one shard."""
    count = nodes.count()
    fraction = min(_SAMPLE_PER_SHARD / shard_size, _MAX_SAMPLE_SIZE / max(count, 1))
    sample = nodes.where(
        F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 40)) < fraction * (1 << 40)
    )
    trees = build_shard_trees(
        sample.select("fingerprint").toArrow()[0].to_numpy(),
        max(int(fraction * shard_size), 1),
    )
    broadcast_trees = nodes.sparkSession.sparkContext.broadcast(trees)

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, indices, is_primary in assign_shards(
                broadcast_trees.value, batch["fingerprint"].to_numpy(), radius
            ):
                shard_cols = pa.array(np.full(len(indices), shard)), pa.array(
                    is_primary
                )
                yield pa.record_batch(
                    [*batch.take(indices).columns, *shard_cols],
                    ["fingerprint", "node", "shard", "at_home"],
                )

    return nodes.mapInArrow(
        route_batches, "fingerprint long, node long, shard long, at_home boolean"
    )


def _find_edges(routed_nodes: DataFrame, radius: int, shard_size: int) -> DataFrame:
    """Find near-duplicate edges per shard. Oversized shards are split, searching every member/probe block pair."""

    def search_block(members: pa.Table, probes: pa.Table) -> pa.Table:
        member_ids = members["node"].to_numpy()
        probe_ids = probes["node"].to_numpy()
        pairs = find_pairs_within_radius(
            members["fingerprint"].to_numpy(), probes["fingerprint"].to_numpy(), radius
        )
        return pa.Table.from_batches(
            contract_edges(np.stack([member_ids[i], probe_ids[j]]) for i, j in pairs)
        )

    members = routed_nodes.where("at_home")
    node_hash = F.xxhash64("node")
    blocks = cogroup_in_blocks(
        members, routed_nodes, "shard", node_hash, 2 * shard_size, 4 * shard_size
    )
    return blocks.applyInArrow(search_block, EDGE_SCHEMA)
