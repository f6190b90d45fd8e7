"""Distributed connected components for graphs of any size."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadshift.llm.scratch import ScratchTables

EDGE_SCHEMA = "node long, parent long"

_EDGES_PER_BLOCK = 500_000


def connected_components(
    input_edges: DataFrame, block_links: int = _EDGES_PER_BLOCK
) -> DataFrame:
    """Return ``(node, component_id)`` for each non-root node in a graph of ``(node, parent)`` edges.

    A component's root and ID is its smallest node. Large-star and small-star steps (Kiveris et al., 2014)
    alternate until the graph is a star forest. They use only aggregations and joins, so the neighbours of a
    high-degree node are never collected. Before each step, tasks contract edges in blocks of ``block_links``.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, block_links)
            for batch in batches
            for start in range(0, len(batch), block_links)
        )
        return contract_edges(
            (np.stack([chunk["node"], chunk["parent"]]) for chunk in chunks),
            block_links,
        )

    def contract_and_store(df: DataFrame, num_edges: int) -> DataFrame:
        """Rebalance edges by node into partitions of about one block each, then contract and store them."""
        rebalanced = df.hint("rebalance", "node").coalesce(num_edges // block_links + 1)
        return scratch.store(rebalanced.mapInArrow(contract_partition, EDGE_SCHEMA))

    scratch = ScratchTables("components")
    initial_edges = scratch.store(
        input_edges.mapInArrow(contract_partition, EDGE_SCHEMA)
    )
    edges = contract_and_store(initial_edges, initial_edges.count())
    scratch.discard(initial_edges)
    while not _is_star_forest(edges):
        for step in (_large_star, _small_star):
            previous_edges = edges
            min_parents = scratch.store(
                edges.groupBy("node").agg(F.min("parent").alias("smallest"))
            )
            edges = contract_and_store(
                step(previous_edges, min_parents), previous_edges.count()
            )
            scratch.discard(previous_edges, min_parents)
    return edges.groupBy("node").agg(F.min("parent").alias("component_id"))


def contract_edges(
    edge_arrays: Iterable[np.ndarray], block_links: int = _EDGES_PER_BLOCK
) -> Iterator[pa.RecordBatch]:
    """Buffer ``(2, n)`` edge arrays into blocks and contract each to a star forest with the same connectivity."""
    block, num_edges = [], 0
    for pairs in edge_arrays:
        block.append(pairs)
        num_edges += pairs.shape[1]
        if num_edges >= block_links:
            yield _build_stars(np.hstack(block))
            block, num_edges = [], 0
    yield _build_stars(np.hstack([*block, np.empty((2, 0), np.int64)]))


def _build_stars(pairs: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(pairs, return_inverse=True)
    endpoints = endpoints.reshape(pairs.shape)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = root != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_leaf], "parent": nodes[root[is_leaf]]})


def _large_star(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    """Link each node to the smallest neighbour of each of its parents, falling back to the parent itself."""
    joined = edges.join(smallest.toDF("parent", "smallest"), "parent", "left")
    return joined.select("node", F.coalesce("smallest", "parent").alias("parent"))


def _small_star(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    """Link each node and all its parents to the smallest of those parents."""
    source_node = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return edges.join(smallest, "node").select(
        source_node.alias("node"), F.col("smallest").alias("parent")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple distinct parents after adding a self-loop to every parent."""
    with_self_loops = edges.union(edges.select("parent", "parent"))
    return (
        with_self_loops.groupBy("node")
        .agg((F.min("parent") < F.max("parent")).alias("torn"))
        .where("torn")
        .isEmpty()
    )
