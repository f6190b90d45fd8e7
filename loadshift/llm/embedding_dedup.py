"""Cluster near-duplicate embeddings by sorting on random-hyperplane LSH signatures (Charikar, 2002).

Identical vectors are deduplicated first. Each pass gives every vector a 63-bit signature and range-sorts the vectors
by label and signature. Similar vectors share long prefixes, so they sort close together. Each vector is compared
with its ``window`` neighbours on either side, first by Hamming distance over the signatures of several passes.
Only candidates that pass this filter have their embeddings shuffled and verified by exact cosine similarity. The
verified pairs from all passes are unioned. The sorted rows are split into equal-sized blocks to avoid skew from
large labels or clusters.

In a dense cluster, no window covers all of a vector's matches. A vector needs an exact search if it has too many
matches to list, or if so many vectors share its prefixes that its windows miss the target recall, however few
matches they found. Every member of that vector's component is then compared, in blocks, with all vectors of the same
label that the triangle inequality cannot prune. Edges are counted without being materialised, and the components
they reach are merged in and searched in turn. A large core (the members within half the threshold angle of the
component's centroid) is a clique, so its internal edges can be counted with a single sum.
"""

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadshift.functions.documents import bind_once
from loadshift.functions.numeric import TOLERANCE
from loadshift.llm.arrays import group_indices, to_list_array, runs
from loadshift.llm.components import connected_components, contract_edges
from loadshift.llm.corpus import deduplicate_by_id
from loadshift.llm.partitioning import Salts, cogroup_in_blocks, with_running_total
from loadshift.llm.scratch import ScratchTables
from loadshift.llm.vantage_tree import hamming_distance
from loadshift.operators.relational import union_by_name
from loadshift.schemas import to_ddl

MIN_PASSES = 12

_SIGNATURE_BITS = 63
_PASSES_PER_SORT = 6
_WINDOWS_PER_BLOCK = 8
_COPIES_PER_TASK = 1_000_000
_DENSE_WINDOW_FRACTION = 1 / 8
_COSINE_BATCH_SIZE = 1 << 21
_PAIR_SCHEMA = "node long, partner long, weight long"


def passes_for_recall(
    num_vectors: int, threshold: float, window: int, recall: float
) -> int:
    """Return the number of passes needed to find a pair at the threshold with probability ``recall``.

    Assumes uniformly distributed vectors. A pair is compared if its common signature prefix is long enough that
    only ``window`` vectors share it.
    """
    bit_match_prob = 1 - math.acos(threshold) / math.pi
    hit_prob = bit_match_prob ** math.log2(max(num_vectors / window, 1))
    return (
        MIN_PASSES
        if hit_prob >= 1
        else max(MIN_PASSES, math.ceil(math.log1p(-recall) / math.log1p(-hit_prob)))
    )


def hamming_distance_bound(bits: int, threshold: float, miss: float = 1e-6) -> int:
    """Return the Hamming distance that a pair at the threshold exceeds with probability at most ``miss``."""
    flip_prob = math.acos(threshold) / math.pi
    pmf = (
        math.comb(bits, k) * flip_prob**k * (1 - flip_prob) ** (bits - k)
        for k in range(bits)
    )
    return sum(cdf < 1 - miss for cdf in accumulate(pmf))


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.93,
    window: int = 256,
    recall: float = 0.999,
    seed: int = 42,
    task_vectors: int = 16_384,
) -> DataFrame:
    """Cluster ``(vec_id, embedding, label)`` rows and return ``(vec_id, n_links, component_id)``.

    Vectors match only if they have the same label and dimension and a double-precision cosine similarity of at
    least ``threshold``. ``n_links`` counts direct matches, including exact duplicates, and ``component_id`` is the
    smallest id in the connected component. The number of passes grows with the largest label to maintain ``recall``.
    If a vector's windows miss that target, or its matches exceed an eighth of a window, membership and counts are
    computed exactly for its whole component. The exact search compares blocks of ``task_vectors`` vectors per side.
    It takes linear time for a tight cluster and quadratic time for a dense but loose one, and each cluster's
    centroid is compared with every vector of its label.

    A vector has no matches if its label is null, or if it is null, empty, all zeros or contains a null or non-finite
    element. Signature ties are broken differently in each pass. Rows are deduplicated by id and null ids are
    dropped. Empty input returns no rows.
    """
    scratch = ScratchTables("embeddings")
    rows = deduplicate_by_id(
        embeddings.select(F.col("vec_id").cast("long"), "embedding", "label"), "vec_id"
    )
    content_hash = F.unhex(F.sha2(F.to_json(F.struct("label", "embedding")), 256))
    rows = rows.withColumn("content", F.when(_is_comparable(), content_hash))
    by_content = rows.where("content IS NOT NULL").groupBy(
        "content", "label", "embedding"
    )
    vectors = scratch.store(
        by_content.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )

    pairs, low_recall_nodes = _find_window_pairs(
        vectors, threshold, window, recall, seed, scratch
    )
    has_high_degree = F.count_if(F.col("weight") > 0) > window * _DENSE_WINDOW_FRACTION
    is_dense = (has_high_degree | F.bool_or(F.col("node") == F.col("partner"))).alias(
        "is_crowded"
    )
    node_stats = scratch.store(
        pairs.groupBy("node").agg(F.sum("weight").alias("others"), is_dense)
    )
    clustered = _merge_components(
        vectors.withColumn("component_id", F.col("node")), pairs
    )
    scratch.discard(pairs)

    degrees = node_stats.select("node", "others")
    dense_nodes = node_stats.where("is_crowded").select("node").union(low_recall_nodes)
    if not dense_nodes.isEmpty():
        exact_pairs = _find_exact_pairs(clustered, dense_nodes, threshold, task_vectors)
        exact_degrees = scratch.store(
            exact_pairs.where("partner = node")
            .groupBy("node")
            .agg(F.sum("weight").alias("others"))
        )
        degrees = degrees.join(exact_degrees, "node", "anti").union(exact_degrees)
        clustered = _merge_components(clustered, exact_pairs)
    node_results = clustered.select("content", "node", "copies", "component_id").join(
        degrees, "node", "left"
    )
    salts = Salts.measure(vectors, "content", F.col("copies"), _COPIES_PER_TASK)
    # Give invalid vectors unique join keys, since a null key would send them all to one task.
    fallback_key = F.col("vec_id").cast("string").cast("binary")
    members = rows.select(
        "vec_id", F.coalesce("content", fallback_key).alias("content")
    )
    return (
        salts.deal(members, F.xxhash64("vec_id"))
        .join(salts.copy(node_results), ["content", "salt"], "left")
        .select(
            "vec_id",
            (F.coalesce("others", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias(
                "n_links"
            ),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
    )


def _is_comparable() -> Column:
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return (
        F.col("label").isNotNull() & is_finite & F.exists("embedding", lambda x: x != 0)
    )


def _vector_space_key() -> Column:
    """Build the ``space`` key, which groups vectors by label and dimension."""
    return F.concat_ws(":", F.size("embedding"), F.col("label").cast("string")).alias(
        "space"
    )


def _merge_components(clustered: DataFrame, pairs: DataFrame) -> DataFrame:
    """Merge the components connected by ``pairs`` of component ids, keeping the smallest id."""
    edges = pairs.where("partner < node").select(
        "node", F.col("partner").alias("parent")
    )
    if edges.isEmpty():
        return clustered
    joined = clustered.join(
        connected_components(edges).toDF("component_id", "smallest"),
        "component_id",
        "left",
    )
    return joined.withColumn(
        "component_id", F.coalesce("smallest", "component_id")
    ).drop("smallest")


def _find_window_pairs(
    vectors: DataFrame,
    threshold: float,
    window: int,
    recall: float,
    seed: int,
    scratch: ScratchTables,
) -> tuple[DataFrame, DataFrame]:
    """Return the verified pairs from all passes and the nodes whose windows missed the target ``recall``.

    After the planned passes, extra sorts run while they cost fewer comparisons than the exact searches they avoid.
    """
    label_counts = vectors.groupBy("label").count()
    max_label_size, total = (
        size or 0 for size in label_counts.agg(F.max("count"), F.sum("count")).first()
    )

    def should_sort_again(miss_probs: DataFrame, num_passes: int) -> bool:
        recoverable = miss_probs.where(
            (F.col("miss") > 1 - recall)
            & (F.pow("miss", 1 + _PASSES_PER_SORT / num_passes) <= 1 - recall)
        )
        return (
            recoverable.count() * max_label_size > total * 2 * window * _PASSES_PER_SORT
        )

    pair_dfs, miss_dfs, num_passes = [], [], 0
    while num_passes < passes_for_recall(
        max_label_size, threshold, window, recall
    ) or should_sort_again(miss_dfs[0], num_passes):
        passes = range(num_passes, num_passes + _PASSES_PER_SORT)
        sort_scratch = ScratchTables("signatures")
        screened = scratch.store(
            _screen_candidates(vectors, passes, threshold, window, seed, sort_scratch)
        )
        sort_scratch.discard_all()
        miss_probs = union_by_name(
            [screened.where("at_home").select("node", "miss"), *miss_dfs]
        )
        prev_miss_dfs = miss_dfs
        miss_dfs = [
            scratch.store(
                miss_probs.groupBy("node").agg(F.product("miss").alias("miss"))
            )
        ]
        candidates = screened.where("is_likely").drop("is_likely", "miss")
        pair_dfs.append(
            scratch.store(_verify_candidates(candidates, vectors, threshold, window))
        )
        scratch.discard(screened, *prev_miss_dfs)
        num_passes = passes.stop
    pairs = scratch.store(union_by_name(pair_dfs).distinct())
    scratch.discard(*pair_dfs)
    return pairs, miss_dfs[0].where(F.col("miss") > 1 - recall).select("node")


def _find_exact_pairs(
    clustered: DataFrame, dense_nodes: DataFrame, threshold: float, task_vectors: int
) -> DataFrame:
    """Run an exact search breadth-first from the components of ``dense_nodes`` until no new component is reached."""
    scratch = ScratchTables("dense")
    vectors = clustered.select(
        "node", "copies", "component_id", "embedding", _vector_space_key()
    )
    frontier = scratch.store(
        vectors.join(dense_nodes, "node", "semi").select("component_id").distinct()
    )
    visited, pair_dfs = [], []
    while not frontier.isEmpty():
        members = vectors.join(frontier, "component_id", "semi")
        search_scratch = ScratchTables("search")
        pair_dfs.append(
            scratch.store(
                _search_components(
                    members, vectors, threshold, task_vectors, search_scratch
                )
            )
        )
        search_scratch.discard_all()
        visited.append(frontier)
        endpoints = (
            pair_dfs[-1]
            .where("partner < node")
            .select(F.explode(F.array("node", "partner")).alias("component_id"))
        )
        frontier = scratch.store(endpoints.subtract(union_by_name(visited)))
    return union_by_name(pair_dfs)


def _search_components(
    members: DataFrame,
    vectors: DataFrame,
    threshold: float,
    task_vectors: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Find all matches for the given component members.

    Each member gets self-pairs whose weights sum to its number of matches, excluding exact duplicates. Zero-weight
    star edges connect the ids of matching components. Members are searched by ``region``: a core too large for one
    task gets its own, and the rest are pooled to avoid replicating nearby vectors for every small component.
    """
    with_centroids = scratch.store(_with_centroid(members, scratch))
    is_central = F.col("cosine") > math.cos(math.acos(threshold) / 2) + TOLERANCE
    central_groups = with_centroids.where(is_central).groupBy("component_id")
    core_sizes = central_groups.agg(
        F.count("*").alias("size"), F.sum("copies").alias("total")
    )
    large_cores = scratch.store(core_sizes.where(F.col("size") > task_vectors))
    salts = Salts.measure(with_centroids, "space", F.lit(1), task_vectors)
    in_core = is_central & F.col("total").isNotNull()
    region = F.when(in_core, F.col("component_id").cast("string")).otherwise(
        F.concat_ws(":", "salt", "space")
    )
    salted = salts.deal(with_centroids, F.xxhash64("component_id"))
    probes = salted.join(large_cores, "component_id", "left").withColumn(
        "region", region
    )
    core_members = probes.where(in_core)

    candidates = _find_region_candidates(
        probes, vectors, threshold, task_vectors, scratch
    )
    non_core_candidates = scratch.store(
        candidates.join(core_members, ["region", "node"], "anti")
    )
    targets = scratch.store(vectors.drop("space").join(non_core_candidates, "node"))

    def count_block_edges(targets: pa.Table, probes: pa.Table) -> pa.Table:
        return pa.Table.from_batches(_count_edges(targets, probes, threshold))

    probe_vectors = probes.select("region", "node", "component_id", "embedding")
    blocks = cogroup_in_blocks(
        targets,
        probe_vectors,
        "region",
        F.xxhash64("node", "region"),
        task_vectors,
        task_vectors,
    )
    return blocks.applyInArrow(count_block_edges, _PAIR_SCHEMA).union(
        core_members.select("node", "node", F.col("total") - F.col("copies"))
    )


def _with_centroid(members: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Add the component centroid (``centre``) and each vector's ``cosine`` similarity to it (-1 for a zero centroid)."""

    def dot(left: str, right: str) -> Column:
        return F.aggregate(
            F.zip_with(left, right, lambda x, y: x * y),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )

    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding")).cast(
        "double"
    )
    scaled = members.withColumn(
        "scaled",
        bind_once(max_abs, lambda scale: F.transform("embedding", lambda x: x / scale)),
    )
    with_norms = scaled.withColumn("norm", F.sqrt(dot("scaled", "scaled")))
    exploded = with_norms.select("component_id", "norm", F.posexplode("scaled"))
    sums = exploded.groupBy("component_id", "pos").agg(
        F.sum(F.col("col") / F.col("norm")).alias("sum")
    )
    centroids = sums.groupBy("component_id").agg(
        F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"]
    )
    joined = with_norms.join(
        scratch.store(centroids.toDF("component_id", "centre")), "component_id"
    )

    cosine = F.try_divide(
        dot("scaled", "centre"), F.col("norm") * F.sqrt(dot("centre", "centre"))
    )
    return joined.select(
        *members.columns, "centre", F.coalesce(cosine, F.lit(-1.0)).alias("cosine")
    )


def _find_region_candidates(
    probes: DataFrame,
    vectors: DataFrame,
    threshold: float,
    task_vectors: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Return ``(region, node)`` for every node that could match one of the region's probes.

    A candidate's angle to a component's centroid is at most that of the furthest probe plus the threshold angle.
    """

    def select_candidates(targets: pa.Table, bounding_balls: pa.Table) -> pa.Table:
        if not len(targets) or not len(bounding_balls):
            return pa.table(
                {"region": bounding_balls["region"][:0], "node": targets["node"][:0]}
            )
        matrix = _normalise_embeddings(targets["embedding"].combine_chunks())
        with np.errstate(invalid="ignore"):
            centroids = np.nan_to_num(
                _normalise_embeddings(bounding_balls["centre"].combine_chunks())
            )
        radius = np.arccos(
            np.clip(bounding_balls["cosine"].to_numpy() - TOLERANCE, -1, 1)
        )
        min_cosine = (
            np.cos(np.minimum(radius + math.acos(threshold), math.pi)) - TOLERANCE
        )
        regions = bounding_balls["region"].combine_chunks().dictionary_encode()
        candidates = []
        for region, ball_indices in group_indices(regions.indices.to_numpy()):
            in_range = np.zeros(len(targets), bool)
            for chunk in np.array_split(
                ball_indices, len(ball_indices) * len(targets) // _COSINE_BATCH_SIZE + 1
            ):
                in_range |= (
                    centroids[chunk] @ matrix.T >= min_cosine[chunk, None]
                ).any(axis=0)
            nodes = targets["node"].filter(in_range)
            candidates.append(
                pa.table(
                    {
                        "region": pa.repeat(regions.dictionary[region], len(nodes)),
                        "node": nodes,
                    }
                )
            )
        return pa.concat_tables(candidates)

    probe_groups = probes.groupBy(
        "space", "region", F.col("component_id").alias("node")
    )
    bounding_balls = scratch.store(
        probe_groups.agg(
            F.first("centre").alias("centre"), F.min("cosine").alias("cosine")
        )
    )
    targets = vectors.select("space", "node", "embedding").join(
        bounding_balls.select("space").distinct(), "space", "semi"
    )
    blocks = cogroup_in_blocks(
        targets, bounding_balls, "space", F.xxhash64("node"), task_vectors, task_vectors
    )
    return blocks.applyInArrow(select_candidates, "region string, node long").distinct()


def _count_edges(
    targets: pa.Table, probes: pa.Table, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield probe-to-target match counts and cross-component edges in the format of :func:`_search_components`."""
    probe_nodes = probes["node"].to_numpy()
    degrees = np.zeros(len(probes), np.int64)

    def iter_component_edges() -> Iterator[np.ndarray]:
        target_matrix, probe_matrix = (
            _normalise_embeddings(side["embedding"].combine_chunks())
            for side in (targets, probes)
        )
        target_nodes, copies, target_components = (
            targets[name].to_numpy() for name in ("node", "copies", "component_id")
        )
        probe_components = probes["component_id"].to_numpy()
        for chunk in np.array_split(
            np.arange(len(probes)), len(probes) * len(targets) // _COSINE_BATCH_SIZE + 1
        ):
            is_match = (probe_matrix[chunk] @ target_matrix.T >= threshold) & (
                probe_nodes[chunk, None] != target_nodes
            )
            degrees[chunk] = is_match @ copies
            rows, columns = np.divmod(
                np.flatnonzero(
                    is_match & (probe_components[chunk, None] != target_components)
                ),
                len(targets),
            )
            yield np.stack([probe_components[chunk[rows]], target_components[columns]])

    if len(targets) and len(probes):
        for star_edges in contract_edges(iter_component_edges()):
            yield _build_pair_batch(
                star_edges["node"].to_numpy(), star_edges["parent"].to_numpy(), 0
            )
    yield _build_pair_batch(probe_nodes, probe_nodes, degrees)


def _screen_candidates(
    vectors: DataFrame,
    passes: range,
    threshold: float,
    window: int,
    seed: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Sort vectors into overlapping blocks for the given passes and screen them by Hamming distance.

    ``is_likely`` flags rows with a neighbour whose signatures are close enough for a match. ``miss`` is the
    probability that the row's window misses a match.
    """
    max_distance = hamming_distance_bound(len(passes) * _SIGNATURE_BITS, threshold)

    def screen_block(block: pa.Table) -> pa.Table:
        ordered = block.sort_by("place")
        is_likely = _has_likely_neighbour(ordered, max_distance, window)
        miss_probs = _miss_probabilities(ordered, threshold, window)
        flagged = (
            ordered.drop_columns("signatures")
            .append_column("is_likely", [is_likely])
            .append_column("miss", [miss_probs])
        )
        return flagged.filter(is_likely | ordered["at_home"].to_numpy())

    signatures = scratch.store(_with_signatures(vectors, passes, seed))
    sort_keys = signatures.select(
        "node", "space", F.posexplode("signatures").alias("pass", "signature")
    )
    tiebreaker = F.xxhash64("node", F.col("pass") + passes.start)
    ranked = with_running_total(
        sort_keys,
        "place",
        F.lit(1),
        ["pass", "space", "signature", tiebreaker, "node"],
        scratch,
    )

    block_size = window * _WINDOWS_PER_BLOCK
    start_block, primary_block, end_block = (
        F.expr(f"(place + {shift}) div {block_size}") for shift in (-window, 0, window)
    )
    blocks = ranked.withColumn(
        "block",
        F.explode(F.array_distinct(F.array(start_block, primary_block, end_block))),
    )
    blocks = blocks.select(
        "node",
        "pass",
        "space",
        "place",
        "block",
        (F.col("block") == primary_block).alias("at_home"),
    )
    joined = blocks.join(signatures.drop("space"), "node")
    return joined.groupBy("block").applyInArrow(
        screen_block, to_ddl(dict(blocks.dtypes, is_likely="boolean", miss="double"))
    )


def _with_signatures(vectors: DataFrame, passes: range, seed: int) -> DataFrame:
    """Return each vector's ``space`` key and its signature for each pass."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = pc.list_value_length(batch["embedding"])
            for dim in dims.unique():
                dim_batch = batch.filter(pc.equal(dims, dim))
                signatures = _compute_signatures(
                    _normalise_embeddings(dim_batch["embedding"]), passes, seed
                )
                signature_lists = to_list_array(
                    signatures.ravel(), np.full(len(dim_batch), len(passes))
                )
                yield dim_batch.drop_columns("embedding").append_column(
                    "signatures", signature_lists
                )

    schema = "node long, space string, signatures array<long>"
    return vectors.select("node", _vector_space_key(), "embedding").mapInArrow(
        hash_batches, schema
    )


def _has_likely_neighbour(
    block: pa.Table, max_distance: int, window: int
) -> np.ndarray:
    """Flag rows that have a neighbour in the window at a Hamming distance of at most ``max_distance``."""
    signatures = (
        pc.list_flatten(block["signatures"]).to_numpy().reshape(len(block), -1).T.copy()
    )
    is_likely = np.zeros(len(block), bool)
    for lag in range(1, min(window + 1, len(block))):
        is_close = (
            hamming_distance(signatures[:, lag:], signatures[:, :-lag]).sum(
                axis=0, dtype=np.uint16
            )
            <= max_distance
        )
        is_likely[lag:] |= is_close
        is_likely[:-lag] |= is_close
    return is_likely


def _miss_probabilities(block: pa.Table, threshold: float, window: int) -> np.ndarray:
    """Return the probability that each row's window misses a match at the threshold.

    A match counts as missed if it lacks the row's shortest signature prefix whose bucket fits in the window.
    """
    pass_index = block["pass"].to_numpy()
    space = block["space"].to_numpy()
    signature = (
        pc.list_flatten(block["signatures"])
        .to_numpy()
        .reshape(len(block), -1)[np.arange(len(block)), pass_index]
    )
    suffix_bits = np.searchsorted(
        1 << np.arange(_SIGNATURE_BITS),
        signature[window:] ^ signature[:-window],
        "right",
    )
    bit_match_prob = 1 - math.acos(threshold) / math.pi
    boundary_probs = np.where(
        suffix_bits > 0, 1 - bit_match_prob ** (_SIGNATURE_BITS + 1 - suffix_bits), 1
    )
    boundary_probs *= (pass_index[window:] == pass_index[:-window]) & (
        space[window:] == space[:-window]
    )
    miss_probs = np.zeros(len(block))
    miss_probs[window:] = boundary_probs
    miss_probs[:-window] = np.maximum(miss_probs[:-window], boundary_probs)
    return miss_probs


def _verify_candidates(
    candidates: DataFrame, vectors: DataFrame, threshold: float, window: int
) -> DataFrame:
    """Verify candidates by exact cosine similarity and return pairs in the format of :func:`_compare_block`."""

    def verify_block(block: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _compare_block(block.sort_by("place"), threshold, window)
        )

    joined = candidates.join(vectors.select("node", "copies", "embedding"), "node")
    return joined.groupBy("block").applyInArrow(verify_block, _PAIR_SCHEMA)


def _normalise_embeddings(embeddings: pa.ListArray) -> np.ndarray:
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_signatures(matrix: np.ndarray, passes: range, seed: int) -> np.ndarray:
    """Compute one signature column per pass, with one bit per random hyperplane. Integer order matches bit order."""
    shape = matrix.shape[1], _SIGNATURE_BITS
    hyperplanes = (
        np.random.default_rng([seed, pass_index]).normal(size=shape)
        for pass_index in passes
    )
    return np.column_stack(
        [
            (matrix @ normals > 0) @ (1 << np.arange(_SIGNATURE_BITS))
            for normals in hyperplanes
        ]
    )


def _compare_block(
    block: pa.Table, threshold: float, window: int
) -> Iterator[pa.RecordBatch]:
    """Yield verified ``(node, partner, weight)`` pairs, where ``weight`` is the partner's number of copies.

    A node with too many matches is flagged by a self-pair, and its edges are contracted to zero-weight star edges.
    """
    for start, stop in zip(*runs(block["pass"].to_numpy(), block["space"].to_numpy())):
        run = block.slice(start, stop - start)
        matrix = _normalise_embeddings(run["embedding"].combine_chunks())
        nodes, copies, ranks, is_primary = (
            run[name].to_numpy() for name in ("node", "copies", "place", "at_home")
        )
        for offset in range(0, len(run), window):
            probe_indices = np.arange(offset, min(offset + window, len(run)))
            target_indices = np.arange(
                max(offset - window, 0), min(offset + 2 * window, len(run))
            )
            rows, columns = np.nonzero(
                matrix[probe_indices] @ matrix[target_indices].T >= threshold
            )
            left = probe_indices[rows]
            right = target_indices[columns]
            is_valid = (
                is_primary[left]
                & (left != right)
                & (np.abs(ranks[left] - ranks[right]) <= window)
            )
            left, right = left[is_valid], right[is_valid]
            is_dense = np.bincount(left)[left] > window * _DENSE_WINDOW_FRACTION
            yield _build_pair_batch(
                nodes[left[~is_dense]],
                nodes[right[~is_dense]],
                copies[right[~is_dense]],
            )
            dense_nodes = nodes[np.unique(left[is_dense])]
            yield _build_pair_batch(dense_nodes, dense_nodes, 0)
            for star_edges in contract_edges(
                [nodes[np.stack([left[is_dense], right[is_dense]])]]
            ):
                yield _build_pair_batch(
                    star_edges["node"].to_numpy(), star_edges["parent"].to_numpy(), 0
                )


def _build_pair_batch(
    node: np.ndarray, partner: np.ndarray, weight: np.ndarray | int
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "node": node,
            "partner": partner,
            "weight": np.full(len(node), weight, np.int64),
        }
    )
