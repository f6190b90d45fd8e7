import math
import random
from collections import Counter

import numpy as np
import pytest

from loadshift.llm import queries
from loadshift.llm.components import EDGE_SCHEMA, connected_components
from loadshift.llm.embedding_dedup import (
    MIN_PASSES,
    hamming_distance_bound,
    cluster_embeddings,
    passes_for_recall,
)
from loadshift.llm.simhash import cluster_fingerprints, cluster_by_simhash
from loadshift.llm.vantage_tree import (
    build_shard_trees,
    build_tree,
    find_candidate_leaves,
    assign_shards,
)
from loadshift.sources.tables import create_small_df
from tests.llm import brute_force
from tests.llm.corpora import (
    generate_text,
    table,
    make_dirty_documents_df,
    collect_values_by_id,
    with_clashing_columns,
    with_edge_case_texts,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(-50, 50), 100)
    edges = [
        *zip(path, path[1:]),
        *((900, node) for node in range(600, 700)),
        (7, 7),
        (1000, 1000),
    ]
    edges += [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(150)]
    rng.shuffle(edges)
    actual = dict(
        connected_components(
            create_small_df(spark, edges, EDGE_SCHEMA), block_links=10
        ).collect()
    )
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert actual == {
        node: component_id
        for node, component_id in expected.items()
        if component_id < node
    }


def test_simhash_clusters_match_brute_force(spark):
    source = generate_text(1, 1500)
    texts = with_edge_case_texts(
        [
            source,
            source.upper(),
            f"{source} more",
            generate_text(2, 1500),
            generate_text(3, 70_000),
            "a b c d",
        ]
    )
    fingerprints = {
        doc_id: brute_force.fingerprint(text) for doc_id, text in texts.items()
    }
    actual = collect_values_by_id(
        cluster_by_simhash(make_dirty_documents_df(spark, texts))
    )
    assert {
        doc_id: value % 2**64 for doc_id, (value, _) in actual.items()
    } == fingerprints
    assert {
        doc_id: cluster_id for doc_id, (_, cluster_id) in actual.items()
    } == brute_force.hamming_components(fingerprints, 3)


@pytest.mark.parametrize("shard_size", [60, 50_000])
def test_preserves_edges_across_shards_and_in_dense_clusters(spark, shard_size):
    rng = random.Random(2)

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    fingerprints = [rng.getrandbits(64) for _ in range(200)]
    for _ in range(500):
        fingerprints.append(
            flip_random_bits(rng.choice(fingerprints), rng.choice([0, 1, 3, 3, 4]))
        )
    fingerprints += [
        flip_random_bits(fingerprints[0], rng.randrange(5)) for _ in range(300)
    ] + [fingerprints[1]] * 200
    rows = [
        (doc_id, value - (value >> 63 << 64))
        for doc_id, value in enumerate(fingerprints)
    ]
    result = cluster_fingerprints(
        create_small_df(spark, rows, "doc_id long, fingerprint long"), 3, shard_size
    )
    expected = brute_force.hamming_components(dict(enumerate(fingerprints)), 3)
    assert dict(result.select("doc_id", "component_id").collect()) == expected


def test_triangle_inequality_prunes_most_leaves():
    points = np.random.default_rng(3).integers(-(2**63), 2**63, 20_000)
    tree = build_tree(points, 64)
    visits = [len(indexes) for _, indexes in find_candidate_leaves(tree, points, 3)]
    assert sum(visits) < 0.2 * len(visits) * len(points)


@pytest.mark.parametrize("reach", range(7))
def test_close_pairs_are_colocated_in_primary_shard_of_either_point(reach):
    rng = np.random.default_rng(reach)
    points = rng.integers(-(2**63), 2**63, 2000)
    flip_masks = np.array(
        [
            np.bitwise_or.reduce(1 << rng.choice(64, reach, replace=False))
            for _ in points
        ]
    )
    colocated = set()
    for _, indexes, is_primary in assign_shards(
        build_shard_trees(points, 8), np.append(points, points ^ flip_masks), reach
    ):
        pair_ids = indexes % len(points)
        colocated.update(
            pair_ids[is_primary & (np.bincount(pair_ids)[pair_ids] == 2)].tolist()
        )
    assert len(colocated) == len(points)


def test_replication_factor_stays_low_with_thousands_of_shards():
    points = np.random.default_rng(3).integers(-(2**63), 2**63, 50_000)
    shard_sizes = [
        len(indexes)
        for _, indexes, _ in assign_shards(build_shard_trees(points, 64), points, 3)
    ]
    assert len(shard_sizes) > 2000 and sum(shard_sizes) < 16 * len(points)


def test_simhash_query_matches_brute_force(spark, sample_dir, sample_texts):
    fingerprints = {
        doc_id: brute_force.fingerprint(text) for doc_id, text in sample_texts.items()
    }
    cluster_ids = brute_force.hamming_components(fingerprints, 3)
    expected = {
        doc_id: (f"{value:016x}", cluster_ids[doc_id])
        for doc_id, value in fingerprints.items()
    }
    assert (
        collect_values_by_id(queries.simhash_near_copies(spark, sample_dir)) == expected
    )


def brute_force_groups(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    ids, vectors, labels = (np.array(column) for column in zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    edges = ids[np.argwhere(adjacency)].tolist()
    degrees = Counter(left for left, _ in edges)
    return {
        node: (degrees[node], cluster_id)
        for node, cluster_id in brute_force.components(ids.tolist(), edges).items()
    }


def test_embedding_edges_near_threshold_match_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(700, 32))[
        rng.integers(700, size=3000)
    ] + 0.26 * rng.normal(size=(3000, 32))
    vectors[:300] = vectors[300] + 0.01 * rng.normal(size=(300, 32))
    vectors[2500:] = vectors[rng.integers(5, size=500) * 400]
    rows = [
        (vec_id, vector.tolist(), int(vec_id % 5 == 0))
        for vec_id, vector in enumerate(vectors)
    ]
    assert collect_values_by_id(
        cluster_embeddings(create_small_df(spark, rows, VECTOR_SCHEMA))
    ) == brute_force_groups(rows)


def test_small_window_preserves_recall_without_false_positives(spark):
    rng = np.random.default_rng(5)
    vectors = np.repeat(rng.normal(size=(600, 32)), 2, axis=0) + 0.25 * rng.normal(
        size=(1200, 32)
    )
    rows = [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)]
    actual = collect_values_by_id(
        cluster_embeddings(create_small_df(spark, rows, VECTOR_SCHEMA), window=8)
    )
    expected = brute_force_groups(rows)
    assert all(actual[node][0] <= expected[node][0] for node in expected)
    assert (
        sum(degree for degree, _ in actual.values())
        >= 0.99 * sum(degree for degree, _ in expected.values())
        > 0
    )
    assert (
        passes_for_recall(10**9, 0.93, 256, 0.999)
        > passes_for_recall(0, 0.93, 256, 0.999)
        == MIN_PASSES
    )


def test_hamming_distance_bound_meets_miss_rate_at_threshold():
    planes = np.random.default_rng(8).normal(size=(5000, 378, 2))
    distances = (
        (planes @ [1, 0] > 0) != (planes @ [0.93, math.sqrt(1 - 0.93**2)] > 0)
    ).sum(axis=1)
    assert (
        0.07 < np.mean(distances > hamming_distance_bound(378, 0.93, miss=0.1)) < 0.11
    )
    assert distances.max() < hamming_distance_bound(378, 0.93) < 378 / 4
    assert (hamming_distance_bound(378, 1), hamming_distance_bound(378, -1)) == (0, 378)


def test_counts_all_edges_in_tight_cluster_larger_than_window(spark):
    vectors = np.random.default_rng(6).normal(1, 0.08, size=(1500, 32))
    rows = [(vec_id, vectors[vec_id % 1500].tolist(), 0) for vec_id in range(1600)]
    actual = collect_values_by_id(
        cluster_embeddings(create_small_df(spark, rows, VECTOR_SCHEMA), window=8)
    )
    assert actual == dict.fromkeys(range(1600), (1599, 0))


@pytest.mark.parametrize("task_vectors", [200, 16_384])
def test_counts_all_edges_in_loose_cluster_larger_than_window(spark, task_vectors):
    rng = np.random.default_rng(7)
    vectors = rng.normal(1, rng.uniform(0.1, 0.27, size=(1200, 1)), size=(1200, 48))
    rows = [(vec_id, vectors[vec_id % 1200].tolist(), 0) for vec_id in range(1300)]
    expected = brute_force_groups(rows)
    assert len({degree for degree, _ in expected.values()}) > 100
    result = cluster_embeddings(
        create_small_df(spark, rows, VECTOR_SCHEMA),
        window=16,
        task_vectors=task_vectors,
    )
    assert collect_values_by_id(result) == expected


@pytest.mark.parametrize("spread, task_vectors", [(0.38, 16_384), (0.4, 700)])
def test_sparse_cluster_is_exact_despite_few_neighbors_per_window(
    spark, spread, task_vectors
):
    rng = np.random.default_rng(9)
    noise = rng.normal(size=(3000, 48))
    noise -= noise.mean(axis=1, keepdims=True)
    vectors = 1 + spread * noise / noise.std(axis=1, keepdims=True)
    rows = [
        (vec_id, vectors[vec_id % 3000].tolist(), int(vec_id % 30 == 0))
        for vec_id in range(3100)
    ]
    expected = brute_force_groups(rows)
    assert sum(degree for degree, _ in expected.values()) > 1000
    result = cluster_embeddings(
        create_small_df(spark, rows, VECTOR_SCHEMA),
        window=64,
        task_vectors=task_vectors,
    )
    assert collect_values_by_id(result) == expected


@pytest.mark.parametrize("scale, task_vectors", [(1, 16_384), (1e300, 500)])
def test_border_vector_joins_cluster_of_its_only_neighbor(spark, scale, task_vectors):
    directions = np.random.default_rng(10).normal(size=(1500, 63))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    angle_step = math.acos(0.931)
    rings = [(0.1 + 2 * angle_step, 20), (0.1 + angle_step, 60), (0.1, 1500)]
    vectors = [
        np.append(math.cos(angle), math.sin(angle) * direction)
        for angle, size in rings
        for direction in directions[:size]
    ]
    expected = brute_force_groups(
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)]
    )
    assert set(expected.values()) == {(1, 0), (2, 0), (1499, 0), (1500, 0)}
    rows = [
        (vec_id, (scale * vector).tolist(), 0) for vec_id, vector in enumerate(vectors)
    ]
    result = cluster_embeddings(
        create_small_df(spark, rows, VECTOR_SCHEMA),
        window=16,
        task_vectors=task_vectors,
    )
    assert collect_values_by_id(result) == expected


def test_invalid_or_incompatible_vectors_form_singleton_clusters(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors, 10)]
    rows += [
        (1, [1.0, 1.0], 1),
        (1, [1.0, 1.0], 1),
        (2, [1e300, 1e300], 1),
        (3, [1.0, 1.0], 1),
        (None, [1.0, 1.0], 1),
    ]
    rows += [
        (4, [1.0, 1.0], 2),
        (5, [1.0, 1.0], None),
        (6, [1.0, 1.0], None),
        (7, [1.0, 1.0, 0.0], 1),
    ]
    singletons = {vec_id: (0, vec_id) for vec_id in (4, 5, 6, 7, *range(10, 22))}
    result = cluster_embeddings(
        with_clashing_columns(create_small_df(spark, rows, VECTOR_SCHEMA))
    )
    assert collect_values_by_id(result) == {
        1: (2, 1),
        2: (2, 1),
        3: (2, 1),
        **singletons,
    }


def test_embedding_query_matches_brute_force(spark, sample_dir):
    clusters = brute_force_groups(
        spark.read.parquet(f"{sample_dir}/embeddings.parquet").collect()
    )
    expected = {
        node: (degree, cluster_id, node == cluster_id)
        for node, (degree, cluster_id) in clusters.items()
    }
    assert (
        collect_values_by_id(queries.embedding_near_copies(spark, sample_dir))
        == expected
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_simhash(table(spark, {})).collect() == []
    assert cluster_embeddings(create_small_df(spark, [], VECTOR_SCHEMA)).collect() == []
