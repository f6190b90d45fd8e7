"""Vantage-point trees over 64-bit fingerprints under the Hamming distance (Yianilos, 1993)."""

from collections.abc import Iterator

import numpy as np

_LEAF = -1
_PAIR_BATCH_SIZE = 1 << 17
_HALF_MASKS = ((1 << 32) - 1, -1 << 32)


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the number of differing bits."""
    return np.bitwise_count((left ^ right).view(np.uint64))


def build_tree(points: np.ndarray, leaf_size: int) -> np.ndarray:
    """Build a tree over distinct points as rows of ``(vantage, radius, inner_child)``, with the root first.

    Points within the radius of the vantage point belong to row ``inner_child``, and the rest to the next row.
    """
    groups, nodes = [np.sort(points)], []
    while len(nodes) < len(groups):
        group = groups[len(nodes)]
        if len(group) <= leaf_size:
            nodes.append((0, 0, _LEAF))
            continue
        vantage = group[len(group) // 2]
        distances = hamming_distance(group, vantage)
        cumulative_counts = np.cumsum(np.bincount(distances))[:-1]
        radius = np.abs(2 * cumulative_counts - len(group)).argmin()
        nodes.append((vantage, radius, len(groups)))
        groups += [group[distances <= radius], group[distances > radius]]
    return np.array(nodes, np.int64)


def find_candidate_leaves(
    tree: np.ndarray, points: np.ndarray, max_distance: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf with the indices of the points that may be within ``max_distance`` of it.

    Subtrees are pruned using the triangle inequality.
    """
    stack = [(0, np.arange(len(points)))]
    while stack:
        node, indices = stack.pop()
        vantage, radius, inner_child = tree[node].tolist()
        if not len(indices):
            continue
        if inner_child == _LEAF:
            yield node, indices
            continue
        distances = hamming_distance(points[indices], np.int64(vantage))
        stack += [
            (inner_child, indices[distances <= radius + max_distance]),
            (inner_child + 1, indices[distances > radius - max_distance]),
        ]


def build_shard_trees(sample: np.ndarray, leaf_size: int) -> list[np.ndarray]:
    """Build one tree for each 32-bit half of the fingerprints. Each leaf is a shard.

    Points within a given distance are within half that distance in at least one half. The smaller search radius
    crosses far fewer shard boundaries than the full radius would in a single tree over all 64 bits.
    """
    return [build_tree(np.unique(sample & mask), leaf_size) for mask in _HALF_MASKS]


def assign_shards(
    trees: list[np.ndarray], points: np.ndarray, max_distance: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each shard id, the indices of its assigned points, and a mask of those for which it is the primary shard.

    In each tree, a point is assigned to its primary shard and to higher-numbered shards within the search radius.
    Lower-numbered shards are skipped because their nearby points are replicated to this point's primary shard.
    """
    for tree_index, (mask, tree) in enumerate(zip(_HALF_MASKS, trees)):
        primary_leaf = np.zeros(len(points), np.int64)
        for leaf, indices in find_candidate_leaves(tree, points & mask, 0):
            primary_leaf[indices] = leaf
        for leaf, indices in find_candidate_leaves(
            tree, points & mask, max_distance // len(trees)
        ):
            assigned = indices[primary_leaf[indices] <= leaf]
            yield leaf * len(trees) + tree_index, assigned, primary_leaf[
                assigned
            ] == leaf


def find_pairs_within_radius(
    points: np.ndarray, queries: np.ndarray, max_distance: int, leaf_size: int = 256
) -> Iterator[np.ndarray]:
    """Yield all (point index, query index) pairs within ``max_distance``, as two-row arrays of bounded size."""
    tree = build_tree(points, leaf_size)
    indices_by_leaf = dict(find_candidate_leaves(tree, points, 0))
    for leaf, query_indices in (
        find_candidate_leaves(tree, queries, max_distance) if indices_by_leaf else ()
    ):
        point_indices = indices_by_leaf[leaf]
        for batch in np.array_split(
            query_indices,
            len(query_indices) * len(point_indices) // _PAIR_BATCH_SIZE + 1,
        ):
            rows, columns = np.nonzero(
                hamming_distance(points[point_indices, None], queries[batch])
                <= max_distance
            )
            yield np.stack([point_indices[rows], batch[columns]])
