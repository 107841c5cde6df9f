"""In-memory k-d tree for nearest-neighbour search within a task. Points are the columns of a 2-by-n array."""

import math

import numpy as np

_LEAF_SIZE = 32
_QUERY_BATCH_SIZE = 4096

BoundingBoxes = tuple[np.ndarray, np.ndarray]


def _build_tree(
    points: np.ndarray, leaf_size: int
) -> tuple[np.ndarray, list[BoundingBoxes]]:
    """Build a k-d tree by repeatedly splitting each node at the median of its widest axis.

    Returns the point indices in each leaf, and each level's bounding boxes as min and max corners. The children of
    node i are 2i and 2i + 1. Leaves are padded to equal size by repeating points under indices of n and above.
    """
    num_points = points.shape[1]
    depth = max(0, math.floor(math.log2(num_points / leaf_size)))
    nodes = np.arange(math.ceil(num_points / 2**depth) * 2**depth)[None, :]
    levels = []
    while True:
        node_points = points.take(nodes, axis=1, mode="wrap")
        mins = node_points.min(axis=2)
        maxes = node_points.max(axis=2)
        levels.append((mins, maxes))
        if len(levels) > depth:
            return nodes, levels
        split_axis_coords = node_points[
            np.argmax(maxes - mins, axis=0), np.arange(len(nodes))
        ]
        partition_order = np.argpartition(
            split_axis_coords, nodes.shape[1] // 2, axis=1
        )
        nodes = np.take_along_axis(nodes, partition_order, axis=1).reshape(
            2 * len(nodes), -1
        )


def find_nearest_points(
    queries: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, point indices and distances for each query's ``k`` nearest points, breaking ties by ``ids``."""
    if not queries.size or not points.size:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    leaves, levels = _build_tree(points, max(_LEAF_SIZE, 2 * k))
    leaf_points = np.where(
        leaves < len(ids), points.take(leaves, axis=1, mode="wrap"), np.inf
    )
    k = min(k, len(ids))

    def distance_to_box(
        query_idx: np.ndarray, node_idx: np.ndarray, boxes: BoundingBoxes
    ) -> np.ndarray:
        mins = boxes[0][:, node_idx]
        maxes = boxes[1][:, node_idx]
        coords = queries[:, query_idx]
        return np.linalg.norm(coords - coords.clip(mins, maxes), axis=0)

    def distance_to_leaf_points(
        query_idx: np.ndarray, leaf_idx: np.ndarray
    ) -> np.ndarray:
        return np.linalg.norm(
            queries[:, query_idx, None] - leaf_points[:, leaf_idx], axis=0
        )

    def search_batch(
        query_idx: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # Descend greedily to one leaf to get an initial search radius, then visit every box within that radius.
        node_idx = np.zeros_like(query_idx)
        for boxes in levels[1:]:
            node_idx = 2 * node_idx + (
                distance_to_box(query_idx, 2 * node_idx + 1, boxes)
                < distance_to_box(query_idx, 2 * node_idx, boxes)
            )
        radius = np.sort(distance_to_leaf_points(query_idx, node_idx), axis=1)[:, k - 1]

        node_idx = np.zeros_like(query_idx)
        for boxes in levels[1:]:
            query_idx = query_idx.repeat(2)
            radius = radius.repeat(2)
            node_idx = (2 * node_idx[:, None] + (0, 1)).ravel()
            in_radius = distance_to_box(query_idx, node_idx, boxes) <= radius
            query_idx = query_idx[in_radius]
            radius = radius[in_radius]
            node_idx = node_idx[in_radius]

        distances = distance_to_leaf_points(query_idx, node_idx)
        pair_idx, leaf_offset = np.nonzero(distances <= radius[:, None])
        query_idx = query_idx[pair_idx]
        point_idx = leaves[node_idx[pair_idx], leaf_offset]
        distances = distances[pair_idx, leaf_offset]
        sort_order = np.lexsort((ids[point_idx], distances, query_idx))
        top_k = sort_order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        return query_idx[top_k], point_idx[top_k], distances[top_k]

    batches = np.array_split(
        np.arange(queries.shape[1]), math.ceil(queries.shape[1] / _QUERY_BATCH_SIZE)
    )
    return tuple(np.concatenate(parts) for parts in zip(*map(search_batch, batches)))
