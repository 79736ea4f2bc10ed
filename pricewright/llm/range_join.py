"""Range self-join within one tile of low-dimensional points, reduced to clusters to avoid materialising all pairs."""

from collections.abc import Iterator

import numpy as np

from pricewright.llm.batches import lengths_to_offsets, concat_ranges

_MAX_LEAF_SIZE = 128
# Bound on the float32 rounding error of a squared distance, per term and relative to the largest squared norm.
_ROUNDING_TOLERANCE = 2.0**-21


def cluster_within_radius(
    points: np.ndarray, bitmasks: np.ndarray, radius_sq: float
) -> np.ndarray:
    """Return the smallest index in each point's connected component of the neighbour graph.

    Two points are neighbours if their squared distance is at most ``radius_sq`` and their ``bitmasks`` are disjoint.
    Rounding may link points just outside the radius, but never misses a pair within it.
    """
    roots = np.arange(len(points), dtype=np.int32)
    for indices, neighbours, in_range in _find_neighbourhoods(
        points.astype(np.float32), radius_sq
    ):
        needs_merge = in_range & (roots[indices, None] != roots[neighbours])
        src, dst = np.divmod(np.flatnonzero(needs_merge), len(neighbours))
        src, dst = indices[src], neighbours[dst]
        is_disjoint = bitmasks[src] & bitmasks[dst] == 0
        _union_clusters(roots, src[is_disjoint], dst[is_disjoint])
    return roots


def _build_kd_leaves(points: np.ndarray, indices: np.ndarray) -> list[np.ndarray]:
    """Return the point indices in each leaf of a k-d tree that splits at the median of the highest-variance axis."""
    if len(indices) <= _MAX_LEAF_SIZE:
        return [indices]
    node_points = points[indices]
    mid = len(indices) // 2
    indices = indices[
        np.argpartition(node_points[:, node_points.var(axis=0).argmax()], mid)
    ]
    return _build_kd_leaves(points, indices[:mid]) + _build_kd_leaves(
        points, indices[mid:]
    )


def _find_neighbourhoods(
    points: np.ndarray, radius_sq: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each leaf's point indices, their neighbours in that leaf or later ones, and the adjacency matrix between them.

    Two leaves are compared only if their bounding boxes are within the radius of each other.
    """
    leaves = _build_kd_leaves(points, np.arange(len(points)))
    order = np.concatenate(leaves)
    offsets = lengths_to_offsets(list(map(len, leaves)))
    points, ones = points[order], np.ones(len(points), np.float32)
    box_min = np.minimum.reduceat(points, offsets[:-1])
    box_max = np.maximum.reduceat(points, offsets[:-1])
    norms_sq = (points * points).sum(axis=1)
    radius_sq += (
        _ROUNDING_TOLERANCE
        * (points.shape[1] + 2)
        * (float(norms_sq.max()) + radius_sq)
    )
    # Augment the points so that the dot product of a query and a target is radius_sq minus their squared distance.
    queries = np.column_stack([2 * points, radius_sq - norms_sq, -ones])
    targets = np.column_stack([points, ones, norms_sq])
    for leaf, indices in enumerate(leaves):
        gaps = np.maximum(
            box_min[leaf:] - box_max[leaf], box_min[leaf] - box_max[leaf:]
        ).clip(0)
        nearby_leaves = leaf + np.flatnonzero((gaps * gaps).sum(axis=1) <= radius_sq)
        candidates = concat_ranges(offsets[nearby_leaves], offsets[nearby_leaves + 1])
        slack = (
            queries[offsets[leaf] : offsets[leaf + 1]]
            @ targets.take(candidates, axis=0).T
        )
        matches = np.flatnonzero(slack.max(axis=0) >= 0)
        yield indices, order[candidates[matches]], slack.take(matches, axis=1) >= 0


def _union_clusters(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge the clusters of each pair in place (union-find), setting every point's root to its cluster's smallest index."""
    while (needs_merge := roots[src] != roots[dst]).any():
        src = roots[src[needs_merge]]
        dst = roots[dst[needs_merge]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
