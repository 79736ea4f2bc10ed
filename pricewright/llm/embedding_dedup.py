"""Exact near-duplicate detection for embeddings, using a subspace pigeonhole join.

Unit vectors with cosine similarity of at least t are within a squared distance of 2 - 2t. A rotation
preserves that distance and spreads it across all coordinates. If the vectors are split into m
subspaces, such a pair is therefore within a squared distance of (2 - 2t) / m in at least one of them.

Each subspace is range-joined on a grid, shuffling only its own coordinates and using a k-d tree within
each task. The resulting neighbour clusters are packed into small bundles and joined to the full vectors
to verify cosine similarity. Each pair is counted only in its first matching subspace and in a single
grid cell, so the union of the candidates needs no deduplication.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.llm.batches import (
    extend_hashes,
    list_array,
    lengths_to_offsets,
    broadcast_lazy_singleton,
    concat_ranges,
    with_batch_columns,
)
from pricewright.llm.expressions import column
from pricewright.llm.linking import (
    LINK_SCHEMA,
    deduplicate_by_fingerprint,
    summarize_links,
    group_block_pairs,
    with_components,
)
from pricewright.llm.range_join import cluster_within_radius
from pricewright.llm.staging import stage
from pricewright.runtime.blocks import to_matrix

# Rotated coordinates are quantized to multiples of 1 / SCALE so that every task computes identical distances.
SCALE = 2**14

# Measured in search radii. Wider cells hold more vectors; narrower cells replicate more to adjacent cells.
_CELL_WIDTH = 4
_ROWS_PER_BATCH = 256
# Small clusters are verified together, in bundles of about this many vectors.
_BUNDLE_ROWS = 128
_CELL_KEYS = ["label", "n_dims", "subspace", "cell"]


def link_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.98,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str | None = "label",
    subspace_dims: int = 8,
    grid_dims: int | None = None,
    block_points: int = 2**15,
    block_rows: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Link near-duplicates and return one row per vector with its key, ``n_links``, ``component_id`` and ``kept``.

    Vectors with the same length and the same ``label`` (if given) are linked if their double-precision
    cosine similarity is at least ``threshold``. ``n_links`` is the number of other rows linked directly,
    ``component_id`` is the smallest key in the connected component, and ``kept`` flags rows with that key.

    A vector is never linked if it is null, empty or zero, contains a null or non-finite value, or has a
    null label. Duplicate rows are linked to each other, and rows with a null key are kept. Other columns
    are ignored.

    The last five arguments tune performance and do not affect the result. A task joins two blocks of
    ``block_points`` points, or verifies two blocks of ``block_rows`` vectors. Increasing ``grid_dims`` gives
    smaller cells at the cost of more replication; by default it is sized for the largest label group.
    """
    if not (0 < threshold <= 1 and 0 <= (grid_dims or 0) <= subspace_dims):
        raise ValueError(
            "The threshold must be above 0 and at most 1, and the grid must fit in a subspace"
        )
    subspaces = _Subspaces(threshold, subspace_dims, seed)
    label_col = column(label) if label else F.lit(0)
    fingerprinted = _with_fingerprint(
        embeddings.select(column(key), label_col, column(vector)).toDF(
            "id", "label", "vector"
        )
    )
    get_rotation_cache = broadcast_lazy_singleton(fingerprinted.sparkSession, dict)
    classes = with_batch_columns(
        deduplicate_by_fingerprint(fingerprinted, "label", "vector").withColumn(
            "n_dims", F.size("vector")
        ),
        F.col("vector"),
        lambda vectors: [subspaces.rotate(vectors, get_rotation_cache())],
        "rotated array<smallint>",
    )
    classes = stage(classes, "vector-classes")

    if grid_dims is None:
        grid_dims = min(_count_halvings(classes, block_points), subspace_dims)
    grid_points = subspaces.place_on_grid(classes, grid_dims)
    schema = grid_points.drop("point").schema.add("bundle", "long")
    in_range = group_block_pairs(grid_points, _CELL_KEYS, block_points).applyInArrow(
        lambda tile: subspaces.range_join(tile), schema
    )
    vectors = classes.select("class_no", "copies", "vector", "rotated")
    candidates = stage(in_range, "vectors-in-range").join(
        vectors.hint("merge"), "class_no"
    )
    links = group_block_pairs(
        candidates, [*_CELL_KEYS, "bundle"], block_rows
    ).applyInArrow(
        lambda tile: summarize_links(tile, subspaces.verify(tile)), LINK_SCHEMA
    )
    components = with_components(
        fingerprinted.select("id", "fingerprint"), classes, links
    )
    is_representative = F.coalesce(F.col("id") == F.col("component_id"), F.lit(True))
    return components.select(
        F.col("id").alias(key),
        "n_links",
        "component_id",
        is_representative.alias("kept"),
    )


def _with_fingerprint(df: DataFrame) -> DataFrame:
    """Add a 128-bit ``fingerprint`` of the label and vector, or null if the row cannot be linked."""
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    hashes = [
        F.xxhash64(F.lit(salt), "label", "vector").alias(salt)
        for salt in ("high", "low")
    ]
    return df.withColumn("fingerprint", F.when(is_valid, F.struct(*hashes)))


def _count_halvings(classes: DataFrame, block_points: int) -> int:
    """Return how many times the largest group of comparable vectors must be halved to fit in one block."""
    (max_group_size,) = (
        classes.groupBy("label", "n_dims").count().agg(F.max("count")).first()
    )
    return (((max_group_size or 1) - 1) // block_points).bit_length()


def _l2_normalize(vectors: pa.Array) -> np.ndarray:
    matrix = to_matrix(vectors).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@dataclass(frozen=True)
class _Subspaces:
    threshold: float
    dims: int
    seed: int

    def radius(self, n_subspaces):
        """Return the per-subspace search radius, padded for worst-case rounding error. Accepts a number or a Column."""
        return (
            SCALE * ((2 - 2 * self.threshold) / n_subspaces) ** 0.5 + self.dims**0.5 + 1
        )

    def rotate(
        self, vectors: pa.ListArray, rotation_cache: dict[int, np.ndarray]
    ) -> pa.ListArray:
        """Normalize, rotate and quantize vectors, padding their length to a multiple of the subspace size."""
        lengths = vectors.value_lengths().to_numpy()
        offsets = lengths_to_offsets(lengths + -lengths % self.dims)
        quantized = np.empty(offsets[-1], np.int16)
        for length in np.unique(lengths).tolist():
            if length not in rotation_cache:
                gaussian = np.random.default_rng(self.seed).standard_normal(
                    (length + -length % self.dims, length)
                )
                rotation_cache[length] = np.linalg.qr(gaussian).Q.T
            row_indices = np.flatnonzero(lengths == length)
            rotated = _l2_normalize(vectors.take(row_indices)) @ rotation_cache[length]
            quantized[concat_ranges(offsets[row_indices], offsets[row_indices + 1])] = (
                np.rint(rotated * SCALE).ravel()
            )
        return list_array(offsets, quantized)

    def place_on_grid(self, classes: DataFrame, grid_dims: int) -> DataFrame:
        """Assign each subspace ``point`` to its home cell and replicate it to every higher cell within the radius.

        ``marks`` is a bitmask of the axes along which a replica is offset from its home cell. Two points
        in range share exactly one cell in which their ``marks`` have no bit in common.
        """
        n_subspaces = (F.size("rotated") / self.dims).cast("int")
        points = classes.select(
            "*", F.explode(F.sequence(F.lit(0), n_subspaces - 1)).alias("subspace")
        ).withColumns(
            {
                "point": F.slice(
                    "rotated", F.col("subspace") * self.dims + 1, self.dims
                ),
                "radius": F.ceil(self.radius(n_subspaces)),
            }
        )
        axes = range(grid_dims)
        radius = F.col("radius")
        cell_width = F.col("radius") * _CELL_WIDTH
        # Centre the overlap on 0 to balance the points between the cells on either side.
        shifted = [F.col("point")[axis] - F.shiftright(radius, 1) for axis in axes]
        home_cell = [F.floor(shifted[axis] / cell_width) for axis in axes]
        upper_cell = [F.floor((shifted[axis] + radius) / cell_width) for axis in axes]
        crossing_mask = sum(
            ((upper_cell[axis] - home_cell[axis]) * 2**axis for axis in axes),
            F.lit(0).cast("long"),
        )
        replicas = points.withColumn("crossings", crossing_mask).withColumn(
            "marks",
            F.explode(
                F.expr(
                    "filter(sequence(0L, crossings), marks -> marks & crossings = marks)"
                )
            ),
        )
        cell_id = F.xxhash64(
            "subspace",
            *(home_cell[axis] + F.getbit("marks", F.lit(axis)) for axis in axes),
        )
        return replicas.withColumn("cell", cell_id).select(
            *_CELL_KEYS, "class_no", "marks", "point"
        )

    def _budget(self, tile: pa.Table) -> float:
        return self.radius(math.ceil(tile["n_dims"][0].as_py() / self.dims)) ** 2

    def _in_range(self, tile: pa.Table, points: np.ndarray, batch: slice) -> np.ndarray:
        points = points.astype(np.float64)
        squared_norms = (points * points).sum(axis=1)
        return squared_norms[batch, None] + squared_norms - 2 * points[
            batch
        ] @ points.T <= self._budget(tile)

    def _candidates(
        self, tile: pa.Table, points: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each batch of rows with a mask of its in-range pairs assigned to this tile, excluding self-pairs."""
        marks = tile["marks"].to_numpy()
        row_indices = np.arange(len(tile))
        for start in range(0, len(tile), _ROWS_PER_BATCH):
            batch = slice(start, start + _ROWS_PER_BATCH)
            should_compare = (marks[batch, None] & marks == 0) & (
                row_indices[batch, None] != row_indices
            )
            yield batch, should_compare & self._in_range(tile, points, batch)

    def range_join(self, tile: pa.Table) -> pa.Table:
        """Return the tile's rows that have a candidate, assigning each to the same ``bundle`` as all its candidates."""
        points = to_matrix(tile["point"].combine_chunks())
        roots = cluster_within_radius(
            points, tile["marks"].to_numpy(), self._budget(tile)
        )
        cluster_sizes = np.bincount(roots)
        cluster_sizes[cluster_sizes == 1] = 0
        bundle_ids = (lengths_to_offsets(cluster_sizes)[roots] // _BUNDLE_ROWS).astype(
            np.uint64
        )
        for block in ("low", "high"):
            bundle_ids = extend_hashes(
                bundle_ids, np.uint64(tile["tile"][0][block].as_py())
            )
        bundled = tile.select([*_CELL_KEYS, "class_no", "marks"]).append_column(
            "bundle", pa.array(bundle_ids.view(np.int64))
        )
        return bundled.filter(cluster_sizes[roots] > 0)

    def verify(self, tile: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each row's candidates that meet the cosine threshold, skipping pairs found in an earlier subspace."""
        subspace = tile["subspace"][0].as_py()
        points = to_matrix(tile["rotated"].combine_chunks()).reshape(
            len(tile), -1, self.dims
        )
        unit_vectors = _l2_normalize(tile["vector"].combine_chunks())
        for batch, pair_mask in self._candidates(tile, points[:, subspace]):
            for earlier_subspace in range(subspace):
                if pair_mask.any():
                    pair_mask &= ~self._in_range(
                        tile, points[:, earlier_subspace], batch
                    )
            if pair_mask.any():
                pair_mask &= unit_vectors[batch] @ unit_vectors.T >= self.threshold
                yield from (
                    (batch.start + row, np.flatnonzero(pair_mask[row]))
                    for row in np.flatnonzero(pair_mask.any(axis=1))
                )
