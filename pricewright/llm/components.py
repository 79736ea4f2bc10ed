"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.llm.staging import join_with_aggregate, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Neighbours are aggregated and never collected into a list, so nodes of any degree are supported. The
    edges are materialized after each iteration.
    """
    src_col, dst_col = edges.columns
    pointers = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    while True:
        pointers = stage(pointers.filter("node != root").distinct(), "components")
        if _is_star_forest(pointers):
            return pointers
        pointers = _small_star(_large_star(pointers))


def _is_star_forest(pointers: DataFrame) -> bool:
    """Return True if no node has multiple outgoing edges, or both outgoing and incoming edges."""
    endpoints = pointers.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (node, outgoing, incoming)"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("sum(outgoing) + max(incoming) AS roles"))
        .filter("roles > 1")
        .isEmpty()
    )


def _min_root_by_node(pointers: DataFrame, join_key: str) -> DataFrame:
    return pointers.groupBy(F.col("node").alias(join_key)).agg(
        F.min("root").alias("lowest")
    )


def _large_star(pointers: DataFrame) -> DataFrame:
    """Redirect each edge to its target's smallest parent, if the target has one."""
    joined = join_with_aggregate(
        pointers, _min_root_by_node(pointers, "root"), ["root"], "left"
    )
    return joined.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(pointers: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    joined = join_with_aggregate(
        pointers, _min_root_by_node(pointers, "node"), ["node"]
    )
    return joined.selectExpr("IF(root = lowest, node, root) AS node", "lowest AS root")
