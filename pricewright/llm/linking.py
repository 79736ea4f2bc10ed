"""Shared helpers for similarity joins: exact deduplication, tiling large groups and labelling connected components.

Rows with identical content form an equivalence *class*, which is compared only once. Candidate classes
are collected in a *group*, and groups too large for one task are split into *tiles*. Each tile outputs
a link count per class and a spanning forest of the links, so individual pairs are never materialized.
"""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from pricewright.llm.components import connected_components
from pricewright.llm.staging import join_with_aggregate, stage

LINK_SCHEMA = "class_no long, root long, n_links long"


def deduplicate_by_fingerprint(df: DataFrame, *content_cols: str) -> DataFrame:
    """Return one row per non-null ``fingerprint``. Its ``class_no`` is stable only once the result is materialized."""
    agg_exprs = [
        F.min("id").alias("first_id"),
        F.count("*").alias("copies"),
        *(F.first(c).alias(c) for c in content_cols),
    ]
    classes = df.dropna(subset="fingerprint").groupBy("fingerprint").agg(*agg_exprs)
    return classes.withColumn("class_no", F.monotonically_increasing_id())


def group_block_pairs(
    members: DataFrame,
    group_keys: Sequence[str],
    block_weight: int,
    weight_expr: str = "1",
    is_resolved: str = "false",
) -> GroupedData:
    """Split each group into blocks of about ``block_weight``, and group rows into one tile per pair of blocks.

    Members that satisfy the SQL predicate ``is_resolved`` need no comparison with each other, so they are
    paired only with the remaining members. Two members should be compared only if their ``marks`` have no
    bit in common. Two low bits are appended here so that no block is compared with itself in more than one tile.
    """

    def count_blocks(condition: str) -> Column:
        return F.expr(
            f"least(ceil(sum(IF({condition}, {weight_expr}, 0)) / {block_weight}), count_if({condition}))"
        )

    count_exprs = {
        "n_open": count_blocks(f"NOT {is_resolved}"),
        "n_settled": count_blocks(is_resolved),
        "n": F.count("*"),
    }
    group_sizes = members.groupBy(*group_keys).agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    hash_expr = "xxhash64(class_no)"
    block_pairs = join_with_aggregate(
        members, group_sizes.filter("n > 1 AND n_open > 0"), group_keys
    ).selectExpr(
        "*",
        f"IF({is_resolved}, n_open + pmod({hash_expr}, n_settled), pmod({hash_expr}, n_open)) AS own",
        f"explode(sequence(0, n_open + IF({is_resolved}, 0, n_settled) - 1)) AS other",
    )
    # Use a struct key to force a shuffle; otherwise all of a group's tiles would stay in the same join partition.
    tiled = block_pairs.selectExpr(
        "* EXCEPT (marks, n_open, n_settled, n, own, other)",
        "marks * 4 + CASE WHEN own < other THEN 1 WHEN own > other THEN 2 ELSE 0 END AS marks",
        f"struct({', '.join(group_keys)}, least(own, other) AS low, greatest(own, other) AS high) AS tile",
    )
    return tiled.groupBy("tile")


def summarize_links(
    tile: pa.Table, matches: Iterable[tuple[int, np.ndarray]]
) -> pa.Table:
    """Aggregate a tile's matches into ``LINK_SCHEMA`` rows, one per class with at least one link."""
    class_no, copies, marks = (
        tile[name].to_numpy() for name in ("class_no", "copies", "marks")
    )
    roots = class_no.copy()
    n_links = np.zeros(len(tile), np.int64)
    for row, neighbours in matches:
        neighbours = neighbours[
            (marks[neighbours] & marks[row] == 0) & (neighbours != row)
        ]
        n_links[row] = copies[neighbours].sum()
        if (roots[neighbours] != roots[row]).any():
            roots_to_merge = np.append(roots[neighbours], roots[row])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"class_no": class_no, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )


def with_components(df: DataFrame, classes: DataFrame, links: DataFrame) -> DataFrame:
    """Replace ``fingerprint`` with ``n_links`` and ``component_id``, the smallest ID in the row's connected component."""
    links = stage(links, "links")
    roots = connected_components(links.select("class_no", "root")).toDF(
        "class_no", "root"
    )
    link_counts = links.groupBy("class_no").agg(F.sum("n_links").alias("n_links"))
    linked_classes = (
        classes.join(link_counts.hint("merge"), "class_no", "left")
        .join(roots.hint("merge"), "class_no", "left")
        .selectExpr(
            "fingerprint",
            "first_id",
            "nvl(root, class_no) AS root",
            "nvl(n_links, 0) + copies - 1 AS n_links",
        )
    )
    linked_classes = stage(linked_classes.filter("n_links > 0"), "linked-classes")
    component_ids = linked_classes.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    class_components = join_with_aggregate(
        linked_classes, component_ids, ["root"]
    ).select("fingerprint", "n_links", "component_id")
    defaults = {
        "n_links": F.coalesce("n_links", F.lit(0)),
        "component_id": F.coalesce("component_id", "id"),
    }
    return (
        df.join(class_components.hint("merge"), "fingerprint", "left")
        .withColumns(defaults)
        .drop("fingerprint")
    )
