"""Exact Jaccard similarity self-join on documents' word shingles, using set-relation skipping.

1. A text with too many shingles unique to it cannot match another text. Counting the shingles in part
   of the hash range is enough to prune most texts, so their sets are never materialized.
2. Identical sets are deduplicated into classes, and their shingles are sorted by frequency, rarest first.
3. Classes are grouped into families by a prefix shingle, so that near-duplicates are co-located.
   A class is also replicated to any later family that may contain a match according to the prefix index.
4. In a large family, the sets close enough to its consensus all match, so their links are simply counted.
5. All other pairs among a family and its replicas are joined in tiles of bounded size; see ``set_skipping``.

No step introduces false negatives. Shingles are compared by their 58-bit hashes.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.llm.batches import (
    TokenizedBatch,
    flat_map,
    hash_strings,
    list_array,
    lengths_to_offsets,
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
from pricewright.llm.set_skipping import similar_sets
from pricewright.llm.staging import join_with_aggregate, stage

# The bits above a shingle's hash store its log2 frequency, so a single integer serves as the sort key.
HASH_BITS = 58
_MAX_MAGNITUDE = 31

# A set's contribution to the block size. The minimum weight bounds the number of sets per tile.
_WEIGHT = "greatest(size, 256)"


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    *,
    key: str = "doc_id",
    text: str = "text",
    block_shingles: int = 2**18,
) -> DataFrame:
    """Return one row per document with its key, ``n_shingles``, ``component_id`` and ``n_links``.

    A document's shingle set contains its distinct n-grams of ``width`` words, after ASCII lowercasing;
    shorter documents produce a single shingle. Two documents are linked if their Jaccard similarity is
    at least ``threshold``. ``n_links`` is the number of other rows linked directly, and ``component_id``
    is the smallest key in the connected component.

    Null and blank texts have an empty set and are never linked. Duplicate rows are linked to each other,
    and null keys are ignored when choosing a component ID. Other columns are ignored. ``block_shingles``
    controls task size and does not affect the result.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "The width must be positive, and the threshold above 0 and at most 1"
        )
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(
        column(key).alias("id"),
        column(text).alias("text"),
        F.xxhash64(column(text)).alias("owner"),
    )
    shingle_sets = stage(
        _build_candidate_sets(texts, width, min_jaccard), "shingle-sets"
    )
    classes = deduplicate_by_fingerprint(shingle_sets, "size", "shingles").filter(
        "copies > 1 OR shingles IS NOT NULL"
    )
    classes = stage(classes, "shingle-classes")
    ordered_sets = stage(_order_by_rarity(classes, min_jaccard), "ordered-sets")
    members = _with_cores(
        stage(_assign_families(ordered_sets, min_jaccard), "family-members"),
        min_jaccard,
        block_shingles,
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        shared_shingles = tile["shared"].combine_chunks()
        arrays = (
            shared_shingles.flatten(),
            shared_shingles.value_lengths(),
            tile["size"],
        )
        return summarize_links(
            tile, similar_sets(*(array.to_numpy() for array in arrays), min_jaccard)
        )

    links = group_block_pairs(
        members, ["family"], block_shingles, _WEIGHT, "in_core"
    ).applyInArrow(join_tile, LINK_SCHEMA)
    components = with_components(
        shingle_sets.drop("shingles"), classes, links.union(_core_links(members))
    )
    return components.select(
        F.col("id").alias(key),
        F.col("size").alias("n_shingles"),
        "component_id",
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the smallest key in each connected component, preserving all columns.

    Documents with no words or a null key are kept. Rows with the same key and text are deduplicated,
    and rows that share only a key are kept or dropped together.
    """
    components = jaccard_join(docs, width, threshold, key=key, text=text)
    keys_to_drop = components.filter(column(key) != F.col("component_id")).select(
        column(key)
    )
    deduplicated = docs.join(
        keys_to_drop.hint("merge"), key, "left_anti"
    ).dropDuplicates([key, text])
    return deduplicated.select(*map(column, docs.columns))


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and the sorted, distinct shingle hashes of each text."""
    words = TokenizedBatch.of(pc.ascii_lower(texts))
    shingle_counts = np.maximum(words.lengths - (width - 1), words.lengths > 0)
    is_shingle_start = np.arange(len(words.codes)) < np.repeat(
        words.offsets[:-1] + shingle_counts, words.lengths
    )
    hashes = words.ngram_hashes(hash_strings(words.vocabulary)[words.codes], width)[
        is_shingle_start
    ]
    shingles = (hashes >> np.uint64(64 - HASH_BITS)).view(np.int64)
    offsets = lengths_to_offsets(shingle_counts)
    for start, stop in pairwise(offsets):
        shingles[start:stop].sort()
    is_first_occurrence = shingles != np.roll(shingles, 1)
    is_first_occurrence[offsets[:-1][shingle_counts > 0]] = True
    return (
        lengths_to_offsets(is_first_occurrence)[offsets],
        shingles[is_first_occurrence],
    )


def _shingles_below_limit(
    owners: pa.Array, texts: pa.Array, width: int, limit: int
) -> tuple:
    offsets, shingles = _build_shingle_sets(texts, width)
    is_below_limit = shingles < limit
    return owners, list_array(
        lengths_to_offsets(is_below_limit)[offsets], shingles[is_below_limit]
    )


def _describe_sets(texts: pa.Array, width: int) -> tuple:
    offsets, shingles = _build_shingle_sets(texts, width)
    fingerprints = [
        xxhash.xxh3_128_digest(shingles[start:stop]) if start < stop else None
        for start, stop in pairwise(offsets)
    ]
    return (
        np.diff(offsets),
        pa.array(fingerprints, pa.binary()),
        list_array(offsets, shingles),
    )


def _min_overlap(min_jaccard: Fraction) -> Column:
    """Return the minimum number of shingles a set must share with another to reach the threshold."""
    return F.expr(
        f"(size * {min_jaccard.numerator} + {min_jaccard.denominator - 1}) DIV {min_jaccard.denominator}"
    )


def _build_candidate_sets(
    texts: DataFrame, width: int, min_jaccard: Fraction
) -> DataFrame:
    """Compute each row's set size, fingerprint and shingles. Shingles are null if no other text can match."""
    # Sample twice the fraction of unshared shingles that a matching text can have. Any fraction gives the same links.
    limit = int(min(2 * (1 - min_jaccard), 1) * 2**HASH_BITS)
    sample_shingles = partial(_shingles_below_limit, width=width, limit=limit)
    sampled = flat_map(
        texts.select("owner", "text"),
        sample_shingles,
        "owner long, shingles array<long>",
    )
    unshared_counts = (
        sampled.select("owner", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
        .filter("owner = last_owner")
        .groupBy("owner")
        .agg(F.count("*").alias("n_private"))
    )
    texts_with_counts = texts.join(
        stage(unshared_counts, "private-shingles").hint("merge"), "owner", "left"
    )
    describe = partial(_describe_sets, width=width)
    shingle_sets = with_batch_columns(
        texts_with_counts,
        F.col("text"),
        describe,
        "size long, fingerprint binary, shingles array<long>",
    )
    is_candidate = F.col("size") - F.coalesce("n_private", F.lit(0)) >= _min_overlap(
        min_jaccard
    )
    return shingle_sets.select(
        "id",
        "size",
        "fingerprint",
        F.when(is_candidate, F.col("shingles")).alias("shingles"),
    )


def _order_by_rarity(classes: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Keep classes with enough shared shingles, adding ``shared`` (sorted rarest first), ``prefix`` and ``family``."""
    class_shingles = classes.select("class_no", F.explode("shingles").alias("shingle"))
    frequencies = class_shingles.groupBy("shingle").count().filter("count > 1")
    frequencies = frequencies.select(
        "shingle",
        F.least(F.floor(F.log2("count")), F.lit(_MAX_MAGNITUDE)).alias("magnitude"),
    )
    ordered_sets = (
        join_with_aggregate(class_shingles, frequencies, ["shingle"])
        .groupBy("class_no")
        .agg(
            F.sort_array(
                F.collect_list(F.shiftleft("magnitude", HASH_BITS) + F.col("shingle"))
            ).alias("shared")
        )
        .join(classes.select("class_no", "copies", "size").hint("merge"), "class_no")
        .filter(F.size("shared") >= _min_overlap(min_jaccard))
        .withColumn(
            "prefix",
            F.slice(
                "shared",
                1,
                (F.size("shared") - _min_overlap(min_jaccard) + 1).cast("int"),
            ),
        )
    )
    # Near-duplicates differ in their rarest shingles, but usually share the first one in the prefix's top frequency bucket.
    top_bucket = F.shiftright(F.element_at("prefix", -1), HASH_BITS)
    return ordered_sets.withColumn(
        "family",
        F.filter(
            "prefix", lambda sort_key: F.shiftright(sort_key, HASH_BITS) == top_bucket
        )[0],
    )


def _assign_families(ordered_sets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Assign each class to its own family, and add a replica (``marks`` = 1) to each later family that may contain a match."""
    postings = ordered_sets.select(
        "*", F.posexplode("prefix").alias("place", "shingle")
    ).selectExpr(
        "shingle",
        "class_no",
        "family",
        "size",
        "bigint(size(shared) - place) AS remaining",
    )
    prefix_index = postings.groupBy("shingle", F.col("family").alias("host")).agg(
        F.min("size").alias("least_size"), F.max("remaining").alias("most_remaining")
    )
    overlap_ratio = min_jaccard / (1 + min_jaccard)
    max_overlap = F.least("remaining", "most_remaining")
    min_total_size = F.col("size") + F.col("least_size")
    replica_assignments = (
        postings.join(prefix_index.hint("merge"), "shingle")
        .filter(
            (F.col("host") > F.col("family"))
            & (
                max_overlap * overlap_ratio.denominator
                >= min_total_size * overlap_ratio.numerator
            )
        )
        .select("class_no", F.col("host").alias("family"))
        .distinct()
    )
    primary_members = ordered_sets.drop("prefix")
    replicas = replica_assignments.join(
        primary_members.drop("family").hint("merge"), "class_no"
    )
    return primary_members.withColumn("marks", F.lit(0)).unionByName(
        replicas.withColumn("marks", F.lit(1))
    )


def _with_cores(
    members: DataFrame, min_jaccard: Fraction, block_shingles: int
) -> DataFrame:
    """Add ``in_core``, which flags the sets guaranteed to match each other in families larger than one block.

    Let the consensus C be the shingles present in a majority of the family. Two sets that together lack
    m of them and have e others have an intersection of at least |C| - m and a union of at most |C| + e.
    They therefore match at threshold t if each set's own m + t e is at most (1 - t) |C| / 2.
    """
    family_sizes = members.groupBy("family").agg(
        F.count("*").alias("n_members"), F.expr(f"sum({_WEIGHT}) AS weight")
    )
    large_families = family_sizes.filter(F.col("weight") > block_shingles).drop(
        "weight"
    )
    if large_families.isEmpty():
        return members.withColumn("in_core", F.lit(False))
    exploded = join_with_aggregate(members, large_families, ["family"]).select(
        *large_families.columns, F.explode("shared").alias("shingle")
    )
    # Group by a struct key to avoid reusing the join's partitioning, which would count each family in a single task.
    shingle_counts = (
        exploded.groupBy(F.struct(exploded.columns).alias("held"))
        .count()
        .select("held.*", "count")
    )
    majority_shingles = shingle_counts.filter("2 * count > n_members")
    consensus = majority_shingles.groupBy("family").agg(
        F.collect_list("shingle").alias("consensus")
    )
    n_consensus = F.size("consensus").cast("long")
    n_common = F.size(F.array_intersect("shared", "consensus"))
    deviation = (n_consensus - n_common) * min_jaccard.denominator + (
        F.col("size") - n_common
    ) * min_jaccard.numerator
    in_core = F.coalesce(
        2 * deviation
        <= n_consensus * (min_jaccard.denominator - min_jaccard.numerator),
        F.lit(False),
    )
    flagged_members = join_with_aggregate(
        members, consensus, ["family"], "left"
    ).withColumn("in_core", in_core)
    return stage(flagged_members.drop("consensus"), "family-cores")


def _core_links(members: DataFrame) -> DataFrame:
    """Count the links within each core, excluding those between two replicas, which are counted in another family."""
    core = members.filter("in_core").select("family", "class_no", "copies", "marks")
    agg_exprs = [
        "sum(copies) AS n_all",
        "sum(IF(marks = 0, copies, 0)) AS n_at_home",
        "min(class_no) AS root",
    ]
    totals = core.groupBy("family").agg(*map(F.expr, agg_exprs))
    return join_with_aggregate(core, totals, ["family"]).selectExpr(
        "class_no", "root", "IF(marks = 0, n_all - copies, n_at_home)"
    )
