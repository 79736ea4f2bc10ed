"""Source mixing to target weights by systematic sampling. No Python runs on executors.

Each document has ``target / source_size`` expected copies. These values are cumulatively summed within
a source and shifted by one random offset, and a document is sampled once for every integer that its
interval crosses. Documents are ordered by size, so a source's sampled word count differs from its target
by less than the size of its largest document. Only ids and sizes are sorted, never the texts.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.sql import literal, map_lookup, array_lookup
from pricewright.llm.expressions import (
    column,
    anonymize_columns,
    restore_column_names,
    text_or_empty,
    extract_words,
)
from pricewright.llm.prefix_sums import with_prefix_sums
from pricewright.llm.staging import stage
from pricewright.operators.splits import add_row_numbers

Weights = Mapping[str | None, float] | Sequence[float]

# Expected copies use a decimal type so that their sums do not depend on partitioning.
_DECIMAL_SCALE = 12
_COPIES_TYPE = f"decimal(16, {_DECIMAL_SCALE})"
_RESULT_COLUMNS = ("size", "source_size", "target", "copies", "taken")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    total_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Add ``size`` in words, ``source_size``, the source's ``target``, ``copies``, and the sampled word count, ``taken``.

    A budget of ``total_share`` of all words is allocated by ``weights``: either a mapping by source, where
    missing sources get 0, or a list assigned round-robin to the sorted sources, nulls last. Each target is
    capped at ``max_repeats`` times its source's size; the excess is redistributed among the other sources.

    Null is treated as its own source. A null or blank text has size 0 and is sampled along with its
    source, unless the source has no words. Rows with the same key, source and text are all counted, and
    get the same number of copies. The result depends only on the rows and the seed.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or not all(
        0 <= value < math.inf for value in [*weight_values, total_share, max_repeats]
    ):
        raise ValueError(
            "Weights are needed, and they, the share and the repeats must be finite and not negative"
        )
    df, aliases = anonymize_columns(docs)
    join_key = _document_join_key(aliases[key], aliases[source], aliases[text])
    size = F.size(extract_words(text_or_empty(aliases[text]))).cast("long")
    doc_sizes = df.select(join_key.alias("identity"), size.alias("size"))
    units = doc_sizes.groupBy("identity", "size").agg(F.sum("size").alias("words"))
    units = stage(
        units.withColumn("source", F.struct("identity.source")), "document-sizes"
    )
    sources = _with_weights(
        units.groupBy("source").agg(F.sum("words").alias("source_size")), weights
    )
    targets = sources.select(
        "source",
        "source_size",
        _compute_target_size(sources, total_share, max_repeats).alias("target"),
    )

    expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0)).cast(
        _COPIES_TYPE
    )
    order = ["words", F.xxhash64(F.lit(seed), "identity"), "identity"]
    cumulative = with_prefix_sums(
        units.join(targets.hint("merge"), "source"),
        "source",
        order,
        expected_copies,
        "reached",
    )
    offset = (
        F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(10**_DECIMAL_SCALE))
        / 10**_DECIMAL_SCALE
    ).cast(_COPIES_TYPE)
    interval_end = F.col("reached").cast(f"decimal(32, {_DECIMAL_SCALE})") + offset
    copies = (F.floor(interval_end) - F.floor(interval_end - expected_copies)).cast(
        "int"
    )
    plan = cumulative.withColumn("copies", copies).withColumn(
        "taken", F.col("size") * F.col("copies")
    )

    planned = df.withColumn("identity", join_key).join(
        plan.select("identity", *_RESULT_COLUMNS).hint("merge"), "identity"
    )
    passthrough_columns = {
        name: alias
        for name, alias in aliases.items()
        if name.lower() not in _RESULT_COLUMNS
    }
    return planned.select(*restore_column_names(passthrough_columns), *_RESULT_COLUMNS)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    **options,
) -> DataFrame:
    """Return each row as many times as ``plan_mix`` samples it, with its columns unchanged."""
    df, aliases = anonymize_columns(docs)
    planned = plan_mix(
        df,
        weights,
        key=aliases[key],
        source=aliases[source],
        text=aliases[text],
        **options,
    )
    return planned.select(
        "*", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).select(restore_column_names(aliases))


def _document_join_key(key: str, source: str, text: str) -> Column:
    """Build the composite join key that identifies a document. Using a struct makes the join null-safe."""
    return F.struct(
        column(key).alias("key"),
        column(source).alias("source"),
        F.xxhash64(column(text)).alias("text"),
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    """Return the sources as a materialised table with a ``weight`` column. There may be as many sources as documents."""
    if isinstance(weights, Mapping):
        lookup = map_lookup(
            {name: weight for name, weight in weights.items() if name is not None},
            "source.source",
        )
        weight = f"double(IF(source.source IS NULL, {literal(weights.get(None, 0))}, coalesce({lookup}, 0)))"
        return stage(sources.withColumn("weight", F.expr(weight)), "source-weights")
    numbered, _ = add_row_numbers(
        sources.withColumn("is_null", F.isnull("source.source")),
        ["is_null", "source"],
        start=0,
    )
    return numbered.withColumn(
        "weight", F.expr(f"double({array_lookup(weights, f'row_no % {len(weights)}')})")
    )


def _compute_target_size(
    sources: DataFrame, total_share: float, max_repeats: int
) -> Column:
    """Compute target sizes by water-filling: raise the words per unit of weight until uncapped sources absorb the excess."""
    cap = F.col("source_size").cast("double") * max_repeats
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = weight * level > cap
        remaining_words = F.sum("source_size") * total_share - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        (next_level,) = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_level is None or next_level <= level:
            return F.least(weight * level, cap)
        level = next_level
