"""Join utilities that handle large lookup tables and skewed keys.

Spark can underestimate the size of a few columns of a wide Parquet table by a factor of 50. Tables
are therefore broadcast only after their size is measured, and otherwise get a sort-merge join hint.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from pricewright.functions.sql import aliased, is_in, map_lookup, quote
from pricewright.runtime.execution import get_shuffle_partitions, create_small_dataframe
from pricewright.runtime.scratch import materialize

# A table is collected or broadcast only if it is within both limits.
SMALL_TABLE_ROWS = 50_000
SMALL_TABLE_CHARACTERS = 8_000_000
# Tables with fixed-width rows have a higher broadcast row limit.
BROADCAST_KEYS = 2_000_000

# Up to this size, a lookup in a map literal is cheaper than copying a wide row through a join.
INLINE_ROWS = 256

MAX_SALTS = 1024
STREAM_SALTS = 16


def collect_if_small(
    df: DataFrame, max_rows: int = SMALL_TABLE_ROWS
) -> list[Row] | None:
    """Collect all rows, or return None if ``df`` exceeds the size limits. Fetches at most ``max_rows + 1`` rows."""
    rows = df.take(max_rows + 1)
    n_chars = sum(len(value) for row in rows for value in row if isinstance(value, str))
    return rows if len(rows) <= max_rows and n_chars <= SMALL_TABLE_CHARACTERS else None


def collect_settings(df: DataFrame, description: str) -> list[Row]:
    """Collect a job configuration table, raising ValueError if it exceeds the size limits."""
    rows = collect_if_small(df)
    if rows is None:
        raise ValueError(
            f"The table of {description} is too large; it may have {SMALL_TABLE_ROWS} rows"
        )
    return rows


def broadcast_if_small(numbers: DataFrame, max_rows: int = BROADCAST_KEYS) -> DataFrame:
    """Add a broadcast hint if the table has at most ``max_rows`` rows, otherwise a sort-merge hint.

    Triggers a count. ``numbers`` should be a materialized or cached table of a few numeric columns.
    """
    return (
        F.broadcast(numbers) if numbers.count() <= max_rows else numbers.hint("merge")
    )


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    keys_of: DataFrame | None = None,
) -> DataFrame:
    """Perform a left or inner shuffle join, salting hot keys to spread their rows across tasks.

    A single bounded-memory pass over the join keys finds every key with more rows than an average
    partition. Only the rows of ``table`` with those keys are replicated. If given, ``keys_of`` is
    scanned instead of ``df``; it should be cheaper to read and have a similar key distribution.
    Streaming input cannot be scanned in advance, so all of its keys are salted.
    """
    key_hash = f"xxhash64({', '.join(map(quote, keys))})"
    table = table.withColumns(
        {key: F.col(quote(key)).cast(df.schema[key].dataType) for key in keys}
    )
    if df.isStreaming:
        n_salts, is_hot_key = STREAM_SALTS, "true"
    else:
        n_salts = min(get_shuffle_partitions(df.sparkSession), MAX_SALTS)
        hashes_df = (df if keys_of is None else keys_of).selectExpr(
            f"{key_hash} AS key_hash"
        )
        is_hot_key = is_in(
            key_hash, hashes_df.freqItems(["key_hash"], 0.5 / n_salts).first()[0]
        )
    salted_df = df.selectExpr(
        "*", f"IF({is_hot_key}, spark_partition_id() % {n_salts}, 0) AS _salt"
    )
    replicated_df = table.selectExpr(
        "*", f"explode(IF({is_hot_key}, sequence(0, {n_salts - 1}), array(0))) AS _salt"
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


@dataclass(frozen=True)
class InlineLookup:
    """A lookup of fitted numeric values, small enough to inline in the query plan as a map literal.

    ``values`` has one level of nesting per key column.
    """

    keys: Sequence[str]
    values: dict

    def attach(self, df: DataFrame, name: str) -> DataFrame:
        """Append the lookup value as column ``name``, with null for null or unmatched keys."""
        return df.selectExpr(
            "*",
            aliased(f"double({map_lookup(self.values, *map(quote, self.keys))})", name),
        )


@dataclass(frozen=True)
class TableLookup:
    """A lookup table with a fitted numeric value per key in its last column. Broadcast only if ``is_small``."""

    keys: Sequence[str]
    table: DataFrame
    is_small: bool

    def attach(self, df: DataFrame, name: str) -> DataFrame:
        lookup_df = self.table.toDF(*self.keys, name)
        if self.is_small:
            return df.join(F.broadcast(lookup_df), list(self.keys), "left")
        return salted_join(df, lookup_df, self.keys)


Lookup = InlineLookup | TableLookup


def make_lookup(
    table: DataFrame,
    max_inline_rows: int = INLINE_ROWS,
    max_broadcast_rows: int = SMALL_TABLE_ROWS,
) -> Lookup:
    """Evaluate ``table`` and return the cheapest lookup for its size: inline, broadcast or materialized.

    ``table`` must have one row per key, with the key columns followed by one numeric value column.
    """
    keys = table.columns[:-1]
    rows = collect_if_small(table, max_broadcast_rows)
    if rows is None:
        return TableLookup(keys, materialize(table, "lookup"), is_small=False)
    if len(rows) > max_inline_rows or not all(
        isinstance(key, (str, int)) for row in rows for key in row[:-1]
    ):
        return TableLookup(
            keys,
            create_small_dataframe(table.sparkSession, rows, table.schema),
            is_small=True,
        )
    values: dict = {}
    for *outer_keys, last_key, value in sorted(rows):
        reduce(lambda nested, key: nested.setdefault(key, {}), outer_keys, values)[
            last_key
        ] = value
    return InlineLookup(keys, values)


def outer_join_tables(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Combine tables that each have one row per key with a full outer join on ``keys``."""
    return reduce(lambda left, right: left.join(right, list(keys), "full"), tables)


def deduplicate_by_key(
    df: DataFrame, key: str, order_by: Sequence[str], *, last: bool = True
) -> DataFrame:
    """Return the last or first row for each key, as ordered by ``order_by``.

    Uses an aggregation so that hot keys are partially aggregated before the shuffle.
    """
    other_columns = [
        name for name in df.columns if name != key and name not in order_by
    ]
    row_struct = f"struct({', '.join(map(quote, [*order_by, *other_columns]))})"
    deduplicated_df = df.groupBy(quote(key)).agg(
        F.expr(f"{'max' if last else 'min'}({row_struct}) AS picked")
    )
    return deduplicated_df.selectExpr(quote(key), "picked.*")
