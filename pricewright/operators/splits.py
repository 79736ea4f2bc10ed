"""Row numbering, holdout splits and contiguous folds, all ordered by a unique key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame

from pricewright.functions.sql import aliased, chain, literal, array_lookup, quote
from pricewright.operators.quantiles import order_statistics
from pricewright.runtime.scratch import materialize

VALIDATION = "validation"
TRAINING = "training"

# monotonically_increasing_id stores the row position in this many low bits, and the partition ID in the upper bits.
_POSITION_BITS = 33


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], name: str = "row_no", start: int = 1
) -> tuple[DataFrame, int]:
    """Add consecutive row numbers in the given order without a global window, and also return the row count.

    Rows are sorted globally and each partition is offset by the row count of the preceding ones.
    The sorted DataFrame is materialized because recomputing a sort picks new partition boundaries.
    """
    sorted_df = df.orderBy([quote(column) for column in order_by])
    indexed_df = materialize(
        sorted_df.selectExpr("*", "monotonically_increasing_id() AS _place"),
        "row-numbers",
    )
    partition = f"int(shiftright(_place, {_POSITION_BITS}))"
    position = f"_place % {2**_POSITION_BITS}"
    row_counts = dict(
        indexed_df.selectExpr(f"{partition} AS partition_no")
        .groupBy("partition_no")
        .count()
        .collect()
    )
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=start
    )
    numbered_df = indexed_df.selectExpr(
        "* EXCEPT (_place)",
        aliased(f"{array_lookup(offsets, partition)} + {position}", name),
    )
    return numbered_df, sum(row_counts.values())


def first_rows_predicate(df: DataFrame, key: str, count: int) -> str:
    """Return a predicate matching the ``count`` rows with the smallest keys.

    Only the key column is read, and splitting on the predicate requires no shuffle.
    """
    cutoff = (
        order_statistics(df, key, lambda n_rows: range(n_rows)[:count][-1:])
        if count > 0
        else []
    )
    return f"({quote(key)} <= {literal(cutoff[0])})" if cutoff else "false"


def split_first_rows(
    df: DataFrame, key: str, count: int
) -> tuple[DataFrame, DataFrame]:
    """Split into a validation set (the first ``count`` rows by key) and a training set (the rest)."""
    is_validation = first_rows_predicate(df, key, count)
    return df.filter(is_validation), df.filter(f"NOT {is_validation}")


@dataclass(frozen=True)
class Folds:
    """Cross-validation folds as contiguous key ranges. ``first_keys`` holds the lower bounds from fold 2 onward."""

    key: str
    first_keys: Sequence[int]

    @classmethod
    def of(cls, df: DataFrame, key: str, n_folds: int) -> Folds:
        """Split n rows into ``n_folds`` folds. The first ``n % n_folds`` folds get one extra row."""

        def get_boundary_ranks(n_rows: int) -> list[int]:
            if not 2 <= n_folds <= n_rows:
                raise ValueError(f"{n_rows} rows cannot be cut into {n_folds} folds")
            return [
                fold * (n_rows // n_folds) + min(fold, n_rows % n_folds)
                for fold in range(1, n_folds)
            ]

        return cls(key, order_statistics(df, key, get_boundary_ranks))

    @property
    def numbers(self) -> range:
        return range(1, len(self.first_keys) + 2)

    @property
    def fold_no(self) -> str:
        """The SQL expression for a row's one-based fold number."""
        return chain(
            "+",
            [
                "1",
                *(
                    f"int({quote(self.key)} >= {literal(bound)})"
                    for bound in self.first_keys
                ),
            ],
        )

    def holds(self, fold_no: int) -> str:
        """Return a key-range predicate for one fold, which enables Parquet data skipping."""
        predicates = [
            f"{quote(self.key)} >= {literal(bound)}"
            for bound in self.first_keys[: fold_no - 1][-1:]
        ]
        predicates += [
            f"{quote(self.key)} < {literal(bound)}"
            for bound in self.first_keys[fold_no - 1 :][:1]
        ]
        return chain("AND", predicates)

    def split(self, df: DataFrame, fold_no: int) -> tuple[DataFrame, DataFrame]:
        """Split into a training set (all other folds) and a validation set (fold ``fold_no``)."""
        return df.filter(f"NOT {self.holds(fold_no)}"), df.filter(self.holds(fold_no))
