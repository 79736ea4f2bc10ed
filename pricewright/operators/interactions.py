"""Pairwise interaction features: sums, differences, products and ratios of columns."""

import warnings
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from pricewright.functions.arrays import ARRAY_OPERATIONS
from pricewright.functions.numeric import (
    OPERATIONS,
    apply_operation,
    finite_or_null,
    operation_name,
)
from pricewright.functions.sql import quote
from pricewright.operators.columns import require_columns, with_expressions
from pricewright.runtime.blocks import double_array, make_tuple_merger, aggregate_arrays
from pricewright.runtime.execution import create_small_dataframe
from pricewright.runtime.stage import Fittable, Fitted

_CANDIDATE_SCHEMA = (
    "left_column string, combine_op string, right_column string, n_bad bigint, is_accepted boolean, "
    "min_value double, max_value double, mean_abs double"
)


def _interaction_expression(left: str, operation: str, right: str) -> str:
    return finite_or_null(
        apply_operation(
            operation, finite_or_null(quote(left)), finite_or_null(quote(right))
        )
    )


def add_interaction(
    df: DataFrame, left: str, operation: str, right: str, name: str | None = None
) -> DataFrame:
    """Append an interaction of two columns, or return ``df`` unchanged if it is undefined for any row."""
    interaction_expr = _interaction_expression(left, operation, right)
    if not df.filter(f"{interaction_expr} IS NULL").isEmpty():
        return df
    return with_expressions(
        df, {name or f"{left}_{operation_name(operation)}_{right}": interaction_expr}
    )


@dataclass(frozen=True)
class InteractionCandidate:
    """A candidate interaction and the number of training rows for which it is undefined.

    The summary statistics are set only if it is defined for every row.
    """

    left_column: str
    combine_op: str
    right_column: str
    n_bad: int
    is_accepted: bool
    min_value: float | None = None
    max_value: float | None = None
    mean_abs: float | None = None


@dataclass
class InteractionsModel(Fitted):
    """Appends the accepted candidates as columns named ``LEFT_OPERATION_RIGHT``."""

    candidates: Sequence[InteractionCandidate]

    def report(self, spark: SparkSession) -> DataFrame:
        return create_small_dataframe(
            spark, map(astuple, self.candidates), _CANDIDATE_SCHEMA
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        accepted = [
            (c.left_column, c.combine_op, c.right_column)
            for c in self.candidates
            if c.is_accepted
        ]
        return with_expressions(
            df, {"_".join(spec): _interaction_expression(*spec) for spec in accepted}
        )


@dataclass
class Interactions(Fittable):
    """Evaluates each operation on every column pair in one pass, rejecting candidates undefined for any row.

    Operands follow column order. The reversed pair is also evaluated if ``symmetric`` is false. By
    default, only division is reversed, plus subtraction if ``reverse_differences`` is set.
    """

    columns: Sequence[str]
    operations: Sequence[str] = tuple(OPERATIONS)
    symmetric: bool | None = None
    reverse_differences: bool = False

    def _partners(self, left: int, operation: str, n_columns: int) -> list[int]:
        """Return the indices of the right operands to pair with the column at index ``left``."""
        if self.symmetric is None:
            include_reversed = operation == "divide" or (
                operation == "subtract" and self.reverse_differences
            )
        else:
            include_reversed = not self.symmetric
        return [
            right
            for right in range(0 if include_reversed else left, n_columns)
            if right != left
        ]

    def _fit(self, df: DataFrame) -> InteractionsModel:
        columns = list(dict.fromkeys(self.columns))
        if len(columns) < len(self.columns):
            warnings.warn("Repeated columns count once", stacklevel=3)
        require_columns(df, columns)
        groups = [
            (left, operation, self._partners(left, operation, len(columns)))
            for operation in map(operation_name, self.operations)
            for left in range(len(columns))
        ]
        specs = [
            (columns[left], op, columns[right])
            for left, op, right_indices in groups
            for right in right_indices
        ]
        merge = make_tuple_merger(np.add, np.add, np.minimum, np.maximum, np.add)
        summaries = aggregate_arrays(
            df,
            double_array(map(quote, columns)),
            partial(_summarize_candidates, groups),
            merge,
        )
        if not summaries:
            return InteractionsModel(
                [
                    InteractionCandidate(*spec, n_bad=0, is_accepted=True)
                    for spec in specs
                ]
            )

        n_rows, *stats = (np.asarray(values).tolist() for values in summaries[0])
        return InteractionsModel(
            [
                (
                    InteractionCandidate(*spec, int(n_invalid), False)
                    if n_invalid
                    else InteractionCandidate(
                        *spec, 0, True, min_value, max_value, total_abs / n_rows
                    )
                )
                for spec, n_invalid, min_value, max_value, total_abs in zip(
                    specs, *stats
                )
            ]
        )


def _summarize_candidates(
    fans: Sequence[tuple[int, str, list[int]]], block: np.ndarray
) -> tuple:
    """Return the row count and each candidate's non-finite count, minimum, maximum and sum of absolute values.

    ``fans`` groups the candidates as (left column index, operation, right column indices).
    """
    columns, stats = block.T.copy(), []
    columns[np.isinf(columns)] = np.nan
    for left, operation, right_indices in fans:
        values = columns[right_indices]
        ARRAY_OPERATIONS[operation](columns[left], values, out=values)
        min_values = values.min(axis=1)
        max_values = values.max(axis=1)
        n_invalid = np.zeros(len(right_indices))
        for candidate_index in np.flatnonzero(
            ~(np.isfinite(min_values) & np.isfinite(max_values))
        ):
            n_invalid[candidate_index] = len(block) - np.count_nonzero(
                np.isfinite(values[candidate_index])
            )
        stats.append(
            [n_invalid, min_values, max_values, np.abs(values, out=values).sum(axis=1)]
        )
    return len(block), *np.hstack(stats)
