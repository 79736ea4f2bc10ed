"""Evaluate recipes with NumPy inside tasks, so a pass transfers a few operands per row instead of every feature."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from pricewright.functions.arrays import ARRAY_TRANSFORMS, ARRAY_OPERATIONS
from pricewright.functions.sql import map_lookup, quote
from pricewright.operators.cells import ColumnStatistics
from pricewright.operators.moments import Expansion
from pricewright.operators.recipes import Operand, Recipe
from pricewright.operators.scale import ScalerModel
from pricewright.runtime.blocks import double_array

Scalers = Mapping[str, ScalerModel]
ArrayFunction = Callable[[np.ndarray], np.ndarray]

_ANY_INDICATOR = ColumnStatistics(min_value=0.0, max_value=1.0, is_whole=True)


def _array_form(operand: Operand, scalers: Scalers) -> ArrayFunction:
    if operand.form in ARRAY_TRANSFORMS:
        return ARRAY_TRANSFORMS[operand.form]
    scaler = scalers[operand.form]
    centre = scaler.centres[operand.name]
    scale = scaler.scales[operand.name]
    return lambda x: (x - (np.nan if centre is None else centre)) / scale


@dataclass(frozen=True)
class OperandLayout:
    """Layout of a row's operand array: the ``numbers`` columns, then each categorical's index into its ``levels``."""

    numbers: Sequence[str]
    levels: Mapping[str, Sequence[str]]

    @classmethod
    def of(cls, recipes: Iterable[Recipe]) -> OperandLayout:
        numeric_columns, levels = [], {}
        for column, level in dict.fromkeys(
            (o.column, o.level) for recipe in recipes for o in recipe.operands
        ):
            if level is None:
                numeric_columns.append(column)
            else:
                levels.setdefault(column, []).append(level)
        return cls(numeric_columns, levels)

    @property
    def expressions(self) -> list[str]:
        level_index_exprs = [
            map_lookup(
                {level: i for i, level in enumerate(levels)}, f"string({quote(column)})"
            )
            for column, levels in self.levels.items()
        ]
        return [*map(quote, self.numbers), *level_index_exprs]

    def packed(self, *extra_exprs: str) -> str:
        """Return an array expression of the operands followed by any extra numeric values, such as a label."""
        return double_array([*self.expressions, *extra_exprs])

    def _reader(self, operand: Operand, scalers: Scalers) -> ArrayFunction:
        transform = _array_form(operand, scalers)
        if operand.level is None:
            column_index = self.numbers.index(operand.column)
            return lambda columns: transform(columns[column_index])
        column_index = len(self.numbers) + list(self.levels).index(operand.column)
        level_index = self.levels[operand.column].index(operand.level)
        return lambda columns: transform(
            (columns[column_index] == level_index).astype(float)
        )

    def expansion(self, recipes: Sequence[Recipe], scalers: Scalers) -> Expansion:
        """Return a function that maps packed rows to feature values, followed by any extra values."""
        n_operands = len(self.numbers) + len(self.levels)
        steps = [
            (
                ARRAY_OPERATIONS.get(recipe.operation, np.positive),
                [self._reader(o, scalers) for o in recipe.operands],
            )
            for recipe in recipes
        ]

        def expand(block: np.ndarray) -> np.ndarray:
            columns = block.T.copy()
            features = np.empty((len(steps) + len(columns) - n_operands, len(block)))
            for feature, (operation, readers) in zip(features, steps):
                operation(*(read(columns) for read in readers), out=feature)
            features[len(steps) :] = columns[n_operands:]
            return features.T

        return expand


def _critical_values(
    operand: Operand, stats: ColumnStatistics, scalers: Scalers
) -> np.ndarray:
    """Return the operand's possible values with the largest and smallest magnitude.

    Every transform is monotonic on either side of its root, so these occur at the range bounds or next to the root.
    """
    root = (
        scalers[operand.form].centres[operand.name] if operand.form in scalers else 0.0
    )
    near_root = [np.floor(root), np.ceil(root)] if stats.is_whole else [root]
    return _array_form(operand, scalers)(
        np.clip([-np.inf, np.inf, *near_root], stats.min_value, stats.max_value)
    )


def is_provably_finite(
    recipe: Recipe, statistics: Mapping[str, ColumnStatistics], scalers: Scalers
) -> bool:
    """Return whether operand statistics alone guarantee that the recipe is finite on every row."""
    operand_stats = [
        statistics[operand.name] if operand.level is None else _ANY_INDICATOR
        for operand in recipe.operands
    ]
    if any(stats.n_missing or stats.min_value is None for stats in operand_stats):
        return False
    with np.errstate(all="ignore"):
        extremes = [
            _critical_values(operand, stats, scalers)
            for operand, stats in zip(recipe.operands, operand_stats)
        ]
        if recipe.operation is not None:
            extremes.append(ARRAY_OPERATIONS[recipe.operation].outer(*extremes))
    return all(np.isfinite(values).all() for values in extremes)
