"""Lasso-based selection of pairwise interaction features (products and ratios)."""

from collections.abc import Sequence
from itertools import combinations, permutations
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from pricewright.functions.sql import quote
from pricewright.learners.linear import ElasticNet, LinearModel
from pricewright.operators.moments import array_moments, require_finite
from pricewright.operators.recipe_features import RecipeModel
from pricewright.operators.recipes import Operand, Recipe


class SparseFit(NamedTuple):
    model: LinearModel
    kept: list[Recipe]


def select_interactions(
    df: DataFrame, columns: Sequence[str], label: str, alpha: float = 0.005
) -> SparseFit:
    """Fit a lasso on the standardised columns, products and ratios; return the model and selected recipes.

    Columns that contain a 0 are never used as divisors, and candidates that overflow are excluded.
    Candidate features are computed on the executors and never materialized.
    """
    has_zero = dict(
        zip(
            columns,
            df.selectExpr([f"bool_or({quote(name)} = 0)" for name in columns]).first(),
        )
    )
    operands = [Operand(name) for name in columns]
    candidates = [
        *map(Recipe.of, operands),
        *(
            Recipe.of(left, "multiply", right)
            for left, right in combinations(operands, 2)
        ),
        *(
            Recipe.of(left, "divide", right)
            for left, right in permutations(operands, 2)
            if not has_zero[right.column]
        ),
    ]
    moments = array_moments(df, *RecipeModel(candidates).vectorized(quote(label)))
    require_finite(moments.select([*range(len(columns)), -1]), [*columns, label])

    finite_indices = np.flatnonzero(np.isfinite(moments.std[:-1]))
    lasso = ElasticNet(alpha=alpha, l1_share=1.0, standardize=True)
    model = lasso.solve(
        [candidates[i].name for i in finite_indices],
        moments.select([*finite_indices, -1]),
    )
    return SparseFit(
        model,
        [candidates[i] for i, weight in zip(finite_indices, model.weights) if weight],
    )
