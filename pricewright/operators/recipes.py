"""Declarative feature definitions: a single transformed operand, or a binary operation on two."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pricewright.functions.numeric import (
    TRANSFORMS,
    OPERATION_SYMBOLS,
    OPERATIONS,
    operation_name,
)
from pricewright.functions.sql import quote
from pricewright.operators.encode import indicator, indicator_title
from pricewright.operators.joins import collect_settings
from pricewright.operators.scale import SCALER_KINDS
from pricewright.runtime.execution import create_small_dataframe

PLAIN = "plain"
ALL_FORMS = (*TRANSFORMS, *SCALER_KINDS)
EXPANDED_FORMS = tuple(form for form in ALL_FORMS if form != "cubic")

RECIPE_COLUMNS = (
    "recipe_name",
    "left_operand",
    "left_form",
    "combine_op",
    "right_operand",
    "right_form",
)
RECIPE_SCHEMA = ", ".join(f"{name} string" for name in RECIPE_COLUMNS)
_NONE = "none"


@dataclass(frozen=True)
class Operand:
    """A numeric or boolean column, or an indicator for one ``level`` of any column, transformed by ``form``."""

    column: str
    form: str = PLAIN
    level: str | None = None

    def __post_init__(self) -> None:
        if self.form not in ALL_FORMS:
            raise ValueError(
                f"Unknown form {self.form!r}; choose from {', '.join(ALL_FORMS)}"
            )

    @classmethod
    def named(cls, name: str, form: str = PLAIN) -> Operand:
        """Parse an operand from ``COLUMN`` or ``COLUMN=LEVEL``."""
        column, has_level, level = name.partition("=")
        return cls(column, form, level if has_level else None)

    @property
    def name(self) -> str:
        return (
            self.column
            if self.level is None
            else indicator_title(self.column, self.level)
        )

    @property
    def source(self) -> str:
        """The SQL expression for the untransformed input."""
        return f"double({quote(self.column) if self.level is None else indicator(self.column, self.level)})"

    def __str__(self) -> str:
        return self.name if self.form == PLAIN else f"{self.form}({self.name})"


@dataclass(frozen=True)
class Recipe:
    """A named feature definition: ``left`` alone, or combined with ``right`` by a binary operation."""

    name: str
    left: Operand
    operation: str | None = None
    right: Operand | None = None

    def __post_init__(self) -> None:
        if (self.operation is None) != (self.right is None):
            raise ValueError(
                f"Recipe {self.name!r} needs both an operation and a right operand, or neither"
            )
        if self.operation not in (None, *OPERATIONS):
            raise ValueError(
                f"Unknown operation {self.operation!r}; choose from {', '.join(OPERATIONS)}"
            )

    @classmethod
    def of(
        cls, left: Operand, operation: str | None = None, right: Operand | None = None
    ) -> Recipe:
        """Create a recipe named after its formula, e.g. ``root(area)*rooms``. ``operation`` is a name or symbol."""
        if operation is None:
            return cls(str(left), left)
        op_name = operation_name(operation)
        return cls(f"{left}{OPERATION_SYMBOLS[op_name]}{right}", left, op_name, right)

    @property
    def operands(self) -> tuple[Operand, ...]:
        return (self.left,) if self.right is None else (self.left, self.right)

    def as_row(self) -> tuple[str, ...]:
        """Serialize the recipe to a tuple in ``RECIPE_COLUMNS`` order."""
        binary_fields = (
            (_NONE,) * 3
            if self.right is None
            else (self.operation, self.right.name, self.right.form)
        )
        return (self.name, self.left.name, self.left.form, *binary_fields)


def recipes_from_table(df: DataFrame) -> list[Recipe]:
    """Load recipes from a DataFrame with ``RECIPE_COLUMNS``, sorted by name."""
    recipes = []
    for row in sorted(collect_settings(df.select(*RECIPE_COLUMNS), "recipes")):
        binary_args = (
            ()
            if row.combine_op == _NONE
            else (row.combine_op, Operand.named(row.right_operand, row.right_form))
        )
        recipes.append(
            Recipe(
                row.recipe_name,
                Operand.named(row.left_operand, row.left_form),
                *binary_args,
            )
        )
    return recipes


def recipes_to_table(spark: SparkSession, recipes: Iterable[Recipe]) -> DataFrame:
    return create_small_dataframe(
        spark, (recipe.as_row() for recipe in recipes), RECIPE_SCHEMA
    )


def form_recipes(
    columns: Iterable[str], forms: Sequence[str] = EXPANDED_FORMS
) -> list[Recipe]:
    """Create a recipe named ``COLUMN_FORM`` for each combination of column and transform."""
    return [
        Recipe(f"{column}_{form}", Operand(column, form))
        for column in columns
        for form in forms
    ]


def source_columns(recipes: Iterable[Recipe]) -> list[str]:
    return list(
        dict.fromkeys(
            operand.column for recipe in recipes for operand in recipe.operands
        )
    )
