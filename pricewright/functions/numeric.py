"""Arithmetic expressions that return null for undefined results instead of NaN, infinity or an error."""

from pyspark.sql.types import DoubleType, FloatType, StructField

from pricewright.functions.sql import literal, quote

INFINITY = "double('inf')"

# SQL templates for the fixed transforms of x. Each returns null outside its domain.
TRANSFORMS = {
    "plain": "{x}",
    "log": "log1p({x})",
    "inverse": "IF({x} > -1D, 1D / (1D + {x}), NULL)",
    "root": "IF({x} >= 0D, sqrt({x}), NULL)",
    "quadratic": "({x} * {x})",
    "cubic": "({x} * {x} * {x})",
}

# Transforms that cannot overflow and are therefore finite wherever they are defined.
BOUNDED_TRANSFORMS = ("plain", "log", "inverse", "root")

OPERATIONS = {
    "add": "({left} + {right})",
    "subtract": "({left} - {right})",
    "multiply": "({left} * {right})",
    "divide": "try_divide({left}, {right})",
}

OPERATION_SYMBOLS = {"add": "+", "subtract": "-", "multiply": "*", "divide": "/"}


def is_finite(x: str) -> str:
    """Check whether ``x`` is finite, propagating nulls. Spark sorts NaN above infinity, so NaN yields false."""
    return f"(abs(double({x})) < {INFINITY})"


def finite_or_null(x: str) -> str:
    """Cast ``x`` to double, returning null if it is NaN or infinite."""
    return f"IF({is_finite(x)}, double({x}), NULL)"


def non_negative_or_null(x: str) -> str:
    """Return ``x`` with its type unchanged, or null if it is negative, NaN or infinite."""
    return f"IF({x} >= 0 AND {x} < {INFINITY}, {x}, NULL)"


def clip_at_zero(x: str) -> str:
    """Clip negative values to 0. Unlike ``greatest``, this preserves nulls."""
    return f"IF({x} < 0, 0D, {x})"


def is_missing(field: StructField) -> str:
    """Return a predicate that is true where a column of any type is null or NaN."""
    column = quote(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return f"({column} IS NULL OR isnan({column}))"
    return f"({column} IS NULL)"


def apply_transform(transform: str, x: str) -> str:
    if transform not in TRANSFORMS:
        raise ValueError(
            f"Unknown form {transform!r}; choose from {', '.join(TRANSFORMS)}"
        )
    return TRANSFORMS[transform].format(x=x)


def apply_finite_transform(transform: str, x: str) -> str:
    """Apply a transform to ``x``, returning null unless both the input and the result are finite."""
    return (
        apply_transform(transform, finite_or_null(x))
        if transform in BOUNDED_TRANSFORMS
        else finite_or_null(apply_transform(transform, f"double({x})"))
    )


def rescale(x: str, center: float | None, scale: float | None) -> str:
    return f"(({x} - {literal(center)}) / {literal(scale)})"


def operation_name(operation: str) -> str:
    """Resolve an operation name or symbol to its canonical name."""
    for name, symbol in OPERATION_SYMBOLS.items():
        if operation in (name, symbol):
            return name
    raise ValueError(
        f"Unknown operation {operation!r}; choose from {', '.join(OPERATIONS)}"
    )


def apply_operation(operation: str, left: str, right: str) -> str:
    return OPERATIONS[operation_name(operation)].format(left=left, right=right)
