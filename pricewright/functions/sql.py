"""Helpers for safely quoting identifiers and literals in SQL expressions."""

import math
import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from numbers import Integral, Real

_PLAIN_TEXT_PATTERN = re.compile(r"[\w .,()&/#=*+-]*", re.ASCII)


def quote(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | bool | None) -> str:
    """Return a SQL literal that evaluates to exactly ``value``."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, Integral):
        return f"({int(value)})"
    if isinstance(value, Real):
        return (
            f"({float(value)!r}D)"
            if math.isfinite(value)
            else f"double('{float(value)}')"
        )
    if _PLAIN_TEXT_PATTERN.fullmatch(value):
        return f"'{value}'"
    # Hex literals are unaffected by the session's escaping rules and by ${variable} substitution.
    return f"string(X'{value.encode().hex()}')"


def aliased(expression: str, name: str) -> str:
    return f"{expression} AS {quote(name)}"


def array_of(expressions: Iterable[str]) -> str:
    return f"array({', '.join(expressions)})"


def array_lookup(values: Iterable, index: str) -> str:
    """Look up a zero-based index in a literal array, e.g. to get a bin width by column index."""
    return f"{array_of(map(literal, values))}[{index}]"


def _map_literal(mapping: Mapping) -> str:
    values = (
        _map_literal(value) if isinstance(value, Mapping) else literal(value)
        for value in mapping.values()
    )
    return f"map({', '.join(f'{literal(key)}, {value}' for key, value in zip(mapping, values))})"


def map_lookup(mapping: Mapping, *keys: str) -> str:
    """Look up a value in a small literal map, using one key per nesting level. Return null if not found."""
    if not mapping:
        return "NULL"
    return reduce(
        lambda acc, key: f"try_element_at({acc}, {key})", keys, _map_literal(mapping)
    )


def is_in(expression: str, values: Iterable) -> str:
    in_list = ", ".join(map(literal, values))
    return f"({expression} IN ({in_list}))" if in_list else "false"


def result_or_raise(result: str, source: str, message: str) -> str:
    """Return ``result``, raising ``message`` plus the source value if it is null. A null ``source`` yields null."""
    return f"IF({source} IS NULL, NULL, coalesce({result}, raise_error(concat({literal(message)}, {source}))))"


def chain(operator: str, terms: Sequence[str]) -> str:
    """Combine terms with an associative operator, using a balanced tree to limit expression depth."""
    if len(terms) == 1:
        return f"({terms[0]})"
    middle = len(terms) // 2
    return f"({chain(operator, terms[:middle])} {operator} {chain(operator, terms[middle:])})"
