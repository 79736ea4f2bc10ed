"""Strict CSV parsing rules for fields, numbers and null markers. Whitespace is never trimmed.

The patterns use possessive quantifiers, so they run in linear time and constant stack space on
fields of any length.
"""

import re

from pyspark.sql.types import DataType, FractionalType, IntegralType, StructType

from pricewright.functions.sql import is_in, literal

# Field values that are parsed as null. "None" is not one of them.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "NULL", "null")

INTEGER_PATTERN = r"[+-]?+[0-9]{1,18}+"
DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
INFINITY_PATTERN = r"[+-]?+(?i:infinity|inf)"
NULL_MARKER_PATTERN = "|".join(map(re.escape, NULL_MARKERS))
ANY_FIELD_PATTERN = r'(?:"[^"]*+")++|[^",]*+'


def full_match(text: str, pattern: str) -> str:
    """Return a predicate that is true if ``pattern`` matches all of ``text``."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def field_pattern(content: str) -> str:
    """Build a regex for an entire field, quoted or unquoted, that matches ``content``."""
    return rf'(?>(?:{content}|"(?:{content})")(?=,|\z))'


def line_pattern(n_fields: int) -> str:
    """Build a regex for a correctly quoted line with exactly ``n_fields`` fields."""
    return f"(?>{ANY_FIELD_PATTERN})(?:,(?>{ANY_FIELD_PATTERN})){{{n_fields - 1}}}+"


def record_pattern(schema: StructType) -> str:
    """Build a regex for a correctly quoted line whose numeric fields match their schema type or a null marker."""
    return ",".join(_typed_field_pattern(field.dataType) for field in schema)


def _typed_field_pattern(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return field_pattern(f"{INTEGER_PATTERN}|{NULL_MARKER_PATTERN}")
    if isinstance(data_type, FractionalType):
        return field_pattern(f"{DECIMAL_PATTERN}|{NULL_MARKER_PATTERN}")
    return f"(?>{ANY_FIELD_PATTERN})"


def null_if_missing(text: str) -> str:
    return f"IF({is_in(text, NULL_MARKERS)}, NULL, {text})"


def split_fields(line: str) -> str:
    """Split a correctly quoted line into an array of unquoted fields, converting null markers to null."""
    raw_fields = f"regexp_extract_all(concat({line}, ','), {literal(f'({ANY_FIELD_PATTERN}),')}, 1)"
    unquoted = """IF(startswith(f, '"'), replace(substring(f, 2, length(f) - 2), '""', '"'), f)"""
    fields = f"""IF(contains({line}, '"'), transform({raw_fields}, f -> {unquoted}), split({line}, ','))"""
    return f"transform({fields}, f -> {null_if_missing('f')})"


# Column types from narrowest to widest, indexed by the result of ``infer_type_index``.
INFERRED_TYPES = ("bigint", "double", "string")


def infer_type_index(field: str, double_pattern: str = DECIMAL_PATTERN) -> str:
    """Return the index in ``INFERRED_TYPES`` of the narrowest type that fits a field. Nulls are inferred as double."""
    return (
        f"CASE WHEN {field} IS NULL THEN 1 WHEN {full_match(field, INTEGER_PATTERN)} THEN 0 "
        f"WHEN {full_match(field, double_pattern)} THEN 1 ELSE 2 END"
    )
