"""Parse wide numeric CSV into a single array column, which keeps the query plan small."""

from pyspark.sql import DataFrame

from pricewright.functions.csv_syntax import DECIMAL_PATTERN, full_match
from pricewright.functions.sql import quote
from pricewright.sources.csv_lines import HEADER, IS_RECORD, RECORD

_COLUMN_NAME_PATTERN = r'"?+[A-Za-z_][^,]*+'


def classify_vector_lines(
    lines: DataFrame, width: int, number_pattern: str = DECIMAL_PATTERN
) -> DataFrame:
    """Add an ``outcome`` column: record (a label and ``width`` numbers), header (``width + 1`` names) or malformed."""

    def all_fields_match(field_pattern: str) -> str:
        return full_match(
            "line_text", f"(?:{field_pattern})(?:,(?:{field_pattern})){{{width}}}+"
        )

    outcome_expr = f"""CASE WHEN {all_fields_match(number_pattern)} THEN '{RECORD}'
        WHEN {all_fields_match(_COLUMN_NAME_PATTERN)} THEN '{HEADER}' ELSE 'malformed' END"""
    return lines.selectExpr("*", f"{outcome_expr} AS outcome")


def parse_vectors(
    classified_lines: DataFrame, key: str, element_type: str = "double"
) -> DataFrame:
    """Return each record's key and a ``vector`` of the numbers that follow its leading label."""
    elements_expr = "split(substring(line_text, instr(line_text, ',') + 1), ',')"
    return classified_lines.filter(IS_RECORD).selectExpr(
        quote(key), f"CAST({elements_expr} AS ARRAY<{element_type}>) AS vector"
    )
