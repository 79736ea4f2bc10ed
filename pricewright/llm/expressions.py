"""Column expressions on text that run without Python."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.sql import quote

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def column(name: str) -> Column:
    return F.col(quote(name))


def anonymize_columns(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The table with numbered columns, which no working column can replace, and the new name of each."""
    names = {name: f"_{number}" for number, name in enumerate(df.columns)}
    return df.toDF(*names.values()), names


def restore_column_names(names: dict[str, str]) -> list[Column]:
    """The columns that ``neutral_names`` renamed, under their old names."""
    return [F.col(neutral).alias(name) for name, neutral in names.items()]


def text_or_empty(name: str) -> Column:
    return F.coalesce(column(name), F.lit(""))


def extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once per row, also where it is used inside an array lambda."""
    return F.transform(F.array(value), body)[0]


def sliding_windows(items: Column, width: int) -> list[Column]:
    """One array per place in a sliding window: zipped, they give every run of ``width`` items."""
    count = F.greatest(F.size(items) - (width - 1), F.lit(0))
    return [F.slice(items, place + 1, count) for place in range(width)]
