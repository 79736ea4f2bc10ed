"""Load CSV files into a typed table using schema inference."""

from pyspark.sql import DataFrame, SparkSession

from pricewright.runtime.scratch import materialize
from pricewright.sources.csv_files import (
    infer_schema,
    parse_text_columns,
    read_csv_text,
)
from pricewright.sources.snapshots import SnapshotTable


def load_csv(
    spark: SparkSession, csv_path: str, table_path: str, *, multiline: bool = True
) -> DataFrame:
    """Overwrite the table at ``table_path`` from CSV files that share a header, and return the stored table.

    A column is inferred as bigint if all values are integers, double if all are decimal numbers or
    missing, and string otherwise. The files are parsed once. A row with the wrong number of fields
    raises an error, and nothing is published.
    """
    raw_df = materialize(read_csv_text(spark, csv_path, multiline), "csv-text")
    return SnapshotTable(spark, table_path).replace(
        parse_text_columns(raw_df, infer_schema(raw_df, infinities=False))
    )
