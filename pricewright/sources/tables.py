"""Batch and streaming readers for Parquet and CSV tables."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from pricewright.operators.columns import require_columns
from pricewright.runtime import files
from pricewright.sources.csv_files import (
    STRICT_READ_OPTIONS,
    parse_text_columns,
    read_csv,
)

# Limits the micro-batch size, and therefore the work per task, when a stream starts on a large backlog.
FILES_PER_BATCH = 1000


def is_csv(path: str) -> bool:
    return re.search(r"\.csv(\.\w+)?/?\Z", str(path), re.IGNORECASE) is not None


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    aliases: Mapping[str, str] | None = None,
    optional: Sequence[str] = (),
    multiline: bool = True,
) -> DataFrame:
    """Read the schema's columns from Parquet, or from CSV with a header if the path ends in ``.csv``.

    Fails if a column not listed in ``optional`` is missing, or if a column cannot be cast to its
    declared type. See ``read_csv`` for ``aliases`` and ``multiline``.
    """
    if is_csv(path):
        return read_csv(
            spark, path, schema, aliases=aliases, optional=optional, multiline=multiline
        )
    df = spark.read.parquet(str(path))
    require_columns(df, [name for name in schema.names if name not in optional])
    return df.to(StructType([field for field in schema if field.name in df.columns]))


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the files in a folder or matching a glob pattern, using the given schema.

    Files are read as Parquet, or as CSV if the path ends in ``.csv``. CSV headers must list the schema's columns.
    """
    path = str(path)
    # The file source only accepts folders and globs, so convert a single file's path to a glob.
    source_path = f"{path[:-1]}[{path[-1]}]" if files.is_file(spark, path) else path
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    # Don't skip files that are moved in with an old modification time.
    reader = reader.option("maxFileAge", "36500d")
    if not is_csv(path):
        return reader.schema(schema).parquet(source_path)
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    raw_df = (
        reader.schema(string_schema)
        .options(**STRICT_READ_OPTIONS, multiLine=True)
        .csv(source_path)
    )
    return parse_text_columns(raw_df, schema)
