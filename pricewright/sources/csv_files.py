"""CSV files with a header: typed reads, writes, and versioned exports that never overwrite each other."""

import itertools
import posixpath
import re
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricewright.functions.csv_syntax import (
    DECIMAL_PATTERN,
    INFERRED_TYPES,
    INFINITY_PATTERN,
    infer_type_index,
    null_if_missing,
)
from pricewright.functions.sql import aliased, result_or_raise, quote
from pricewright.operators.columns import with_expressions
from pricewright.runtime import files
from pricewright.runtime.execution import estimate_input_bytes
from pricewright.sources.csv_pieces import CHUNK_COLUMN, chunk_large_files

# Quotes are escaped by doubling, and leading and trailing whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark validates a row's field count only if it parses every field, so parser column pruning is disabled.
STRICT_READ_OPTIONS = {
    **CSV_DIALECT,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "columnPruning": False,
}

# Multiline CSV is not splittable (one task reads each file), so cap the number of fields per part file.
FIELDS_PER_PART = 2**23
# For the same reason, files above this size in bytes are split into chunks before they are read.
LARGEST_WHOLE_FILE = 2**27


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    aliases: Mapping[str, str] | None = None,
    optional: Sequence[str] = (),
    multiline: bool = True,
) -> DataFrame:
    """Read CSV with a header, converting missing-value markers to null.

    Without a schema, types are inferred from all values. With one, columns are matched by header
    name, ignoring order, case and underscores; ``aliases`` maps alternative header names to schema
    names. The read fails if a row has too many or too few fields, a value cannot be cast to its type,
    or a column not listed in ``optional`` is missing. Quoted values may span lines, so large files are
    first copied to shared scratch storage in chunks. If no value does, disable ``multiline`` to skip the copy.
    """
    raw_df = read_csv_text(spark, path, multiline)
    return parse_text_columns(raw_df, schema or infer_schema(raw_df), aliases, optional)


def read_csv_text(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read every column as a string, taking column names from the header."""
    options = {**STRICT_READ_OPTIONS, "multiLine": multiline}
    raw_df = spark.read.options(**options).csv(str(path))
    if not multiline or estimate_input_bytes(raw_df) <= LARGEST_WHOLE_FILE:
        return raw_df
    chunk_folder, chunked_files = chunk_large_files(
        spark, str(path), LARGEST_WHOLE_FILE
    )
    if not chunked_files:
        return raw_df
    chunks_df = (
        spark.read.schema(raw_df.schema)
        .options(**options)
        .csv(chunk_folder)
        .drop(CHUNK_COLUMN)
    )
    return raw_df.filter(~F.col("_metadata.file_path").isin(chunked_files)).union(
        chunks_df
    )


def infer_schema(text: DataFrame, infinities: bool = True) -> StructType:
    """Infer the narrowest type (bigint, double or string) that fits all values of each string column.

    If ``infinities`` is set, values such as "inf" are treated as numeric.
    """
    double_pattern = (
        f"{DECIMAL_PATTERN}|{INFINITY_PATTERN}" if infinities else DECIMAL_PATTERN
    )
    normalized_df = with_expressions(
        text, {name: null_if_missing(quote(name)) for name in text.columns}
    )
    type_index_exprs = [
        infer_type_index(quote(name), double_pattern) for name in text.columns
    ]
    type_indices = normalized_df.selectExpr(
        [f"coalesce(max({expr}), 1)" for expr in type_index_exprs]
    ).first()
    return StructType.fromDDL(
        ", ".join(
            f"{quote(name)} {INFERRED_TYPES[i]}"
            for name, i in zip(text.columns, type_indices)
        )
    )


def parse_text_columns(
    text: DataFrame,
    schema: StructType,
    aliases: Mapping[str, str] | None = None,
    optional: Sequence[str] = (),
) -> DataFrame:
    """Select the schema's columns from a DataFrame of raw CSV strings and cast them to their declared types."""
    headers = {
        _normalize_column_name((aliases or {}).get(header, header)): header
        for header in text.columns
    }
    source_columns = {
        name: (
            name if name in text.columns else headers.get(_normalize_column_name(name))
        )
        for name in schema.names
    }
    if missing_columns := [
        name
        for name, header in source_columns.items()
        if header is None and name not in optional
    ]:
        raise ValueError(
            f"The CSV header lacks the columns: {', '.join(missing_columns)}"
        )
    fields = [field for field in schema if source_columns[field.name] is not None]
    normalized_df = text.selectExpr(
        [
            aliased(null_if_missing(quote(source_columns[f.name])), f.name)
            for f in fields
        ]
    )
    return normalized_df.selectExpr(
        [
            aliased(_strict_cast(f.name, f.dataType.simpleString()), f.name)
            for f in fields
        ]
    )


def _normalize_column_name(name: str) -> str:
    return re.sub(r"[\s_]", "", name).lower()


def _strict_cast(name: str, type_name: str) -> str:
    return result_or_raise(
        f"try_cast({quote(name)} AS {type_name})",
        quote(name),
        f"{name} holds what is no {type_name}: ",
    )


def write_csv(df: DataFrame, path: str, key: str | None = None) -> None:
    """Write CSV part files with headers, casting ``key`` to bigint. Fails if the path already exists.

    Large partitions are written as multiple files, sized by ``spark.sql.files.maxRecordsPerFile`` if it is set.
    """
    if key is not None:
        df = with_expressions(df, {key: f"bigint({quote(key)})"})
    configured_limit = int(
        df.sparkSession.conf.get("spark.sql.files.maxRecordsPerFile")
    )
    max_records_per_file = configured_limit or max(
        FIELDS_PER_PART // max(len(df.columns), 1), 1
    )
    df.write.options(**CSV_DIALECT, maxRecordsPerFile=max_records_per_file).csv(
        str(path)
    )


def export_versioned(df: DataFrame, path: str, key: str | None = None) -> str:
    """Write CSV to the first available path among ``name.csv``, ``name v_01.csv``, ... and return that path.

    The export is staged in a hidden sibling folder and renamed only after the write completes.
    """
    staging_path = posixpath.join(
        posixpath.dirname(str(path)), f".export-{uuid.uuid4().hex}"
    )
    write_csv(df, staging_path, key)
    stem, extension = posixpath.splitext(str(path))
    versioned_paths = (
        f"{stem} v_{version:02d}{extension}" for version in itertools.count(1)
    )
    return files.rename_to_first_available(
        df.sparkSession, staging_path, itertools.chain([str(path)], versioned_paths)
    )
