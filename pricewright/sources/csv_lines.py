"""Line-based CSV parsing, so that malformed lines can be counted and quarantined instead of failing the job.

A lines DataFrame has a ``line_text`` column plus any columns that identify the line. The first
column of a schema is its key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricewright.functions import csv_syntax as csv
from pricewright.functions.sql import aliased, literal, array_lookup, quote
from pricewright.runtime.execution import repartition_if_small

HEADER = "header"
RECORD = "record"
IS_RECORD = f"outcome = '{RECORD}'"
IS_MALFORMED = f"outcome NOT IN ('{HEADER}', '{RECORD}')"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``line_id``, ``file_name``, ``delivered_at`` (file modification time) and ``line_text``.

    ``line_id`` increases monotonically within a file. Files are split across tasks as usual: a line's id is
    the byte offset of its split plus its row number in that split, so ids from different splits never overlap.
    """
    lines = spark.read.text(str(path)).selectExpr(
        "value AS line_text",
        "_metadata.file_path",
        "_metadata.file_name",
        "_metadata.file_block_start",
        "CAST(_metadata.file_modification_time AS TIMESTAMP_NTZ) AS delivered_at",
        "monotonically_increasing_id() AS position",
    )
    line_id_expr = "file_block_start + row_number() OVER (PARTITION BY file_path, file_block_start ORDER BY position)"
    return lines.selectExpr(
        f"{line_id_expr} AS line_id", "file_name", "delivered_at", "line_text"
    )


def classify_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add an ``outcome`` column: the first match among header, empty, bad_shape, no_id, bad_number and record."""
    is_key_missing = "line_text RLIKE " + literal(
        r"\A" + csv.field_pattern(csv.NULL_MARKER_PATTERN)
    )
    outcome_expr = f"""CASE
        WHEN startswith(line_text, {literal(schema.names[0] + ",")}) THEN '{HEADER}'
        WHEN line_text = '' THEN 'empty'
        WHEN NOT ({is_key_missing}) AND {csv.full_match("line_text", csv.record_pattern(schema))} THEN '{RECORD}'
        WHEN NOT {csv.full_match("line_text", csv.line_pattern(len(schema)))} THEN 'bad_shape'
        WHEN {is_key_missing} THEN 'no_id'
        ELSE 'bad_number' END"""
    return lines.selectExpr("*", f"{outcome_expr} AS outcome")


def parse_records(
    records: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse lines already validated as records into typed columns, followed by the ``keep`` columns."""
    passthrough_columns = [quote(name) for name in keep]
    cast_exprs = [
        aliased(
            f"try_cast(get(fields, {position}) AS {field.dataType.simpleString()})",
            field.name,
        )
        for position, field in enumerate(schema)
    ]
    return records.selectExpr(
        f"{csv.split_fields('line_text')} AS fields", *passthrough_columns
    ).selectExpr(*cast_exprs, *passthrough_columns)


def get_latest_records(
    classified_lines: DataFrame, schema: StructType, order_by: Sequence[str]
) -> DataFrame:
    """Return the latest parsed record by ``order_by`` for each integer key, with its ``n_versions`` count.

    Partial aggregation deduplicates versions before the shuffle, even for skewed keys, and only the
    latest records are split into fields.
    """
    key = F.expr(
        """try_cast(replace(substring_index(line_text, ',', 1), '"') AS BIGINT)"""
    )
    latest_lines = (
        classified_lines.filter(IS_RECORD)
        .groupBy(key)
        .agg(
            F.max(F.struct(*order_by, "line_text")).alias("latest"),
            F.count("*").alias("n_versions"),
        )
        .select("latest.*", "n_versions")
    )
    return parse_records(
        repartition_if_small(latest_lines, "line_text"),
        schema,
        keep=[*order_by, "n_versions"],
    )


def infer_types_by_file(lines: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Infer the narrowest type and count the missing values for each ``file_name`` and column.

    Headers and structurally malformed lines are ignored.
    """
    is_header = f"startswith(line_text, {literal(column_names[0] + ',')})"
    well_formed_lines = lines.filter(
        f"NOT {is_header} AND {csv.full_match('line_text', csv.line_pattern(len(column_names)))}"
    )
    return (
        well_formed_lines.selectExpr(
            "file_name", f"{csv.split_fields('line_text')} AS fields"
        )
        .selectExpr("file_name", "posexplode_outer(fields) AS (column_no, field)")
        .groupBy("file_name", "column_no")
        .agg(
            F.expr(f"max({csv.infer_type_index('field')}) AS type_no"),
            F.expr("count_if(field IS NULL) AS n_missing"),
        )
        .selectExpr(
            "file_name",
            f"{array_lookup(column_names, 'column_no')} AS column_name",
            f"{array_lookup(csv.INFERRED_TYPES, 'type_no')} AS inferred_type",
            "n_missing",
        )
    )
