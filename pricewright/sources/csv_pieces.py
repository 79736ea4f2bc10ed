"""Chunk large CSV files at record boundaries, so they can be read in parallel even if quoted values span lines.

Spark splits a file at line boundaries. Each split is scanned from both possible quote states, outside and inside
quotes. Chaining these state transitions locates the first record of each split, which is where a chunk starts.
"""

import logging
import re
from collections.abc import Iterable, Mapping
from contextlib import closing
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.sql import quote
from pricewright.runtime import files
from pricewright.runtime.execution import create_small_dataframe
from pricewright.runtime.scratch import RollingCheckpoint, new_scratch_path

logger = logging.getLogger(__name__)

CHUNK_COLUMN = "_piece"

# Quote state at the end of a line. If text follows a closing quote, only the CSV parser can tell where the record ends.
_OUTSIDE, _INSIDE, _UNKNOWN = range(3)

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?>"{_QUOTED_TEXT}"|(?!")[^,\r\n]*+)'
_HEADER = re.compile(
    rf"(?:\xef\xbb\xbf)?+((?:\r?\n)*+(?=[^\n]*\S){_FIELD}(?:,{_FIELD})*+\r?\n)".encode()
)
_MAX_HEADER_BYTES = 2**20
_COMPRESSED_EXTENSIONS = (
    ".bz2",
    ".deflate",
    ".gz",
    ".gzip",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)

_SPLIT_KEYS = ["_file", "_start"]
_SPLIT_TRANSITIONS_SCHEMA = (
    "_file string, _start long, ends array<long>, first_records array<long>"
)
_CHUNK_BOUNDARIES_SCHEMA = f"_file string, _start long, _first_record long, _earlier_piece int, {CHUNK_COLUMN} int, _header binary"


def chunk_large_files(
    spark: SparkSession, path: str, max_bytes: int
) -> tuple[str | None, list[str]]:
    """Copy files larger than ``max_bytes`` to shared scratch storage as chunks, each with its file's header.

    Returns the output folder, partitioned like ``path`` and by ``CHUNK_COLUMN``, and the ``_metadata.file_path``
    of each chunked file. A file is skipped if it is compressed, has a bare carriage return outside quotes,
    or has a quoted field that does not end with its closing quote.
    """
    large_files_df = (
        spark.read.format("binaryFile").load(path).filter(F.col("length") > max_bytes)
    )
    large_files = dict(large_files_df.select("_metadata.file_path", "path").collect())
    headers = {
        file: header
        for file, location in large_files.items()
        if (header := _read_header(spark, location))
    }
    folder, chunked_files = None, []
    if headers:
        with closing(RollingCheckpoint("csv-lines")) as checkpoint:
            lines = checkpoint.store(_read_numbered_lines(spark, path, list(headers)))
            if boundaries := _find_chunk_boundaries(
                _collect_split_transitions(lines), headers
            ):
                folder, chunked_files = new_scratch_path(spark, "csv-pieces"), sorted(
                    {file for file, *_ in boundaries}
                )
                _write_chunks(lines, boundaries, folder)
    for file in sorted(large_files.keys() - set(chunked_files)):
        logger.warning(
            "%s cannot be cut between records, so one task reads it", large_files[file]
        )
    return folder, chunked_files


def _read_header(spark: SparkSession, path: str) -> bytes | None:
    if path.lower().endswith(_COMPRESSED_EXTENSIONS):
        return None
    match = _HEADER.match(files.read_first_bytes(spark, path, _MAX_HEADER_BYTES))
    return match and match[1]


def _read_numbered_lines(
    spark: SparkSession, path: str, file_paths: list[str]
) -> DataFrame:
    """Read the lines of the given files, numbered consecutively within each split."""
    file = F.col("_metadata.file_path")
    split_start = F.col("_metadata.file_block_start")
    lines = (
        spark.read.schema("_line string")
        .text(path, lineSep="\n")
        .filter(file.isin(file_paths))
    )
    return lines.withColumns(
        {
            "_file": file,
            "_start": split_start,
            "_line_no": F.monotonically_increasing_id(),
        }
    )


def _quote_state_after(line: Column) -> Column:
    """Return the quote state at the end of a line that starts outside quotes."""
    leading_fields = rf"\A(?:{_FIELD},)*+"
    end_state = F.when(line.rlike(rf"{leading_fields}{_FIELD}\r?\z"), _OUTSIDE)
    return end_state.when(
        line.rlike(rf'{leading_fields}"{_QUOTED_TEXT}\z'), _INSIDE
    ).otherwise(_UNKNOWN)


def _collect_split_transitions(lines: DataFrame) -> list[Row]:
    """Collect one row per split, in order, with the end state and first record's line number for each start state."""

    def scan_split(split_key: tuple, split_lines: pa.Table) -> pa.Table:
        split_lines, end_states, first_records = split_lines.sort_by("_line_no"), [], []
        for state in (_OUTSIDE, _INSIDE):
            first_record = None
            for line_no, *next_states in zip(
                *(
                    split_lines[name].to_numpy()
                    for name in ("_line_no", "outside", "inside")
                )
            ):
                if first_record is None and state == _OUTSIDE:
                    first_record = int(line_no)
                if (state := next_states[state]) == _UNKNOWN:
                    break
            end_states.append(int(state))
            first_records.append(first_record)
        transition_arrays = [
            pa.array([values], pa.list_(pa.int64()))
            for values in (end_states, first_records)
        ]
        return pa.table(
            [*([key.as_py()] for key in split_key), *transition_arrays],
            [*_SPLIT_KEYS, "ends", "first_records"],
        )

    from_outside = _quote_state_after(F.col("_line"))
    from_inside = _quote_state_after(F.concat(F.lit('"'), "_line"))
    line_transitions = lines.select(
        *_SPLIT_KEYS,
        "_line_no",
        from_outside.alias("outside"),
        from_inside.alias("inside"),
    )
    return sorted(
        line_transitions.groupBy(_SPLIT_KEYS)
        .applyInArrow(scan_split, _SPLIT_TRANSITIONS_SCHEMA)
        .collect()
    )


def _find_chunk_boundaries(
    transitions: Iterable[Row], headers: Mapping[str, bytes]
) -> list[tuple]:
    """For each split, find the line where its chunk starts, if any, and the chunk that earlier lines belong to."""
    boundaries = []
    for file, splits in groupby(transitions, lambda row: row["_file"]):
        file_boundaries = []
        state = _OUTSIDE
        current_chunk_id = None
        for chunk_id, (_, split_start, end_states, first_records) in enumerate(
            splits, start=len(boundaries)
        ):
            file_boundaries.append(
                (
                    file,
                    split_start,
                    first_records[state],
                    current_chunk_id,
                    chunk_id,
                    headers[file],
                )
            )
            current_chunk_id = (
                current_chunk_id if first_records[state] is None else chunk_id
            )
            state = end_states[state]
            if state == _UNKNOWN:
                break
        if state == _OUTSIDE:
            boundaries += file_boundaries
    return boundaries


def _write_chunks(lines: DataFrame, boundaries: list[tuple], folder: str) -> None:
    partition_columns = [
        name
        for name in lines.columns
        if name not in (*_SPLIT_KEYS, "_line", "_line_no")
    ]
    chunked_lines = lines.join(
        F.broadcast(
            create_small_dataframe(
                lines.sparkSession, boundaries, _CHUNK_BOUNDARIES_SCHEMA
            )
        ),
        _SPLIT_KEYS,
    ).selectExpr(
        "IF(_start > 0 AND _line_no = _first_record, concat(string(_header), _line), _line) AS _line",
        f"IF(_line_no >= _first_record, {CHUNK_COLUMN}, _earlier_piece) AS {CHUNK_COLUMN}",
        *map(quote, ["_line_no", *partition_columns]),
    )
    sorted_lines = chunked_lines.repartitionById(
        len(boundaries), CHUNK_COLUMN
    ).sortWithinPartitions(*map(quote, partition_columns), CHUNK_COLUMN, "_line_no")
    writer = sorted_lines.drop("_line_no").write.option("maxRecordsPerFile", 0)
    writer.partitionBy(*partition_columns, CHUNK_COLUMN).text(folder, compression="lz4")
