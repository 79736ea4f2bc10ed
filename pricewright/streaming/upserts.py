"""Streaming upserts that maintain the latest version of each sale, even if lines arrive out of order.

The table is merge-on-read and consists of a few parts, each much smaller than the previous one. A
micro-batch writes its latest records as a new part and compacts it only with parts that are not much
larger (size-tiered compaction). A small batch therefore avoids reading or rewriting the full history,
and each record is rewritten a logarithmic number of times.
"""

import posixpath
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricewright.houses.schema import KEY, SALE_SCHEMA
from pricewright.jobs.deliveries import (
    DELIVERY_ORDER,
    LINE_SCHEMA,
    get_latest_sales,
    get_malformed_lines,
)
from pricewright.runtime import files
from pricewright.runtime.execution import run_concurrently, create_small_dataframe
from pricewright.sources.snapshots import Snapshot, SnapshotTable
from pricewright.streaming.publish import (
    is_replayed,
    get_result_table,
    create_checkpointed_writer,
)


def _list_active_parts(table: SnapshotTable) -> list[tuple[str, int]]:
    """Return the name and size in bytes of each part in the current snapshot, oldest first."""
    snapshot = table.current()
    return snapshot.notes["parts"] if snapshot else []


def _merge_parts(table: SnapshotTable, parts: Sequence[tuple[str, int]]) -> DataFrame:
    """Return the latest record for each house across the parts, summing ``n_versions``."""
    df = table.spark.read.parquet(*(files.join(table.path, name) for name, _ in parts))
    if len(parts) == 1:
        return df
    latest_record = F.expr(
        f"max(struct({', '.join([*DELIVERY_ORDER, *SALE_SCHEMA.names])})) AS latest"
    )
    merged_df = df.groupBy(KEY).agg(
        latest_record, F.sum("n_versions").alias("n_versions")
    )
    return merged_df.select("latest.*", "n_versions").selectExpr(df.columns)


def _add_part(
    table: SnapshotTable, changes: DataFrame, batch_id: int, size_ratio: float
) -> None:
    def stage_part(df: DataFrame) -> tuple[Snapshot, tuple[str, int]]:
        snapshot = table.stage(df)
        return snapshot, (
            posixpath.basename(snapshot.folder),
            files.size_in_bytes(table.spark, snapshot.folder),
        )

    retained_parts, (snapshot, new_part) = _list_active_parts(table), stage_part(
        changes
    )
    parts_to_compact = [new_part]
    while retained_parts and retained_parts[-1][1] <= size_ratio * sum(
        size for _, size in parts_to_compact
    ):
        parts_to_compact.append(retained_parts.pop())
    if len(parts_to_compact) > 1:
        snapshot, new_part = stage_part(_merge_parts(table, parts_to_compact))
    snapshot.publish(batch_id=batch_id, parts=[*retained_parts, new_part])


def _get_quarantine_table(spark: SparkSession, folder: str) -> SnapshotTable:
    return SnapshotTable(spark, files.join(folder, "quarantine"))


def upsert_stream(
    lines: DataFrame, folder: str, *, size_ratio: float = 2, every: str | None = None
) -> StreamingQuery:
    """Upsert valid records from a stream of lines and quarantine the malformed lines.

    An existing part is compacted once its size is at most ``size_ratio`` times the total size of all newer parts.
    """

    def upsert_records(batch_df: DataFrame, batch_id: int) -> None:
        table = get_result_table(batch_df.sparkSession, folder)
        if not is_replayed(table.current(), batch_id):
            _add_part(table, get_latest_sales(batch_df), batch_id, size_ratio)

    def quarantine_malformed(batch_df: DataFrame, batch_id: int) -> None:
        table = _get_quarantine_table(batch_df.sparkSession, folder)
        if not is_replayed(table.current(), batch_id):
            table.replace(get_malformed_lines(batch_df), batch_id=batch_id)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            batch_df.sparkSession,
            [
                partial(step, batch_df, batch_id)
                for step in (upsert_records, quarantine_malformed)
            ],
        )

    return (
        create_checkpointed_writer(lines, folder, every)
        .foreachBatch(process_batch)
        .start()
    )


def read_current_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest record for each house, with its ``delivered_at``, ``line_id`` and ``n_versions``."""
    table = get_result_table(spark, folder)
    parts = _list_active_parts(table)
    return (
        _merge_parts(table, parts)
        if parts
        else get_latest_sales(create_small_dataframe(spark, [], LINE_SCHEMA))
    )


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read the quarantined lines from all published micro-batches."""
    empty_df = get_malformed_lines(create_small_dataframe(spark, [], LINE_SCHEMA))
    folders = [
        snapshot.folder for snapshot in _get_quarantine_table(spark, folder).history()
    ]
    return spark.read.schema(empty_df.schema).parquet(*folders) if folders else empty_df
