"""Write a stream to a snapshot table, committing each micro-batch exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pricewright.runtime import files
from pricewright.runtime.execution import cached
from pricewright.runtime.session import stream_settings
from pricewright.sources.snapshots import Snapshot, SnapshotTable


def get_result_table(spark: SparkSession, folder: str) -> SnapshotTable:
    """Return the result table stored in a streaming job's folder."""
    return SnapshotTable(spark, files.join(folder, "table"))


def create_checkpointed_writer(
    stream: DataFrame, folder: str, every: str | None
) -> DataStreamWriter:
    writer = stream.writeStream.option(
        "checkpointLocation", files.join(folder, "checkpoint")
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def is_replayed(latest_snapshot: Snapshot | None, batch_id: int) -> bool:
    """Return whether the batch was already published by a run that stopped before committing its checkpoint."""
    return latest_snapshot is not None and latest_snapshot.notes["batch_id"] >= batch_id


def publish_batches(
    stream: DataFrame,
    folder: str,
    output_mode: str,
    update_fn: Callable[[DataFrame, DataFrame | None], DataFrame],
    every: str | None = None,
    *,
    state_on_disk: bool = False,
) -> StreamingQuery:
    """After each micro-batch, replace the result table with ``update_fn(batch_df, previous_result)``."""

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = get_result_table(batch_df.sparkSession, folder)
        latest_snapshot = table.current()
        # Stateful operators commit their state as the batch is read, so it must be fully evaluated exactly once.
        with cached(batch_df):
            batch_df.count()
            if not is_replayed(latest_snapshot, batch_id):
                table.replace(
                    update_fn(
                        batch_df, latest_snapshot.rows if latest_snapshot else None
                    ),
                    batch_id=batch_id,
                )

    with stream_settings(stream.sparkSession, state_on_disk=state_on_disk):
        return (
            create_checkpointed_writer(stream, folder, every)
            .outputMode(output_mode)
            .foreachBatch(publish_batch)
            .start()
        )
