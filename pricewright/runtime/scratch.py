"""Scratch storage under the cluster's shared checkpoint directory."""

import re
import tempfile
import uuid
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from pricewright.runtime import files
from pricewright.runtime.session import default_settings


def get_checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a single-machine session without that setting gets a temporary folder in its place.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="pricewright-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return files.join(get_checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it is computed once and survives executor loss."""
    path = new_scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class RollingCheckpoint:
    """Checkpoints a repeatedly updated DataFrame. Only the latest version is retained, and ``close`` deletes it."""

    def __init__(self, purpose: str):
        self._purpose, self._latest = purpose, ExitStack()

    def store(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df``, then delete the previous version. ``df`` may be derived from that version."""
        spark = df.sparkSession
        with ExitStack() as stack:
            temp_dir = stack.enter_context(
                files.temporary_folder(spark, get_checkpoint_root(spark))
            )
            path = files.join(temp_dir, self._purpose)
            with default_settings(
                spark,
                {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
            ):
                df.write.parquet(path)
            self.close()
            self._latest = stack.pop_all()
        return spark.read.schema(df.schema).parquet(path)

    def close(self) -> None:
        self._latest.close()
