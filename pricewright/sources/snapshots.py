"""Versioned tables that are replaced atomically and stay readable during writes."""

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricewright.runtime import files
from pricewright.sources.csv_files import CSV_DIALECT

FILE_FORMATS = {"parquet": {}, "csv": {**CSV_DIALECT, "multiLine": True}}

_COMMIT_MARKER = "_PUBLISHED"
_VERSION_NAME = re.compile(r"version-(\d+)")


@dataclass(frozen=True)
class Snapshot:
    """A single version of a table, with its commit metadata in ``notes``."""

    folder: str
    rows: DataFrame
    notes: dict = field(default_factory=dict)
    file_format: str = "parquet"

    def publish(self, **notes) -> DataFrame:
        """Commit a staged version, making it visible to readers."""
        marker = {
            "schema": self.rows.schema.jsonValue(),
            "format": self.file_format,
            "notes": notes,
        }
        files.create_text_atomically(
            self.rows.sparkSession,
            files.join(self.folder, _COMMIT_MARKER),
            json.dumps(marker),
        )
        return self.rows


def next_version_folder(spark: SparkSession, path: str) -> str:
    """Return the next ``version-N`` folder under ``path``, counting both committed and uncommitted versions."""
    return _version_folder(path, max(_list_version_numbers(spark, path), default=0) + 1)


def _version_folder(path: str, version: int) -> str:
    return files.join(path, f"version-{version:06d}")


def _list_version_numbers(spark: SparkSession, path: str) -> list[int]:
    matches = map(_VERSION_NAME.fullmatch, files.list_names(spark, path))
    return sorted(int(match[1]) for match in matches if match)


@dataclass(frozen=True)
class SnapshotTable:
    """A table stored as numbered versions, where readers see the latest published one.

    A version is visible only once its commit marker exists, so an interrupted run leaves the table
    unchanged and is safe to retry. Old versions are never modified or deleted; expire them with a
    storage retention policy. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str

    def stage(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> Snapshot:
        """Write the next version without publishing it, so that it can be validated first."""
        folder = next_version_folder(self.spark, self.path)
        df.write.partitionBy(list(partition_by)).save(
            folder, file_format, **FILE_FORMATS[file_format]
        )
        return self._open(folder, df.schema, {}, file_format)

    def _open(
        self, folder: str, schema: StructType, notes: dict, file_format: str
    ) -> Snapshot:
        df = self.spark.read.load(
            folder, file_format, schema, **FILE_FORMATS[file_format]
        )
        return Snapshot(folder, df, notes, file_format)

    def replace(
        self, df: DataFrame, partition_by: Sequence[str] = (), **notes
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and return a DataFrame over the written files."""
        return self.stage(df, partition_by).publish(**notes)

    def history(self) -> Iterator[Snapshot]:
        """Yield the published versions, newest first."""
        for version in reversed(_list_version_numbers(self.spark, self.path)):
            folder = _version_folder(self.path, version)
            if files.exists(self.spark, files.join(folder, _COMMIT_MARKER)):
                marker = json.loads(
                    files.read_text(self.spark, files.join(folder, _COMMIT_MARKER))
                )
                schema = StructType.fromJson(marker["schema"])
                yield self._open(
                    folder, schema, marker["notes"], marker.get("format", "parquet")
                )

    def current(self) -> Snapshot | None:
        return next(self.history(), None)

    def read(self) -> DataFrame:
        snapshot = self.current()
        if snapshot is None:
            raise FileNotFoundError(f"Nothing has been published in {self.path}")
        return snapshot.rows
