"""Tables partitioned by key hash, so key lookups can use partition pruning."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pricewright.functions.sql import is_in, quote
from pricewright.sources.snapshots import SnapshotTable

_BUCKET_COLUMN = "bucket_no"

# Cap the bucket count to bound directory listings and lookup filter size. Beyond the cap, buckets grow larger.
MAX_BUCKETS = 2**16


@dataclass(frozen=True)
class BucketedTable:
    rows: DataFrame
    bucket_no: str

    @classmethod
    def store(
        cls, df: DataFrame, key: str, path: str, rows_per_bucket: int
    ) -> BucketedTable:
        """Overwrite the table at ``path``, writing about ``rows_per_bucket`` rows per file."""
        n_buckets = min(max(math.ceil(df.count() / rows_per_bucket), 1), MAX_BUCKETS)
        key_expr = f"CAST({quote(key)} AS {df.schema[key].dataType.simpleString()})"
        bucket_expr = (
            f"int(pmod(xxhash64({key_expr}), {n_buckets})) AS {_BUCKET_COLUMN}"
        )
        bucketed_df = df.selectExpr("*", bucket_expr).repartition(_BUCKET_COLUMN)
        return cls(
            SnapshotTable(df.sparkSession, path).replace(
                bucketed_df, partition_by=[_BUCKET_COLUMN]
            ),
            bucket_expr,
        )

    def buckets_of(self, keys_df: DataFrame) -> DataFrame:
        """Return all rows in the buckets that the keys in ``keys_df`` hash to. Other buckets are not scanned."""
        bucket_ids = [
            bucket_id
            for (bucket_id,) in keys_df.selectExpr(self.bucket_no).distinct().collect()
        ]
        return self.rows.filter(is_in(_BUCKET_COLUMN, bucket_ids)).drop(_BUCKET_COLUMN)
