"""Default Spark configuration for the jobs. Values already set on the session always take precedence."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_MIN_STATE_PARTITIONS = 8


def set_if_unset(spark: SparkSession, settings: dict[str, str | int]) -> list[str]:
    """Apply any settings not already configured on the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def default_settings(
    spark: SparkSession, settings: dict[str, str | int]
) -> Iterator[None]:
    """Apply any settings not already configured on the session, and unset them on exit."""
    applied_keys = set_if_unset(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def tune_for_wide_tables(spark: SparkSession) -> SparkSession:
    """Limit whole-stage codegen to methods small enough for the JVM to JIT-compile.

    HotSpot does not compile methods above 8,000 bytes, and whole-stage code for a hundred
    features exceeds that, which makes each pass about four times slower. Results do not change.
    """
    set_if_unset(spark, {"spark.sql.codegen.hugeMethodLimit": 8000})
    return spark


@contextmanager
def stream_settings(
    spark: SparkSession, *, state_on_disk: bool = False
) -> Iterator[None]:
    """Default streams started in this context to one state partition per core, optionally backed by RocksDB.

    The count is at least ``_MIN_STATE_PARTITIONS``. It is kept low because every partition is
    committed in every micro-batch, and adaptive query execution cannot coalesce them.
    """
    settings = {
        "spark.sql.shuffle.partitions": max(
            spark.sparkContext.defaultParallelism, _MIN_STATE_PARTITIONS
        )
    }
    if state_on_disk:
        settings["spark.sql.streaming.stateStore.providerClass"] = _ROCKSDB_PROVIDER
    with default_settings(spark, settings):
        yield
