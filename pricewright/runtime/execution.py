"""Execution helpers: concurrent jobs, scoped caching and repartitioning of small inputs."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricewright.functions.sql import quote

MAX_CONCURRENT_JOBS = 16

# Parquet is split by row group, so a table with less than this per core leaves most cores idle.
_REPARTITION_THRESHOLD_BYTES_PER_CORE = 16 * 2**20


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def run_concurrently_by_name(
    spark: SparkSession, action: Callable, inputs: Mapping
) -> dict:
    """Run ``action(name, input)`` concurrently for each input and return the results keyed by name."""
    return dict(
        zip(
            inputs,
            run_concurrently(
                spark, [partial(action, *item) for item in inputs.items()]
            ),
        )
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    if df.storageLevel != StorageLevel.NONE:
        yield df
        return
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of a DataFrame's sources from plan statistics, without triggering a Spark job."""
    leaf_nodes = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        leaf_nodes.apply(i).stats().sizeInBytes() for i in range(leaf_nodes.size())
    )


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` into one partition per core if the input files are too small to split well.

    Use this before expensive per-row work. Larger inputs are returned unchanged, without a shuffle.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if estimate_input_bytes(df) > n_cores * _REPARTITION_THRESHOLD_BYTES_PER_CORE
        else df.repartition(n_cores, quote(key))
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame of fitted parameters or summary statistics via Arrow, so scans need no Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
