"""Materialize intermediate tables between the phases of a corpus job."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from pricewright.runtime.scratch import materialize
from pricewright.runtime.session import default_settings


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager in which Spark deletes each action's shuffle files as soon as it completes."""
    return default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to shared scratch storage, so a job needs shuffle space for only one phase at a time."""
    with eager_shuffle_cleanup(df.sparkSession):
        return materialize(df, label)


def join_with_aggregate(
    df: DataFrame, agg_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to an aggregate grouped by the same join keys.

    Adaptive query execution (AQE) splits skewed partitions only if both sides of the join read
    directly from a shuffle. The aggregate is materialized first so the join cannot reuse its partitioning.
    """
    return df.join(stage(agg_df, "summary").hint("merge"), list(join_keys), how)
