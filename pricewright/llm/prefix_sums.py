"""Running totals within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.llm.staging import stage


def with_prefix_sums(
    df: DataFrame,
    group: str,
    order: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the running total of ``value`` within each group, including the current row.

    Rows are range-partitioned evenly, so a large group spans many tasks. Each partition sums its own rows
    and is offset by the totals of the preceding partitions. The partitions are staged because recomputing
    them would sample different range boundaries. Null is treated as its own group.
    """
    partitioned = df.repartitionByRange(group, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = stage(partitioned, "prefix-sums").withColumn(
        "_part", F.struct(group, "_range")
    )
    offset_window = (
        Window.partitionBy(f"_part.{group}")
        .orderBy("_part._range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = partitioned.groupBy("_part").agg(F.sum(value).alias("_total"))
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_total").over(offset_window), F.lit(0)).alias("_start"),
    )
    window = (
        Window.partitionBy("_part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    result = partitioned.join(offsets.hint("merge"), "_part").withColumn(
        output_col, F.col("_start") + F.sum(value).over(window)
    )
    return result.select(*df.columns, output_col)
