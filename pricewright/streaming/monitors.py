"""Streaming aggregations over sales and estimates. Read the results with ``publish.get_result_table``.

Late data is always included, so no watermarks are used.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricewright.functions.numeric import non_negative_or_null
from pricewright.houses.estimates import LOG_ERROR
from pricewright.houses.fields import IS_PRICED, VALID_PRICE_PER_SQF
from pricewright.houses.schema import KEY, MEASURE_COLUMNS, PRICE
from pricewright.operators.cells import SCALING_STATISTICS, describe_columns
from pricewright.operators.joins import salted_join
from pricewright.operators.ratio_index import group_ratios, with_price_index
from pricewright.runtime import files
from pricewright.sources.buckets import BucketedTable
from pricewright.streaming.publish import publish_batches


def track_scaler_statistics(
    sales: DataFrame,
    folder: str,
    *,
    columns: Sequence[str] = MEASURE_COLUMNS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each column's missing count, mean, standard deviation and range. The state is one row per column."""
    statistics = describe_columns(sales, columns, SCALING_STATISTICS)
    return publish_batches(
        statistics, folder, "complete", lambda batch_df, _: batch_df, every
    )


def track_price_index(
    sales: DataFrame,
    folder: str,
    *,
    keys: Sequence[str] = ("neighborhood", "yr_sold"),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a price index. A single sale changes every group's index, so the full table is republished."""
    ratios = group_ratios(sales, keys, VALID_PRICE_PER_SQF)
    return publish_batches(
        ratios,
        folder,
        "complete",
        lambda batch_df, _: with_price_index(batch_df),
        every,
    )


def _deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Emit one row per key, in the micro-batch where the key first appears. The state holds only the keys.

    ``dropDuplicates`` alone would shuffle all duplicates of a key to one task, so deduplicate locally first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def track_estimate_errors(
    estimates: DataFrame,
    sales: DataFrame,
    folder: str,
    *,
    rows_per_bucket: int = 250_000,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``n_pairs`` and ``rmsle`` for each ``estimator`` and ``estimate_month``.

    Estimates are deduplicated no matter how late a duplicate arrives. On each start, sale prices are
    written to a bucketed table so that a micro-batch reads only the buckets containing its join keys.
    """
    valid_estimates = estimates.filter(
        f"{KEY} IS NOT NULL AND {non_negative_or_null('estimate')} IS NOT NULL"
    )
    priced_sales = sales.filter(IS_PRICED).select(KEY, PRICE)
    price_table = BucketedTable.store(
        priced_sales, KEY, files.join(folder, "prices"), rows_per_bucket
    )
    group_keys = ["estimator", "estimate_month"]

    def update_totals(
        batch_df: DataFrame, previous_totals: DataFrame | None
    ) -> DataFrame:
        partial_sums = salted_join(
            batch_df, price_table.buckets_of(batch_df), [KEY], "inner"
        ).selectExpr(
            "estimator",
            "date_format(estimated_at, 'yyyy-MM') AS estimate_month",
            "1L AS n_pairs",
            f"pow({LOG_ERROR}, 2) AS squared_error",
        )
        if previous_totals is not None:
            partial_sums = partial_sums.unionByName(previous_totals.drop("rmsle"))
        totals = partial_sums.groupBy(group_keys).agg(
            *(F.sum(name).alias(name) for name in ("n_pairs", "squared_error"))
        )
        return totals.withColumn("rmsle", F.expr("sqrt(squared_error / n_pairs)"))

    unique_estimates = _deduplicate_stream(valid_estimates, "estimate_id")
    return publish_batches(
        unique_estimates, folder, "append", update_totals, every, state_on_disk=True
    )
