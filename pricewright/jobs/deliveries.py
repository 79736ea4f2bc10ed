"""Merge CSV deliveries of new and corrected sales into the sales history, and update the price index and model.

The latest record for each house, ordered by delivery time and then line ID, replaces its entire row.
Each job derives its output only from its inputs, so it is idempotent.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructType, TimestampNTZType

from pricewright.houses.indices import price_index
from pricewright.houses.pricing import PriceEstimator, PriceModel
from pricewright.houses.schema import KEY, PRICE, SALE_SCHEMA
from pricewright.operators.joins import outer_join_tables, broadcast_if_small
from pricewright.runtime import files
from pricewright.runtime.execution import run_concurrently
from pricewright.runtime.scratch import materialize
from pricewright.sources.csv_files import export_versioned
from pricewright.sources.csv_lines import (
    IS_MALFORMED,
    classify_lines,
    get_latest_records,
)
from pricewright.sources.snapshots import SnapshotTable, next_version_folder

LINE_SCHEMA = (
    StructType()
    .add("line_id", LongType())
    .add("file_name", StringType())
    .add("delivered_at", TimestampNTZType())
    .add("line_text", StringType())
)
DELIVERY_ORDER = ("delivered_at", "line_id")


def get_latest_sales(lines: DataFrame) -> DataFrame:
    """Return the latest parsed record per house, with ``delivered_at``, ``line_id`` and ``n_versions``."""
    return get_latest_records(
        classify_lines(lines, SALE_SCHEMA), SALE_SCHEMA, DELIVERY_ORDER
    )


def get_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that are neither headers nor valid records, with the reason in ``outcome``."""
    return classify_lines(lines, SALE_SCHEMA).filter(IS_MALFORMED)


def ingest_deliveries(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine malformed lines and return the latest sales, materialized to avoid reparsing."""
    quarantine = SnapshotTable(lines.sparkSession, quarantine_path)
    load_latest = partial(materialize, get_latest_sales(lines), "deliveries")
    return run_concurrently(
        lines.sparkSession,
        [load_latest, partial(quarantine.replace, get_malformed_lines(lines))],
    )[0]


def upsert(sales: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``sales`` by house ID, replacing matched rows and inserting the rest.

    The history is only anti-joined on the update keys, so it is not shuffled as long as the key set
    is small enough to broadcast.
    """
    unchanged = sales.join(broadcast_if_small(updates.select(KEY)), KEY, "left_anti")
    return unchanged.unionByName(updates.selectExpr(sales.columns))


class MergeResult(NamedTuple):
    """The stored merged table and an audit view that adds ``merge_action`` and the source ``line_id``."""

    table: DataFrame
    audit: DataFrame


def merge_deliveries(sales: DataFrame, lines: DataFrame, folder: str) -> MergeResult:
    """Overwrite ``sales`` in ``folder`` with the merged history, and ``quarantine`` with the malformed lines."""
    updates = ingest_deliveries(lines, files.join(folder, "quarantine"))
    merged = SnapshotTable(sales.sparkSession, files.join(folder, "sales")).replace(
        upsert(sales, updates)
    )
    update_keys = broadcast_if_small(updates.select(KEY))
    unchanged = merged.join(update_keys, KEY, "left_anti").selectExpr(
        "*", "'kept' AS merge_action"
    )
    matched = sales.join(update_keys, KEY, "left_semi").selectExpr(
        KEY, "'updated' AS merge_action"
    )
    changed = updates.select(*sales.columns, "line_id").join(
        matched.hint("merge"), KEY, "left"
    )
    return MergeResult(
        merged,
        unchanged.unionByName(
            changed.fillna({"merge_action": "inserted"}), allowMissingColumns=True
        ),
    )


def refresh_index(
    sales: DataFrame,
    lines: DataFrame,
    index_path: str,
    keys: Sequence[str] = ("neighborhood",),
) -> DataFrame:
    """Rebuild the stored price index from the merged history and return each group's old and new values.

    If no index exists yet, it is first initialized from ``sales``.
    """
    index_table = SnapshotTable(sales.sparkSession, index_path)
    history = sales.select(KEY, *keys, "total_bsmt_sf", "gr_liv_area", PRICE)
    old_index, updates = run_concurrently(
        sales.sparkSession,
        [
            lambda: (
                index_table.read()
                if index_table.current()
                else index_table.replace(price_index(history, keys))
            ),
            lambda: materialize(
                get_latest_sales(lines).select(history.columns), "deliveries"
            ),
        ],
    )
    new_index = index_table.replace(price_index(upsert(history, updates), keys))
    index_versions = [
        index.selectExpr(
            *keys, f"n_sales AS {prefix}_sales", f"price_index AS {prefix}_index"
        )
        for prefix, index in (("old", old_index), ("new", new_index))
    ]
    comparison = outer_join_tables(index_versions, keys).fillna(
        0, ["old_sales", "new_sales"]
    )
    return comparison.select(*keys, "old_sales", "new_sales", "old_index", "new_index")


class RetrainingResult(NamedTuple):
    model: PriceModel
    model_path: str
    prices: DataFrame
    export_path: str


def retrain(
    sales: DataFrame,
    lines: DataFrame,
    houses: DataFrame,
    folder: str,
    estimator: PriceEstimator | None = None,
) -> RetrainingResult:
    """Refit on the merged history, score ``houses``, and write new versions of ``model`` and ``output.csv``."""
    updates = ingest_deliveries(lines, files.join(folder, "quarantine"))
    model = (estimator or PriceEstimator()).fit(upsert(sales, updates))
    model_path = next_version_folder(sales.sparkSession, files.join(folder, "model"))
    model.save(model_path)
    prices = model.transform(houses).select(KEY, PRICE)
    return RetrainingResult(
        model,
        model_path,
        prices,
        export_versioned(prices, files.join(folder, "output.csv"), KEY),
    )
