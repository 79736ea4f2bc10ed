"""Helpers for building and comparing small tables."""

import uuid
from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pricewright.plans.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")

SMALL_ENSEMBLE_PARAMS = {
    name: {"n_trees": 5}
    for name in ("random_forest", "gradient_boosting", "regularized_boosting")
}


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal schemas and rows, ignoring row order and float rounding. Non-float columns must identify a row."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    sort_keys = [
        (f.name, "ascending") for f in actual.schema if not pa.types.is_floating(f.type)
    ]
    for name, actual_col, expected_col in zip(
        actual.column_names,
        actual.sort_by(sort_keys).columns,
        expected.sort_by(sort_keys).columns,
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted by the first column of ``df``, selecting only ``columns`` if given."""
    rows = sorted(df.collect(), key=lambda row: row[0])
    return [
        tuple(row[name] for name in columns) if columns else tuple(row) for row in rows
    ]


def collect_column(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted_rows(df, column)]


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_jobs(spark: SparkSession, action: Callable) -> int:
    """Run ``action`` and return the number of Spark jobs it triggers."""
    job_group_id = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(job_group_id, "counted")
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group_id))
