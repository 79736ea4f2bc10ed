import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pricewright.plans.catalog import QUERIES
from pricewright.plans.tables import TableReader
from pricewright.runtime.execution import create_small_dataframe
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory) -> str:
    return write_edge_case_tables(Path(small_dir), tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def start_queries(spark, request):
    """Yield a function that submits the queries for the module's selected tests to a thread pool.

    Queries run concurrently because a single query leaves most cores idle. To override a query's
    data directory, pass ``query_name=path``.
    """
    selected_tests = [
        item
        for item in request.session.items
        if item.module is request.module and "name" in item.fixturenames
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield lambda data_dir, **overrides: {
            name: pool.submit(run_query, name, overrides.get(name, data_dir))
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def tables(spark, small_dir) -> TableReader:
    return TableReader(spark, small_dir)


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from a schema and rows, prepending a 1-based ``id`` column."""

    def create_df(schema: str, *rows):
        rows_with_ids = [
            (row_id, *(row if isinstance(row, tuple) else [row]))
            for row_id, row in enumerate(rows, start=1)
        ]
        return create_small_dataframe(spark, rows_with_ids, f"id bigint, {schema}")

    return create_df
