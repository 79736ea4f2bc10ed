"""Test that streaming jobs match the batch results across micro-batches, restarts and batch replay."""

import shutil
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import pytest

from pricewright.houses.features import HouseFeatures
from pricewright.houses.pricing import PriceEstimator
from pricewright.houses.schema import HOUSE_SCHEMA
from pricewright.jobs.deliveries import get_latest_sales, get_malformed_lines
from pricewright.operators.joins import TableLookup
from pricewright.operators.recipes import Operand, Recipe
from pricewright.plans import streams_sql
from pricewright.plans.tables import SCHEMAS, TableReader
from pricewright.runtime.execution import create_small_dataframe
from pricewright.sources.buckets import BucketedTable
from pricewright.sources.csv_files import read_csv, write_csv
from pricewright.sources.tables import stream_table
from pricewright.streaming import monitors, scoring, upserts
from pricewright.streaming.publish import get_result_table
from tests.support import assert_same_table, run_sql


@contextmanager
def unreadable(paths):
    """Temporarily corrupt the given test files so that reading them inside the context fails."""
    original_contents = {path: path.read_bytes() for path in paths}
    for path in original_contents:
        path.write_bytes(b"corrupt")
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


@pytest.fixture
def odd(spark, odd_dir):
    return TableReader(spark, odd_dir)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def run_interrupted(spark, odd, tmp_path, folder):
    """Run a job on two of a table's three files, delete its last checkpoint commit, then add the third and restart."""

    def run_with_restart(table_name: str, start_query) -> None:
        input_dir = tmp_path / "inbox"
        shutil.copytree(
            odd.path(table_name), input_dir, ignore=shutil.ignore_patterns("0.parquet")
        )
        start_query(
            stream_table(spark, input_dir, SCHEMAS[table_name], files_per_batch=1)
        ).awaitTermination()
        for commit_file in ("1", ".1.crc"):
            Path(folder, "checkpoint", "commits", commit_file).unlink()
        shutil.copy2(Path(odd.path(table_name), "0.parquet"), input_dir)
        query = start_query(
            stream_table(spark, input_dir, SCHEMAS[table_name], files_per_batch=1)
        )
        query.awaitTermination()
        assert [progress.batchId for progress in query.recentProgress] == [1, 2]

    return run_with_restart


def test_scaler_statistics(spark, odd_dir, folder, run_interrupted):
    run_interrupted(
        "house_train",
        lambda sales_df: monitors.track_scaler_statistics(sales_df, folder),
    )
    stats_df = get_result_table(spark, folder).read()
    assert_same_table(
        stats_df.toArrow(), run_sql(odd_dir, streams_sql.STREAM_SCALER_STATISTICS)
    )


def test_price_index_is_normalized_after_every_batch(
    spark, odd_dir, folder, run_interrupted
):
    run_interrupted(
        "house_train", lambda sales_df: monitors.track_price_index(sales_df, folder)
    )
    result_table = get_result_table(spark, folder)
    assert_same_table(
        result_table.read().toArrow(), run_sql(odd_dir, streams_sql.STREAM_PRICE_INDEX)
    )
    means = [
        version.rows.selectExpr("avg(price_index)").first()[0]
        for version in result_table.history()
    ]
    assert means == pytest.approx([1] * 3)


def test_estimates_are_deduplicated_across_batches(
    spark, odd, odd_dir, folder, run_interrupted
):
    start_query = partial(
        monitors.track_estimate_errors,
        sales=odd.sales(),
        folder=folder,
        rows_per_bucket=100,
    )
    run_interrupted("price_estimates", start_query)
    errors_df = get_result_table(spark, folder).read().drop("squared_error")
    assert_same_table(
        errors_df.toArrow(), run_sql(odd_dir, streams_sql.STREAM_ESTIMATE_ERRORS)
    )


@pytest.mark.parametrize("size_ratio", [9, 0], ids=["rewritten", "combined on reading"])
def test_upserts_keep_all_columns_of_latest_record(
    spark, odd, folder, run_interrupted, size_ratio
):
    assert (
        upserts.read_current_sales(spark, folder).isEmpty()
        and upserts.read_quarantine(spark, folder).isEmpty()
    )
    run_interrupted(
        "sale_file_lines",
        lambda lines_df: upserts.upsert_stream(lines_df, folder, size_ratio=size_ratio),
    )
    lines_df = odd.read("sale_file_lines")
    assert_same_table(
        upserts.read_current_sales(spark, folder).toArrow(),
        get_latest_sales(lines_df).toArrow(),
    )
    assert_same_table(
        upserts.read_quarantine(spark, folder).toArrow(),
        get_malformed_lines(lines_df).toArrow(),
    )


def test_small_batches_do_not_read_or_rewrite_base_files(
    spark, medium_dir, tmp_path, folder
):
    lines_df = TableReader(spark, medium_dir).read("sale_file_lines")
    input_dir = str(tmp_path / "inbox")
    update_df = lines_df.filter(
        f"line_id = {get_latest_sales(lines_df).first().line_id}"
    )

    def upsert_batch(batch_df) -> list[str]:
        batch_df.write.mode("append").parquet(input_dir)
        upserts.upsert_stream(
            stream_table(spark, input_dir, lines_df.schema), folder, size_ratio=1.1
        ).awaitTermination()
        return [
            name for name, _ in get_result_table(spark, folder).current().notes["parts"]
        ]

    (base_part,) = upsert_batch(lines_df)
    with unreadable(Path(folder, "table", base_part).glob("*.parquet")):
        parts_per_batch = [upsert_batch(update_df) for _ in range(2)]
    assert [(len(parts), parts[0]) for parts in parts_per_batch] == [(2, base_part)] * 2
    expected_df = get_latest_sales(lines_df.union(update_df).union(update_df))
    assert_same_table(
        upserts.read_current_sales(spark, folder).toArrow(), expected_df.toArrow()
    )


def test_lookup_prunes_buckets_by_key(spark, tmp_path):
    bucketed_table = BucketedTable.store(
        spark.range(2000), "id", str(tmp_path), rows_per_bucket=100
    )
    keys_df = spark.range(2).selectExpr("int(id) AS id")
    matching_buckets = {
        f"bucket_no={row.bucket_no}"
        for row in bucketed_table.rows.filter("id < 2").collect()
    }
    pruned_files = [
        path
        for path in tmp_path.rglob("*.parquet")
        if path.parent.name not in matching_buckets
    ]
    with unreadable(pruned_files):
        assert {0, 1} <= {
            row.id for row in bucketed_table.buckets_of(keys_df).collect()
        }
    assert len(pruned_files) >= 18


@pytest.fixture
def model(odd):
    recipes = [
        Recipe.of(Operand("gr_liv_area", "normal")),
        Recipe.of(Operand("neighborhood_index")),
    ]
    return PriceEstimator(HouseFeatures(recipes)).fit(odd.sales())


@pytest.mark.parametrize("has_large_index", [False, True])
def test_each_house_is_scored_exactly_once(
    spark, odd, model, tmp_path, folder, run_interrupted, has_large_index
):
    expected = model.transform(odd.houses()).select("house_id", "sale_price").toArrow()
    if has_large_index:
        (index_model,) = model.preparation.indices
        lookup_df = create_small_dataframe(
            spark, index_model.index.values.items(), "neighborhood string, value double"
        )
        index_model.index = TableLookup(["neighborhood"], lookup_df, is_small=False)
    model.save(str(tmp_path / "model"))
    run_interrupted(
        "house_score",
        lambda houses_df: scoring.score_stream(
            houses_df, str(tmp_path / "model"), folder
        ),
    )
    assert_same_table(scoring.read_prices(spark, folder).toArrow(), expected)


def test_score_stream_supports_csv_input(spark, tables, model, tmp_path, folder):
    model.save(str(tmp_path / "model"))
    write_csv(tables.houses(), tmp_path / "inbox")
    stream_df = stream_table(spark, tmp_path / "inbox" / "*.csv", HOUSE_SCHEMA)
    scoring.score_stream(stream_df, str(tmp_path / "model"), folder).awaitTermination()
    expected_df = model.transform(
        read_csv(spark, tmp_path / "inbox", HOUSE_SCHEMA)
    ).select("house_id", "sale_price")
    assert_same_table(
        scoring.read_prices(spark, folder).toArrow(), expected_df.toArrow()
    )
