"""Tests for the query plan properties that determine performance at scale."""

import re
from functools import partial
from pathlib import Path

import pytest

from pricewright.houses.schema import MEASURE_COLUMNS
from pricewright.operators.chained import ChainedImputer
from pricewright.operators.impute import Imputer
from pricewright.operators.interactions import Interactions
from pricewright.operators.scale import Scaler
from pricewright.plans.catalog import QUERIES
from pricewright.runtime.execution import estimate_input_bytes, repartition_if_small
from tests.support import count_jobs, physical_plan


@pytest.mark.parametrize(
    "name",
    [
        "derive_features",
        "recode_grades",
        "impute_median",
        "scale_standard",
        "one_hot_encode",
        "index_lookup",
        "drop_outliers",
        "score_with_saved_model",
    ],
)
def test_fitted_transforms_avoid_shuffles_joins_and_python_udfs(spark, small_dir, name):
    assert not re.search(
        "Exchange|Join|Python|Arrow", physical_plan(QUERIES[name](spark, small_dir))
    )


def test_price_index_scans_four_columns_once(spark, small_dir):
    index_df = QUERIES["neighborhood_price_index"](spark, small_dir)
    index_df.collect()
    plan = physical_plan(index_df)
    assert (
        "ReusedExchange" in plan
        and "partial_avg" in plan
        and not re.search("Window|Join", plan)
    )
    assert {
        len(columns.split(","))
        for columns in re.findall(r"FileScan parquet \[(.*?)]", plan)
    } == {4}


def test_repartition_applies_only_to_small_inputs_and_triggers_no_jobs(spark, tables):
    large_df = spark.range(10**12)
    grouped_df = tables.sales().groupBy("house_id").count()
    assert repartition_if_small(large_df, "id") is large_df
    assert "Exchange" in physical_plan(repartition_if_small(tables.sales(), "house_id"))
    assert count_jobs(spark, lambda: repartition_if_small(grouped_df, "house_id")) == 0


def test_input_size_estimate_ignores_column_pruning(tables):
    assert (
        estimate_input_bytes(tables.sales().select("house_id"))
        == Path(tables.path("house_train")).stat().st_size
    )


def test_image_sums_avoid_shuffle(spark, small_dir):
    assert not re.search(
        "Exchange|Generate",
        physical_plan(QUERIES["read_image_vectors"](spark, small_dir)),
    )


def test_filters_are_pushed_down_to_scan(spark, small_dir):
    assert "PushedFilters: [In(sale_type" in physical_plan(
        QUERIES["filter_sale_types"](spark, small_dir)
    )


@pytest.mark.parametrize(
    "estimator",
    [
        Imputer,
        Scaler,
        Interactions,
        lambda columns: ChainedImputer(columns, "house_id"),
    ],
)
def test_job_count_is_independent_of_column_count(spark, tables, estimator):
    fit_narrow, fit_wide = (
        partial(estimator(columns).fit, tables.sales())
        for columns in (MEASURE_COLUMNS[4:7], MEASURE_COLUMNS)
    )
    assert count_jobs(spark, fit_narrow) == count_jobs(spark, fit_wide)
