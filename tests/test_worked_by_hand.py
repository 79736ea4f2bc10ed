"""Test queries on small inputs against hand-computed results, independently of the reference SQL."""

import math
from statistics import NormalDist

import pytest
from pytest import approx

from pricewright.houses.schema import SALE_SCHEMA
from pricewright.plans.catalog import QUERIES
from pricewright.plans.tables import SCHEMAS
from pricewright.runtime.execution import create_small_dataframe
from tests.support import INF, NAN, collect_sorted_rows, collect_column


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on tables given as column dicts. Keys default to 1..n and other omitted columns to null."""

    def run_query(name: str, **tables: dict[str, list]):
        for table, columns in tables.items():
            schema, row_count = create_small_dataframe(
                spark, [], SCHEMAS[table]
            ).schema, len(next(iter(columns.values())))
            columns = {schema.names[0]: range(1, row_count + 1)} | columns
            rows = zip(
                *(columns.get(column, [None] * row_count) for column in schema.names)
            )
            create_small_dataframe(spark, rows, schema).write.parquet(
                str(tmp_path / f"{table}.parquet")
            )
        return QUERIES[name](spark, str(tmp_path))

    return run_query


def test_deskew_features(run):
    sales = {
        "lot_area": [0, 0, 0, 9, NAN],
        "pool_area": [0, 8, 8, 6, INF],
        "fireplaces": [2, 2, 2, 2, None],
    }
    deskewed = collect_sorted_rows(run("deskew_features", house_train=sales), *sales)
    assert deskewed == [
        (0, 0, 0),
        (0, 1, 0),
        (0, 1, 0),
        (approx(math.log(10)), 0.75, 0),
        (None, None, None),
    ]


def test_infer_file_schema(run):
    column_names = SALE_SCHEMA.names
    padding = ",1" * 76
    lines = [
        ",".join(column_names),
        f'1,"2",1.5,NA, 3{padding}',
        f"2,,2,null,4{padding}",
        "3,cut short",
    ]
    inferred_df = run(
        "infer_file_schema",
        sale_file_lines={"file_name": ["a.csv"] * 4, "line_text": lines},
    )
    actual = {
        row.column_name: (row.inferred_type, row.n_missing)
        for row in inferred_df.collect()
    }
    expected = [
        ("bigint", 0),
        ("double", 1),
        ("double", 0),
        ("double", 2),
        ("string", 0),
        *[("bigint", 0)] * 76,
    ]
    assert actual == dict(zip(column_names, expected))


def test_unknown_grade_codes(run):
    unknown_codes_df = run(
        "unknown_grade_codes",
        house_train={"fence": ["Gd", "gd", None, "gd", ""]},
        house_score={"pool_qc": [None, "Gd"]},
        rank_maps={"column_name": ["fence"], "grade_code": ["Gd"], "grade_rank": [3]},
    )
    expected = [
        ("score", "pool_qc", "Gd", 1, 2),
        ("train", "fence", "", 1, 5),
        ("train", "fence", "gd", 2, 2),
    ]
    assert sorted(unknown_codes_df.collect()) == expected


# Eight values with quartiles 2.75 and 6.25: the Freedman-Diaconis bin width is 2 * 3.5 / 2, so a range of 12 needs 4 bins.
EIGHT_PRICES = [1, 2, 3, 4, 5, 6, 7, 13]


def test_column_histograms(run):
    histograms_df = run(
        "column_histograms",
        house_train={"sale_price": [*EIGHT_PRICES, NAN], "pool_area": [5] * 9},
    )
    price_bins = [
        ("sale_price", k, 1 + 3 * k, 4 + 3 * k, n, approx(n / 24))
        for k, n in enumerate([3, 3, 1, 1])
    ]
    assert sorted(histograms_df.collect()) == [
        ("pool_area", 0, 5, 5, 9, None),
        *price_bins,
    ]


def test_joint_distribution(run):
    sales = {
        "sale_price": [*EIGHT_PRICES, 99],
        "gr_liv_area": [*(20 - price for price in EIGHT_PRICES), None],
    }
    rows = run("joint_distribution", house_train=sales).collect()
    joint_counts = {(3, 0): 3, (3, 1): 1, (2, 1): 2, (2, 2): 1, (0, 3): 1}
    marginal_counts = {
        (0, -1): 1,
        (2, -1): 3,
        (3, -1): 4,
        (-1, 0): 3,
        (-1, 1): 3,
        (-1, 2): 1,
        (-1, 3): 1,
        (-1, -1): 8,
    }
    assert {row[:2]: row.n_sales for row in rows} == joint_counts | marginal_counts
    assert all(row.pearson_r == approx(-1) for row in rows)


def test_price_density(run):
    curve_df = run("price_density", house_train={"sale_price": [0, 2, None, INF]})
    bandwidth = math.sqrt(2) / 2**0.2
    points = [-3 * bandwidth + (2 + 6 * bandwidth) * n / 99 for n in range(100)]
    densities = [
        (NormalDist(0, bandwidth).pdf(x) + NormalDist(2, bandwidth).pdf(x)) / 2
        for x in points
    ]
    assert (
        collect_column(curve_df, "price_point"),
        collect_column(curve_df, "density"),
    ) == (approx(points), approx(densities))
