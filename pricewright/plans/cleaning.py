"""Ordinal encoding, missing value imputation and one-hot encoding."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from pricewright.houses.schema import (
    CODE_COLUMNS,
    ORDINAL_COLUMNS,
    KEY,
    MEASURE_COLUMNS,
    MEASURE_AND_YEAR_COLUMNS,
    NOMINAL_COLUMNS,
    OPTIONAL_ORDINAL_COLUMNS,
)
from pricewright.operators.alignment import union_tables
from pricewright.operators.chained import ChainedImputer
from pricewright.operators.columns import select_columns, names_matching
from pricewright.operators.encode import OneHot
from pricewright.operators.impute import Imputer, fill_constant
from pricewright.operators.recode import recode_column, recode_ranks, unranked_values
from pricewright.plans.tables import TableReader
from pricewright.runtime.execution import repartition_if_small


def fit_on_train_transform_both(
    reader: TableReader, estimator: Estimator, columns: Sequence[str]
) -> DataFrame:
    """Fit on the training set and transform ``columns`` of the training and scoring sets, tagged by ``dataset``."""
    combined_df = union_tables(
        {
            name: select_columns(df, [KEY, *columns])
            for name, df in reader.both().items()
        }
    )
    return estimator.fit(reader.sales()).transform(combined_df)


def recode_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the 20 ordinal columns as ranks, using 0 for missing or unknown values in the optional columns."""
    reader = TableReader(spark, data_dir)
    ordinal_df = select_columns(reader.sales(), [KEY, *ORDINAL_COLUMNS])
    return recode_ranks(
        ordinal_df, reader.rank_maps(), fills=dict.fromkeys(OPTIONAL_ORDINAL_COLUMNS, 0)
    )


def recode_lot_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the three irregular lot shape codes to ``IR`` and fill missing values with ``unknown``."""
    lot_shape_df = select_columns(
        TableReader(spark, data_dir).sales(), [KEY, "lot_shape"]
    )
    shape_mapping = {"IR1": "IR", "IR2": "IR", "IR3": "IR"}
    return recode_column(
        lot_shape_df, "lot_shape", shape_mapping, fill="unknown", make_numeric=False
    )


def unknown_grade_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmapped ordinal values that would fail strict encoding, with an example house ID for each."""
    reader = TableReader(spark, data_dir)
    rank_maps = reader.rank_maps()
    unmapped_df = union_tables(
        {
            name: unranked_values(df, rank_maps, KEY)
            for name, df in reader.both().items()
        }
    )
    return unmapped_df.withColumnRenamed("first_key", "first_house_id")


def fill_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values in ``lot_frontage`` and all garage columns with 0."""
    sales_df = TableReader(spark, data_dir).sales()
    columns = ["lot_frontage", *names_matching(sales_df, "garage")]
    return fill_constant(select_columns(sales_df, [KEY, *columns]), columns)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute measure and year columns in both datasets with the exact training median (0 for ``lot_frontage``)."""
    imputer = Imputer(MEASURE_AND_YEAR_COLUMNS, "median", constants={"lot_frontage": 0})
    return fit_on_train_transform_both(
        TableReader(spark, data_dir), imputer, MEASURE_AND_YEAR_COLUMNS
    )


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute measure and year columns in both datasets with the training mean."""
    return fit_on_train_transform_both(
        TableReader(spark, data_dir),
        Imputer(MEASURE_AND_YEAR_COLUMNS, "mean"),
        MEASURE_AND_YEAR_COLUMNS,
    )


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute measure and year columns in both datasets with the training mode."""
    imputer = Imputer(MEASURE_AND_YEAR_COLUMNS, "most_frequent")
    return fit_on_train_transform_both(
        TableReader(spark, data_dir), imputer, MEASURE_AND_YEAR_COLUMNS
    )


def impute_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both datasets' cells imputed with the approximate median, avoiding an exact median's extra passes."""
    reader = TableReader(spark, data_dir)
    imputer = Imputer(
        MEASURE_AND_YEAR_COLUMNS, "approximate_median", allow_empty=True
    ).fit(reader.sales())
    return union_tables(
        {name: imputer.filled_cells(df, KEY) for name, df in reader.both().items()}
    )


def impute_chained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each missing measure in the training set from the other measures using chained regressions."""
    measures_df = select_columns(
        TableReader(spark, data_dir).sales(), [KEY, *MEASURE_COLUMNS]
    )
    return (
        ChainedImputer(MEASURE_COLUMNS, KEY).fit(measures_df).imputed_cells(measures_df)
    )


def impute_chained_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten multiple-imputation draws of the training measures, whose spread reflects imputation uncertainty."""
    measures_df = select_columns(
        TableReader(spark, data_dir).sales(), [KEY, *MEASURE_COLUMNS]
    )
    draws_df = (
        ChainedImputer(MEASURE_COLUMNS, KEY, random_draws=True)
        .fit(measures_df)
        .draws(repartition_if_small(measures_df, KEY))
    )
    return select_columns(draws_df, ["draw_no", KEY, *MEASURE_COLUMNS])


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a one-hot encoder on the training set and return the active indices for each row of both datasets."""
    reader = TableReader(spark, data_dir)
    categorical_columns = [*CODE_COLUMNS, *NOMINAL_COLUMNS]
    encoder = OneHot(categorical_columns).fit(reader.sales())
    encoded_df = union_tables(
        {name: encoder.with_positions(df, KEY) for name, df in reader.both().items()}
    )
    positions_expr = "concat_ws(',', CAST(positions AS ARRAY<STRING>)) AS hot_positions"
    return encoded_df.selectExpr(
        "dataset", KEY, f"int({encoder.n_indicators}) AS n_indicators", positions_expr
    )
