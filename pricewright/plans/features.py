"""Feature engineering: derived features, price indices, transforms, scaling, interactions and PCA."""

from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from pricewright.houses.fields import DERIVED_FIELDS, IS_PRICED, derive_fields
from pricewright.houses.indices import (
    INDICES,
    build_index_estimators,
    price_index,
    compute_time_indices,
    with_period,
)
from pricewright.houses.pricing import training_rows
from pricewright.houses.schema import (
    KEY,
    MEASURE_COLUMNS,
    MEASURE_AND_YEAR_COLUMNS,
    PRICE,
)
from pricewright.operators.alignment import union_tables
from pricewright.operators.cells import to_long_form
from pricewright.operators.chi_squared import ChiSquaredSelector
from pricewright.operators.columns import select_columns
from pricewright.operators.impute import Imputer
from pricewright.operators.interactions import Interactions
from pricewright.operators.pca import PrincipalComponents
from pricewright.operators.scale import MIN_MAX, STANDARD, Deskewer, Scaler, ScalerModel
from pricewright.operators.transforms import add_forms, transform_columns
from pricewright.plans.cleaning import fit_on_train_transform_both
from pricewright.plans.tables import TableReader
from pricewright.runtime.execution import run_concurrently, repartition_if_small
from pricewright.runtime.scratch import new_scratch_path


def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12 derived features for each sale: areas, ages, garage score, season and flags."""
    reader = TableReader(spark, data_dir)
    return select_columns(
        derive_fields(reader.sales(), reader.rank_maps()), [KEY, *DERIVED_FIELDS]
    )


def neighborhood_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each neighborhood's mean price per square foot relative to the average across neighborhoods."""
    return price_index(TableReader(spark, data_dir).sales(), ["neighborhood"])


def time_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and seasonal price-per-square-foot indices for each year."""
    return union_tables(
        compute_time_indices(TableReader(spark, data_dir).sales()), tag="grain"
    ).drop("mean_ratio")


def index_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit neighborhood and seasonal price indices on the training set and look them up for each scoring row."""
    train_df, score_df = (
        with_period(df, "season") for df in TableReader(spark, data_dir).both().values()
    )
    index_models = run_concurrently(
        spark,
        [partial(estimator.fit, train_df) for estimator in build_index_estimators()],
    )
    return PipelineModel(index_models).transform(score_df).select(KEY, *INDICES)


def unary_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply log, inverse, square, cube and square root transforms to four size columns."""
    size_columns = ["gr_liv_area", "lot_area", "lot_frontage", "wood_deck_sf"]
    sales_df = select_columns(
        TableReader(spark, data_dir).sales(), [KEY, *size_columns]
    )
    return add_forms(
        sales_df,
        size_columns,
        ["log", "inverse", "quadratic", "cubic", "root"],
        replace=True,
    )


def scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the measure columns in both datasets using the training mean and standard deviation."""
    return fit_on_train_transform_both(
        TableReader(spark, data_dir), Scaler(MEASURE_COLUMNS, STANDARD), MEASURE_COLUMNS
    )


def scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the measure columns in both datasets, mapping the training range to [0, 1]."""
    return fit_on_train_transform_both(
        TableReader(spark, data_dir), Scaler(MEASURE_COLUMNS, MIN_MAX), MEASURE_COLUMNS
    )


def apply_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a standard scaler on the training set, save and reload it, then scale the scoring set's measures."""
    reader = TableReader(spark, data_dir)
    scaler_path = new_scratch_path(spark, "scaler")
    Scaler(MEASURE_COLUMNS).fit(reader.sales()).save(scaler_path)
    measures_df = select_columns(reader.houses(), [KEY, *MEASURE_COLUMNS])
    return transform_columns(
        measures_df, MEASURE_COLUMNS, scaler=ScalerModel.load(scaler_path), replace=True
    ).table


def deskew_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-transform the right-skewed measure columns in the training set and min-max scale the rest."""
    measures_df = select_columns(
        TableReader(spark, data_dir).sales(), [KEY, *MEASURE_COLUMNS]
    )
    return Deskewer(MEASURE_COLUMNS).fit(measures_df).transform(measures_df)


def pairwise_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each pairwise sum, difference, product and ratio of measures is always defined, and its range."""
    measures_df = select_columns(
        TableReader(spark, data_dir).sales(), [KEY, *MEASURE_COLUMNS]
    )
    imputed_df = (
        Imputer(MEASURE_COLUMNS)
        .fit(measures_df)
        .transform(repartition_if_small(measures_df, KEY))
    )
    return Interactions(MEASURE_COLUMNS).fit(imputed_df).report(spark)


def guarded_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute products and ratios of living area, lot area and room count, dropping those undefined for any sale."""
    size_columns = ["gr_liv_area", "lot_area", "tot_rms_abv_grd"]
    sales_df = select_columns(
        TableReader(spark, data_dir).sales(), [KEY, *size_columns]
    )
    interactions_df = (
        Pipeline(stages=[Imputer(size_columns), Interactions(size_columns, ["*", "/"])])
        .fit(sales_df)
        .transform(sales_df)
    )
    return to_long_form(interactions_df.drop(*size_columns), KEY).toDF(
        KEY, "feature_name", "feature_value"
    )


def recipe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the feature recipes on the training set and return their values for each scoring row in long format."""
    reader = TableReader(spark, data_dir)
    model = reader.features().fit(training_rows(reader.sales()))
    features_df = model.select(repartition_if_small(reader.houses(), KEY), [KEY])
    return to_long_form(features_df, KEY).toDF(KEY, "recipe_name", "feature_value")


def pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each sale onto the top 30 principal components of the measure and year columns."""
    numeric_df = select_columns(
        TableReader(spark, data_dir).sales(), [KEY, *MEASURE_AND_YEAR_COLUMNS]
    )
    imputed_df = Imputer(MEASURE_AND_YEAR_COLUMNS).fit(numeric_df).transform(numeric_df)
    pca_model = PrincipalComponents(MEASURE_AND_YEAR_COLUMNS, count=30).fit(imputed_df)
    return select_columns(
        pca_model.transform(imputed_df), [KEY, *pca_model.score_columns]
    )


def chi2_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top 30 measure and year columns by chi-squared score, treating each distinct price as a class."""
    priced_df = TableReader(spark, data_dir).sales().filter(IS_PRICED)
    return (
        ChiSquaredSelector(MEASURE_AND_YEAR_COLUMNS, PRICE, count=30)
        .fit(priced_df)
        .report(spark)
    )
