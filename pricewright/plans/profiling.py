"""Data profiling: null counts, invalid values, distributions and correlations."""

from pyspark.sql import DataFrame, SparkSession

from pricewright.houses.schema import (
    KEY,
    MAIN_PREDICTORS,
    MEASURE_COLUMNS,
    MEASURE_AND_YEAR_COLUMNS,
    PRICE,
)
from pricewright.operators import correlation, distributions, profile
from pricewright.operators.alignment import union_tables
from pricewright.operators.columns import numeric_names
from pricewright.plans.tables import TableReader
from pricewright.runtime.execution import run_concurrently_by_name, repartition_if_small

# At this resolution, the binning error is well below 1% of the peak density.
_CELLS_PER_BANDWIDTH = 32


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, min, max, exact quartiles, mean and stddev per numeric column of the train and score tables."""

    def profile_numeric_columns(_: str, df: DataFrame) -> DataFrame:
        return profile.profile_columns(df, numeric_names(df, exclude=[KEY]))

    return union_tables(
        run_concurrently_by_name(
            spark, profile_numeric_columns, TableReader(spark, data_dir).both()
        )
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column of the train and score tables, omitting columns that have none."""
    return union_tables(
        {
            name: profile.null_counts(df)
            for name, df in TableReader(spark, data_dir).both().items()
        }
    )


def invalid_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report numeric sales columns with missing, infinite or negative values, which would break a transform or fit."""
    sales = TableReader(spark, data_dir).sales()
    return profile.invalid_columns(sales, numeric_names(sales, exclude=[KEY]))


def invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales with missing or negative numeric values, listing the affected columns."""
    return profile.invalid_rows(TableReader(spark, data_dir).sales(), KEY).select(
        KEY, "missing_columns", "negative_columns"
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the sale price and its main predictors."""
    return correlation.correlation_matrix(
        TableReader(spark, data_dir).sales(), [PRICE, *MAIN_PREDICTORS]
    )


def column_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density histograms of the sale price and each measure, choosing the bin count per column."""
    return distributions.histograms(
        TableReader(spark, data_dir).sales(), [PRICE, *MEASURE_COLUMNS]
    )


def price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact kernel density estimate of the sale price."""
    density_df = distributions.density_curves(
        TableReader(spark, data_dir).sales(), [PRICE]
    )
    return density_df.selectExpr("point_no", "grid_value AS price_point", "density")


def density_curves_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the kernel density estimates of all measure columns from finely binned values."""
    sales = TableReader(spark, data_dir).sales()
    return distributions.density_curves(
        sales, MEASURE_COLUMNS, cells_per_bandwidth=_CELLS_PER_BANDWIDTH
    )


def joint_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of living area and sale price, with both marginals and the Pearson correlation."""
    histogram_df = distributions.joint_histogram(
        TableReader(spark, data_dir).sales(), "gr_liv_area", PRICE
    )
    return histogram_df.toDF("area_bin", "price_bin", "n_sales", "pearson_r")


def skewed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the right-skewed numeric columns of the sales table."""
    return profile.skewed_columns(
        TableReader(spark, data_dir).sales(), [PRICE, *MEASURE_AND_YEAR_COLUMNS]
    )


def level_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality, which indicates how many columns one-hot encoding would produce."""
    return profile.approximate_level_counts(
        repartition_if_small(TableReader(spark, data_dir).sales(), KEY)
    )
