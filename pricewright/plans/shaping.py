"""Column selection, row filtering and schema alignment."""

from pyspark.sql import DataFrame, SparkSession

from pricewright.houses.fields import PRICE_PER_SQF
from pricewright.houses.schema import (
    CODE_COLUMNS,
    EXTRAS,
    KEY,
    NOMINAL_COLUMNS,
    ORDINARY_SALE_TYPES,
    PRICE,
)
from pricewright.jobs.preparation import SCORE, TRAIN
from pricewright.operators import alignment, outliers, profile, targets
from pricewright.operators.columns import (
    CATEGORICAL,
    CONTINUOUS,
    ORDINAL,
    drop_columns,
    filter_membership,
    select_columns,
    names_matching,
    numeric_names,
)
from pricewright.operators.encode import count_levels
from pricewright.operators.recode import recode_ranks
from pricewright.operators.roles import (
    cast_categorical,
    infer_roles,
    roles_of,
    set_roles,
    split_by_role,
)
from pricewright.operators.splits import TRAINING, VALIDATION, add_row_numbers
from pricewright.plans.tables import TableReader
from pricewright.runtime.execution import create_small_dataframe


def select_columns_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric basement columns by name pattern and data type, then apply a drop list."""
    sales = TableReader(spark, data_dir).sales()
    basement_df = select_columns(sales, [KEY, *names_matching(sales, "BSMT")])
    return drop_columns(
        select_columns(basement_df, numeric_names(basement_df)),
        ["bsmt_fin_sf1", "bsmt_fin_sf2", "street"],
    )


def infer_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feature's role, along with the cardinality of discrete features.

    Roles are inferred three ways: by data type, with integers treated as ordinal, and with known role tags applied.
    """
    reader = TableReader(spark, data_dir)
    features_df = drop_columns(reader.sales(), [KEY, PRICE])
    ordinal_roles = {
        name: ORDINAL for name, ranks in reader.rank_maps().items() if ranks
    }
    tagged_df = set_roles(cast_categorical(features_df, CODE_COLUMNS), ordinal_roles)
    type_roles, guessed_roles = (
        roles_of(infer_roles(features_df, integers_as_ordinal=flag))
        for flag in (False, True)
    )
    final_roles = roles_of(infer_roles(tagged_df))
    discrete_columns = [
        name for name, role in final_roles.items() if role != CONTINUOUS
    ]
    n_levels = dict.fromkeys(discrete_columns, 0) | dict(
        count_levels(tagged_df, discrete_columns).collect()
    )
    rows = [
        (
            name,
            type_roles[name],
            guessed_roles[name],
            final_roles[name],
            n_levels.get(name),
        )
        for name in features_df.columns
    ]
    schema = "column_name string, type_role string, guessed_role string, final_role string, n_levels bigint"
    return create_small_dataframe(spark, rows, schema)


def categorical_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the categorical sales columns: numeric codes cast to strings, and nominal string columns."""
    reader = TableReader(spark, data_dir)
    tagged_df = infer_roles(
        cast_categorical(recode_ranks(reader.sales(), reader.rank_maps()), CODE_COLUMNS)
    )
    return split_by_role(tagged_df, KEY)[CATEGORICAL]


def split_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's two labels (log price and log price net of extras) and the log value of its extras."""
    labelled_df = targets.with_labels(
        TableReader(spark, data_dir).sales(), PRICE, EXTRAS
    )
    return labelled_df.selectExpr(
        KEY, "log_price", "log_net_price", f"{EXTRAS} AS log_misc_val"
    )


def drop_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop outlier sales, first by price and then by price per square foot."""
    inliers_df = outliers.drop_outliers(
        TableReader(spark, data_dir).sales(), PRICE, PRICE_PER_SQF
    )
    return inliers_df.selectExpr(KEY, PRICE, f"{PRICE_PER_SQF} AS price_per_sqf")


def oversample_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales, duplicating those whose price per square foot is an outlier."""
    oversampled_df = outliers.oversample_outliers(
        TableReader(spark, data_dir).sales(), PRICE_PER_SQF
    )
    return oversampled_df.selectExpr(
        KEY, "copy_no", f"{PRICE_PER_SQF} AS price_per_sqf"
    )


def filter_sale_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only sales whose type is in ``ORDINARY_SALE_TYPES``."""
    ordinary_sales = filter_membership(
        TableReader(spark, data_dir).sales(), "sale_type", ORDINARY_SALE_TYPES
    )
    return ordinary_sales.select(KEY, "sale_type", PRICE)


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's fraction of missing values and whether it is kept (at most 80% missing)."""
    return profile.drop_sparse_columns(TableReader(spark, data_dir).sales()).report


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the sales in ID order and hold out exactly the first 20%, rounded down, for validation."""
    numbered_df, n_rows = add_row_numbers(
        TableReader(spark, data_dir).sales().select(KEY), [KEY]
    )
    return numbered_df.selectExpr(
        "*", f"IF(row_no <= {n_rows // 5}, '{VALIDATION}', '{TRAINING}') AS split_name"
    )


def stack_train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the train and score tables and select a few representative columns."""
    combined_df = alignment.union_tables(TableReader(spark, data_dir).both())
    return combined_df.select("dataset", KEY, "neighborhood", "gr_liv_area", PRICE)


def _count_aligned_indicators(
    reader: TableReader, shared_only: bool = False
) -> DataFrame:
    """Compute ``n_ones`` per ``dataset`` and aligned indicator column, flagging columns added by the alignment."""
    *aligned_dfs, encoder = alignment.align_indicators(
        reader.sales(),
        reader.houses(),
        KEY,
        [*CODE_COLUMNS, *NOMINAL_COLUMNS],
        shared_only=shared_only,
    )
    counts_df = alignment.union_tables(
        {name: encoder.count_ones(df) for name, df in zip((TRAIN, SCORE), aligned_dfs)}
    )
    return counts_df.selectExpr("*", "n_ones = 0 AS was_added")


def align_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report indicator counts for the separately encoded train and score tables, zero-filling missing columns."""
    return _count_aligned_indicators(TableReader(spark, data_dir))


def align_intersect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts for the indicator columns shared by the separately encoded train and score tables."""
    return _count_aligned_indicators(
        TableReader(spark, data_dir), shared_only=True
    ).drop("was_added")


def align_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report indicator counts for the separately encoded score table, zero-filling train-only columns."""
    return (
        _count_aligned_indicators(TableReader(spark, data_dir))
        .filter(f"dataset = '{SCORE}'")
        .drop("dataset")
    )
