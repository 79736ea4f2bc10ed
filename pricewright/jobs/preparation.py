"""Write the training and scoring datasets as numeric feature tables with matching columns.

One-hot indicators are stored sparsely because their cardinality is unbounded. The ``indicators``
column lists each row's active indices, and an ``indicators`` lookup table alongside the
feature tables maps each index to its source column and category.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.numeric import non_negative_or_null
from pricewright.functions.sql import literal
from pricewright.houses.features import (
    HouseFeatures,
    HouseFeaturesModel,
    get_recipe_roles,
)
from pricewright.houses.fields import PRICE_PER_SQF
from pricewright.houses.pricing import PriceTarget, training_rows
from pricewright.houses.schema import (
    CODE_COLUMNS,
    EXTRAS,
    ORDINAL_COLUMNS,
    KEY,
    MEASURE_COLUMNS,
    NOMINAL_COLUMNS,
    OPTIONAL_ORDINAL_COLUMNS,
    PRICE,
    DEFAULT_RANK_MAPS,
)
from pricewright.operators.alignment import align_indicators
from pricewright.operators.columns import (
    CATEGORICAL,
    LABEL,
    ORDINAL,
    PASS_THROUGH,
    ROLE,
    raise_if_non_finite,
    title_of,
    with_expressions,
)
from pricewright.operators.encode import OneHotModel
from pricewright.operators.impute import ImputerModel, fill_with_medians
from pricewright.operators.outliers import drop_outliers
from pricewright.operators.profile import value_ranges
from pricewright.operators.quantiles import MEDIAN, summarize_columns
from pricewright.operators.recipe_features import RecipeFeatures, RecipeModel
from pricewright.operators.recipes import Recipe, form_recipes
from pricewright.operators.recode import RankMaps, recode_ranks
from pricewright.operators.roles import set_roles
from pricewright.runtime import files
from pricewright.runtime.execution import (
    run_concurrently,
    run_concurrently_by_name,
    create_small_dataframe,
    repartition_if_small,
)
from pricewright.sources.snapshots import Snapshot, SnapshotTable

TRAIN, SCORE = "train", "score"
INDICATORS = "indicators"

# Columns that are uninformative or largely redundant with other columns.
REDUNDANT_COLUMNS = (
    "mo_sold",
    "street",
    "pool_qc",
    "pool_area",
    "bsmt_fin_sf1",
    "bsmt_fin_sf2",
    "misc_feature",
    "garage_finish",
    "garage_area",
    "garage_type",
    "first_flr_sf",
    "tot_rms_abv_grd",
)

_SUMMARY_SCHEMA = "dataset string, column_name string, n_rows bigint, min_value double, max_value double, mean_abs double"


class FeatureTables(NamedTuple):
    """Both stored feature tables, with the row count, range and mean absolute value per dataset and feature."""

    train: DataFrame
    score: DataFrame
    summary: DataFrame


def feature_table(
    model: HouseFeaturesModel, houses: DataFrame, labels: Iterable[str] = ()
) -> DataFrame:
    """Build a table of the key, optional labels and features, with each column tagged by role."""
    column_roles = {KEY: PASS_THROUGH, **dict.fromkeys(labels, LABEL)}
    return _select_features(
        model.operands(repartition_if_small(houses, KEY)),
        column_roles,
        model.recipes,
        model.encoder,
    )


def _select_features(
    operands: DataFrame,
    column_roles: dict[str, str],
    recipes: RecipeModel,
    encoder: OneHotModel | None,
) -> DataFrame:
    if encoder:
        operands = encoder.with_positions(operands, KEY, INDICATORS)
        column_roles = column_roles | {INDICATORS: CATEGORICAL}
    return set_roles(
        recipes.select(operands, list(column_roles)),
        column_roles | get_recipe_roles(recipes),
    )


def stage_features(
    tables: Mapping[str, DataFrame],
    folder: str,
    file_format: str = "parquet",
    encoder: OneHotModel | None = None,
) -> dict[str, Snapshot]:
    """Stage the feature tables and the encoder's indicator lookup table without publishing them.

    CSV does not support arrays, so indicators are serialized as JSON in that format.
    """

    def stage_table(name: str, df: DataFrame) -> Snapshot:
        if file_format == "csv" and INDICATORS in df.columns:
            df = with_expressions(df, {INDICATORS: f"to_json({INDICATORS})"})
        return SnapshotTable(df.sparkSession, files.join(folder, name)).stage(
            df, file_format=file_format
        )

    lookup_tables = (
        {INDICATORS: encoder.indicators.withColumn(ROLE, F.lit(CATEGORICAL))}
        if encoder
        else {}
    )
    return run_concurrently_by_name(
        tables[TRAIN].sparkSession, stage_table, {**tables, **lookup_tables}
    )


def validate_and_publish(
    train: DataFrame,
    score: DataFrame,
    features: Sequence[str],
    folder: str,
    file_format: str = "parquet",
    encoder: OneHotModel | None = None,
) -> FeatureTables:
    """Validate that all features are finite, then overwrite the ``train`` and ``score`` tables in ``folder``."""
    spark = train.sparkSession
    titles = {field.name: title_of(field) for field in train.schema}
    staged = stage_features({TRAIN: train, SCORE: score}, folder, file_format, encoder)
    staged_dfs = {name: staged[name].rows for name in (TRAIN, SCORE)}
    ranges = run_concurrently_by_name(
        spark, lambda _, df: value_ranges(df, features), staged_dfs
    )
    column_stats = [
        (name, titles[column], stats)
        for name in staged_dfs
        for column, stats in ranges[name].items()
    ]
    raise_if_non_finite(
        [
            f"{title} ({name})"
            for name, title, stats in column_stats
            if not stats.is_finite
        ]
    )
    for snapshot in staged.values():
        snapshot.publish()
    summary_rows = [
        (name, title, s.n_rows, s.min_value, s.max_value, s.mean_abs)
        for name, title, s in column_stats
    ]
    summaries = (
        [_describe_indicators(name, df, encoder) for name, df in staged_dfs.items()]
        if encoder
        else []
    )
    return FeatureTables(
        *staged_dfs.values(),
        reduce(
            DataFrame.union,
            summaries,
            create_small_dataframe(spark, summary_rows, _SUMMARY_SCHEMA),
        ),
    )


def _describe_indicators(
    dataset: str, df: DataFrame, encoder: OneHotModel
) -> DataFrame:
    is_json = dict(df.dtypes)[INDICATORS] == "string"
    n_rows = df.count()
    active_counts = encoder.count_ones(
        df, f"from_json({INDICATORS}, 'array<int>')" if is_json else INDICATORS
    )
    mean_expr = f"try_divide(n_ones, {n_rows})"
    min_max_exprs = f"double(floor({mean_expr}))", f"double(ceil({mean_expr}))"
    return active_counts.selectExpr(
        literal(dataset), "column_name", f"{n_rows}L", *min_max_exprs, mean_expr
    )


def prepare_tables(
    sales: DataFrame,
    houses: DataFrame,
    folder: str,
    *,
    rank_maps: RankMaps = DEFAULT_RANK_MAPS,
    recipes: Sequence[Recipe] | None = None,
    use_log: bool = True,
    time_grain: str = "season",
    file_format: str = "parquet",
) -> FeatureTables:
    """Fit the feature pipeline on sales with a usable price, and write the training and scoring tables.

    If ``recipes`` is omitted, all features are built. The training table also includes both labels;
    ``use_log`` controls whether they and ``misc_val`` are log-transformed. ``time_grain`` is "season"
    or "month", and ``file_format`` is "parquet" or "csv".
    """
    target = PriceTarget(use_log)
    train_df = training_rows(sales, target)
    model = HouseFeatures(recipes, rank_maps, time_grain, log_extras=use_log).fit(
        train_df
    )
    tasks = [
        partial(feature_table, model, train_df, target.labels),
        partial(feature_table, model, houses),
    ]
    return validate_and_publish(
        *run_concurrently(sales.sparkSession, tasks),
        model.columns,
        folder,
        file_format,
        model.encoder,
    )


def _exclude_redundant_columns(names: Iterable[str]) -> list[str]:
    return [name for name in names if name not in REDUNDANT_COLUMNS]


def _prepare_reduced_fields(houses: DataFrame, rank_maps: RankMaps) -> DataFrame:
    cleaned_df = with_expressions(
        houses,
        {
            name: non_negative_or_null(name)
            for name in _exclude_redundant_columns(MEASURE_COLUMNS)
        },
    )
    ranks = {
        name: rank_maps.get(name, {})
        for name in _exclude_redundant_columns(ORDINAL_COLUMNS)
    }
    return recode_ranks(
        cleaned_df, ranks, fills=dict.fromkeys(OPTIONAL_ORDINAL_COLUMNS, 0)
    )


def prepare_trimmed_tables(
    sales: DataFrame,
    houses: DataFrame,
    folder: str,
    *,
    rank_maps: RankMaps = DEFAULT_RANK_MAPS,
    use_log: bool = True,
    file_format: str = "parquet",
) -> FeatureTables:
    """Write feature tables that exclude outlier sales, redundant columns and categories found in only one dataset."""
    labels = PriceTarget(use_log).labels
    measures = _exclude_redundant_columns(MEASURE_COLUMNS)
    inliers = with_expressions(drop_outliers(sales, PRICE, PRICE_PER_SQF), labels)
    fields = _prepare_reduced_fields(inliers, rank_maps)
    align = partial(
        align_indicators,
        inliers,
        houses,
        KEY,
        _exclude_redundant_columns([*CODE_COLUMNS, *NOMINAL_COLUMNS]),
        shared_only=True,
    )
    compute_stats = partial(summarize_columns, fields, measures, MEDIAN)
    stats, aligned = run_concurrently(sales.sparkSession, [compute_stats, align])

    medians, imputed_stats = fill_with_medians(stats)
    imputer = ImputerModel(medians)
    recipes = form_recipes(name for name in measures if name != EXTRAS)
    model = RecipeFeatures(recipes, strict=True, known=imputed_stats).fit(
        imputer.transform(fields)
    )

    def build_features(df: DataFrame, label_names: Iterable[str] = ()) -> DataFrame:
        column_roles = {
            KEY: PASS_THROUGH,
            **dict.fromkeys(label_names, LABEL),
            EXTRAS: PASS_THROUGH,
        }
        operands = imputer.transform(
            _prepare_reduced_fields(repartition_if_small(df, KEY), rank_maps)
        )
        return _select_features(
            operands,
            column_roles
            | dict.fromkeys(_exclude_redundant_columns(ORDINAL_COLUMNS), ORDINAL),
            model,
            aligned.encoder,
        )

    tables = build_features(inliers, labels), build_features(houses)
    return validate_and_publish(
        *tables, model.columns, folder, file_format, aligned.encoder
    )
