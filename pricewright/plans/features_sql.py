"""DuckDB reference queries for the plans in ``features``."""

from collections.abc import Sequence

from pricewright.houses.schema import MEASURE_COLUMNS, MEASURE_AND_YEAR_COLUMNS
from pricewright.plans.common_sql import (
    TRAIN_AND_SCORE,
    PREPARED_CELLS,
    PRICED_SALES,
    SCALING_AGGREGATES,
    cells,
    with_derived_features,
    expand_template,
    finite,
    finite_cells,
    apply_form,
    price_index,
    finite_non_negative,
    with_period,
)

DERIVE_FEATURES = f"""
SELECT house_id, total_sqf, sqf_per_room, house_age, remodel_age, garage_age_inv, garage_idx, prch_sq, season,
    new_house, summer_sale, large_house, has_pool
FROM {with_derived_features("house_train")}"""

NEIGHBORHOOD_PRICE_INDEX = (
    f"SELECT * FROM {price_index('house_train', ['neighborhood'])}"
)

_BY_MONTH = price_index(with_period("house_train", 1), ["yr_sold", "period_no"])
_BY_SEASON = price_index(with_period("house_train", 4), ["yr_sold", "period_no"])

TIME_PRICE_INDEX = f"""
SELECT 'month' AS grain, * EXCLUDE (mean_ratio) FROM {_BY_MONTH}
UNION ALL SELECT 'season', * EXCLUDE (mean_ratio) FROM {_BY_SEASON}"""

INDEX_LOOKUP = f"""
SELECT house_id, by_place.price_index AS neighborhood_index, by_time.price_index AS time_index
FROM {with_period("house_score", 4)}
LEFT JOIN ({NEIGHBORHOOD_PRICE_INDEX}) by_place USING (neighborhood)
LEFT JOIN {_BY_SEASON} by_time USING (yr_sold, period_no)"""

_AREAS = ["gr_liv_area", "lot_area", "lot_frontage", "wood_deck_sf"]
_FORMS = f"""ln(if(@ > -1, 1 + @, NULL)) AS @_log, 1 / if(@ > -1, 1 + @, NULL) AS @_inverse,
    {finite("@ * @")} AS @_quadratic, {finite("@ * @ * @")} AS @_cubic, sqrt(if(@ >= 0, @, NULL)) AS @_root"""

UNARY_TRANSFORMS = f"""
SELECT house_id, {expand_template(_FORMS, _AREAS)}
FROM (SELECT house_id, {expand_template(f"{finite('@')} AS @", _AREAS)} FROM house_train)"""

_STATISTICS = f"""(
SELECT column_name, {SCALING_AGGREGATES}, avg(deviation ^ 3) / avg(deviation ^ 2) ^ 1.5 AS skew
FROM (SELECT *, x - avg(x) OVER (PARTITION BY column_name) AS deviation FROM {finite_cells("house_train", MEASURE_COLUMNS)})
GROUP BY column_name)"""


def _scaling_sql(table: str, keys: str, scaling_expr: str) -> str:
    return f"""SELECT {keys}, {expand_template("max(scaled) FILTER (column_name = '@') AS @", MEASURE_COLUMNS)} FROM (
        SELECT *, {scaling_expr} AS scaled FROM (
            SELECT * REPLACE ({finite("x")} AS x)
            FROM {cells(table, MEASURE_COLUMNS, keep=keys)} LEFT JOIN {_STATISTICS} USING (column_name)) cell)
    GROUP BY {keys}"""


SCALE_STANDARD = _scaling_sql(
    TRAIN_AND_SCORE, "dataset, house_id", apply_form("'normal'", "cell")
)
SCALE_MINMAX = _scaling_sql(
    TRAIN_AND_SCORE, "dataset, house_id", apply_form("'scale01'", "cell")
)
APPLY_SCALER = f"SELECT house_id, {expand_template('@ AS @_normal', MEASURE_COLUMNS)} FROM ({SCALE_STANDARD}) WHERE dataset = 'score'"
DESKEW_FEATURES = _scaling_sql(
    "house_train",
    "house_id",
    "if(low < high AND skew > 0.75, ln(if(x > -1, 1 + x, NULL)), (x - low) / if(low = high, 1, high - low))",
)


def _median_imputation_sql(columns: Sequence[str]) -> str:
    return f"""(SELECT * REPLACE (coalesce({finite("x")}, median({finite("x")}) OVER (PARTITION BY column_no)) AS x)
    FROM {cells("house_train", columns)})"""


PAIRWISE_INTERACTIONS = f"""
WITH filled AS MATERIALIZED {_median_imputation_sql(MEASURE_COLUMNS)},
combined AS (
    SELECT a.column_name AS left_column, b.column_name AS right_column, a.column_no < b.column_no AS is_in_order,
        unnest(['add', 'subtract', 'multiply', 'divide']) AS combine_op,
        unnest([a.x + b.x, a.x - b.x, a.x * b.x, a.x / nullif(b.x, 0)]) AS result
    FROM filled a JOIN filled b ON a.house_id = b.house_id AND a.column_no != b.column_no)
SELECT left_column, combine_op, right_column, count(*) - count({finite("result")}) AS n_bad, n_bad = 0 AS is_accepted,
    if(is_accepted, min(result), NULL) AS min_value, if(is_accepted, max(result), NULL) AS max_value,
    if(is_accepted, avg(abs(result)), NULL) AS mean_abs
FROM combined WHERE is_in_order OR combine_op = 'divide' GROUP BY 1, 2, 3"""

GUARDED_INTERACTIONS = f"""
WITH filled AS MATERIALIZED {_median_imputation_sql(["gr_liv_area", "lot_area", "tot_rms_abv_grd"])},
combined AS (
    SELECT a.house_id, a.column_name || '_multiply_' || b.column_name AS feature_name, a.x * b.x AS x
    FROM filled a JOIN filled b ON a.house_id = b.house_id AND a.column_no < b.column_no
    UNION ALL
    SELECT a.house_id, a.column_name || '_divide_' || b.column_name, a.x / nullif(b.x, 0)
    FROM filled a JOIN filled b ON a.house_id = b.house_id AND a.column_no != b.column_no)
SELECT house_id, feature_name, {finite("x")} AS feature_value FROM combined
QUALIFY bool_and(feature_value IS NOT NULL) OVER (PARTITION BY feature_name)"""

RECIPE_FEATURES = f"""
WITH {PREPARED_CELLS},
named AS (SELECT left_operand AS operand FROM model_recipes UNION SELECT right_operand FROM model_recipes),
unscaled AS MATERIALIZED (
    SELECT dataset, house_id, operand, x FROM numbers JOIN named ON operand = column_name
    UNION ALL
    SELECT dataset, house_id, operand, coalesce(column_name || '=' || x = operand, false)::DOUBLE
    FROM categories JOIN named ON split_part(operand, '=', 1) = column_name),
operands AS MATERIALIZED (
    FROM unscaled JOIN (SELECT operand, {SCALING_AGGREGATES} FROM unscaled WHERE dataset = 'train' GROUP BY 1) USING (operand)),
sides AS (
    SELECT dataset, house_id, recipe_name, combine_op, {apply_form("left_form", "o")} AS a, NULL AS b
    FROM model_recipes JOIN operands o ON operand = left_operand
    UNION ALL
    SELECT dataset, house_id, recipe_name, combine_op, NULL, {apply_form("right_form", "o")}
    FROM model_recipes JOIN operands o ON operand = right_operand),
features AS MATERIALIZED (
    SELECT dataset, house_id, recipe_name, CASE combine_op WHEN 'none' THEN max(a)
        WHEN 'multiply' THEN max(a) * max(b) WHEN 'divide' THEN max(a) / nullif(max(b), 0) END AS x
    FROM sides GROUP BY dataset, house_id, recipe_name, combine_op)
SELECT house_id, recipe_name, {finite("x")} AS feature_value FROM features
WHERE dataset = 'score'
    AND recipe_name NOT IN (SELECT recipe_name FROM features WHERE dataset = 'train' AND {finite("x")} IS NULL)"""

CHI2_SELECT = f"""
WITH classes AS (
    SELECT column_name, sum(coalesce({finite_non_negative("x")}, 0)) AS observed,
        sum(observed) OVER feature * count(*) / sum(count(*)) OVER feature AS expected
    FROM {cells(PRICED_SALES, MEASURE_AND_YEAR_COLUMNS, keep="sale_price")} GROUP BY column_name, sale_price
    WINDOW feature AS (PARTITION BY column_name)),
scores AS (
    SELECT column_name, sum((observed - expected) ^ 2 / expected) AS chi2_score
    FROM classes WHERE expected > 0 GROUP BY 1)
SELECT column_name, (row_number() OVER (ORDER BY chi2_score DESC, column_name))::INT AS rank_no, chi2_score
FROM scores QUALIFY rank_no <= 30"""
