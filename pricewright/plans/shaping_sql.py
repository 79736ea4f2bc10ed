"""DuckDB reference queries for the plans in ``shaping``."""

from pricewright.houses.schema import CODE_COLUMNS, NOMINAL_COLUMNS
from pricewright.plans.common_sql import (
    TRAIN_AND_SCORE,
    COLUMN_TYPES,
    RAW_RATIO,
    TRIMMED_SALES,
    cells,
    expand_template,
    gaps,
)

SELECT_COLUMNS_BY_RULE = "SELECT house_id, bsmt_unf_sf, total_bsmt_sf, bsmt_full_bath, bsmt_half_bath FROM house_train"

INFER_COLUMN_ROLES = f"""
SELECT column_name,
    if(column_type = 'VARCHAR', 'categorical', 'continuous') AS type_role,
    if(column_type = 'BIGINT', 'ordinal', type_role) AS guessed_role,
    CASE WHEN column_name IN ('ms_sub_class', 'yr_sold') THEN 'categorical'
        WHEN is_ranked THEN 'ordinal' ELSE type_role END AS final_role,
    if(final_role = 'continuous', NULL, n_distinct) AS n_levels
FROM (DESCRIBE house_train)
JOIN (SELECT column_name, count(DISTINCT x) AS n_distinct
    FROM {cells("house_train", list(COLUMN_TYPES), "VARCHAR")} GROUP BY ALL) USING (column_name)
LEFT JOIN (SELECT DISTINCT column_name, true AS is_ranked FROM rank_maps) USING (column_name)
WHERE column_name NOT IN ('house_id', 'sale_price')"""


def _log(x: str) -> str:
    return f"ln(CASE WHEN isfinite({x}) AND {x} > -1 THEN 1 + {x} END)"


SPLIT_TARGET = f"""
SELECT house_id, {_log("sale_price")} AS log_price, {_log("sale_price - misc_val")} AS log_net_price,
    {_log("misc_val")} AS log_misc_val
FROM house_train"""

DROP_OUTLIERS = f"SELECT house_id, sale_price, price_per_sqf FROM {TRIMMED_SALES}"

OVERSAMPLE_OUTLIERS = f"""
WITH ratios AS (SELECT house_id, {RAW_RATIO} AS price_per_sqf FROM house_train)
SELECT house_id, 1 AS copy_no, price_per_sqf FROM ratios
UNION ALL
SELECT house_id, 2, price_per_sqf FROM ratios
QUALIFY abs(price_per_sqf - avg(price_per_sqf) OVER ()) > 3.5 * stddev_samp(price_per_sqf) OVER ()"""

FILTER_SALE_TYPES = "SELECT house_id, sale_type, sale_price FROM house_train WHERE sale_type IN ('WD', 'New')"

DROP_SPARSE_COLUMNS = f"""
SELECT column_name, avg(is_missing::INT) AS missing_share, missing_share <= 0.8 AS is_kept
FROM {gaps("house_train", list(COLUMN_TYPES))} GROUP BY column_name"""

HOLDOUT_SPLIT = """
SELECT house_id, row_number() OVER (ORDER BY house_id) AS row_no,
    if(row_no <= count(*) OVER () // 5, 'validation', 'training') AS split_name
FROM house_train"""

STACK_TRAIN_AND_SCORE = f"SELECT dataset, house_id, neighborhood, gr_liv_area, sale_price FROM {TRAIN_AND_SCORE}"

_LEVEL_COUNTS = f"""(
SELECT column_name || '=' || x AS column_name,
    count(*) FILTER (dataset = 'train') AS in_train, count(*) FILTER (dataset = 'score') AS in_score
FROM {cells(TRAIN_AND_SCORE, [*CODE_COLUMNS, *NOMINAL_COLUMNS], "VARCHAR", "dataset")} WHERE x IS NOT NULL GROUP BY 1)"""

ALIGN_UNION = f"""
SELECT *, n_ones = 0 AS was_added FROM (
    SELECT unnest(['train', 'score']) AS dataset, column_name, unnest([in_train, in_score]) AS n_ones
    FROM {_LEVEL_COUNTS})"""

ALIGN_INTERSECT = f"""
SELECT dataset, column_name, n_ones FROM ({ALIGN_UNION}) QUALIFY min(n_ones) OVER (PARTITION BY column_name) > 0"""

ALIGN_TO_SCHEMA = f"SELECT column_name, n_ones, was_added FROM ({ALIGN_UNION}) WHERE dataset = 'score'"

CATEGORICAL_COLUMNS = f"SELECT house_id, {expand_template('@::VARCHAR AS @', CODE_COLUMNS)}, {expand_template('@', NOMINAL_COLUMNS)} FROM house_train"
