"""DuckDB reference queries for the plans in ``cleaning``."""

from pricewright.houses.schema import (
    CODE_COLUMNS,
    ORDINAL_COLUMNS,
    MEASURE_AND_YEAR_COLUMNS,
    NOMINAL_COLUMNS,
    OPTIONAL_ORDINAL_COLUMNS,
    REQUIRED_ORDINAL_COLUMNS,
)
from pricewright.plans.common_sql import (
    TRAIN_AND_SCORE,
    RANK,
    cells,
    expand_template,
    finite,
    finite_cells,
)

RECODE_GRADES = f"""
SELECT house_id, {expand_template(f"{RANK} AS @", REQUIRED_ORDINAL_COLUMNS)}, {expand_template(f"coalesce({RANK}, 0) AS @", OPTIONAL_ORDINAL_COLUMNS)}
FROM house_train"""

RECODE_LOT_SHAPE = """
SELECT house_id, if(lot_shape IN ('IR1', 'IR2', 'IR3'), 'IR', coalesce(lot_shape, 'unknown')) AS lot_shape
FROM house_train"""

UNKNOWN_GRADE_CODES = f"""
SELECT dataset, column_name, x AS grade_code, count(*) AS n_rows, min(house_id) AS first_house_id
FROM {cells(TRAIN_AND_SCORE, ORDINAL_COLUMNS, "VARCHAR", "dataset, house_id")} grades
ANTI JOIN rank_maps ON rank_maps.column_name = grades.column_name AND rank_maps.grade_code = x
WHERE x IS NOT NULL GROUP BY ALL"""

FILL_CONSTANTS = f"""
SELECT house_id, {expand_template("if(@ IS NULL OR isnan(@), 0, @) AS @", ["lot_frontage", "garage_area", "garage_cars"])},
    coalesce(garage_yr_blt, 0) AS garage_yr_blt,
    {expand_template("coalesce(@, '0') AS @", ["garage_finish", "garage_qual", "garage_cond", "garage_type"])}
FROM house_train"""

_TRAINING_CELLS = finite_cells("house_train", MEASURE_AND_YEAR_COLUMNS)


def _imputation_sql(fills: str) -> str:
    column_template = f"coalesce({finite('@')}, (SELECT fill FROM fills WHERE column_name = '@')) AS @"
    return f"""WITH fills AS MATERIALIZED ({fills})
    SELECT dataset, house_id, {expand_template(column_template, MEASURE_AND_YEAR_COLUMNS)} FROM {TRAIN_AND_SCORE}"""


IMPUTE_MEDIAN = _imputation_sql(
    f"SELECT column_name, if(column_name = 'lot_frontage', 0, median(x)) AS fill FROM {_TRAINING_CELLS} GROUP BY 1"
)
IMPUTE_MEAN = _imputation_sql(
    f"SELECT column_name, avg(x) AS fill FROM {_TRAINING_CELLS} GROUP BY 1"
)
IMPUTE_MODE = _imputation_sql(
    f"""SELECT column_name, x AS fill FROM {_TRAINING_CELLS} GROUP BY column_name, x
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, x) = 1"""
)

ONE_HOT_ENCODE = f"""
WITH categories AS MATERIALIZED {cells(TRAIN_AND_SCORE, [*CODE_COLUMNS, *NOMINAL_COLUMNS], "VARCHAR", "dataset, house_id")},
indicators AS MATERIALIZED (
    SELECT column_no, x,
        row_number() OVER (ORDER BY column_no, if(column_no < {len(CODE_COLUMNS)}, try_cast(x AS BIGINT), 0), x) - 1 AS number
    FROM (SELECT DISTINCT column_no, x FROM categories WHERE dataset = 'train' AND x IS NOT NULL))
SELECT dataset, house_id, (SELECT count(*) FROM indicators)::INT AS n_indicators,
    coalesce(string_agg(number::VARCHAR, ',' ORDER BY number), '') AS hot_positions
FROM categories LEFT JOIN indicators USING (column_no, x) GROUP BY dataset, house_id"""
