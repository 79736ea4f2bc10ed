"""DuckDB reference queries for the plans in ``pricing`` that do not require a model."""

from pricewright.houses.schema import (
    CODE_COLUMNS,
    ORDINAL_COLUMNS,
    MEASURE_COLUMNS,
    NOMINAL_COLUMNS,
)
from pricewright.jobs.preparation import REDUNDANT_COLUMNS
from pricewright.plans.common_sql import (
    FLAGS,
    PREPARED_CELLS,
    SCALING_AGGREGATES,
    TRIMMED_SALES,
    cells,
    expand_template,
    apply_form,
    finite_non_negative,
)

_UNCHANGED = expand_template("'@'", [*ORDINAL_COLUMNS, *FLAGS])

_SEVEN_FORMS = f"""
SELECT dataset, column_name || '_' || form AS column_name, {apply_form("form", "cell")} AS x FROM (
    SELECT *, unnest(['plain', 'log', 'inverse', 'root', 'quadratic', 'normal', 'scale01']) AS form FROM numbers
    JOIN (SELECT column_name, {SCALING_AGGREGATES} FROM numbers WHERE dataset = 'train' GROUP BY 1) USING (column_name)
    WHERE column_name NOT IN ('misc_val', {_UNCHANGED})) cell"""

_INDICATORS = """
SELECT dataset, column_name || '=' || level, coalesce(x = level, false)::DOUBLE
FROM categories JOIN levels USING (column_name)"""

_SUMMARY = """
SELECT dataset, column_name, count(*) AS n_rows, min(x) AS min_value, max(x) AS max_value, avg(abs(x)) AS mean_abs
FROM prepared GROUP BY dataset, column_name"""

PREPARE_FEATURES = f"""
WITH {PREPARED_CELLS},
levels AS (SELECT DISTINCT column_name, x AS level FROM categories WHERE dataset = 'train' AND x IS NOT NULL),
prepared AS (
    {_SEVEN_FORMS}
    UNION ALL SELECT dataset, 'misc_val_log', ln(1 + x) FROM numbers WHERE column_name = 'misc_val'
    UNION ALL SELECT dataset, column_name, x FROM numbers WHERE column_name IN ({_UNCHANGED})
    UNION ALL {_INDICATORS})
{_SUMMARY}"""

_TRIMMED_MEASURES = [name for name in MEASURE_COLUMNS if name not in REDUNDANT_COLUMNS]
_TRIMMED_CATEGORIES = [
    name for name in (*CODE_COLUMNS, *NOMINAL_COLUMNS) if name not in REDUNDANT_COLUMNS
]

PREPARE_FEATURES_TRIMMED = f"""
WITH houses AS MATERIALIZED (
    SELECT 'train' AS dataset, * FROM {TRIMMED_SALES} UNION ALL BY NAME SELECT 'score' AS dataset, * FROM house_score),
unfilled AS MATERIALIZED (
    SELECT dataset, column_name, {finite_non_negative("x")} AS x FROM {cells("houses", _TRIMMED_MEASURES, keep="dataset")}),
numbers AS MATERIALIZED (
    SELECT dataset, column_name, coalesce(x, fill) AS x FROM unfilled
    JOIN (SELECT column_name, median(x) AS fill FROM unfilled WHERE dataset = 'train' GROUP BY 1) USING (column_name)),
categories AS MATERIALIZED {cells("houses", _TRIMMED_CATEGORIES, "VARCHAR", "dataset")},
levels AS (
    SELECT column_name, x AS level FROM categories WHERE x IS NOT NULL
    GROUP BY 1, 2 HAVING count(DISTINCT dataset) = 2),
prepared AS ({_SEVEN_FORMS} UNION ALL {_INDICATORS})
{_SUMMARY}"""
