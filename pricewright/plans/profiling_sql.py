"""DuckDB reference queries for the plans in ``profiling``."""

from collections.abc import Sequence

from pricewright.houses.schema import (
    HOUSE_SCHEMA,
    MAIN_PREDICTORS,
    MEASURE_COLUMNS,
    MEASURE_AND_YEAR_COLUMNS,
    SALE_SCHEMA,
)
from pricewright.plans.common_sql import (
    TRAIN_AND_SCORE,
    NUMERIC_COLUMNS,
    cells,
    finite,
    finite_cells,
    gaps,
)

PROFILE_TABLE = f"""
SELECT dataset, column_name, count(x) AS n_values, min(x) AS min_value, quantile_cont(x, 0.25) AS q1,
    median(x) AS median_value, quantile_cont(x, 0.75) AS q3, max(x) AS max_value, avg(x) AS mean_value,
    stddev_pop(x) AS std_value
FROM (SELECT * REPLACE ({finite("x")} AS x) FROM {cells(TRAIN_AND_SCORE, NUMERIC_COLUMNS, keep="dataset")})
WHERE dataset = 'train' OR column_name != 'sale_price' GROUP BY dataset, column_name"""

NULL_COUNTS = f"""
SELECT dataset, column_name, count(*) AS n_missing FROM (
    SELECT 'train' AS dataset, * FROM {gaps("house_train", SALE_SCHEMA.names)}
    UNION ALL SELECT 'score', * FROM {gaps("house_score", HOUSE_SCHEMA.names)})
WHERE is_missing GROUP BY ALL"""

INVALID_COLUMNS = f"""
SELECT column_name, count(*) FILTER (x IS NULL OR isnan(x)) AS n_missing, count(*) FILTER (isinf(x)) AS n_infinite,
    count(*) FILTER (x < 0) AS n_negative
FROM {cells("house_train", NUMERIC_COLUMNS)} GROUP BY column_name HAVING n_missing + n_infinite + n_negative > 0"""

INVALID_ROWS = f"""
SELECT house_id,
    coalesce(string_agg(column_name, ',' ORDER BY column_no) FILTER (x IS NULL OR isnan(x)), '') AS missing_columns,
    coalesce(string_agg(column_name, ',' ORDER BY column_no) FILTER (x < 0), '') AS negative_columns
FROM {cells("house_train", NUMERIC_COLUMNS)} WHERE x IS NULL OR isnan(x) OR x < 0 GROUP BY house_id"""

CORRELATION_MATRIX = f"""
WITH predictors AS MATERIALIZED {cells("house_train", ["sale_price", *MAIN_PREDICTORS])},
pairs AS (
    SELECT a.column_name AS left_column, b.column_name AS right_column,
        if(isfinite(a.x) AND isfinite(b.x), a.x, NULL) AS x, if(isfinite(a.x) AND isfinite(b.x), b.x, NULL) AS y
    FROM predictors a JOIN predictors b USING (house_id))
SELECT left_column, right_column, count(x) AS n_pairs,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson_r
FROM pairs GROUP BY left_column, right_column"""


def _binning_ctes(table: str, columns: Sequence[str]) -> str:
    """Build two CTEs: ``bins`` defines each column's bins, and ``placed`` assigns each finite value to a bin."""
    return f"""
    bins AS (
        SELECT column_name, count(*) AS n, min(x) AS low, max(x) AS high,
            quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr,
            least(50, CASE WHEN low = high THEN 1 WHEN iqr = 0 THEN floor(sqrt(n))
                ELSE ceil((high - low) / (2 * iqr / cbrt(n))) END)::INT AS k
        FROM {finite_cells(table, columns)} GROUP BY column_name),
    placed AS (
        SELECT house_id, column_name, if(x = high, k - 1, floor(k * (x - low) / (high - low)))::INT AS bin_no
        FROM {finite_cells(table, columns)} JOIN bins USING (column_name))"""


COLUMN_HISTOGRAMS = f"""
WITH {_binning_ctes("house_train", ["sale_price", *MEASURE_COLUMNS])}
SELECT column_name, bin_no, low + bin_no * width AS lower_edge, low + (bin_no + 1) * width AS upper_edge,
    coalesce(n_placed, 0) AS n_values, n_values / nullif(n * width, 0) AS density
FROM (SELECT *, (high - low) / k AS width, unnest(range(k))::INT AS bin_no FROM bins)
LEFT JOIN (SELECT column_name, bin_no, count(*) AS n_placed FROM placed GROUP BY ALL) USING (column_name, bin_no)"""

JOINT_DISTRIBUTION = f"""
WITH points AS (FROM house_train WHERE isfinite(gr_liv_area) AND isfinite(sale_price)),
{_binning_ctes("points", ["gr_liv_area", "sale_price"])}
SELECT coalesce(area.bin_no, -1) AS area_bin, coalesce(price.bin_no, -1) AS price_bin, count(*) AS n_sales,
    (SELECT {finite("corr(gr_liv_area, sale_price)")} FROM points) AS pearson_r
FROM placed area JOIN placed price USING (house_id)
WHERE area.column_name = 'gr_liv_area' AND price.column_name = 'sale_price'
GROUP BY CUBE (area.bin_no, price.bin_no) HAVING count(*) > 0"""


def exact_density_curves(columns: Sequence[str]) -> str:
    return f"""
    WITH grid AS (
        SELECT *, low - 3 * h + point_no * (high - low + 6 * h) / 99 AS grid_value FROM (
            SELECT column_name, min(x) AS low, max(x) AS high, stddev_samp(x) * count(*) ^ (-0.2) AS h,
                unnest(range(100))::INT AS point_no
            FROM {finite_cells("house_train", columns)} GROUP BY column_name HAVING low < high)),
    curves AS (
        SELECT column_name, point_no, grid_value,
            avg(exp(-0.5 * ((grid_value - x) / h) ^ 2) / (h * sqrt(2 * pi()))) AS density
        FROM grid JOIN {finite_cells("house_train", columns)} USING (column_name) GROUP BY ALL)
    SELECT * REPLACE (if(density < 1e-30, 0, density) AS density) FROM curves"""


PRICE_DENSITY = f"SELECT point_no, grid_value AS price_point, density FROM ({exact_density_curves(['sale_price'])})"

SKEWED_COLUMNS = f"""
SELECT column_name, count(*) AS n_values, avg(deviation ^ 3) / avg(deviation ^ 2) ^ 1.5 AS skew_value
FROM (SELECT *, x - avg(x) OVER (PARTITION BY column_name) AS deviation
    FROM {finite_cells("house_train", ["sale_price", *MEASURE_AND_YEAR_COLUMNS])})
GROUP BY column_name HAVING min(x) < max(x) AND skew_value > 0.75"""
