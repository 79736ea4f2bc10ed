"""DuckDB reference queries for the output of the jobs in ``streams`` after all input is processed."""

from pricewright.houses.schema import MEASURE_COLUMNS
from pricewright.plans.common_sql import (
    LATEST_RECORDS,
    PRICED_SALES,
    cells,
    finite,
    price_index,
)

STREAM_UPSERT_SALE_FILES = f"""
SELECT house_id, n_versions, line_id, neighborhood, gr_liv_area, sale_price FROM {LATEST_RECORDS}"""

STREAM_PRICE_INDEX = (
    f"SELECT * FROM {price_index('house_train', ['neighborhood', 'yr_sold'])}"
)

STREAM_ESTIMATE_ERRORS = f"""
SELECT estimator, strftime(estimated_at, '%Y-%m') AS estimate_month, count(*) AS n_pairs,
    sqrt(avg((ln(1 + estimate) - ln(1 + sale_price)) ^ 2)) AS rmsle
FROM (SELECT DISTINCT * FROM price_estimates WHERE isfinite(estimate) AND estimate >= 0) JOIN {PRICED_SALES} USING (house_id)
GROUP BY 1, 2"""

STREAM_SCALER_STATISTICS = f"""
SELECT column_name, count(*) - count(x) AS n_missing, count(x) AS n_values, avg(x) AS mean_value,
    stddev_pop(x) AS std_value, min(x) AS min_value, max(x) AS max_value
FROM (SELECT column_name, {finite("x")} AS x FROM {cells("house_train", MEASURE_COLUMNS)}) GROUP BY column_name"""
