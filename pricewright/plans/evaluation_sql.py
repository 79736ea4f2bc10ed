"""DuckDB reference queries for the plans in ``evaluation`` that do not require a model."""

from pricewright.plans.common_sql import PRICED_SALES, finite_non_negative

ESTIMATE_ERRORS = f"""
SELECT estimator, count(usable - sale_price) AS n_pairs, count(*) - n_pairs AS n_skipped,
    sqrt(avg((usable - sale_price) ^ 2)) AS rmse, sqrt(avg((ln(1 + usable) - ln(1 + sale_price)) ^ 2)) AS rmsle
FROM (SELECT DISTINCT *, {finite_non_negative("estimate")} AS usable FROM price_estimates) LEFT JOIN {PRICED_SALES} USING (house_id)
GROUP BY estimator"""

WORST_ESTIMATES = f"""
SELECT estimator,
    (row_number() OVER (PARTITION BY estimator ORDER BY abs(estimate - sale_price) DESC, estimate_id))::INT AS rank_no,
    estimate_id, house_id, estimate, sale_price, abs(estimate - sale_price) AS abs_error
FROM (SELECT DISTINCT * FROM price_estimates WHERE isfinite(estimate)) JOIN {PRICED_SALES} USING (house_id)
QUALIFY rank_no <= 20"""

ATTACH_ESTIMATES = """
SELECT house_id,
    CASE WHEN latest.house_id IS NULL THEN 'sale_only' WHEN house_train.house_id IS NULL THEN 'estimate_only'
        ELSE 'both' END AS found_in,
    sale_price, estimator, estimate
FROM house_train FULL JOIN (
    FROM price_estimates WHERE house_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY house_id ORDER BY estimated_at DESC, estimate_id DESC) = 1
) latest USING (house_id)"""
