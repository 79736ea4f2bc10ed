"""DuckDB reference queries for the plans in ``ingestion`` that do not require a model."""

from pricewright.plans.common_sql import (
    CLASSIFIED_LINES,
    COLUMN_TYPES,
    DECIMAL_NUMBER,
    LATEST_RECORDS,
    WHOLE_NUMBER,
    expand_template,
    price_index,
)

VALIDATE_SALE_FILES = f"""
SELECT file_name, outcome, count(*) AS n_lines, min(line_id) AS first_line_id FROM {CLASSIFIED_LINES} GROUP BY ALL"""

INFER_FILE_SCHEMA = f"""
SELECT file_name, column_name,
    CASE WHEN bool_and(coalesce(regexp_full_match(field, '{WHOLE_NUMBER}'), false)) THEN 'bigint'
        WHEN bool_and(coalesce(regexp_full_match(field, '{DECIMAL_NUMBER}'), true)) THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(*) - count(field) AS n_missing
FROM (SELECT file_name, unnest([{expand_template("'@'", COLUMN_TYPES)}]) AS column_name, unnest(f) AS field
    FROM {CLASSIFIED_LINES} WHERE outcome IN ('no_id', 'bad_number', 'record'))
GROUP BY file_name, column_name"""

_MERGED = f"""
latest AS MATERIALIZED {LATEST_RECORDS},
merged AS (
    SELECT *, 'kept' AS merge_action FROM house_train ANTI JOIN latest USING (house_id)
    UNION ALL BY NAME
    SELECT *, if(house_id IN (SELECT house_id FROM house_train), 'updated', 'inserted') AS merge_action FROM latest)"""

MERGE_SALE_DELIVERIES = f"""
WITH {_MERGED} SELECT house_id, merge_action, line_id, neighborhood, gr_liv_area, sale_price FROM merged"""

REFRESH_PRICE_INDEX = f"""
WITH {_MERGED}
SELECT neighborhood, coalesce(before.n_sales, 0) AS old_sales, coalesce(after.n_sales, 0) AS new_sales,
    before.price_index AS old_index, after.price_index AS new_index
FROM {price_index("house_train", ["neighborhood"])} AS before
FULL JOIN {price_index("merged", ["neighborhood"])} AS after USING (neighborhood)"""

EXPORT_PREDICTIONS_VERSIONED = """
SELECT unnest(['output.csv', 'output v_01.csv', 'output v_02.csv']) AS export_name, house_id,
    unnest([earliest, latest, latest]) AS sale_price
FROM (
    SELECT house_id, first(estimate ORDER BY estimated_at, estimate_id) AS earliest,
        last(estimate ORDER BY estimated_at, estimate_id) AS latest
    FROM price_estimates WHERE house_id IS NOT NULL AND isfinite(estimate) GROUP BY house_id)"""

READ_IMAGE_VECTORS = """
SELECT image_id, (count(*) FILTER (pixel != 0))::INT AS n_lit, sum(pixel)::BIGINT AS pixel_sum,
    sum(pixel * place)::BIGINT AS position_sum
FROM (
    SELECT image_id, unnest(range(785)) AS place, try_cast(unnest(string_split(line_text, ',')) AS INT) AS pixel
    FROM image_lines
    WHERE regexp_full_match(line_text, '[0-9]{1,3}(,[0-9]{1,3})*') AND len(string_split(line_text, ',')) = 785)
WHERE place > 0 GROUP BY image_id"""

PREPARE_TOKEN_DATASET = """
SELECT list_id,
    if(row_number() OVER (ORDER BY source_set != 'train', list_id) <= count(*) OVER () // 5, 'validation', 'training')
        AS split_name,
    liked::DOUBLE AS label_value, len(ids)::INT AS n_active, coalesce(array_to_string(ids, ','), '') AS active_ids
FROM (
    SELECT *, list_sort(list_distinct([id FOR id IN coalesce(token_ids, []) IF id BETWEEN 0 AND 9999])) AS ids
    FROM token_lists)"""
