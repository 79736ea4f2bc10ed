"""DuckDB SQL fragments shared by the ``*_sql`` modules, independent of the Spark expressions they validate."""

from collections.abc import Iterable, Sequence

from pricewright.houses.schema import (
    CODE_COLUMNS,
    ORDINAL_COLUMNS,
    MEASURE_COLUMNS,
    MEASURE_AND_YEAR_COLUMNS,
    NOMINAL_COLUMNS,
    OPTIONAL_ORDINAL_COLUMNS,
    REQUIRED_ORDINAL_COLUMNS,
    SALE_SCHEMA,
)

COLUMN_TYPES = {field.name: field.dataType.simpleString() for field in SALE_SCHEMA}
NUMERIC_COLUMNS = (*MEASURE_AND_YEAR_COLUMNS, *CODE_COLUMNS, "sale_price")


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def finite(expr: str) -> str:
    return f"(CASE WHEN isfinite(({expr})::DOUBLE) THEN ({expr})::DOUBLE END)"


def finite_non_negative(expr: str) -> str:
    return f"(CASE WHEN isfinite({expr}::DOUBLE) AND {expr} >= 0 THEN {expr} END)"


def cells(
    table: str,
    columns: Sequence[str],
    value_type: str = "DOUBLE",
    keep: str = "house_id",
) -> str:
    """Build a subquery that unpivots ``columns`` to ``column_no``, ``column_name`` and ``x``, retaining ``keep``."""
    return f"""(SELECT {keep}, unnest(range({len(columns)})) AS column_no,
        unnest([{expand_template("'@'", columns)}]) AS column_name,
        unnest([{expand_template(f"@::{value_type}", columns)}]) AS x FROM {table})"""


def finite_cells(table: str, columns: Sequence[str]) -> str:
    return f"(FROM {cells(table, columns)} WHERE isfinite(x))"


def gaps(table: str, columns: Sequence[str]) -> str:
    """Build a subquery that unpivots ``columns`` to ``column_name`` and an ``is_missing`` (null or NaN) flag."""
    missing_checks = [
        f"{name} IS NULL"
        + (f" OR isnan({name})" if COLUMN_TYPES[name] == "double" else "")
        for name in columns
    ]
    return f"""(SELECT unnest([{expand_template("'@'", columns)}]) AS column_name,
        unnest([{", ".join(missing_checks)}]) AS is_missing FROM {table})"""


def price_index(table: str, keys: Sequence[str]) -> str:
    return f"""(SELECT {expand_template("@", keys)}, count(*) AS n_sales,
        avg(sale_price / (total_bsmt_sf + gr_liv_area)) AS mean_ratio,
        mean_ratio / avg(mean_ratio) OVER () AS price_index
    FROM {table}
    WHERE {expand_template("@ IS NOT NULL", keys, " AND ")} AND isfinite(sale_price) AND sale_price > 0
        AND {finite_non_negative("total_bsmt_sf")} + {finite_non_negative("gr_liv_area")} > 0
    GROUP BY {expand_template("@", keys)})"""


def with_period(table: str, months_per_period: int) -> str:
    return f"""(SELECT * REPLACE ({finite_non_negative("yr_sold")} AS yr_sold),
        floor({finite_non_negative("mo_sold")} / {months_per_period})::BIGINT AS period_no FROM {table})"""


def apply_form(transform_expr: str, operand: str) -> str:
    """Build SQL applying the transform named by ``transform_expr`` to the row ``operand``.

    The row must have ``x``, ``mean``, ``std``, ``low`` and ``high`` columns.
    """
    return f"""(CASE {transform_expr} WHEN 'plain' THEN @.x WHEN 'log' THEN ln(1 + @.x) WHEN 'inverse' THEN 1 / (1 + @.x)
        WHEN 'root' THEN sqrt(@.x) WHEN 'quadratic' THEN @.x * @.x WHEN 'cubic' THEN @.x * @.x * @.x
        WHEN 'normal' THEN if(@.low = @.high, @.x - @.low, (@.x - @.mean) / @.std)
        WHEN 'scale01' THEN (@.x - @.low) / if(@.low = @.high, 1, @.high - @.low) END)""".replace(
        "@", operand
    )


TRAIN_AND_SCORE = """(SELECT 'train' AS dataset, * FROM house_train
    UNION ALL BY NAME SELECT 'score' AS dataset, * FROM house_score)"""
PRICED_SALES = "(FROM house_train WHERE isfinite(sale_price) AND sale_price > 0)"
RANK = "(SELECT grade_rank FROM rank_maps WHERE column_name = '@' AND grade_code = @)"
SCALING_AGGREGATES = (
    "avg(x) AS mean, stddev_pop(x) AS std, min(x) AS low, max(x) AS high"
)
RAW_RATIO = finite(f"sale_price / nullif({finite('total_bsmt_sf + gr_liv_area')}, 0)")

TRIMMED_SALES = f"""(FROM (
        SELECT *, {RAW_RATIO} AS price_per_sqf FROM house_train WHERE isfinite(sale_price)
        QUALIFY abs(sale_price - avg(sale_price) OVER ()) <= 3.5 * stddev_samp(sale_price) OVER ())
    QUALIFY abs(price_per_sqf - avg(price_per_sqf) OVER ()) <= 3.5 * stddev_samp(price_per_sqf) OVER ())"""

_ZERO_FILLED = ("lot_frontage", "garage_area", "garage_cars", "garage_yr_blt")
AMOUNTS = (
    "total_sqf",
    "sqf_per_room",
    "house_age",
    "remodel_age",
    "garage_age_inv",
    "garage_idx",
    "prch_sq",
    "neighborhood_index",
    "time_index",
)
FLAGS = ("new_house", "summer_sale", "large_house", "has_pool")


def with_derived_features(table: str) -> str:
    """Build a subquery that cleans the input columns and adds the 12 derived features."""
    return f"""(SELECT *, total_bsmt_sf + gr_liv_area AS total_sqf,
        total_sqf / nullif(tot_rms_abv_grd, 0) AS sqf_per_room,
        if(yr_sold < year_built, 0, yr_sold - year_built)::DOUBLE AS house_age,
        if(yr_sold < year_remod_add, 0, yr_sold - year_remod_add)::DOUBLE AS remodel_age,
        1 / (1 + if(yr_sold < garage_yr_blt, 0, yr_sold - garage_yr_blt)) AS garage_age_inv,
        garage_age_inv * garage_finish * garage_cars AS garage_idx,
        coalesce(open_porch_sf, 0) + coalesce(enclosed_porch, 0)
            + coalesce(three_ssn_porch, 0) + coalesce(screen_porch, 0) AS prch_sq,
        floor(mo_sold / 4)::BIGINT AS season,
        coalesce(abs(yr_sold - year_built) < 2, false) AS new_house,
        coalesce(mo_sold IN (4, 5, 6, 7, 8), false) AS summer_sale,
        coalesce(total_sqf > 4000, false) AS large_house,
        coalesce(pool_area > 0, false) AS has_pool
    FROM (SELECT * REPLACE (
        {expand_template(f"{finite_non_negative('@')} AS @", [name for name in (*MEASURE_AND_YEAR_COLUMNS, *CODE_COLUMNS) if name not in _ZERO_FILLED])},
        {expand_template(f"coalesce({finite_non_negative('@')}, 0) AS @", _ZERO_FILLED)},
        {expand_template(f"{RANK} AS @", REQUIRED_ORDINAL_COLUMNS)},
        {expand_template(f"coalesce({RANK}, 0) AS @", OPTIONAL_ORDINAL_COLUMNS)},
        coalesce(garage_type, '0') AS garage_type) FROM {table}))"""


# CTEs with the imputed ``numbers`` and the ``categories`` of all scoring rows and training rows with a valid price.
PREPARED_CELLS = f"""
fields AS MATERIALIZED (
    SELECT houses.*, by_place.price_index AS neighborhood_index, by_time.price_index AS time_index
    FROM {with_derived_features(TRAIN_AND_SCORE)} houses
    LEFT JOIN {price_index("house_train", ["neighborhood"])} by_place USING (neighborhood)
    LEFT JOIN {price_index(with_period("house_train", 4), ["yr_sold", "period_no"])} by_time
        ON by_time.yr_sold = houses.yr_sold AND by_time.period_no = houses.season
    WHERE dataset = 'score' OR (isfinite(sale_price) AND sale_price > 0)),
unfilled AS MATERIALIZED {cells("fields", [*MEASURE_COLUMNS, *AMOUNTS, *ORDINAL_COLUMNS, *FLAGS], keep="dataset, house_id")},
numbers AS MATERIALIZED (
    SELECT dataset, house_id, column_name, coalesce(x, fill) AS x FROM unfilled
    JOIN (SELECT column_name, median(x) AS fill FROM unfilled WHERE dataset = 'train' GROUP BY 1) USING (column_name)),
categories AS MATERIALIZED {cells("fields", [*CODE_COLUMNS, *NOMINAL_COLUMNS, "season"], "VARCHAR", "dataset, house_id")}"""

_FIELD = '"(?:[^"]|"")*"|[^",]*'
WHOLE_NUMBER = "[+-]?[0-9]{1,18}"
DECIMAL_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_NUMBER_CHECKS = [
    f"coalesce(regexp_full_match(f[{position}], '{WHOLE_NUMBER if dtype == 'bigint' else DECIMAL_NUMBER}'), true)"
    for position, dtype in enumerate(COLUMN_TYPES.values(), start=1)
    if dtype != "string"
]
_TYPED_FIELDS = [
    f"try_cast(f[{i}] AS {dtype}) AS {name}"
    for i, (name, dtype) in enumerate(COLUMN_TYPES.items(), 1)
]

# Raw CSV lines with their parsed fields (``f``) and validation status (``outcome``).
CLASSIFIED_LINES = f"""(SELECT *, CASE
        WHEN starts_with(line_text, 'house_id,') THEN 'header'
        WHEN line_text = '' THEN 'empty'
        WHEN NOT regexp_full_match(line_text || ',', '(({_FIELD}),)*') OR len(f) != 81 THEN 'bad_shape'
        WHEN f[1] IS NULL THEN 'no_id'
        WHEN {" AND ".join(_NUMBER_CHECKS)} THEN 'record'
        ELSE 'bad_number' END AS outcome
    FROM (SELECT *,
        [if(raw[1] = '"', replace(raw[2:-2], '""', '"'), raw)
            FOR raw IN regexp_extract_all(line_text || ',', '({_FIELD}),', 1)] AS texts,
        [if(t IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NaN', 'nan', 'NULL', 'null'), NULL, t) FOR t IN texts] AS f
    FROM sale_file_lines))"""

LATEST_RECORDS = f"""(SELECT *, count(*) OVER (PARTITION BY house_id) AS n_versions
    FROM (SELECT line_id, delivered_at, {", ".join(_TYPED_FIELDS)} FROM {CLASSIFIED_LINES} WHERE outcome = 'record')
    QUALIFY row_number() OVER (PARTITION BY house_id ORDER BY delivered_at DESC, line_id DESC) = 1)"""
