"""Row-level validation rules and derived fields for house records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from pricewright.functions.numeric import (
    INFINITY,
    clip_at_zero,
    finite_or_null,
    non_negative_or_null,
)
from pricewright.functions.sql import chain, literal
from pricewright.houses.schema import (
    CODE_COLUMNS,
    EXTRAS,
    ORDINAL_COLUMNS,
    MEASURE_COLUMNS,
    MEASURE_AND_YEAR_COLUMNS,
    OPTIONAL_ORDINAL_COLUMNS,
    PRICE,
)
from pricewright.operators.columns import require_columns, with_expressions
from pricewright.operators.recode import RankMaps, rank_of

IS_PRICED = f"({PRICE} > 0 AND {PRICE} < {INFINITY})"
EXTRAS_OR_ZERO = f"coalesce({non_negative_or_null(EXTRAS)}, 0D)"

# Price per square foot, from raw values for outlier detection and from validated values for the price indices.
PRICE_PER_SQF = finite_or_null(
    f"try_divide({PRICE}, {finite_or_null('total_bsmt_sf + gr_liv_area')})"
)
VALID_PRICE_PER_SQF = f"try_divide(IF({IS_PRICED}, {PRICE}, NULL), {non_negative_or_null('total_bsmt_sf')} + {non_negative_or_null('gr_liv_area')})"

MONTHS_PER_SEASON = 4

# Expressions for a sale's period within the year, keyed by time index grain.
PERIODS = {
    "season": f"floor({non_negative_or_null('mo_sold')} / {MONTHS_PER_SEASON})",
    "month": f"floor({non_negative_or_null('mo_sold')})",
}

# Columns where null means the house lacks the attribute (e.g. no garage).
ZERO_FILL_COLUMNS = (
    "lot_frontage",
    "garage_area",
    "garage_cars",
    "garage_yr_blt",
    *OPTIONAL_ORDINAL_COLUMNS,
)
NO_GARAGE = "0"


def _age(year_column: str) -> str:
    return clip_at_zero(f"double({{yr_sold}} - {{{year_column}}})")


# In the derived field templates, a name in braces is a placeholder for the cleaned column.
_TOTAL_SQF = "({total_bsmt_sf} + {gr_liv_area})"
_GARAGE_AGE_INVERSE = f"(1D / (1D + {_age('garage_yr_blt')}))"

AMOUNTS = {
    "total_sqf": finite_or_null(_TOTAL_SQF),
    "sqf_per_room": finite_or_null(f"try_divide({_TOTAL_SQF}, {{tot_rms_abv_grd}})"),
    "house_age": _age("year_built"),
    "remodel_age": _age("year_remod_add"),
    "garage_age_inv": _GARAGE_AGE_INVERSE,
    "garage_idx": _GARAGE_AGE_INVERSE + " * {garage_finish} * {garage_cars}",
    "prch_sq": chain(
        "+",
        [f"coalesce({{{name}}}, 0D)" for name in MEASURE_COLUMNS if "porch" in name],
    ),
}
FLAGS = {
    "new_house": "(abs({yr_sold} - {year_built}) < 2) IS TRUE",
    "summer_sale": "({mo_sold} IN (4, 5, 6, 7, 8)) IS TRUE",
    "large_house": f"({_TOTAL_SQF} > 4000) IS TRUE",
    "has_pool": "({pool_area} > 0) IS TRUE",
}
DERIVED_FIELDS = {**AMOUNTS, "season": PERIODS["season"], **FLAGS}

CLEANED_COLUMNS = (
    *MEASURE_AND_YEAR_COLUMNS,
    *CODE_COLUMNS,
    *ORDINAL_COLUMNS,
    "garage_type",
)


def build_field_expressions(rank_maps: RankMaps) -> dict[str, str]:
    """Build all cleaned and derived field expressions from the raw columns, so they run in a single projection.

    Cleaning sets negative and non-finite numbers to null, encodes ordinal columns as ranks, and fills
    nulls with 0 where they mean the attribute is absent. A null input or division by zero makes an
    amount null and a flag false.
    """
    cleaned = {
        name: non_negative_or_null(name)
        for name in (*MEASURE_AND_YEAR_COLUMNS, *CODE_COLUMNS)
    }
    cleaned |= {
        name: rank_of(name, rank_maps.get(name, {})) for name in ORDINAL_COLUMNS
    }
    cleaned |= {name: f"coalesce({cleaned[name]}, 0)" for name in ZERO_FILL_COLUMNS}
    cleaned |= {"garage_type": f"coalesce(garage_type, '{NO_GARAGE}')"}
    return cleaned | {
        name: template.format(**cleaned) for name, template in DERIVED_FIELDS.items()
    }


def derive_fields(
    houses: DataFrame,
    rank_maps: RankMaps,
    fill_values: Mapping[str, float] | None = None,
) -> DataFrame:
    """Clean house records and add derived fields. Columns in ``fill_values`` are cast to double and imputed."""
    require_columns(houses, CLEANED_COLUMNS)
    expressions = build_field_expressions(rank_maps)
    for name, fill_value in (fill_values or {}).items():
        expressions[name] = (
            f"coalesce(double({expressions.get(name, name)}), {literal(fill_value)})"
        )
    return with_expressions(houses, expressions)
