"""Column groups and schemas for house sales, in table order."""

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

KEY = "house_id"
PRICE = "sale_price"
# Value of miscellaneous features, such as a shed, that are included in the sale price.
EXTRAS = "misc_val"
# The part of a predicted price that is known in advance rather than modelled.
OFFSET = "offset_value"

AREA_COLUMNS = (
    "first_flr_sf",
    "second_flr_sf",
    "low_qual_fin_sf",
    "gr_liv_area",
    "bsmt_fin_sf1",
    "bsmt_fin_sf2",
    "bsmt_unf_sf",
    "total_bsmt_sf",
    "lot_area",
    "lot_frontage",
    "mas_vnr_area",
    "garage_area",
    "wood_deck_sf",
    "open_porch_sf",
    "enclosed_porch",
    "three_ssn_porch",
    "screen_porch",
    "pool_area",
)
COUNT_COLUMNS = (
    "garage_cars",
    "bedroom_abv_gr",
    "kitchen_abv_gr",
    "tot_rms_abv_grd",
    "full_bath",
    "half_bath",
    "bsmt_full_bath",
    "bsmt_half_bath",
    "fireplaces",
)
MEASURE_COLUMNS = (
    *AREA_COLUMNS,
    *COUNT_COLUMNS,
    "overall_qual",
    "overall_cond",
    "mo_sold",
    EXTRAS,
)
YEAR_COLUMNS = ("year_built", "year_remod_add", "garage_yr_blt")
MEASURE_AND_YEAR_COLUMNS = (*MEASURE_COLUMNS, *YEAR_COLUMNS)

# Categorical columns stored as numeric codes.
CODE_COLUMNS = ("ms_sub_class", "yr_sold")

# Ordinal string columns. In the optional ones, a missing value means the house lacks that amenity.
REQUIRED_ORDINAL_COLUMNS = (
    "exter_qual",
    "exter_cond",
    "bsmt_qual",
    "bsmt_cond",
    "bsmt_exposure",
    "bsmt_fin_type1",
    "bsmt_fin_type2",
    "heating_qc",
    "central_air",
    "kitchen_qual",
    "functional",
    "paved_drive",
)
OPTIONAL_ORDINAL_COLUMNS = (
    "garage_finish",
    "garage_qual",
    "garage_cond",
    "pool_qc",
    "fence",
    "fireplace_qu",
    "utilities",
    "mas_vnr_type",
)
ORDINAL_COLUMNS = (*REQUIRED_ORDINAL_COLUMNS, *OPTIONAL_ORDINAL_COLUMNS)

# Unordered categorical string columns.
NOMINAL_COLUMNS = (
    "neighborhood",
    "ms_zoning",
    "street",
    "alley",
    "lot_shape",
    "land_contour",
    "lot_config",
    "land_slope",
    "condition1",
    "condition2",
    "bldg_type",
    "house_style",
    "roof_style",
    "roof_matl",
    "exterior1st",
    "exterior2nd",
    "foundation",
    "heating",
    "electrical",
    "garage_type",
    "misc_feature",
    "sale_type",
    "sale_condition",
)

# The columns most strongly correlated with the sale price.
MAIN_PREDICTORS = (
    "overall_qual",
    "gr_liv_area",
    "garage_cars",
    "garage_area",
    "garage_yr_blt",
    "total_bsmt_sf",
    "first_flr_sf",
    "full_bath",
    "tot_rms_abv_grd",
    "year_built",
    "year_remod_add",
)

# Warranty-deed sales and sales of newly built houses.
ORDINARY_SALE_TYPES = ("WD", "New")

HOUSE_SCHEMA = StructType(
    [
        StructField(KEY, LongType()),
        *(StructField(name, DoubleType()) for name in MEASURE_COLUMNS),
        *(StructField(name, LongType()) for name in (*YEAR_COLUMNS, *CODE_COLUMNS)),
        *(
            StructField(name, StringType())
            for name in (*ORDINAL_COLUMNS, *NOMINAL_COLUMNS)
        ),
    ]
)
SALE_SCHEMA = StructType([*HOUSE_SCHEMA.fields, StructField(PRICE, DoubleType())])

# Assessor CSV headers that differ from the schema's column names by more than case and underscores.
HEADER_ALIASES = {
    "Id": KEY,
    "1stFlrSF": "first_flr_sf",
    "2ndFlrSF": "second_flr_sf",
    "3SsnPorch": "three_ssn_porch",
}

# Default value-to-rank mappings for the ordinal columns, used when the caller supplies none.
_QUALITY_RANKS = {"Po": 1, "Fa": 2, "TA": 2, "Gd": 3, "Ex": 3}
_BASEMENT_FINISH_RANKS = {"Unf": 1, "LwQ": 1, "Rec": 2, "BLQ": 2, "ALQ": 3, "GLQ": 3}
DEFAULT_RANK_MAPS = {
    "exter_qual": _QUALITY_RANKS,
    "exter_cond": _QUALITY_RANKS,
    "bsmt_qual": _QUALITY_RANKS,
    "bsmt_cond": _QUALITY_RANKS,
    "bsmt_exposure": {"No": 1, "Mn": 2, "Av": 3, "Gd": 4},
    "bsmt_fin_type1": _BASEMENT_FINISH_RANKS,
    "bsmt_fin_type2": _BASEMENT_FINISH_RANKS,
    "heating_qc": _QUALITY_RANKS,
    "central_air": {"N": 0, "Y": 1},
    "kitchen_qual": _QUALITY_RANKS,
    "functional": {
        "Sal": 0,
        "Sev": 1,
        "Maj2": 2,
        "Maj1": 3,
        "Mod": 4,
        "Min2": 5,
        "Min1": 6,
        "Typ": 7,
    },
    "paved_drive": {"N": 0, "P": 1, "Y": 2},
    "garage_finish": {"Unf": 2, "RFn": 3, "Fin": 4},
    "garage_qual": _QUALITY_RANKS,
    "garage_cond": _QUALITY_RANKS,
    "pool_qc": _QUALITY_RANKS,
    "fence": {"MnWw": 2, "GdWo": 3, "MnPrv": 4, "GdPrv": 5},
    "fireplace_qu": _QUALITY_RANKS,
    "utilities": {"ELO": 1, "NoSeWa": 2, "NoSewr": 3, "AllPub": 4},
    "mas_vnr_type": {"None": 0, "CBlock": 0, "BrkCmn": 2, "BrkFace": 5, "Stone": 8},
}
