"""Column-level helpers: rounding, casting, dates and GDP arithmetic."""

from panelspark.functions.columns import (
    POPULATION_UNIT,
    RECODED_COUNTRY_FROM,
    RECODED_COUNTRY_TO,
    double_product,
    finite_or_null,
    format_year,
    full_match,
    has_fraction,
    is_finite,
    lerp,
    percent_of,
    recode_value,
    round_half_away,
    scaled_product,
    to_int64,
    year_diff,
    year_to_date,
)

__all__ = [
    "POPULATION_UNIT",
    "RECODED_COUNTRY_FROM",
    "RECODED_COUNTRY_TO",
    "double_product",
    "finite_or_null",
    "format_year",
    "full_match",
    "has_fraction",
    "is_finite",
    "lerp",
    "percent_of",
    "recode_value",
    "round_half_away",
    "scaled_product",
    "to_int64",
    "year_diff",
    "year_to_date",
]
