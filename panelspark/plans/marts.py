"""Staging and the three report tables (marts).

Each builder is a lazy ``DataFrame -> DataFrame`` function: nothing runs until the
caller writes or collects. All GDP arithmetic is in 64-bit integers with ANSI mode
on, so an overflow raises instead of wrapping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions import (
    RECODED_COUNTRY_FROM,
    RECODED_COUNTRY_TO,
    double_product,
    recode_value,
    round_half_away,
    scaled_product,
    to_int64,
    year_to_date,
)
from panelspark.operators.panel import (
    densify,
    fill_forward,
    fill_linear,
    known_cells,
    nearest_known_bounds,
    share_of_total,
)

FIRST_YEAR, LAST_YEAR = 1, 2024  # the calendar the marts accept
SHARE_FROM_YEAR = 1960  # first year of the share mart


def stage(raw: DataFrame) -> DataFrame:
    """Staging: rename, recode one country name, round measures; drops no rows."""
    return raw.select(
        F.col("countrycode").alias("country_code"),
        recode_value("country", RECODED_COUNTRY_FROM, RECODED_COUNTRY_TO).alias("country"),
        F.col("region"),
        F.col("year").cast("long").alias("year"),
        to_int64("gdppc").alias("gdp_per_capita"),
        to_int64("pop").alias("population"),
    )


def in_calendar(staged: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    return staged.where(F.col("year").between(first, last))


def complete(staged: DataFrame) -> DataFrame:
    """Rows carrying both measures."""
    return staged.where(F.col("gdp_per_capita").isNotNull() & F.col("population").isNotNull())


def gdp_long():
    return scaled_product("gdp_per_capita", "population")


def region_gdp_cells(staged: DataFrame) -> DataFrame:
    """(region, year, known) where known sums complete rows' GDP, NULL when the cell has none."""
    both = F.col("gdp_per_capita").isNotNull() & F.col("population").isNotNull()
    return known_cells(in_calendar(staged), "region", "year", gdp_long(), both, "known")


def densify_region_year(staged: DataFrame) -> DataFrame:
    """Region x year grid of summed GDP, NULL where no complete row was reported."""
    dense = densify(region_gdp_cells(staged), "region", "year", "known")
    return dense.select(year_to_date("year").alias("year"), "region", F.col("known").alias("gdp"))


def regional_gdp_growth(staged: DataFrame, fill: str = "forward") -> DataFrame:
    """Dense yearly GDP level per region with gaps filled; zero before the first and after the last value.

    ``fill="forward"`` carries the last known total across a gap; ``fill="linear"``
    draws a straight line between the nearest known years on each side.
    """
    dense = densify(region_gdp_cells(staged), "region", "year", "known")
    if fill == "forward":
        filled = fill_forward(dense, "region", "year", "known", out="gdp")
    elif fill == "linear":
        filled = fill_linear(dense, "region", "year", "known", out="gdp")
    else:
        raise ValueError(f"unknown fill mode {fill!r}")
    return filled.select(year_to_date("year").alias("year"), "region", F.col("gdp").cast("double").alias("gdp"))


def regional_gdp_share(staged: DataFrame, start: int = SHARE_FROM_YEAR) -> DataFrame:
    """Each region's GDP, world GDP and percentage share per year from ``start``."""
    rows = complete(in_calendar(staged, start, LAST_YEAR))
    cells = rows.groupBy("region", "year").agg(F.sum(gdp_long()).alias("gdp"))
    shared = share_of_total(cells, ["year"], "gdp", "world_gdp", "gdp_share")
    return shared.select("region", year_to_date("year").alias("year"), "gdp", "world_gdp", "gdp_share")


def gdp_bubble_map(staged: DataFrame) -> DataFrame:
    """Per-country, per-year total GDP of complete rows, for a bubble map.

    Keeps the quirk of joining each row to its code's per-name summary: a code
    with k distinct names (NULL counting as one) has each row output k times, and
    rows without a code are dropped. k comes from a partial aggregation (one row
    per code and name), and only the few codes with k above 1 are joined; adaptive
    execution broadcasts them when their measured size is small.
    """
    rows = complete(in_calendar(staged)).where(F.col("country_code").isNotNull())
    names = (
        rows.select("country_code", "country").distinct()
        .groupBy("country_code").agg(F.count(F.lit(1)).alias("_k"))
        .where("_k > 1")
    )
    return (
        rows.join(names, "country_code", "left")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.coalesce("_k", F.lit(1)).cast("int"))))
        .select(
            "country_code",
            "country",
            "region",
            year_to_date("year").alias("year"),
            "gdp_per_capita",
            "population",
            round_half_away(double_product("gdp_per_capita", "population"), 0).alias("gdp"),
        )
    )


def country_peak_gdp(staged: DataFrame) -> DataFrame:
    """Peak total GDP per (code, name) over complete rows, any year; non-finite products ignored."""
    return complete(staged).groupBy("country_code", "country").agg(
        F.max(double_product("gdp_per_capita", "population")).alias("peak_gdp")
    )


def regional_gdp_nearest_bounds(staged: DataFrame) -> DataFrame:
    """For each region-year cell, the nearest known GDP and its year at or before and at or after."""
    dense = densify(region_gdp_cells(staged), "region", "year", "known")
    b = nearest_known_bounds(dense, "region", "year", "known")
    return b.select(
        year_to_date("year").alias("year"),
        "region",
        year_to_date("prev_period").alias("prev_year"),
        F.col("prev_value").alias("prev_gdp"),
        year_to_date("next_period").alias("next_year"),
        F.col("next_value").alias("next_gdp"),
    )
