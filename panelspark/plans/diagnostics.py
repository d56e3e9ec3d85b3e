"""Detail views behind the checks, coverage reports and derived panel series.

Every function takes staged (or raw) rows and returns a lazy ``DataFrame``.
Grouped work aggregates partially on the map side before shuffling, so a key
holding a large share of the rows is combined where it is read.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from panelspark.functions import full_match, has_fraction, round_half_away, year_to_date
from panelspark.operators.panel import (
    dealt_by,
    densify,
    fill_forward,
    filled_series,
    known_cells,
    share_of_total,
    year_spine,
)
from panelspark.plans.marts import (
    LAST_YEAR,
    SHARE_FROM_YEAR,
    complete,
    gdp_long,
    in_calendar,
)

def both_measures():
    """True where a staged row carries both GDP per capita and population."""
    return F.col("gdp_per_capita").isNotNull() & F.col("population").isNotNull()

CODE_PATTERN = "[A-Z]{3}"  # a country code is exactly three ASCII capitals


# --- checks in detail -------------------------------------------------------


def code_name_conflicts(staged: DataFrame) -> DataFrame:
    """Codes holding more than one distinct name or region, with the sorted values."""
    parts = []
    for column in ("country", "region"):
        g = staged.groupBy("country_code").agg(F.array_sort(F.collect_set(column)).alias("value_list"))
        parts.append(
            g.where(F.size("value_list") > 1).select(
                "country_code",
                F.lit(column).alias("column_name"),
                F.size("value_list").cast("long").alias("distinct_values"),
                "value_list",
            )
        )
    return parts[0].unionByName(parts[1])


def year_row_counts(staged: DataFrame) -> DataFrame:
    """Rows and distinct entities per year (NULL year one group)."""
    return staged.groupBy("year").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("country_code").alias("entities"))


def balanced_panel_status(staged: DataFrame) -> DataFrame:
    """One row: how many year groups, how many distinct group sizes, their spread, and the verdict."""
    sizes = staged.groupBy("year").count()
    return sizes.agg(
        F.count(F.lit(1)).alias("year_groups"),
        F.count_distinct("count").alias("distinct_sizes"),
        F.min("count").alias("min_rows"),
        F.max("count").alias("max_rows"),
    ).select(
        "year_groups", "distinct_sizes", "min_rows", "max_rows",
        F.when(F.col("distinct_sizes") == 1, 0).otherwise(1).cast("long").alias("violations"),
        (F.col("distinct_sizes") == 1).alias("passed"),
    )


def share_year_totals(share: DataFrame) -> DataFrame:
    """Per share-mart year: regions, total of shares rounded to one place, and whether it is 99 to 101."""
    t = share.groupBy("year").agg(
        F.count(F.lit(1)).alias("regions"), round_half_away(F.sum("gdp_share"), 1).alias("total_share"))
    return t.select("year", "regions", "total_share",
                    F.col("total_share").between(99, 101).alias("in_range"))


def share_sum_violations(share: DataFrame) -> DataFrame:
    """Share-mart years whose shares total NULL or lie outside 99 to 101."""
    t = share_year_totals(share)
    return t.where(~F.coalesce(F.col("in_range"), F.lit(False))).select(
        "year", F.col("total_share").alias("share_total"), "regions")


def duplicate_staging_keys(staged: DataFrame) -> DataFrame:
    """(code, year) keys with more than one row and how many distinct versions they hold."""
    version = F.struct("country", "region", "gdp_per_capita", "population")
    return dealt_by(staged, "country_code", "year").groupBy("country_code", "year").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct(version).alias("distinct_versions")
    ).where(F.col("row_count") > 1)


def code_pattern_violations(staged: DataFrame) -> DataFrame:
    """Non-NULL codes that are not exactly three capitals A to Z, with their row counts."""
    bad = staged.where(F.col("country_code").isNotNull() & ~full_match("country_code", CODE_PATTERN))
    return bad.groupBy("country_code").agg(F.count(F.lit(1)).alias("rows"))


def fractional_measures_by_run(raw: DataFrame) -> DataFrame:
    """Per run: rows, and rows whose pop or gdppc rounding to an integer would change."""
    return raw.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(has_fraction("pop")).alias("fractional_pop"),
        F.count_if(has_fraction("gdppc")).alias("fractional_gdppc"),
    )


def bubble_row_multiplicity(staged: DataFrame) -> DataFrame:
    """Codes whose several names repeat their bubble rows: k names x complete rows."""
    rows = complete(in_calendar(staged)).where(F.col("country_code").isNotNull())
    g = rows.groupBy("country_code").agg(
        (F.count_distinct("country") + F.max(F.col("country").isNull().cast("int"))).cast("long").alias("names"),
        F.count(F.lit(1)).alias("complete_rows"),
    )
    return g.where(F.col("names") > 1).withColumn("bubble_rows", F.col("names") * F.col("complete_rows"))


def mart_key_uniqueness(growth: DataFrame, share: DataFrame, bubble: DataFrame) -> DataFrame:
    """Per mart, the number of grain-key values held by more than one row."""
    parts = []
    for name, df, keys in (("growth", growth, ["year", "region"]), ("share", share, ["region", "year"]),
                           ("bubble", bubble, ["country_code", "year"])):
        dup = df.groupBy(*keys).count().agg(F.count_if(F.col("count") > 1).alias("duplicate_groups"))
        parts.append(dup.select(F.lit(name).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
                                "duplicate_groups", (F.col("duplicate_groups") == 0).alias("passed")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# --- coverage ---------------------------------------------------------------


def panel_year_spine(staged: DataFrame) -> DataFrame:
    """Every year from the first to the last calendar year, with its row count (0 when none)."""
    rows = in_calendar(staged)
    counts = rows.groupBy("year").agg(F.count(F.lit(1)).alias("rows"))
    spine = year_spine(rows, "year", "year_number")
    return spine.join(counts.withColumnRenamed("year", "year_number"), "year_number", "left").select(
        year_to_date("year_number").alias("year"), "year_number",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))


def region_list(staged: DataFrame) -> DataFrame:
    """Distinct regions of calendar rows, with row and complete-row counts."""
    return in_calendar(staged).groupBy("region").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(both_measures()).alias("complete_rows"))


def _entity_rows(staged: DataFrame) -> DataFrame:
    return in_calendar(staged).where(F.col("country_code").isNotNull())


def entity_year_coverage(staged: DataFrame) -> DataFrame:
    """Per code: span of years, missing years inside it, years with both measures, rows."""
    g = _entity_rows(staged).groupBy("country_code").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count_distinct("year").alias("distinct_years"),
        F.count_distinct(F.when(both_measures(), F.col("year"))).alias("complete_years"),
        F.count(F.lit(1)).alias("row_count"),
    )
    return g.select(
        "country_code", "first_year", "last_year", "distinct_years",
        (F.col("last_year") - F.col("first_year") + 1 - F.col("distinct_years")).alias("missing_years"),
        "complete_years", "row_count",
    )


def missing_country_years(staged: DataFrame) -> DataFrame:
    """Years strictly inside a code's span in which it has no row.

    The set of a code's years is bounded by the calendar (at most 2024 values),
    and ``collect_set`` de-duplicates on the map side before the shuffle.
    """
    g = _entity_rows(staged).groupBy("country_code").agg(F.collect_set("year").alias("_years"))
    span = F.sequence(F.array_min("_years"), F.array_max("_years"))
    return g.select("country_code", F.explode(F.array_except(span, F.col("_years"))).alias("year"))


def world_gdp_by_year(staged: DataFrame) -> DataFrame:
    """World GDP per calendar year with complete rows, with reporting entities and rows."""
    return complete(in_calendar(staged)).groupBy("year").agg(
        F.sum(gdp_long()).alias("world_gdp"),
        F.count_distinct("country_code").alias("entities"),
        F.count(F.lit(1)).alias("row_count"),
    ).select(year_to_date("year").alias("year"), "world_gdp", "entities", "row_count")


def regional_gdp_per_capita(staged: DataFrame) -> DataFrame:
    """Population-weighted GDP per capita per region and year."""
    g = complete(in_calendar(staged)).groupBy("region", "year").agg(
        F.sum("population").alias("population"), F.sum(gdp_long()).alias("gdp"))
    per_head = F.when(F.col("population") != 0,
                      F.col("gdp").cast("double") / (F.col("population").cast("double") * 1000.0))
    return g.select("region", year_to_date("year").alias("year"), "population", "gdp",
                    per_head.alias("gdp_per_capita"))


# --- derived series ---------------------------------------------------------


def regional_population_forward(staged: DataFrame) -> DataFrame:
    """Dense yearly regional population, gaps carried forward, edges zero."""
    cells = known_cells(in_calendar(staged), "region", "year", F.col("population"), None, "known")
    dense = densify(cells, "region", "year", "known")
    filled = fill_forward(dense, "region", "year", "known", edge=0, out="population", out_type="long")
    return filled.select(year_to_date("year").alias("year"), "region", "population")


def regional_population_share(staged: DataFrame) -> DataFrame:
    """Regional population, world population and share per year from 1960."""
    rows = in_calendar(staged, SHARE_FROM_YEAR, LAST_YEAR).where(F.col("population").isNotNull())
    cells = rows.groupBy("region", "year").agg(F.sum("population").alias("population"))
    s = share_of_total(cells, ["year"], "population", "world_population", "population_share")
    return s.select("region", year_to_date("year").alias("year"), "population", "world_population",
                    "population_share")


def country_share_of_region_gdp(staged: DataFrame) -> DataFrame:
    """Each country's percentage of its region's GDP per year from 1960."""
    rows = complete(in_calendar(staged, SHARE_FROM_YEAR, LAST_YEAR))
    cells = rows.groupBy("region", "country_code", "year").agg(F.sum(gdp_long()).alias("gdp"))
    s = share_of_total(cells, ["region", "year"], "gdp", "region_gdp", "share_of_region")
    return s.select("region", "country_code", year_to_date("year").alias("year"), "gdp", "region_gdp",
                    "share_of_region")


def country_gdp(staged: DataFrame, fill: str = "forward") -> DataFrame:
    """Dense yearly GDP per country over its own span, gaps filled, edges zero."""
    cells = known_cells(_entity_rows(staged), "country_code", "year", gdp_long(), both_measures(), "known")
    filled = filled_series(cells, "country_code", "year", "known", fill, out="gdp")
    return filled.select("country_code", year_to_date("year").alias("year"), "gdp", F.col("known").isNotNull().alias("observed"))


def regional_gdp_growth_rate(growth: DataFrame) -> DataFrame:
    """Year-over-year percentage change of the gap-filled regional GDP level."""
    w = Window.partitionBy("region").orderBy("year")
    prev = F.lag("gdp").over(w)
    return growth.select("year", "region", "gdp", prev.alias("prev_gdp")).withColumn(
        "growth_pct",
        F.when(F.col("prev_gdp").isNotNull() & (F.col("prev_gdp") != 0),
               (F.col("gdp") - F.col("prev_gdp")) / F.col("prev_gdp") * 100.0),
    )


# --- approximate aggregates -------------------------------------------------


def approx_entities_per_region_year(staged: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct reporting entities per region and year from mergeable HLL sketches.

    Sketches are built on the map side and merged after the shuffle, so memory
    per group is fixed. Small sets stay in the sketch's exact list mode.
    """
    rows = complete(in_calendar(staged))
    g = rows.groupBy("region", "year").agg(F.hll_sketch_agg("country_code", lg_config_k).alias("_s"))
    return g.select("region", year_to_date("year").alias("year"),
                    F.hll_sketch_estimate("_s").cast("long").alias("entities"))


def approx_gdppc_median_by_region_year(staged: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median GDP per capita per region and year (rank error about 1/accuracy)."""
    rows = in_calendar(staged).where(F.col("gdp_per_capita").isNotNull())
    g = rows.groupBy("region", "year").agg(
        F.count(F.lit(1)).alias("values"),
        F.percentile_approx("gdp_per_capita", 0.5, accuracy).alias("median_gdppc"),
    )
    return g.select("region", year_to_date("year").alias("year"), "values",
                    F.col("median_gdppc").cast("long").alias("median_gdppc"))


# --- spelling -----------------------------------------------------------------


@pandas_udf(StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC form of each value (NULL stays NULL)."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


@pandas_udf(StringType())
def nfc_casefold(s: pd.Series) -> pd.Series:
    """Unicode NFC form, case-folded (so that e.g. a sharp s matches "ss"); NULL stays NULL."""
    return s.map(lambda v: unicodedata.normalize("NFC", unicodedata.normalize("NFC", v).casefold())
                 if isinstance(v, str) else v)


def squash_blanks(c):
    """Trim white space at both ends and make inner runs one blank (Unicode-aware)."""
    return F.regexp_replace(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " ")


def normal_text(c):
    """NFC, trimmed, inner white space squashed; empty becomes NULL."""
    v = squash_blanks(nfc(c))
    return F.when(v != "", v)


def _majority(staged: DataFrame, column: str) -> DataFrame:
    """Per code, the normal form of ``column`` found in most rows (NULL only if all are NULL)."""
    # Collapse to distinct raw spellings first (JVM-side, combined before the shuffle), so
    # the Python normalisation runs once per spelling rather than once per row.
    spellings = staged.groupBy("country_code", column).agg(F.count(F.lit(1)).alias("_n"), F.max("year").alias("_y"))
    forms = spellings.withColumn("_form", normal_text(F.col(column))).groupBy("country_code", "_form").agg(
        F.sum("_n").alias("_n"), F.max("_y").alias("_y"))
    w = Window.partitionBy("country_code").orderBy(
        F.col("_form").isNull().asc(), F.col("_n").desc(), F.col("_y").desc_nulls_last(), F.col("_form").asc())
    return forms.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(
        "country_code", F.col("_form").alias(column))


def canonical_entity_names(staged: DataFrame) -> DataFrame:
    """One cleaned name and region per code, with how many raw spellings each had."""
    coded = staged.where(F.col("country_code").isNotNull())
    variants = coded.groupBy("country_code").agg(
        F.count_distinct("country").alias("name_variants"), F.count_distinct("region").alias("region_variants"))
    names = _majority(coded, "country")
    regions = _majority(coded, "region")
    return names.join(regions, "country_code").join(variants, "country_code").select(
        "country_code", "country", "region", "name_variants", "region_variants")


def region_spelling_variants(raw: DataFrame) -> DataFrame:
    """Raw region spellings with the key they normalise to and how many spellings share it."""
    g = raw.where(F.col("region").isNotNull()).groupBy("region").agg(F.count(F.lit(1)).alias("rows"))
    g = g.withColumn("region_key", squash_blanks(nfc_casefold(F.col("region"))))
    w = Window.partitionBy("region_key")
    return g.select("region", "region_key", "rows", F.count(F.lit(1)).over(w).alias("variants"))



def regional_share_change(share: DataFrame) -> DataFrame:
    """Change of each region's share of world GDP since its previous share year, in percentage points.

    The window runs per region over its share years (bounded by the calendar);
    the first year of a region has no previous year and a NULL change.
    """
    w = Window.partitionBy("region").orderBy("year")
    out = share.select("region", "year", "gdp_share", F.lag("year").over(w).alias("prev_year"),
                       F.lag("gdp_share").over(w).alias("prev_share"))
    return out.withColumn("change_pp", round_half_away(F.col("gdp_share") - F.col("prev_share"), 2))


def growth_of_both_fills(linear: DataFrame, forward: DataFrame) -> DataFrame:
    """Percentage change since the previous year in two fills of the same dense regional series."""
    other = regional_gdp_growth_rate(forward).select(
        F.col("year").alias("_year"), F.col("region").alias("_region"), F.col("growth_pct").alias("forward_growth_pct"))
    own = regional_gdp_growth_rate(linear)
    same = (F.col("year") == F.col("_year")) & F.col("region").eqNullSafe(F.col("_region"))
    return own.join(other, same, "left").select("year", "region", "gdp", "prev_gdp", "growth_pct", "forward_growth_pct")


def staging_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Keys (country_code, year) that two staging builds don't hold alike, with both versions.

    Both builds hold a key once. NULL equals NULL, also in the key.
    """
    key, values = ["country_code", "year"], ["country", "region", "gdp_per_capita", "population"]
    sides = [df.select(*key, F.lit(side).alias("_side"), F.struct(*values).alias("_row")) for side, df in (("old", old), ("new", new))]
    both = sides[0].unionByName(sides[1]).groupBy(*key).agg(
        *(F.max(F.when(F.col("_side") == side, F.col("_row"))).alias(side) for side in ("old", "new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    differing = F.filter(F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in values)),
                         lambda c: c.isNotNull())
    none = F.array().cast("array<string>")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        *key, change.alias("change"), F.when(change == "changed", differing).otherwise(none).alias("changed_columns"),
        *(F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in values for side in ("old", "new")))
