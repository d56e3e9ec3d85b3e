"""Comparisons between countries and over time, from clean staging with one row for each code and year.

Rows of one code, or of one year once equal incomes are summed, are few whatever the size of the panel, so
only those are put in order; all other steps are partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions import round_half_away, year_to_date
from panelspark.plans.marts import complete, gdp_long


def regional_gdp_change_sources(staging: DataFrame) -> DataFrame:
    """Each region's GDP change since its previous known year, split into codes known both times and codes that start or stop.

    ``like_for_like_pct`` is the growth of the codes known both times, NULL if there are none.
    """
    rows = complete(staging).select("country_code", "region", "year", gdp_long().alias("gdp"))
    known = Window.partitionBy("region").orderBy("year")
    years = rows.select("region", "year").distinct().select("region", "year", F.lag("year").over(known).alias("prev"), F.lead("year").over(known).alias("next"))
    own = Window.partitionBy("country_code").orderBy("year")
    rows = rows.select(
        "*", F.lag("year").over(own).alias("own_prev"), F.lag("gdp").over(own).alias("before"), F.lead("year").over(own).alias("own_next")).join(years, ["region", "year"])
    continued = F.coalesce(F.col("own_prev") == F.col("prev"), F.lit(False))
    goes_on = F.coalesce(F.col("own_next") == F.col("next"), F.lit(False))
    none = F.lit(None).cast("long")

    def part(year: str, prev, gdp, prev_gdp, change, base, started, stopped):
        values = {"prev": prev, "gdp": gdp, "prev_gdp": prev_gdp, "change": change, "base": base, "started": started, "stopped": stopped}
        return F.struct(F.col(year).alias("year"), *(v.alias(k) for k, v in values.items()))

    gdp, before = F.col("gdp"), F.col("before")
    here = part("year", F.col("prev"), gdp, none, F.when(continued, gdp - before), F.when(continued, before), F.when(~continued, gdp), none)
    later = part("next", none, none, gdp, none, none, none, F.when(~goes_on, gdp))
    sums = rows.select("region", F.inline(F.array(here, later))).groupBy("region", "year").agg(
        F.max("prev").alias("prev"), *(F.sum(c).alias(c) for c in ("gdp", "prev_gdp", "change", "base", "started", "stopped")))
    return sums.where("prev is not null").select(
        "region", year_to_date("year").alias("year"), year_to_date("prev").alias("prev_year"), "gdp", "prev_gdp",
        *(F.coalesce(c, F.lit(0)).alias(name) for c, name in (("change", "continued_change"), ("started", "started_gdp"), ("stopped", "stopped_gdp"))),
        (F.try_divide(F.col("change").cast("double"), F.col("base").cast("double")) * 100).alias("like_for_like_pct"))


def world_income_inequality(staging: DataFrame) -> DataFrame:
    """Gini and Theil indices of GDP per capita between countries in each year, weighted by population.

    ``theil_between_regions`` is the part that remains if everyone had the average of their region.
    """
    x, people = F.col("gdp_per_capita").cast("double"), F.col("population").cast("double")
    cells = complete(staging).groupBy("year", "region", x.alias("x")).agg(F.sum(people).alias("people"), F.count("*").alias("entities"))
    regions = cells.groupBy("year", "region").agg(F.sum(F.col("people") * F.col("x")).alias("income"), F.sum("people").alias("people"))
    between = regions.groupBy("year").agg((F.sum(F.col("income") * F.ln(F.col("income") / F.col("people")))).alias("between"))

    poorer = Window.partitionBy("year").orderBy("x").rowsBetween(Window.unboundedPreceding, -1)
    steps = cells.groupBy("year", "x").agg(F.sum("people").alias("people"), F.sum("entities").alias("entities"))
    income = F.col("people") * F.col("x")
    gap = F.col("x") * F.coalesce(F.sum("people").over(poorer), F.lit(0.0)) - F.coalesce(F.sum(income).over(poorer), F.lit(0.0))
    years = steps.select("*", (F.col("people") * gap).alias("gaps")).groupBy("year").agg(
        F.sum("entities").alias("entities"), F.sum("people").alias("people"), F.sum(income).alias("income"),
        F.sum("gaps").alias("gaps"), F.sum(income * F.ln("x")).alias("within"))
    mean = F.col("income") / F.col("people")

    def index(value):
        return round_half_away(value, 6) + F.lit(0.0)  # no negative zero

    return years.join(between, "year").select(
        year_to_date("year").alias("year"), "entities", mean.alias("mean_gdppc"),
        index(F.col("gaps") / F.col("people") / F.col("income")).alias("gini"),
        *(index(F.col(c) / F.col("income") - F.ln(mean)).alias(name) for c, name in (("within", "theil"), ("between", "theil_between_regions"))))


def country_income_setbacks(staging: DataFrame) -> DataFrame:
    """Each time a country's GDP per capita lay below its earlier peak: peak, trough, depth and the year of recovery, if any.

    Years without a value are skipped.
    """
    own = Window.partitionBy("country_code").orderBy("year")
    earlier = own.rowsBetween(Window.unboundedPreceding, -1)
    rows = staging.where("gdp_per_capita is not null").withColumnRenamed("gdp_per_capita", "x")
    rows = rows.select("country_code", "country", "region", "year", "x", F.coalesce(F.col("x") < F.max("x").over(earlier), F.lit(False)).alias("below"), F.lead("year").over(own).alias("next"))
    rows = rows.withColumn("peaks", F.count_if(~F.col("below")).over(own))  # a peak and the lower years after it share a number
    runs = rows.groupBy("country_code", "peaks").agg(
        F.first("country").alias("country"), F.first("region").alias("region"), F.min("year").alias("peak_year"), F.max("x").alias("peak_gdppc"),
        F.min_by("year", F.struct("x", "year")).alias("trough_year"), F.min("x").alias("trough_gdppc"), F.max_by("next", "year").alias("recovery_year"), F.max("below").alias("fell"))
    peak, trough = F.col("peak_gdppc"), F.col("trough_gdppc")
    return runs.where("fell").select(
        "country_code", "country", "region", year_to_date("peak_year").alias("peak_year"), "peak_gdppc", year_to_date("trough_year").alias("trough_year"), "trough_gdppc",
        year_to_date("recovery_year").alias("recovery_year"), ((peak - trough).cast("double") / peak.cast("double") * 100).alias("depth_pct"))
