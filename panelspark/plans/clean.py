"""Staging that passes its own checks, and the report tables built from it under fixed names.

Deliveries are dirty: rows without a code, impossible years, negative measures, several versions of a key and
several spellings of a name. Invalid rows go to a quarantine; of the others, each code gets one name and
region, each key its latest version, and every country a row in every year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions import RECODED_COUNTRY_FROM, RECODED_COUNTRY_TO, recode_value
from panelspark.operators import quality, revisions
from panelspark.plans import diagnostics, marts
from panelspark.plans.layers import MART_ORDER
from panelspark.sources import tables

STAGING_ORDER = ["country_code", "year"]

#: What staging must pass before any report table is replaced.
STAGING_RULES = [
    quality.Rule(i, "staging", column, check, argument, True)
    for i, (column, check, argument) in enumerate((
        ("country_code", "not_null", None), ("country", "not_null", None), ("region", "not_null", None), ("year", "not_null", None),
        ("year", "min", str(marts.FIRST_YEAR)), ("year", "max", str(marts.LAST_YEAR)),
        ("gdp_per_capita", "positive", None), ("population", "positive", None),
        ("country", "forbidden_value", RECODED_COUNTRY_FROM),
        ("country_code", "functional_dependency", "country,region"), ("country_code", "unique_key", "country_code,year"), ("year", "balanced_panel", None),
    ))
]

#: The published report tables by name: how each is built from staging and ordered.
MARTS = {
    "regional_gdp_growth": (marts.regional_gdp_growth, MART_ORDER["growth"]),
    "regional_gdp_share": (marts.regional_gdp_share, MART_ORDER["share"]),
    "gdp_bubble_map": (marts.gdp_bubble_map, MART_ORDER["bubble"]),
}


def faults() -> Column:
    """Why a raw row can't be staged: an array of column names, empty for valid rows."""

    def measure(name: str) -> Column:
        c = F.col(name).cast("double")
        return c.isNull() | ((c > 0) & (c < 2.0**63) & (c % 1 == 0))  # NaN and infinity have no remainder of 0

    valid = {
        "countrycode": F.col("countrycode").isNotNull(),
        "country": F.col("country").rlike(r"(?U)\S"),
        "region": F.col("region").rlike(r"(?U)\S"),
        "year": F.col("year").between(marts.FIRST_YEAR, marts.LAST_YEAR),
        "pop": measure("pop"),
        "gdppc": measure("gdppc"),
    }
    return F.array_compact(F.array(*(F.when(~F.coalesce(ok, F.lit(False)), name) for name, ok in valid.items())))


def _countries(raw: DataFrame) -> DataFrame:
    """One row for every code of the valid raw rows: its names and ``known``, the latest measures of each year it has."""
    names = diagnostics.canonical_entity_names(marts.stage(raw)).select(
        "country_code", recode_value("country", RECODED_COUNTRY_FROM, RECODED_COUNTRY_TO).alias("country"), "region")
    # only what orders versions and the measures move, once, to the task that also gathers the code's years
    rows = raw.select(*revisions.KEY, *revisions.ORDER).repartition("countrycode")
    current = rows.groupBy(*revisions.KEY).agg(F.max(F.struct(*revisions.ORDER)).alias("_v"))
    measures = F.struct("year", F.col("_v.gdppc").cast("long").alias("gdp_per_capita"), F.col("_v.pop").cast("long").alias("population"))
    known = current.groupBy(F.col("countrycode").alias("country_code")).agg(F.collect_list(measures).alias("known"))
    return names.join(known, "country_code")


def _in_every_year(countries: DataFrame, years: list[int]) -> DataFrame:
    """A row for every code and year; measures are NULL in years the code doesn't have."""
    missing = F.array_except(F.lit(years).cast("array<bigint>"), F.col("known.year"))
    none = F.lit(None).cast("long")
    blank = F.transform(missing, lambda year: F.struct(year.alias("year"), none.alias("gdp_per_capita"), none.alias("population")))
    return countries.select("country_code", "country", "region", F.inline(F.concat("known", blank)))


def _years(raw: DataFrame) -> list[int]:
    return sorted(r["year"] for r in raw.select("year").distinct().collect())  # at most as many as the calendar has


def clean_staging(raw: DataFrame) -> DataFrame:
    """One row for every code and every year that occurs, from valid raw rows; measures are NULL where a key has no row."""
    return _in_every_year(_countries(raw), _years(raw))


def stage_clean(raw: DataFrame, place: str) -> DataFrame:
    """Replace the tables ``clean_staging`` (returned) and ``clean_quarantine`` in ``place``."""
    judged = raw.withColumn("faults", faults())
    tables.publish(judged.where(F.size("faults") > 0), f"{place}/clean_quarantine")
    valid = judged.where(F.size("faults") == 0).drop("faults")
    # countries are put in order before their years are written out, which moves far fewer rows
    staging = _in_every_year(_countries(valid).repartitionByRange("country_code"), _years(valid))
    return tables.publish(staging, f"{place}/clean_staging", STAGING_ORDER, in_ranges=True)[0]


def publish_marts(staging: DataFrame, place: str) -> None:
    """Check staging, then replace the three report tables in ``place``; if a check fails, none is replaced."""
    counts = quality.violation_counts(staging, STAGING_RULES)
    broken = [STAGING_RULES[r["rule_id"]] for r in counts.where("violations > 0").collect()] if not staging.isEmpty() else []
    if broken:
        raise ValueError("staging breaks " + ", ".join(f"{r.check_name} of {r.column_name}" for r in broken))
    for name, (build, order) in MARTS.items():
        tables.publish(build(staging), f"{place}/{name}", order)


def published_years(spark: SparkSession, place: str) -> DataFrame:
    """What readers of the report tables in ``place`` find: rows and total GDP of each table and year."""
    parts = [
        tables.published(spark, f"{place}/{name}").groupBy(F.lit(name).alias("table_name"), "year").agg(
            F.count("*").alias("rows"), F.sum(F.col("gdp").cast("double")).alias("gdp"))
        for name in MARTS
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def follow_files(judged: DataFrame, records: DataFrame, raw: DataFrame, landed_at: DataFrame) -> DataFrame:
    """How much of each fetched file reaches the report tables: records, loaded and valid rows, keys staged, rows with both measures.

    ``judged`` has the outcome of each fetch, ``records`` the number of records by ``file_id``, ``raw`` the loaded
    rows and ``landed_at`` the ``file_id`` and ``fetched_at`` of each fetch.
    """
    rows = as_deliveries(raw, landed_at).withColumn("valid", F.size(faults()) == 0)
    loaded = rows.groupBy("run_id").agg(F.count("*").alias("loaded_rows"), F.count_if("valid").alias("valid_rows"))
    staged = revisions.merge_current(rows.where("valid").drop("valid")).groupBy("run_id").agg(
        F.count("*").alias("staged_keys"), F.count_if(F.col("pop").isNotNull() & F.col("gdppc").isNotNull()).alias("mart_rows"))
    counts = ["records", "loaded_rows", "valid_rows", "staged_keys", "mart_rows"]
    both = loaded.join(staged, "run_id", "left").withColumnRenamed("run_id", "file_id")
    return judged.select("file_id", "object_path", "outcome").join(records, "file_id", "left").join(both, "file_id", "left").fillna(0, counts).select(
        "file_id", "object_path", "outcome", *counts)


def as_deliveries(raw: DataFrame, landed_at: DataFrame) -> DataFrame:
    """Rows loaded from files as deliveries: the file is the run and its fetch the time of loading."""
    return raw.join(landed_at, "file_id").withColumnsRenamed({"file_id": "run_id", "fetched_at": "loaded_at"})
