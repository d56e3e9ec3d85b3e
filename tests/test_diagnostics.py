"""Spelling resolution, approximate aggregates and the incremental share job on made-up rows."""

import unicodedata

import pytest

from pyspark.sql import functions as F

from conftest import as_bag, data_dir
from panelspark.operators import revisions
from panelspark.plans import diagnostics, incremental, marts

STAGED_DDL = ("country_code string, country string, region string, year bigint, gdp_per_capita bigint, "
              "population bigint")
RAW_DDL = ("countrycode string, country string, region string, year bigint, pop double, gdppc double, "
           "run_id bigint, loaded_at timestamp")


def test_canonical_names_pick_the_most_common_normal_form(spark):
    # Made-up spellings for the test.
    nfd = unicodedata.normalize("NFD", "Åland")
    rows = [
        ("AAA", "Åland", "East", 2000, 1, 1),
        ("AAA", nfd, "East ", 2001, 1, 1),
        ("AAA", "  Åland ", "east", 2002, 1, 1),
        ("AAA", "Other", "East", 2003, 1, 1),
        ("BBB", None, None, 2000, 1, 1),
        ("CCC", "Bee", "West", 2000, 1, 1),
        ("CCC", "Cee", "West", 2001, 1, 1),  # tie on count: the latest year wins
        (None, "Nobody", "West", 2000, 1, 1),
    ]
    got = {r.country_code: r for r in diagnostics.canonical_entity_names(spark.createDataFrame(rows, STAGED_DDL))
           .collect()}
    assert set(got) == {"AAA", "BBB", "CCC"}
    assert got["AAA"].country == "Åland" and got["AAA"].name_variants == 4
    assert got["AAA"].region == "East" and got["AAA"].region_variants == 3
    assert got["BBB"].country is None and got["BBB"].name_variants == 0
    assert got["CCC"].country == "Cee"


def test_region_spelling_variants_share_a_key(spark):
    # Made-up region spellings for the test.
    nfd = unicodedata.normalize("NFD", "Ötzal Uplands")
    rows = [("A", "x", r, 2000, 1.0, 1.0, 1, None) for r in
            ["Ötzal Uplands", nfd, "ötzal  uplands ", "Ötzal Uplands", "Grosse Strasse", "GROSSE STRASSE", None]]
    out = {r.region: r for r in diagnostics.region_spelling_variants(spark.createDataFrame(rows, RAW_DDL)).collect()}
    assert out["Ötzal Uplands"].rows == 2
    assert out["Ötzal Uplands"].region_key == out[nfd].region_key == out["ötzal  uplands "].region_key
    assert out["Ötzal Uplands"].variants == 3
    assert out["Grosse Strasse"].region_key == out["GROSSE STRASSE"].region_key
    assert sum(r.rows for r in out.values()) == 6


def test_approximate_entities_are_exact_on_small_groups(spark):
    staged = marts.stage(spark.read.parquet(f"{data_dir('sf0.01')}/panel_raw.parquet"))
    approx = diagnostics.approx_entities_per_region_year(staged)
    exact = marts.complete(marts.in_calendar(staged)).groupBy("region", marts.year_to_date("year").alias("year")) \
        .agg(F.count_distinct("country_code").alias("exact"))
    j = approx.join(exact, approx.region.eqNullSafe(exact.region) & (approx.year == exact.year), "full")
    assert j.where(F.col("entities").isNull() | F.col("exact").isNull()).count() == 0
    assert j.where((F.col("exact") <= 100) & (F.col("entities") != F.col("exact"))).count() == 0
    assert j.where(F.abs(F.col("entities") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0


@pytest.mark.parametrize("rows_per_bucket", [incremental.ROWS_PER_BUCKET, 200])
def test_incremental_share_is_order_free_and_idempotent(spark, tmp_path, rows_per_bucket):
    raw = spark.read.parquet(f"{data_dir('odd')}/panel_raw.parquet")
    want = as_bag(marts.regional_gdp_share(marts.stage(revisions.merge_current(raw))).collect())
    runs = sorted(r.run_id for r in raw.select("run_id").distinct().collect())
    for name, order in (("forward", runs), ("backward", runs[::-1])):
        state = str(tmp_path / name)
        for run in order:
            incremental.apply_new_runs(raw.where(F.col("run_id") == run), state, rows_per_bucket=rows_per_bucket)
        incremental.apply_new_runs(raw, state)  # everything already applied: no new step
        assert as_bag(incremental.share_mart(spark, state).collect()) == want
        cur = incremental.current_panel(spark, state)
        assert as_bag(cur.collect()) == as_bag(revisions.merge_current(raw).collect())
