"""Hand-worked results on a 12-row panel, and one mutation per kind of check."""

from datetime import date

import pytest

from panelspark.operators import quality
from panelspark.plans import marts

# A made-up 12-row panel for the test, with results worked out by hand.
GOLDEN = [
    ("AAA", "Aland", "East", 1957, 10.0, 100.0),
    ("AAA", "Aland", "East", 1960, 10.0, 200.0),
    ("AAA", "Aland", "East", 1962, 10.0, 300.0),
    ("AAA", "Aland", "East", 1964, 10.0, None),
    ("TWN", "Taiwan, Province of China", "East", 1957, 5.0, None),
    ("TWN", "Taiwan, Province of China", "East", 1960, 5.0, 400.0),
    ("TWN", "Taiwan, Province of China", "East", 1962, 5.0, 1000.0),
    ("TWN", "Taiwan, Province of China", "East", 1964, None, 1200.0),
    ("BBB", "Borea", "West", 1957, None, None),
    ("BBB", "Borea", "West", 1960, 20.0, 100.0),
    ("BBB", "Borea", "West", 1962, None, 150.0),
    ("BBB", "Borea", "West", 1964, 20.0, 300.0),
]
RAW_DDL = "countrycode string, country string, region string, year bigint, pop double, gdppc double"
M = 1_000_000


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(GOLDEN, RAW_DDL)


@pytest.fixture(scope="module")
def staged(raw):
    return marts.stage(raw)


def _series(df, region):
    return [r.gdp / M for r in df.where(df.region == region).orderBy("year").collect()]


def test_staging_recodes_and_keeps_rows(staged):
    rows = staged.collect()
    assert len(rows) == 12
    assert {r.country for r in rows if r.country_code == "TWN"} == {"Taiwan"}
    assert staged.schema["gdp_per_capita"].dataType.simpleString() == "bigint"


def test_growth_forward(staged):
    g = marts.regional_gdp_growth(staged, "forward")
    assert g.count() == 16
    assert _series(g, "East") == [1, 1, 1, 4, 4, 8, 0, 0]
    assert _series(g, "West") == [0, 0, 0, 2, 2, 2, 2, 6]


def test_growth_linear(staged):
    g = marts.regional_gdp_growth(staged, "linear")
    assert _series(g, "East") == [1, 2, 3, 4, 6, 8, 0, 0]
    assert _series(g, "West") == [0, 0, 0, 2, 3, 4, 5, 6]


def test_share(staged):
    got = {(r.region, r.year.year): (r.gdp, r.world_gdp, r.gdp_share)
           for r in marts.regional_gdp_share(staged).collect()}
    assert got == {
        ("East", 1960): (4 * M, 6 * M, 66.67),
        ("West", 1960): (2 * M, 6 * M, 33.33),
        ("East", 1962): (8 * M, 8 * M, 100.0),
        ("West", 1964): (6 * M, 6 * M, 100.0),
    }


def test_bubble_and_peak(staged):
    b = marts.gdp_bubble_map(staged).collect()
    assert len(b) == 7
    assert {(r.country_code, r.year) for r in b if r.country_code == "TWN"} == {
        ("TWN", date(1960, 1, 1)), ("TWN", date(1962, 1, 1))}
    peaks = {r.country_code: r.peak_gdp for r in marts.country_peak_gdp(staged).collect()}
    assert peaks == {"AAA": 3e6, "BBB": 6e6, "TWN": 5e6}


def test_bubble_repeats_rows_of_codes_with_several_names(spark):
    rows = [r if not (r[0] == "AAA" and r[3] == 1960) else ("AAA", "Aland2", *r[2:]) for r in GOLDEN]
    staged = marts.stage(spark.createDataFrame(rows, RAW_DDL))
    assert marts.gdp_bubble_map(staged).count() == 10


def _rules(spark, table, check, column, argument=None):
    return spark.createDataFrame(
        [(1, table, column, check, argument, True)],
        "rule_id bigint, table_name string, column_name string, check_name string, argument string, blocking boolean")


def _violations(df, rules, table):
    return quality.quality_report(df, rules, table).collect()[0].violations


def _mutate(rows, pred, change):
    return [change(r) if pred(r) else r for r in rows]


@pytest.mark.parametrize("table,check,column,argument,mutation,expected", [
    ("raw", "not_null", "region", None, lambda r: (*r[:2], None, *r[3:]), 1),
    ("raw", "non_negative", "gdppc", None, lambda r: (*r[:5], -1.0), 1),
    ("raw", "integer_valued", "pop", None, lambda r: (*r[:4], 10.5, r[5]), 1),
    ("staging", "min", "year", "1", lambda r: (*r[:3], 0, *r[4:]), 1),
    ("staging", "positive", "population", None, lambda r: (*r[:4], 0.0, r[5]), 1),
])
def test_row_check_catches_one_mutation(spark, table, check, column, argument, mutation, expected):
    rules = _rules(spark, table, check, column, argument)
    clean = spark.createDataFrame(GOLDEN, RAW_DDL)
    bad = spark.createDataFrame(_mutate(GOLDEN, lambda r: r[0] == "AAA" and r[3] == 1960, mutation), RAW_DDL)
    if table == "staging":
        clean, bad = marts.stage(clean), marts.stage(bad)
    assert _violations(clean, rules, table) == 0
    assert _violations(bad, rules, table) == expected


def test_year_max_and_balanced_panel(spark):
    rows = _mutate(GOLDEN, lambda r: r[3] == 1964, lambda r: (*r[:3], 2025, *r[4:]))
    staged = marts.stage(spark.createDataFrame(rows, RAW_DDL))
    assert _violations(staged, _rules(spark, "staging", "max", "year", "2024"), "staging") == 3
    assert _violations(staged, _rules(spark, "staging", "balanced_panel", "year"), "staging") == 0
    one_less = marts.stage(spark.createDataFrame(GOLDEN[1:], RAW_DDL))
    assert _violations(one_less, _rules(spark, "staging", "balanced_panel", "year"), "staging") == 1


def test_functional_dependency_forbidden_value_pattern_and_unique_key(spark):
    renamed = _mutate(GOLDEN, lambda r: r[0] == "AAA" and r[3] == 1960, lambda r: ("AAA", "Aland2", *r[2:]))
    staged = marts.stage(spark.createDataFrame(renamed, RAW_DDL))
    fd = _rules(spark, "staging", "functional_dependency", "country_code", "country,region")
    assert _violations(staged, fd, "staging") == 1
    raw = spark.createDataFrame(GOLDEN, RAW_DDL)
    forbidden = _rules(spark, "staging", "forbidden_value", "country", "Taiwan, Province of China")
    assert _violations(marts.stage(raw), forbidden, "staging") == 0
    assert _violations(raw.withColumnRenamed("countrycode", "country_code"), forbidden, "staging") == 4
    b1 = marts.stage(spark.createDataFrame(_mutate(GOLDEN, lambda r: r[0] == "BBB", lambda r: ("B1", *r[1:])),
                                           RAW_DDL))
    assert _violations(b1, _rules(spark, "staging", "pattern", "country_code", "^[A-Z]{3}$"), "staging") == 4
    dup = marts.stage(spark.createDataFrame(GOLDEN + GOLDEN[:1], RAW_DDL))
    assert _violations(dup, _rules(spark, "staging", "unique_key", "country_code", "country_code,year"),
                       "staging") == 1


def test_share_sum_range(spark, staged):
    share = marts.regional_gdp_share(staged)
    rule = _rules(spark, "share", "group_sum_range", "gdp_share", "year,99,101")
    assert _violations(share, rule, "share") == 0
    from pyspark.sql import functions as F
    off = share.withColumn("gdp_share", F.when((F.col("region") == "West") & (F.year("year") == 1960), 30.0)
                           .otherwise(F.col("gdp_share")))
    assert _violations(off, rule, "share") == 1
