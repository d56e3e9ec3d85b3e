"""Comparisons between countries and over time, against plain Python readings of random panels."""

import math
import random
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from panelspark import jobs
from panelspark.plans import clean, comparisons

STAGING = "country_code string, country string, region string, year long, gdp_per_capita long, population long"


@pytest.fixture(scope="module")
def panel():
    rng = random.Random(2)
    return [(f"C{c}", f"Country {c}", f"R{c % 4}", year, rng.choice([None, rng.randint(1, 60)]), rng.choice([None, rng.randint(1, 9), rng.randint(1, 9)]))
            for c in range(15) for year in range(1990, 2010)]


@pytest.fixture(scope="module")
def staging(spark, panel):
    return spark.createDataFrame(panel, STAGING).repartition(4)


def test_change_has_three_sources(panel, staging):
    gdp = defaultdict(dict)
    for code, _, region, year, x, people in panel:
        if x and people:
            gdp[region, year][code] = x * people * 1000
    want = {}
    for region in sorted({r for r, _ in gdp}):
        years = sorted(y for r, y in gdp if r == region)
        for before, year in zip(years, years[1:]):
            old, new = gdp[region, before], gdp[region, year]
            both = old.keys() & new.keys()
            change, base = sum(new[c] - old[c] for c in both), sum(old[c] for c in both)
            want[region, date(year, 1, 1)] = (date(before, 1, 1), sum(new.values()), sum(old.values()), change, sum(new[c] for c in new.keys() - both),
                                              sum(old[c] for c in old.keys() - both), change / base * 100 if both else None)
    assert {(r[0], r[1]): tuple(r[2:]) for r in comparisons.regional_gdp_change_sources(staging).collect()} == want


def test_inequality_equals_all_pairs(spark, panel, staging):
    years = defaultdict(list)
    for _, _, region, year, x, people in panel:
        if x and people:
            years[year].append((region, x, people))

    def theil(groups, mean, total):
        return sum(p / total * (x / mean) * math.log(x / mean) for x, p in groups)

    found = {r["year"].year: r for r in comparisons.world_income_inequality(staging).collect()}
    assert found.keys() == years.keys()
    for year, rows in years.items():
        total = sum(p for _, _, p in rows)
        mean = sum(x * p for _, x, p in rows) / total
        gini = sum(p * q * abs(x - y) for _, x, p in rows for _, y, q in rows) / total**2 / (2 * mean)
        regions = [[(x, p) for r, x, p in rows if r == region] for region in {r for r, _, _ in rows}]
        averages = [(sum(x * p for x, p in g) / sum(p for _, p in g), sum(p for _, p in g)) for g in regions]
        want = (len(rows), mean, gini, theil([(x, p) for _, x, p in rows], mean, total), theil(averages, mean, total))
        assert tuple(found[year][1:]) == pytest.approx(want, abs=1e-6)
    alone = comparisons.world_income_inequality(spark.createDataFrame([("A", "A", "R", 2000, 37, 11)], STAGING)).first()
    assert [str(x) for x in alone[3:]] == ["0.0"] * 3


def test_setbacks_end_at_the_old_peak(panel, staging):
    want = set()
    for code in {r[0] for r in panel}:
        series = [(r[3], r[4]) for r in panel if r[0] == code and r[4]]
        i = 0
        while i < len(series):
            run = i + 1
            while run < len(series) and series[run][1] < series[i][1]:
                run += 1
            if run > i + 1:
                low, trough = min((x, y) for y, x in series[i + 1 : run])
                want.add((code, series[i][0], series[i][1], trough, low, series[run][0] if run < len(series) else None))
            i = run
    found = comparisons.country_income_setbacks(staging).collect()
    assert {(r[0], r[3].year, r[4], r[5].year, r[6], r[7] and r[7].year) for r in found} == want and len(found) == len(want)
    assert all(r["depth_pct"] == pytest.approx(100 - 100 * r["trough_gdppc"] / r["peak_gdppc"]) for r in found)


@pytest.mark.parametrize("job", [jobs.regional_gdp_change_sources, jobs.world_income_inequality, jobs.country_income_setbacks])
def test_jobs_read_clean_staging(spark, tables_dir, job):
    rows = job(spark, tables_dir)
    assert rows.count() > 0


def test_years_are_written_out_where_their_country_lies(spark):
    raw = spark.createDataFrame([("AAA", "a", "r", 2000, 1.0, 1.0, 1), ("BBB", "b", "r", 2001, 2.0, 2.0, 1)],
                                "countrycode string, country string, region string, year long, pop double, gdppc double, run_id long")
    staging = clean.clean_staging(raw.withColumn("loaded_at", F.timestamp_seconds("run_id")))
    assert sorted((r["country_code"], r["year"], r["population"]) for r in staging.collect()) == [
        ("AAA", 2000, 1), ("AAA", 2001, None), ("BBB", 2000, None), ("BBB", 2001, 2)]
    plan = staging._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line and "year#" in line.split("hashpartitioning(")[1].split(")")[0]]
