"""Blocked gap filling and the search for column dependencies, against brute force."""

import random
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from conftest import as_bag
from panelspark import jobs
from panelspark.operators import panel, series
from panelspark.plans import diagnostics, incremental


@pytest.mark.parametrize("block", [7, 100, 10_000])
def test_blocks_fill_like_one_series(spark, block):
    rng = random.Random(block)
    points = {x: rng.uniform(-5, 5) for x in [*rng.sample(range(-300, 300), 80), 2000]}
    known = sorted(points)
    want = []
    for x0, x1 in zip(known, [*known[1:], None], strict=True):
        want.append((x0, points[x0], points[x0], points[x0]))
        want += [(x, None, points[x0], points[x0] + (points[x1] - points[x0]) * (x - x0) / (x1 - x0)) for x in range(x0 + 1, x1 or x0)]
    found = series.fill_gaps(spark.createDataFrame(list(points.items()), "x long, y double").repartition(3), block)
    assert as_bag(found.collect()) == as_bag(want)
    assert series.fill_gaps(spark.createDataFrame([], "x long, y double"), block).count() == 0


def test_readings_become_totals_per_second(spark, tmp_path):
    # Made-up readings: two in one second, none in the next, and values that don't count.
    start = datetime(2024, 1, 1)
    rows = [(start, 1.0), (start + timedelta(milliseconds=900), 2.0), (start + timedelta(seconds=3), 6.0), (None, 5.0),
            (start + timedelta(seconds=9), None), (start + timedelta(seconds=9), float("nan")), (start + timedelta(seconds=9), float("inf"))]
    spark.createDataFrame(rows, "ts timestamp, value double").write.parquet(f"{tmp_path}/events.parquet")
    first = int((start - datetime(1970, 1, 1)).total_seconds())
    found = sorted(jobs.fill_long_series(spark, str(tmp_path)).select("second", "total", "forward", "linear").collect())
    assert found == [(first, 3.0, 3.0, 3.0), (first + 1, None, 3.0, 4.0), (first + 2, None, 3.0, 5.0), (first + 3, 6.0, 6.0, 6.0)]


@pytest.mark.parametrize(("fill", "windows"), [("forward", panel.fill_forward), ("linear", panel.fill_linear)])
def test_series_are_filled_without_sorting_their_grid(spark, fill, windows):
    rng = random.Random(4)
    rows = [(c, y, rng.randrange(1, 10**9) if rng.random() < 0.6 else None) for c in range(40) for y in rng.sample(range(1900, 1960), rng.randrange(1, 12))]
    rows += [(None, 1950, 7), (None, 1953, 9), (99, 1920, None), (99, 1923, None)]
    cells = spark.createDataFrame(rows, "code long, year long, known long")
    found = panel.filled_series(cells, "code", "year", "known", fill)
    want = windows(panel.densify(cells, "code", "year", "known", span="group"), "code", "year", "known", out="filled")
    assert as_bag(found.collect()) == as_bag(want.select(found.columns).collect())
    staged = spark.createDataFrame([], "country_code string, country string, region string, year long, gdp_per_capita long, population long")
    assert "Window" not in diagnostics.country_gdp(staged, fill)._jdf.queryExecution().toString()


def test_rows_without_a_run_are_merged_once(spark, tmp_path):
    rows = [("AAA", "a", "r", 2000, 1.0, 1.0, None), ("AAA", "a", "r", 2000, 2.0, 1.0, 4)]
    raw = spark.createDataFrame(rows, "countrycode string, country string, region string, year long, pop double, gdppc double, run_id long")
    raw = raw.withColumn("loaded_at", F.timestamp_seconds(F.coalesce("run_id", F.lit(1))))
    for _ in range(3):
        incremental.apply_new_runs(raw, str(tmp_path), with_share=False)
        assert [(r["pop"], r["versions"]) for r in incremental.current_panel(spark, str(tmp_path)).collect()] == [(2.0, 2)]
