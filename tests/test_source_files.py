"""Fetched files: landing by content, loading of whole CSV files, clean staging and published report tables."""

import csv
import hashlib
import io
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from conftest import as_bag, data_dir
from panelspark import jobs
from panelspark.operators import quality
from panelspark.plans import clean
from panelspark.sources import source_files, tables

HEADER = "countrycode,country,region,year,pop,gdppc"
FETCH = "file_id long, object_path string, fetched_at timestamp, http_status int, content string, declared_bytes long, declared_sha256 string"


def fetch(i, path, content, status=200, size=None, digest=None):
    return (i, path, datetime(2024, 1, 1) + timedelta(days=i), status, content, size, digest)


def test_first_intact_body_of_a_path_lands_unchanged(spark, tmp_path):
    # Made-up fetches: failed, cut short, altered and repeated ones.
    text = f"﻿{HEADER}\r\nAAA,é,East,1950,1,2\r\n"
    size, digest = len(text.encode()), hashlib.sha256(text.encode()).hexdigest()
    rows = [fetch(1, "a/b.csv", "error", 500), fetch(2, "a/b.csv", None), fetch(3, "a/b.csv", text[:-3], size=size),
            fetch(4, "a/b.csv", text.replace("é", "è"), size=size, digest=digest), fetch(5, "a/b.csv", text, size=size, digest=digest.upper()),
            fetch(6, "a/b.csv", "later"), fetch(7, "a_b.csv", ""), fetch(8, "../a b", "x"), fetch(9, "no", None, None)]
    fetches = spark.createDataFrame(rows, FETCH)
    judged = source_files.judge_fetches(fetches)
    assert [(r["outcome"], r["reason"]) for r in judged.orderBy("file_id").collect()] == [
        ("failed", "http_status"), ("failed", "no_content"), ("failed", "length"), ("failed", "checksum"), ("landed", None),
        ("skipped", None), ("landed", None), ("landed", None), ("failed", "http_status")]
    zone = str(tmp_path / "zone")
    assert source_files.land_files(fetches, judged, zone) == 3
    files = {p: p.stat().st_mtime_ns for p in Path(zone).iterdir()}
    assert sorted(p.read_bytes() for p in files) == sorted([text.encode(), b"", b"x"])
    assert source_files.land_files(fetches, judged, zone) == 0
    assert {p: p.stat().st_mtime_ns for p in Path(zone).iterdir()} == files
    assert {r["file_id"]: r["content"] for r in source_files.landed_files(spark, judged, zone).collect()} == {5: text, 8: "x"}


def test_records_follow_quotes_across_lines(spark, tmp_path):
    # Made-up files with line breaks in quotes, stray quotes, other column orders and broken records.
    bodies = {
        1: f'{HEADER}\r\nAAA,"Land,\r\n ""North"" ",East,1950,3,12.0\r\n\r\nBBB,5" pipe,"We"st,1951,,7\r\nCCC,c,East,19x0,1,1\r\nDDD,d\r\n',
        2: '﻿gdppc,year,note,pop,region,country,countrycode\n7,1951,"a\n\nb",,West,Borea,BBB\n7,1951,"a\n\nb",,West,Borea,BBB',
        3: "countrycode,country,region,year,pop\nAAA,a,East,1950,1\n",
        4: f'{HEADER}\nAAA,a,East,1950,1,2\nBBB,"never closed,East,1950,1,2\nCCC,c,East,1950,1,2\n',
        5: "", 6: HEADER,
    }
    files = spark.createDataFrame(list(bodies.items()), "file_id long, content string")
    got = source_files.load_files(files, str(tmp_path))
    want = []
    for i in (1, 2, 4):
        header, *records = csv.reader(io.StringIO(bodies[i].removeprefix("﻿"), newline=""))
        for r in records:
            v = {k: x or None for k, x in zip(header, r, strict=False)}
            if len(r) == len(header) and v["year"].isdigit():
                want.append((i, v["countrycode"], v["country"], v["region"], int(v["year"]), *(float(v[k]) if v[k] else None for k in ("pop", "gdppc"))))
    assert as_bag(got.collect()) == as_bag(want) and len(want) == 5
    bad = tables.published(spark, f"{tmp_path}/source_quarantine").select("file_id", "reason").collect()
    assert as_bag(bad) == as_bag([(1, "bad_number"), (1, "field_count"), (3, "missing_column"), (4, "field_count")])


RAW = "countrycode string, country string, region string, year long, pop double, gdppc double, run_id long, loaded_at timestamp"


def test_clean_staging_by_hand(spark, tmp_path):
    # Made-up deliveries: revisions, spellings and rows that break each rule.
    day = [datetime(2024, 1, d) for d in range(1, 5)]
    rows = [("AAA", "Aland", "East", 1950, 1.0, 2.0, 1, day[0]), ("AAA", " Aland ", "East", 1950, 3.0, None, 2, day[1]),
            ("AAA", "ALAND", "East", 1951, 4.0, 5.0, 1, day[0]), ("TWN", "Taiwan,  Province of China", "East", 1952, 6.0, 7.0, 1, day[0])]
    odd = [(None, "x", "East", 1900, 1.0, 1.0), ("AAA", " ", "East", 1901, 1.0, 1.0), ("AAA", "x", None, 1902, 1.0, 1.0), ("AAA", "x", "East", 0, 1.0, 1.0),
           ("AAA", "x", "East", None, 1.0, 1.0), ("AAA", "x", "East", 1950, 0.0, 1.0), ("AAA", "x", "East", 1950, 1.5, 1.0), ("AAA", "x", "East", 1950, 1.0, float("nan")),
           ("AAA", "x", "East", 1950, 1.0, 1e19)]
    raw = spark.createDataFrame(rows + [(*r, 3, day[3]) for r in odd], RAW)
    staged = clean.stage_clean(raw, str(tmp_path))
    want = [("AAA", "Aland", "East", 1950, None, 3), ("AAA", "Aland", "East", 1951, 5, 4), ("AAA", "Aland", "East", 1952, None, None),
            ("TWN", "Taiwan", "East", 1950, None, None), ("TWN", "Taiwan", "East", 1951, None, None), ("TWN", "Taiwan", "East", 1952, 7, 6)]
    assert as_bag(staged.collect()) == as_bag(want)
    assert tables.published(spark, f"{tmp_path}/clean_quarantine").count() == len(odd)
    assert clean.stage_clean(raw.limit(0), str(tmp_path)).count() == 0


def test_clean_staging_passes_blocking_checks_and_is_published(spark):
    folder = data_dir("odd")
    first = jobs.publish_marts(spark, folder)
    staging = tables.published(spark, f"{jobs.table_folder(spark, folder)}/clean_staging")
    report = quality.quality_report(staging, spark.read.parquet(f"{folder}/check_rules.parquet"), "staging")
    assert report.where("blocking and not passed").count() == 0 < report.count()
    rows = first.collect()
    total = {(r["table_name"], r["year"].year): r["gdp"] for r in rows}
    late = [year for name, year in total if name == "regional_gdp_share"]
    assert late and all(total["gdp_bubble_map", y] == pytest.approx(total["regional_gdp_share", y]) for y in late)
    with pytest.raises(ValueError, match="unique_key"):
        clean.publish_marts(staging.union(staging), jobs.published_marts(spark))
    assert as_bag(clean.published_years(spark, jobs.published_marts(spark)).collect()) == as_bag(rows)


def test_files_are_followed_to_the_report_tables(spark):
    found = jobs.refresh_from_source_files(spark, data_dir("odd"))
    marts = tables.published(spark, f"{jobs.published_marts(spark)}/gdp_bubble_map")
    sums = found.agg(*(F.sum(c) for c in ("records", "loaded_rows", "valid_rows", "staged_keys", "mart_rows"))).first()
    assert sums[0] > sums[1] >= sums[2] > sums[3] > sums[4] == marts.count()
    assert found.where("outcome != 'landed' and records > 0").count() == 0
