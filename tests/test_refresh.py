"""Full and partial refreshes: gating on blocking checks, restarts and reruns."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import as_bag, data_dir
from panelspark.operators import quality
from panelspark.plans import refresh
from panelspark.sources import tables
from test_golden import GOLDEN, RAW_DDL


def _inputs(spark, size="sf0.01"):
    d = data_dir(size)
    return tuple(spark.read.parquet(f"{d}/{n}.parquet") for n in ("panel_raw", "landed_lines", "land_runs",
                                                                    "check_rules"))


def _tables(spark, state):
    return {name: as_bag(tables.published(spark, f"{state}/{name}").collect())
            for name in ("raw", "staging", "growth", "share", "bubble", "quarantine")
            if tables.current_version(spark, f"{state}/{name}")}


def test_raw_failure_blocks_every_later_layer(spark, tmp_path):
    raw, lines, runs, rules = _inputs(spark)
    state = str(tmp_path / "state")
    rep = refresh.refresh_all(spark, raw, lines, runs, rules, state, "a")
    rows = rep.collect()
    assert len(rows) == rules.count()
    raw_rows = [r for r in rows if r.table_name == "raw"]
    assert all(r.evaluated for r in raw_rows)
    assert any(not r.passed for r in raw_rows)  # the delivered panel has NULL codes
    assert all(not r.evaluated and r.violations is None and r.passed is None for r in rows if r.table_name != "raw")
    assert not os.path.exists(f"{state}/staging")
    assert tables.current_version(spark, f"{state}/quarantine")


def test_clean_panel_builds_all_layers(spark, tmp_path):
    _, _, _, rules = _inputs(spark)
    raw = spark.createDataFrame(GOLDEN, RAW_DDL)
    rep = refresh.refresh_from_staging(spark, raw, rules, str(tmp_path / "state"), "a").collect()
    assert {r.table_name for r in rep} == {"staging", "growth", "share", "bubble"}
    assert all(r.evaluated for r in rep)
    # the golden panel passes everything except the documented-only checks it is not built for
    assert all(r.passed for r in rep if r.table_name != "staging" or r.check_name not in ("pattern",))


@pytest.mark.parametrize("stop_after", ["landing", "raw", "staging", "growth"])
def test_restart_equals_one_run(spark, tmp_path, stop_after):
    _, _, _, rules = _inputs(spark)
    raw = spark.createDataFrame(GOLDEN, RAW_DDL)
    # A made-up landed file and landing run for the test.
    lines = spark.createDataFrame([(9, 1, "countrycode,country,region,year,pop,gdppc"),
                                   (9, 2, "AAA,Aland,East,1966,10,400"),
                                   (9, 3, "AAA,Aland,East,19x6,10,400"),
                                   (9, 4, '"TWN","Taiwan, Province of China",East,1966,5,1300'),
                                   (9, 5, "BBB,Borea,West,1966,20,310")],
                                  "run_id bigint, line_no bigint, line string")
    runs = spark.createDataFrame([(9, "landing/a.csv", "https://example.invalid/a", None, None, "landed", 1, 200)],
                                 "run_id bigint, object_path string, source_url string, started_at timestamp, "
                                 "finished_at timestamp, status string, bytes bigint, http_status int")
    runs = runs.withColumn("started_at", F.current_timestamp())
    one = str(tmp_path / "one")
    want_report = as_bag(refresh.refresh_all(spark, raw, lines, runs, rules, one, "a").collect())
    want_tables = _tables(spark, one)
    assert set(want_tables) == {"raw", "staging", "growth", "share", "bubble", "quarantine"}

    two = str(tmp_path / "two")
    with pytest.raises(refresh.Stopped):
        refresh.refresh_all(spark, raw, lines, runs, rules, two, "a", stop_after=stop_after)
    got = as_bag(refresh.refresh_all(spark, raw, lines, runs, rules, two, "a").collect())
    assert got == want_report
    assert _tables(spark, two) == want_tables
    # a second complete run changes nothing, landing included
    again = as_bag(refresh.refresh_all(spark, raw, lines, runs, rules, two, "a").collect())
    assert again == want_report
    assert _tables(spark, two) == want_tables
    landed = spark.read.parquet(*[p for p in tables.list_dirs(spark, f"{two}/landing")
                                  if tables.is_complete(spark, p)])
    assert landed.count() == 5


def test_tables_are_stored_in_report_order(spark, tmp_path):
    from panelspark.plans import layers

    _, _, _, rules = _inputs(spark)
    raw = spark.read.parquet(f"{data_dir('sf0.01')}/panel_raw.parquet").where(F.col("countrycode").isNotNull())
    state = str(tmp_path / "state")
    refresh.refresh_from_staging(spark, raw, rules.where(~F.col("blocking")), state, "a")
    for layer, keys in {**layers.MART_ORDER, "staging": ["country_code", "year"]}.items():
        df = tables.published(spark, f"{state}/{layer}").withColumn("_file", F.input_file_name())
        files = {}
        for r in df.select("_file", *keys).collect():
            files.setdefault(r._file, []).append(tuple((v is not None, v) for v in r[1:]))
        spans = []
        for f in sorted(files):
            rows = files[f]
            assert rows == sorted(rows), f"{layer}: rows of a file out of order"
            spans.append((rows[0], rows[-1]))
        for (_, hi), (lo, _) in zip(spans, spans[1:]):
            assert hi <= lo, f"{layer}: files overlap"


def test_new_input_replaces_the_tables_and_leaves_old_results_readable(spark, tmp_path):
    _, _, _, rules = _inputs(spark)
    raw = spark.createDataFrame(GOLDEN, RAW_DDL)
    place = str(tmp_path / "state")
    first = refresh.refresh_from_staging(spark, raw, rules, place, "a")
    staging, share = (tables.published(spark, f"{place}/{name}") for name in ("staging", "share"))
    rows = staging.count(), share.count()
    fewer = raw.where("countrycode = 'AAA'")
    refresh.refresh_from_staging(spark, fewer, rules, place, "b")
    assert tables.published(spark, f"{place}/staging").count() == fewer.count() < rows[0]
    assert (staging.count(), share.count()) == rows and first.count() > 0
    refresh.refresh_from_staging(spark, raw, rules, place, "a")  # back to the first input
    assert as_bag(tables.published(spark, f"{place}/staging").collect()) == as_bag(staging.collect())


def test_a_stopped_write_leaves_the_table_as_it_was(spark, tmp_path):
    path = str(tmp_path / "numbers")
    tables.publish(spark.range(5), path)
    fails = spark.range(100).select(F.when(F.col("id") < 99, F.col("id")).otherwise(F.raise_error(F.lit("stop"))).alias("id"))
    with pytest.raises(Exception, match="stop"):
        tables.publish(fails, path)
    assert tables.published(spark, path).count() == 5
    assert tables.publish(spark.range(7), path)[0].count() == tables.published(spark, path).count() == 7


def test_checks_measured_while_writing_equal_those_of_the_stored_table(spark, tmp_path):
    raw, _, _, rules = _inputs(spark)
    place = str(tmp_path / "state")
    found = refresh.refresh_from_staging(spark, raw, rules, place, "a").where("evaluated").drop("evaluated")
    again = quality.quality_report(tables.published(spark, f"{place}/staging"), rules, "staging").drop("blocking")
    assert as_bag(found.collect()) == as_bag(again.collect())
    assert found.agg(F.sum("violations")).first()[0] > 0
