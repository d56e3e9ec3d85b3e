"""Current versions, repeats and late rows against brute force, plus the laws of the merge."""

import math
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import as_bag, data_dir
from panelspark import jobs
from panelspark.operators import panel, revisions
from panelspark.plans import incremental

RAW_DDL = ("countrycode string, country string, region string, year bigint, pop double, gdppc double, "
           "run_id bigint, loaded_at timestamp")
RULE_DDL = "rule_id bigint, table_name string, column_name string, check_name string, argument string, blocking boolean"


def _order(v):
    """Sort key for a measure: NULL lowest, NaN highest."""
    if v is None:
        return (0, 0.0)
    if isinstance(v, float) and math.isnan(v):
        return (2, 0.0)
    return (1, v)


def brute_merge(rows):
    keys = {}
    for r in rows:
        keys.setdefault((r["countrycode"], r["year"]), []).append(r)
    out = {}
    for k, rs in keys.items():
        best = max(rs, key=lambda r: (r["loaded_at"], r["run_id"], _order(r["gdppc"]), _order(r["pop"])))
        out[k] = (best["loaded_at"], best["run_id"], best["gdppc"], best["pop"], len(rs))
    return out


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def raw_rows(request):
    return pq.read_table(f"{data_dir(request.param)}/panel_raw.parquet").to_pylist()


def test_merge_matches_brute_force(spark, raw_rows):
    df = spark.createDataFrame(raw_rows, RAW_DDL)
    got = {(r.countrycode, r.year): (r.loaded_at, r.run_id, r.gdppc, r.pop, r.versions)
           for r in revisions.merge_current(df).collect()}
    want = brute_merge(raw_rows)
    assert as_bag(got.items()) == as_bag(want.items())


def test_distinct_rows_sum_to_input(spark, raw_rows):
    df = spark.createDataFrame(raw_rows, RAW_DDL)
    d = revisions.distinct_rows(df)
    assert d.agg(F.sum("copies")).first()[0] == len(raw_rows)


def test_earlier_rows_change_only_versions(spark):
    # Made-up deliveries for the test.
    t0 = datetime(2025, 1, 1)
    rows = [("AAA", "A", "East", 2000, 1.0, 10.0, 1, t0), ("AAA", "A", "East", 2000, 2.0, float("nan"), 2, t0),
            (None, None, None, None, None, None, 3, t0)]
    df = spark.createDataFrame(rows, RAW_DDL)
    before = {(r.countrycode, r.year): r for r in revisions.merge_current(df).collect()}
    older = [("AAA", "Old", "West", 2000, 9.0, 99.0, 5, t0 - timedelta(days=1)),
             (None, "x", None, None, 1.0, 1.0, 6, t0 - timedelta(days=1))]
    after = {(r.countrycode, r.year): r
             for r in revisions.merge_current(df.unionByName(spark.createDataFrame(older, RAW_DDL))).collect()}
    assert before.keys() == after.keys()
    for k in before:
        b, a = before[k].asDict(), after[k].asDict()
        assert a.pop("versions") == b.pop("versions") + 1
        assert as_bag([tuple(a.values())]) == as_bag([tuple(b.values())])
    # NaN is the greatest gdppc among rows tied on load time and run.
    assert math.isnan(after[("AAA", 2000)].gdppc)


def test_upsert_is_order_free(spark, raw_rows):
    df = spark.createDataFrame(raw_rows, RAW_DDL)
    full = revisions.merge_current(df)
    a, b = df.where(F.col("run_id") % 2 == 0), df.where(F.col("run_id") % 2 == 1)
    ab = revisions.upsert_current(revisions.merge_current(a), b)
    ba = revisions.upsert_current(revisions.merge_current(b), a)
    want = as_bag(full.collect())
    assert as_bag(ab.collect()) == want
    assert as_bag(ba.collect()) == want


def test_as_of_laws(spark, raw_rows):
    df = spark.createDataFrame(raw_rows, RAW_DDL)
    latest = df.agg(F.max("loaded_at")).first()[0]
    earliest = df.agg(F.min("loaded_at")).first()[0]
    assert as_bag(revisions.panel_as_of(df, latest).collect()) == \
        as_bag(revisions.merge_current(df).drop("versions").collect())
    assert revisions.panel_as_of(df, earliest - timedelta(seconds=1)).count() == 0


def test_revisions_by_run_brute_force(spark):
    # Made-up deliveries for the test.
    t = datetime(2025, 1, 1)
    rows = [
        ("AAA", "A", "E", 2000, 1.0, 1.0, 1, t),
        ("AAA", "A", "E", 2000, 1.0, 1.0, 1, t),
        ("AAA", "A", "E", 2000, 2.0, 2.0, 2, t + timedelta(days=1)),
        ("AAA", "A", "E", 2001, 2.0, 2.0, 2, t + timedelta(days=1)),
        ("AAA", "A", "E", 2001, 3.0, 3.0, 3, t),
        (None, "A", "E", None, 3.0, 3.0, 3, t),
    ]
    got = {r.run_id: (r.rows, r.keys, r.new_keys, r.revised_keys, r.late_rows)
           for r in revisions.revisions_by_run(spark.createDataFrame(rows, RAW_DDL)).collect()}
    # run 1: key 2000 first, its two rows are late (run 2 delivered it later)
    # run 2: key 2000 revised after run 1; key 2001 revised after run 3 (loaded earlier)
    # run 3: key 2001 delivered earlier than run 2, so late and new; the NULL key is new
    assert got == {1: (2, 1, 1, 0, 2), 2: (2, 2, 0, 2, 0), 3: (2, 2, 2, 0, 1)}


def test_merged_rows_move_once(spark, tmp_path):
    raw = spark.createDataFrame([("AAA", "a", "r", 2000 + i, 1.0, 1.0, i % 2, datetime(2024, 1, 1 + i % 2)) for i in range(9)], RAW_DDL)
    plan = incremental._merged(None, raw, 4)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Exchange rangepartitioning" not in plan


def test_stored_rows_stay_in_place_when_others_come_in(spark, tmp_path):
    def rows(*found):
        return spark.createDataFrame([(code, "a", "r", 2000, pop, 1.0, run, datetime(2024, 1, run)) for code, pop, run in found], RAW_DDL)

    before = revisions.merge_current(rows(("AAA", 1.0, 2), ("BBB", 2.0, 2), (None, 3.0, 2)))
    merged = incremental._merged(before, rows(("AAA", 9.0, 1), ("BBB", 9.0, 3), (None, 9.0, 3), ("CCC", 4.0, 1)), 1)
    assert {r["countrycode"]: (r["pop"], r["versions"]) for r in merged.collect()} == {"AAA": (1.0, 2), "BBB": (9.0, 2), None: (9.0, 2), "CCC": (4.0, 1)}
    plan = merged._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and "strategy=broadcast" in plan


@pytest.mark.parametrize("job", [jobs.distinct_raw_rows, jobs.duplicate_staging_keys, jobs.mart_key_uniqueness, jobs.bubble_quality_report, jobs.panel_revision_log])
def test_more_files_are_grouped_in_more_tasks(spark, tmp_path, job):
    t0 = datetime(2025, 1, 1)
    rows = [(f"C{i % 50}", "A", "East", 2000 + i % 10, 1.0, 10.0, 1, t0) for i in range(100)]  # made up for the test
    spark.createDataFrame(rows, RAW_DDL).repartition(4).write.parquet(f"{tmp_path}/panel_raw.parquet")
    rules = [(1, "bubble", "country_code", "unique_key", "country_code,year", True)]
    spark.createDataFrame(rules, RULE_DDL).write.parquet(f"{tmp_path}/check_rules.parquet")
    found = job(spark, str(tmp_path))
    assert "RepartitionByExpression [" in found._jdf.queryExecution().optimizedPlan().toString()
    counts = {"distinct_raw_rows": 50, "duplicate_staging_keys": 50, "mart_key_uniqueness": 3, "bubble_quality_report": 1, "panel_revision_log": 0}
    assert found.count() == counts[job.__name__]
    raw = spark.read.parquet(f"{tmp_path}/panel_raw.parquet")
    assert panel.dealt_by(raw, "year").rdd.getNumPartitions() == 8 * raw.rdd.getNumPartitions() > 8
