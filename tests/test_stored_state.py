"""Jobs that keep state: tables stored as folders, rows that arrive later, and tables at a fixed place."""

import pyarrow.parquet as pq
import pytest

from conftest import as_bag, data_dir
from panelspark import jobs
from panelspark.operators import revisions
from panelspark.plans import diagnostics


@pytest.fixture
def growing(tmp_path):
    """A folder of tables in which panel_raw and landed_lines are folders that so far hold every other row."""
    source = data_dir("odd")
    parts = {}
    for name in ("panel_raw", "landed_lines", "check_rules"):
        table = pq.read_table(f"{source}/{name}.parquet")
        folder = tmp_path / f"{name}.parquet"
        folder.mkdir()
        halves = [table] if name == "check_rules" else [table.take(list(range(i, table.num_rows, 2))) for i in (0, 1)]
        pq.write_table(halves[0], folder / "part-0.parquet")
        parts[name] = halves[1:], folder

    def more():
        for rest, folder in parts.values():
            for table in rest:
                pq.write_table(table, folder / "part-1.parquet")

    return str(tmp_path), more


def test_second_half_of_a_run_is_merged(spark, growing):
    folder, more = growing
    jobs.merge_panel_revisions(spark, folder).collect()
    jobs.stream_merge_panel_revisions(spark, folder).collect()
    more()
    want = as_bag(revisions.merge_current(spark.read.parquet(f"{folder}/panel_raw.parquet")).collect())
    assert as_bag(jobs.merge_panel_revisions(spark, folder).collect()) == want
    assert as_bag(jobs.stream_merge_panel_revisions(spark, folder).collect()) == want


def test_files_that_are_new_are_merged_in_one_step(spark, growing):
    folder, more = growing
    more()
    jobs.stream_merge_panel_revisions(spark, folder)
    [state] = jobs.tables.list_dirs(spark, f"{jobs.table_folder(spark, folder)}-stream-merge")
    assert len(jobs.tables.list_dirs(spark, f"{state}/current/manifest")) == 1


def test_streams_read_tables_stored_as_folders(spark, growing):
    folder, more = growing
    more()
    batch = jobs.raw_quality_report(spark, folder)
    streamed = jobs.stream_raw_quality_report(spark, folder).select(*batch.columns)
    assert as_bag(streamed.collect()) == as_bag(batch.collect())
    loaded = jobs.load_raw_panel(spark, folder)
    assert as_bag(jobs.stream_load_raw_panel(spark, folder).select(*loaded.columns).collect()) == as_bag(loaded.collect())


def test_tables_are_replaced_where_they_lie(spark, growing):
    folder, more = growing
    before = jobs.stage_panel(spark, folder)
    place, rows = before.inputFiles()[0].rsplit("/", 2)[0], before.count()
    more()
    after = jobs.stage_panel(spark, folder)
    assert after.inputFiles()[0].rsplit("/", 2)[0] == place
    assert after.count() > rows == before.count()


def test_one_mart_is_rebuilt_alone(spark, growing):
    folder, _ = growing
    jobs.stage_panel(spark, folder)
    bubble = as_bag(jobs.gdp_bubble_map(spark, folder).collect())
    stamps = sorted(jobs.tables.file_stamps(spark, f"{jobs.table_folder(spark, folder)}/bubble"))
    first = as_bag(jobs.refresh_one_mart(spark, folder).collect())
    assert first == as_bag(jobs.refresh_one_mart(spark, folder).collect())
    assert sorted(jobs.tables.file_stamps(spark, f"{jobs.table_folder(spark, folder)}/bubble")) == stamps
    assert bubble


def test_landing_again_writes_nothing(spark):
    folder = data_dir("odd")
    jobs.land_source_once(spark, folder)
    stamps = jobs.tables.file_stamps(spark, jobs.landing_zone(spark, folder))
    jobs.land_source_once(spark, folder)
    assert jobs.tables.file_stamps(spark, jobs.landing_zone(spark, folder)) == stamps


def test_staging_changes(spark):
    columns = "country_code string, country string, region string, year long, gdp_per_capita long, population long"
    old = spark.createDataFrame([("A", "a", "r", 1, 1, 1), ("B", "b", "r", 1, 1, None), (None, "c", "r", 1, 1, 1)], columns)
    new = spark.createDataFrame([("A", "a", "s", 1, 2, 1), ("B", "b", "r", 1, 1, None), ("D", "d", "r", 1, 1, 1)], columns)
    found = {r["country_code"]: (r["change"], r["changed_columns"], r["old_region"], r["new_region"])
             for r in diagnostics.staging_changes(old, new).collect()}
    assert found == {"A": ("changed", ["region", "gdp_per_capita"], "r", "s"), "D": ("added", [], None, "r"),
                     None: ("removed", [], "r", None)}
    assert diagnostics.staging_changes(old, old).count() == 0


def test_growth_of_both_fills(spark):
    folder = data_dir("sf0.001")
    rows = jobs.regional_gdp_growth_yoy_linear(spark, folder).collect()
    assert len(rows) == jobs.regional_gdp_growth_linear(spark, folder).count()
    forward = {(r["year"], r["region"]): r["growth_pct"] for r in jobs.regional_gdp_growth_rate(spark, folder).collect()}
    assert all(r["forward_growth_pct"] == forward[r["year"], r["region"]] for r in rows)
    assert all(r["growth_pct"] == (r["gdp"] - r["prev_gdp"]) / r["prev_gdp"] * 100 for r in rows if r["prev_gdp"])


def test_bubble_rows_come_in_order(spark):
    rows = jobs.gdp_bubble_map(spark, data_dir("sf0.01")).select("country", "year").collect()
    keys = [(r["country"] is not None, r["country"] or "", r["year"]) for r in rows]
    assert keys == sorted(keys)
