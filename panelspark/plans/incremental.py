"""Incremental upkeep of the current panel and the share mart.

New delivering runs are merged into the current panel, and only the stored
cells their keys touch are rewritten; every other cell keeps its stored rows.
The current panel is stored in cells of (year, key bucket), where the bucket is a
hash of the country code, so a run revising a few countries of a large year
rewrites those countries' buckets, not the whole year. The share mart needs the
whole year (world totals), so it is stored and rewritten by year:

    state/current/step=<n>/year=<y>/bucket=<b>/   current rows of cell (y, b) as of step n
    state/share/step=<n>/year=<y>/                share rows of year y as of step n
    state/manifest/step=<n>/                      the step holding every cell and year,
                                                  the applied runs and the bucket count

The bucket count is fixed by the first step from its rows per year, so a small
panel keeps one bucket per year and a large one splits each year into up to
``MAX_BUCKETS`` cells.

Step n rewrites only the touched cells (and years, for the share) and then
writes its manifest. A step counts once its manifest is complete; a step cut off
before that is redone whole (same step number, same input), so a restart
neither loses nor doubles anything. Reading a table joins its step folders with
the small manifest, and Spark prunes the folders that the manifest does not name.

The manifest records each applied run with a digest of its rows. A run whose
digest is unchanged is never applied again, so applying the same runs twice
changes nothing; if rows of an applied run arrive later, the panel is built anew.
Since the merge is a ``max`` with added counts, the order in which runs are
applied does not matter.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators import revisions
from panelspark.plans import marts
from panelspark.sources import tables

SHARE_COLUMNS = ["region", "year", "gdp", "world_gdp", "gdp_share"]

# A first step aims at about this many current rows per (year, bucket) cell.
ROWS_PER_BUCKET = 250_000
MAX_BUCKETS = 1024
# Up to this many keys of incoming rows are sent to every task that reads stored cells.
BROADCAST_KEYS = 2_000_000


def _steps(spark: SparkSession, state: str) -> list[int]:
    """Committed steps (those whose manifest is complete)."""
    root = f"{state}/manifest"
    if not tables.path_exists(spark, root):
        return []
    return [int(p.rsplit("step=", 1)[1]) for p in tables.list_dirs(spark, root)
            if "step=" in p and tables.is_complete(spark, p)]


def latest_step(spark: SparkSession, state: str) -> int | None:
    steps = _steps(spark, state)
    return max(steps) if steps else None


def _manifest(spark: SparkSession, state: str, step: int) -> tuple[DataFrame, DataFrame, DataFrame, int]:
    """(years, cells, runs, bucket count) recorded by the committed ``step``."""
    m = spark.read.parquet(f"{state}/manifest/step={step}")
    years = m.where(F.col("kind") == "year").select(F.col("key").alias("year"), F.col("step").alias("_step"))
    cells = m.where(F.col("kind") == "cell").select(
        F.col("key").alias("year"), "bucket", F.col("step").alias("_step"))
    runs = m.where(F.col("kind") == "run").select(F.col("key").alias("run_id"), "digest")
    buckets = m.where(F.col("kind") == "buckets").select("key").first()[0]
    return years, cells, runs, int(buckets)


def _digests(rows: DataFrame) -> DataFrame:
    """One row per run with a digest of its rows; digests of a run's parts add up to that of the run."""
    columns = [*revisions.RAW_ALL, *(F.col(c).isNull() for c in revisions.RAW_ALL)]
    return rows.groupBy("run_id").agg(F.sum(F.xxhash64(*columns).cast("decimal(28,0)")).cast("decimal(38,0)").alias("digest"))


def _bucket(buckets: int):
    """Key bucket of a row: a hash of its country code (NULL codes share one bucket)."""
    return F.pmod(F.xxhash64("countrycode"), F.lit(buckets)).cast("int")


def _bucket_count(rows: DataFrame, rows_per_bucket: int) -> int:
    """Smallest power of two that keeps a year's cells near ``rows_per_bucket`` rows."""
    n, years = rows.agg(F.count(F.lit(1)), F.count_distinct("year")).first()
    per_year = n / max(years, 1)
    buckets = 1
    while buckets < MAX_BUCKETS and per_year > buckets * rows_per_bucket:
        buckets *= 2
    return buckets


def _merged(cells_before: DataFrame | None, rows: DataFrame, buckets: int) -> DataFrame:
    """The rows of all touched cells after ``rows`` have come in, with their ``bucket``.

    Rows move once, straight to the task that merges and writes their cell. Stored rows whose keys don't
    come in again stay in the task that reads them; keys are told apart by a hash, as an upsert changes no others.
    """
    incoming = revisions.as_current(rows)
    if cells_before is None:
        return revisions.latest(incoming.withColumn("bucket", _bucket(buckets)).repartition("year", "bucket"), "bucket")
    key = F.xxhash64(*revisions.KEY)
    keys = rows.select(key.alias("_key")).distinct()
    if keys.count() <= BROADCAST_KEYS:
        keys = F.broadcast(keys)
    before = cells_before.withColumn("_key", key)
    again = before.join(keys, "_key", "left_semi").drop("_key").unionByName(incoming)
    changed = revisions.latest(again.withColumn("bucket", _bucket(buckets)).repartition("year", "bucket"), "bucket")
    return before.join(keys, "_key", "left_anti").drop("_key").withColumn("bucket", _bucket(buckets)).unionByName(changed)


def _same_cell(left: DataFrame, right: DataFrame):
    cond = left["year"].eqNullSafe(right["year"])
    if "bucket" in right.columns and "bucket" in left.columns:
        cond = cond & (left["bucket"] == right["bucket"])
    return cond


def _stored(spark: SparkSession, state: str, table: str, parts: DataFrame) -> DataFrame:
    """The rows of ``table`` held by the manifest ``parts`` (year, step, and bucket for the current panel)."""
    df = spark.read.parquet(f"{state}/{table}")
    joined = df.join(parts, _same_cell(df, parts) & (df["step"] == parts["_step"]), "left_semi")
    return joined.drop("step", "bucket").withColumn("year", F.col("year").cast("bigint"))


def current_panel(spark: SparkSession, state: str) -> DataFrame | None:
    step = latest_step(spark, state)
    if step is None:
        return None
    _, cells, _, _ = _manifest(spark, state, step)
    return _stored(spark, state, "current", cells).select(*revisions.CURRENT_COLUMNS, "versions")


def share_mart(spark: SparkSession, state: str) -> DataFrame | None:
    step = latest_step(spark, state)
    if step is None:
        return None
    years, _, _, _ = _manifest(spark, state, step)
    stored = _stored(spark, state, "share", years)
    return stored.select("region", marts.year_to_date("year").alias("year"), "gdp", "world_gdp", "gdp_share")


def apply_new_runs(raw: DataFrame, state: str, with_share: bool = True,
                   rows_per_bucket: int = ROWS_PER_BUCKET) -> int | None:
    """Merge the runs of ``raw`` not applied yet and rewrite the touched cells; returns the committed step.

    If ``raw`` holds other rows of an applied run than before, all cells are built anew from ``raw``.
    """
    spark = raw.sparkSession
    last = latest_step(spark, state)
    fresh, anew = raw, False
    if last is not None:
        _, _, runs_before, _ = _manifest(spark, state, last)
        before = runs_before.select(F.col("run_id").alias("_run"), F.col("digest").alias("_before"))
        same_run = F.col("run_id").eqNullSafe(F.col("_run"))  # rows without a run are a run of their own
        anew = _digests(raw).join(before, same_run).where(F.col("digest") != F.col("_before")).limit(1).count() > 0
        if not anew:
            fresh = raw.join(before, same_run, "left_anti")
    if fresh.limit(1).count() == 0:
        return last
    return apply_rows(fresh, state, 0 if last is None else last + 1, with_share=with_share,
                      rows_per_bucket=rows_per_bucket, anew=anew)


def apply_rows(rows: DataFrame, state: str, step: int, with_share: bool = False,
               rows_per_bucket: int = ROWS_PER_BUCKET, anew: bool = False) -> int:
    """Merge raw ``rows`` into the stored current panel as step ``step`` (greater than every committed step).

    Only the (year, bucket) cells present in ``rows`` are read back and
    rewritten. When ``with_share`` is set, the share rows of the touched years
    are rebuilt from those years' current rows. The manifest written last
    records every cell's and year's step, the runs applied so far and the bucket
    count. A step that is already committed is left as it is, so re-running it
    changes nothing. ``anew`` leaves out all that earlier steps stored.
    """
    spark = rows.sparkSession
    if tables.is_complete(spark, f"{state}/manifest/step={step}"):
        return step
    committed = [s for s in _steps(spark, state) if s < step and not anew]
    last = max(committed) if committed else None
    years_before = cells_before = runs_before = None
    rows = rows.select(*revisions.RAW_ALL)
    if last is None:
        buckets = _bucket_count(rows, rows_per_bucket)
    else:
        years_before, cells_before, runs_before, buckets = _manifest(spark, state, last)
    touched = rows.select("year", _bucket(buckets).alias("bucket")).distinct().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        touched_years = touched.select("year").distinct()
        before = None
        if last is not None:
            before = _stored(spark, state, "current", cells_before.join(touched, _same_cell(cells_before, touched),
                                                                         "left_semi"))
            before = before.select(*revisions.CURRENT_COLUMNS, "versions")
        # A task holds whole cells, so a step writes about one file per cell; sorted codes are stored in less space.
        _merged(before, rows, buckets).sortWithinPartitions("year", "bucket", "countrycode") \
            .write.mode("overwrite").partitionBy("year", "bucket").parquet(f"{state}/current/step={step}")

        cells_now = touched.select("year", "bucket", F.lit(step).alias("_step"))
        if cells_before is not None:
            cells_now = cells_before.join(touched, _same_cell(cells_before, touched), "left_anti") \
                .unionByName(cells_now)
        years_now = touched_years.select("year", F.lit(step).alias("_step"))
        if years_before is not None:
            years_now = years_before.join(touched_years, _same_cell(years_before, touched_years), "left_anti") \
                .unionByName(years_now)

        if with_share:
            # A touched year's share needs all of its cells: the rewritten ones and the kept ones.
            year_cells = cells_now.join(touched_years, _same_cell(cells_now, touched_years), "left_semi")
            year_rows = _stored(spark, state, "current", year_cells)
            staged = marts.stage(year_rows.select(*revisions.RAW_ALL))
            share = marts.regional_gdp_share(staged).select(
                "region", F.year("year").cast("bigint").alias("year"), "gdp", "world_gdp", "gdp_share")
            share.repartitionByRange("year", "region").write.mode("overwrite").partitionBy("year").parquet(
                f"{state}/share/step={step}")

        runs = _digests(rows)
        if runs_before is not None:
            runs = runs_before.unionByName(runs).groupBy("run_id").agg(F.sum("digest").cast("decimal(38,0)").alias("digest"))
        run_rows = runs.select(F.col("run_id").alias("key"), "digest", F.lit(step).alias("step"))
        no_bucket = F.lit(None).cast("int").alias("bucket")
        manifest = years_now.select(F.col("year").alias("key"), no_bucket, F.col("_step").alias("step"),
                                    F.lit("year").alias("kind")) \
            .unionByName(cells_now.select(F.col("year").alias("key"), "bucket", F.col("_step").alias("step"),
                                          F.lit("cell").alias("kind"))) \
            .unionByName(run_rows.select("key", no_bucket, "step", F.lit("run").alias("kind"), "digest"),
                         allowMissingColumns=True) \
            .unionByName(spark.range(1).select(F.lit(buckets).cast("bigint").alias("key"), no_bucket,
                                               F.lit(step).alias("step"), F.lit("buckets").alias("kind")),
                         allowMissingColumns=True)
        manifest.coalesce(1).write.mode("overwrite").parquet(f"{state}/manifest/step={step}")
    finally:
        touched.unpersist()
    return step
