"""Structured Streaming versions of the load, the revision merge and the raw checks.

All three read their input with ``readStream`` and keep a checkpoint, so a
stopped query resumes from its last committed micro-batch. Output written per
micro-batch goes into a folder named by the batch id and is replaced whole when
Spark re-runs that batch after a failure; a re-run batch has the same input, so
a restart neither loses nor repeats rows.

* :func:`load_stream` parses landed lines as they arrive. A file's header may
  arrive after some of its data lines; such lines wait in a *pending* table (not
  in memory) until the header is there.
* :func:`merge_stream` keeps the current panel: each batch is merged into the
  stored years it touches with the same ``max`` rule as the batch merge, so a
  late, older row never wins, and a batch costs in proportion to its years.
* :func:`raw_checks_stream` keeps the raw layer's row-level check counts as a
  streaming aggregation (complete mode), so the counts only grow.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelspark.operators import quality, revisions
from panelspark.plans import incremental
from panelspark.sources import landed, tables

_BATCH = re.compile(r"/b-(\d+)$")


def _batch_dirs(spark: SparkSession, folder: str, upto: int | None = None, below: int | None = None) -> list[str]:
    """Finished per-batch folders under ``folder``, in batch order, optionally bounded."""
    if not tables.path_exists(spark, folder):
        return []
    out = []
    for p in tables.list_dirs(spark, folder):
        m = _BATCH.search(p)
        if not m or not tables.is_complete(spark, p):
            continue
        b = int(m.group(1))
        if (upto is not None and b > upto) or (below is not None and b >= below):
            continue
        out.append((b, p))
    return [p for _, p in sorted(out)]


def _batch_path(folder: str, batch_id: int) -> str:
    return f"{folder}/b-{batch_id:012d}"


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Union of the finished per-batch outputs in ``folder`` (empty frame when none)."""
    dirs = _batch_dirs(spark, folder)
    return spark.read.parquet(*dirs) if dirs else spark.createDataFrame([], schema)


LINE_SCHEMA = "run_id bigint, line_no bigint, line string"
RAW_ROW_SCHEMA = ("run_id bigint, line_no bigint, countrycode string, country string, region string, "
                  "year bigint, pop double, gdppc double")
QUARANTINE_SCHEMA = "run_id bigint, line_no bigint, reason string, line string"


def load_stream(lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
                processing_time: str | None = None) -> StreamingQuery:
    """Start a stream that turns landed lines into raw rows under ``out_dir/rows``.

    Malformed lines go to ``out_dir/quarantine``; lines whose header has not
    arrived wait in ``out_dir/pending``.
    """
    headers_dir, rows_dir = f"{out_dir}/headers", f"{out_dir}/rows"
    quarantine_dir, pending_dir = f"{out_dir}/quarantine", f"{out_dir}/pending"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.select("run_id", "line_no", "line")
        batch.where(F.col("line_no") == 1).write.mode("overwrite").parquet(_batch_path(headers_dir, batch_id))
        header_lines = spark.read.parquet(*_batch_dirs(spark, headers_dir, upto=batch_id))
        prev = _batch_dirs(spark, pending_dir, below=batch_id)
        waiting = batch.where(F.col("line_no") > 1)
        if prev:
            waiting = waiting.unionByName(spark.read.parquet(prev[-1]))
        known_runs = header_lines.select("run_id").distinct()
        ready = waiting.join(known_runs, "run_id", "left_semi")
        waiting.join(known_runs, "run_id", "left_anti").write.mode("overwrite").parquet(
            _batch_path(pending_dir, batch_id))
        ready_headers = header_lines.join(ready.select("run_id").distinct(), "run_id", "left_semi")
        judged_path = _batch_path(f"{out_dir}/_judged", batch_id)
        landed.judge_lines(ready.unionByName(ready_headers)).write.mode("overwrite").parquet(judged_path)
        judged = spark.read.parquet(judged_path)
        landed.raw_rows(judged).write.mode("overwrite").parquet(_batch_path(rows_dir, batch_id))
        landed.quarantined(judged).write.mode("overwrite").parquet(_batch_path(quarantine_dir, batch_id))
        tables.remove_own(spark, judged_path)

    w = lines.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "30 seconds")
    return w.start()


CURRENT_SCHEMA = ("countrycode string, year bigint, country string, region string, pop double, gdppc double, "
                  "run_id bigint, loaded_at timestamp, versions bigint")


def merge_stream(raw_rows: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
                 processing_time: str | None = None,
                 rows_per_bucket: int = incremental.ROWS_PER_BUCKET) -> StreamingQuery:
    """Start a stream that keeps the current panel under ``out_dir/current`` up to date.

    The current panel is stored in (year, key bucket) cells; each micro-batch reads
    back and rewrites only the cells its rows touch, as one step named by the batch id (see
    :mod:`panelspark.plans.incremental`). A batch that Spark re-runs after a
    failure finds its step either committed (and leaves it) or unfinished (and
    redoes it whole from the same previous step), so no version is lost or
    counted twice.
    """
    state = f"{out_dir}/current"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.limit(1).count() > 0:
            incremental.apply_rows(batch.select(*revisions.RAW_ALL), state, batch_id,
                                   rows_per_bucket=rows_per_bucket)

    w = raw_rows.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "30 seconds")
    return w.start()


def current_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current panel as of the last committed micro-batch."""
    cur = incremental.current_panel(spark, f"{out_dir}/current")
    return cur if cur is not None else spark.createDataFrame([], CURRENT_SCHEMA)


def raw_checks_stream(raw_rows: DataFrame, rules: list[quality.Rule], out_dir: str, checkpoint: str,
                      available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start a streaming aggregation of the row-level raw rules' violation counts.

    The aggregation runs in complete mode: Spark keeps one running count per rule
    in its state store, and after each batch the whole (one-row) result replaces
    ``out_dir/counts/b-<batch>``.
    """
    row_rules = [(r, v) for r in rules if r.row_level and (v := quality.row_violation(raw_rows, r)) is not None]
    counts = raw_rows.agg(*[F.count_if(v).cast("bigint").alias(f"v{r.rule_id}") for r, v in row_rules])
    counts_dir = f"{out_dir}/counts"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(counts_dir, batch_id))

    w = counts.writeStream.outputMode("complete").foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "30 seconds")
    return w.start()


def raw_checks_report(spark: SparkSession, check_rules: DataFrame, out_dir: str) -> DataFrame:
    """The latest streamed counts as a report: one row per raw rule with violations and passed."""
    dirs = _batch_dirs(spark, f"{out_dir}/counts")
    declared = check_rules.where(F.col("table_name") == "raw").select(
        "rule_id", "table_name", "check_name", "column_name")
    if not dirs:
        return declared.select("*", F.lit(None).cast("bigint").alias("violations"),
                               F.lit(None).cast("boolean").alias("passed"))
    wide = spark.read.parquet(dirs[-1])
    ids = [int(c[1:]) for c in wide.columns]
    pairs = ", ".join(f"{i}L, v{i}" for i in ids)
    long = wide.selectExpr(f"stack({len(ids)}, {pairs}) AS (rule_id, violations)")
    return declared.join(long, "rule_id", "left").select(
        "rule_id", "table_name", "check_name", "column_name",
        F.col("violations").cast("bigint").alias("violations"), (F.col("violations") == 0).alias("passed"))
