"""Landing source files into the raw zone, at most once per path.

``land_runs`` logs every attempt to land a file: its path, when it started and
ended, and whether it landed, was skipped (the path was already there), failed
or stopped. The write-once rule keeps the first landed file of a path; later
attempts for that path must write nothing.

The summaries here are grouped aggregations over the attempt log, keyed by the
exact path text. The landing step writes the lines of files whose path is not in
the landing zone yet, after an anti-join against the zone's manifest, so a rerun
or a restart writes nothing new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.sources import tables


def _earliest_landed() -> F.Column:
    # struct ordering: earliest started_at first, then smallest run_id
    landed = F.col("status") == "landed"
    return F.min(F.when(landed, F.struct("started_at", "run_id")))


def land_once_summary(runs: DataFrame) -> DataFrame:
    """Per path: the run whose landed file is kept, attempts, skipped and unfinished runs."""
    g = runs.groupBy("object_path").agg(
        _earliest_landed().alias("_kept"),
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == "skipped").alias("skipped"),
        F.count_if(F.col("status").isNull() | (F.col("status") == "failed")).alias("unfinished"),
    )
    return g.select("object_path", F.col("_kept.run_id").alias("landed_run_id"), "attempts", "skipped",
                    "unfinished", F.col("_kept").isNotNull().alias("is_landed"))


def landing_status(runs: DataFrame) -> DataFrame:
    """Per path: attempts by outcome, the kept run under the write-once rule, and the last attempt."""
    g = runs.groupBy("object_path").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == "landed").alias("landed"),
        F.count_if(F.col("status") == "skipped").alias("skipped"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("status").isNull() | F.col("finished_at").isNull()).alias("unfinished"),
        _earliest_landed().alias("_kept"),
        F.max("started_at").alias("last_attempt_at"),
    )
    return g.select("object_path", "attempts", "landed", "skipped", "failed", "unfinished",
                    F.col("_kept.run_id").alias("kept_run_id"), F.col("_kept").isNotNull().alias("present"),
                    "last_attempt_at")


def retry_list(runs: DataFrame) -> DataFrame:
    """Paths never landed whose latest attempt failed or stopped: exactly what a restart must fetch."""
    g = runs.groupBy("object_path").agg(
        F.count_if(F.col("status") == "landed").alias("_landed"),
        F.max(F.struct("started_at", "run_id", "status", "http_status")).alias("_last"),
        F.count(F.lit(1)).alias("attempts"),
    )
    last_status = F.col("_last.status")
    return g.where((F.col("_landed") == 0) & (last_status.isNull() | (last_status == "failed"))).select(
        "object_path",
        F.col("_last.run_id").alias("last_run_id"),
        last_status.alias("last_status"),
        F.col("_last.started_at").alias("last_started_at"),
        F.col("_last.http_status").alias("last_http_status"),
        "attempts",
    )


def landed_batches(spark, zone: str) -> list[str]:
    """Finished batch folders of a landing zone (each holds whole files and a ``_SUCCESS`` marker)."""
    if not tables.path_exists(spark, zone):
        return []
    return [p for p in tables.list_dirs(spark, zone) if tables.is_complete(spark, p)]


def land_new_files(runs: DataFrame, lines: DataFrame, zone: str) -> DataFrame:
    """Write into ``zone`` the lines of every kept file whose path the zone does not hold yet.

    The zone is a folder of batches; each batch is a Parquet table of
    ``(object_path, run_id, line_no, line)`` written whole into a new folder, and
    only a batch with its ``_SUCCESS`` marker counts. Paths in finished batches
    are removed with an anti-join first, a call without new paths writes nothing, and a batch
    cut off part-way is ignored and redone whole by the restart. Returns the
    paths written by this call, with their run.
    """
    spark = runs.sparkSession
    kept = land_once_summary(runs).where(F.col("is_landed")).select(
        "object_path", F.col("landed_run_id").alias("run_id"))
    done = landed_batches(spark, zone)
    if done:
        present = spark.read.parquet(*done).select("object_path").distinct()
        kept = kept.join(present, "object_path", "left_anti")
    batch = f"{zone.rstrip('/')}/batch-{tables.unique_suffix()}"
    todo = kept.join(lines, "run_id").select("object_path", "run_id", "line_no", "line")
    if todo.isEmpty():
        return todo.select("object_path", "run_id")
    todo.write.mode("overwrite").parquet(batch)
    return spark.read.parquet(batch).select("object_path", "run_id").distinct()


def landed_lines_of(spark, zone: str) -> DataFrame | None:
    """All lines held by the finished batches of a landing zone, or None when it holds none."""
    done = landed_batches(spark, zone)
    if not done:
        return None
    return spark.read.parquet(*done).select("run_id", "line_no", "line")
