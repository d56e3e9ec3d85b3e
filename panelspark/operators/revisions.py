"""Revisions of the raw panel: current versions, repeats and late deliveries.

A key of the raw panel is ``(countrycode, year)``; NULL is a value like any
other, so rows without a code or year still form keys. A key can be delivered
several times: repeated identical rows, revisions from a later run, and late
rows that arrive after a newer version.

The current version of a key is picked with one ``max`` over a struct whose
leading fields are the ordering (latest ``loaded_at``, then highest ``run_id``,
then greatest ``gdppc`` and ``pop``). Struct ordering puts NULL lowest and NaN
highest, which is the tie rule wanted, and ``max`` is a partial aggregate: each
task combines its own rows before the shuffle, so a heavily revised key never
reaches one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.operators.panel import dealt_by

KEY = ["countrycode", "year"]
ORDER = ["loaded_at", "run_id", "gdppc", "pop"]
PAYLOAD = ["country", "region"]
RAW_ALL = ["countrycode", "country", "region", "year", "pop", "gdppc", "run_id", "loaded_at"]
CURRENT_COLUMNS = ["countrycode", "year", "country", "region", "pop", "gdppc", "run_id", "loaded_at"]


def latest_version() -> Column:
    """Aggregate: the struct of the winning row's columns (ordering fields first)."""
    return F.max(F.struct(*[F.col(c) for c in ORDER + PAYLOAD]))


def latest(rows: DataFrame, *place: str) -> DataFrame:
    """The latest version of each key among ``rows`` (with ``versions``, which add up); ``place`` are columns that follow from the key."""
    g = rows.groupBy(*KEY, *place).agg(latest_version().alias("_v"), F.sum("versions").cast("bigint").alias("versions"))
    return g.select(*KEY, *[F.col(f"_v.{c}").alias(c) for c in PAYLOAD + ["pop", "gdppc", "run_id", "loaded_at"]], "versions", *place)


def as_current(raw: DataFrame) -> DataFrame:
    """Raw rows as rows of a current table, each standing for one version."""
    return raw.select(*CURRENT_COLUMNS, F.lit(1).cast("bigint").alias("versions"))


def merge_current(raw: DataFrame) -> DataFrame:
    """One row per key holding its latest loaded version, with how many input rows the key had."""
    return latest(as_current(raw))


def panel_as_of(raw: DataFrame, cutoff) -> DataFrame:
    """The current panel counting only rows loaded at or before ``cutoff`` (a timestamp or Column)."""
    c = cutoff if isinstance(cutoff, Column) else F.lit(cutoff).cast("timestamp")
    return merge_current(raw.where(F.col("loaded_at") <= c)).drop("versions")


def upsert_current(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge new raw rows into a current table (with ``versions``); order and repeats of batches do not matter.

    The older version never replaces a newer one because both sides meet in the
    same ``max``; ``versions`` adds up. Re-applying a batch that is already in
    ``current`` would count its rows again, so callers apply each batch once
    (the streaming and incremental jobs record which batches or runs they applied).
    """
    return latest(current.select(*CURRENT_COLUMNS, "versions").unionByName(as_current(incoming)))


def distinct_rows(raw: DataFrame) -> DataFrame:
    """Each distinct raw row once, with how many copies of it there are (NULL equals NULL, NaN equals NaN)."""
    return dealt_by(raw, *RAW_ALL).groupBy(*RAW_ALL).agg(F.count(F.lit(1)).alias("copies"))


def revision_log(raw: DataFrame) -> DataFrame:
    """Keys delivered in two or more distinct versions of (country, region, pop, gdppc).

    Versions are grouped first (grouping keys treat NULL and NaN as equal values),
    then each key's versions are counted in a second aggregation. Rows are dealt
    by key, so both happen in one task and rows move once.
    """
    per_version = dealt_by(raw, *KEY).groupBy(*KEY, "country", "region", "pop", "gdppc").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("loaded_at").alias("_first"),
        F.max("loaded_at").alias("_last"),
        F.max(F.struct(*ORDER)).alias("_v"),
    )
    per_key = per_version.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("_n").alias("rows"),
        F.min("_first").alias("first_loaded_at"),
        F.max("_last").alias("last_loaded_at"),
        F.max("_v").alias("_cur"),
    )
    return per_key.where(F.col("versions") >= 2).select(
        *KEY, "versions", F.col("rows").cast("bigint").alias("rows"), "first_loaded_at", "last_loaded_at",
        F.col("_cur.gdppc").alias("current_gdppc"), F.col("_cur.pop").alias("current_pop"))


def revisions_by_run(raw: DataFrame) -> DataFrame:
    """Per run: rows, distinct keys, keys new to it, keys it revised after an earlier load, and late rows.

    A key is revised by a run when another run delivered it strictly earlier than
    one of this run's rows; a row is late when another run delivered its key
    later. Work happens on rows collapsed to (key, run, loaded_at), and the
    other-run extremes of each key come from the top two per-run values in a
    window over the key, which stays small (one entry per run touching the key).
    """
    cells = raw.groupBy(*KEY, "run_id", "loaded_at").agg(F.count(F.lit(1)).alias("_n"))
    # All windows are partitioned by the key alone, so the cells shuffle once more; the
    # per-run values use a range frame over the run's own peers (same run_id).
    per_run = Window.partitionBy(*KEY).orderBy("run_id").rangeBetween(0, 0)
    per_key = Window.partitionBy(*KEY)
    g = cells.withColumn("_run_max", F.max("loaded_at").over(per_run)).withColumn(
        "_run_min", F.min("loaded_at").over(per_run))
    g = g.withColumn("_kmax", F.max("_run_max").over(per_key)).withColumn("_kmin", F.min("_run_min").over(per_key))
    g = g.withColumn(
        "_runs_at_max", F.size(F.collect_set(F.when(F.col("_run_max") == F.col("_kmax"), F.col("run_id"))).over(per_key))
    ).withColumn(
        "_runs_at_min", F.size(F.collect_set(F.when(F.col("_run_min") == F.col("_kmin"), F.col("run_id"))).over(per_key))
    ).withColumn(
        "_max2", F.max(F.when(F.col("_run_max") < F.col("_kmax"), F.col("_run_max"))).over(per_key)
    ).withColumn(
        "_min2", F.min(F.when(F.col("_run_min") > F.col("_kmin"), F.col("_run_min"))).over(per_key)
    )
    other_max = F.when((F.col("_run_max") == F.col("_kmax")) & (F.col("_runs_at_max") == 1), F.col("_max2")) \
        .otherwise(F.col("_kmax"))
    other_min = F.when((F.col("_run_min") == F.col("_kmin")) & (F.col("_runs_at_min") == 1), F.col("_min2")) \
        .otherwise(F.col("_kmin"))
    g = g.withColumn("_other_max", other_max).withColumn("_other_min", other_min)
    key_run = g.groupBy(*KEY, "run_id").agg(
        F.sum("_n").alias("_rows"),
        F.max(F.coalesce(F.col("_other_min") < F.col("loaded_at"), F.lit(False))).alias("_revised"),
        F.sum(F.when(F.col("loaded_at") < F.col("_other_max"), F.col("_n")).otherwise(0)).alias("_late"),
    )
    out = key_run.groupBy("run_id").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("_revised")).alias("revised_keys"),
        F.sum("_late").cast("bigint").alias("late_rows"),
    )
    return out.select("run_id", "rows", "keys", (F.col("keys") - F.col("revised_keys")).alias("new_keys"),
                      "revised_keys", "late_rows")
