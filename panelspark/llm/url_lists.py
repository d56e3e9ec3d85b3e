"""Block lists over time: each capture of a URL is judged by the entries that were active when it was fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.llm.graph import bounded, stored


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Turn dated changes (entry, changed_at, listed) into intervals (entry, active_from, active_to) in which an entry was listed.

    ``active_to`` is the first moment no longer listed, NULL if that never came. Changes that repeat the
    state before them do nothing; of several changes at one moment a removal wins. Entries are
    compared in lower case, without a final slash; changes without entry, date or state are ignored.
    """
    entry = F.lower(F.regexp_replace("entry", "/+$", ""))
    known = changes.select(entry.alias("entry"), "changed_at", "listed").dropna().groupBy("entry", "changed_at").agg(F.min("listed").alias("listed"))
    order = Window.partitionBy("entry").orderBy("changed_at")
    turns = known.withColumn("before", F.lag("listed", 1, False).over(order)).where("listed != before")
    spans = turns.withColumn("active_to", F.lead("changed_at").over(order)).where("listed")
    return spans.select("entry", F.col("changed_at").alias("active_from"), "active_to")


def judged(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Add ``blocked`` and ``matched_entry`` to captures (url, fetched_at and any other columns).

    An entry is a host, which covers its subdomains, or a host with a path, which covers what lies below
    it on that host. ``matched_entry`` is the longest active one, NULL if none; a capture without
    url or date is not blocked. Every row is kept, repeated ones too; columns of these names are replaced.
    """
    captures = captures.drop("blocked", "matched_entry")
    parts = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)(?::\d*)?([^?#]*)"
    host, path = (F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), parts, i)) for i in (1, 2))
    labels, steps = F.split(host, r"\."), F.filter(F.split(path, "/"), lambda s: s != "")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    below = F.when(F.size(steps) > 0, F.transform(F.sequence(F.lit(1), F.size(steps)), lambda i: F.concat_ws("/", host, F.array_join(F.slice(steps, 1, i), "/")))).otherwise(F.array().cast("array<string>"))

    intervals = bounded(stored(validity_intervals(changes), "validity-intervals"))
    moments = captures.select("url", "fetched_at").dropna().distinct()
    keyed = moments.select("url", "fetched_at", F.explode(F.array_distinct(F.concat(domains, below))).alias("entry"))
    active = (F.col("fetched_at") >= F.col("active_from")) & (F.col("active_to").isNull() | (F.col("fetched_at") < F.col("active_to")))
    hits = keyed.join(intervals, "entry").where(active).groupBy("url", "fetched_at").agg(F.max(F.struct(F.length("entry").alias("n"), "entry")).alias("best"))
    same = (F.col("own.url") == F.col("hit.url")) & (F.col("own.fetched_at") == F.col("hit.fetched_at"))
    best = F.col("hit.best")
    return captures.alias("own").join(hits.alias("hit"), same, "left").select("own.*", best.isNotNull().alias("blocked"), best["entry"].alias("matched_entry"))
