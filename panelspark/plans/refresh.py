"""Full and partial refreshes: raw, staging and the three marts, each checked before the next.

A refresh publishes every layer table (staging clustered by code and year, each mart in its report order) with
the rows breaking a row-level rule of raw or staging beside it, then evaluates that layer's declared rules;
rules on single rows are counted while the table is written. A layer runs only when no blocking
rule of an earlier layer failed (raw, then staging, then the marts, which depend on staging alone); a
blocked layer's rules are reported as not evaluated and its table stays as it was.

Restarts: the versions that a refresh publishes end in its ``tag``, which callers derive from the input files.
A refresh skips the steps whose table already is its own, so after any number of stops the tables and
the report equal those of one uninterrupted run, and new input replaces them all.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators import quality
from panelspark.plans import layers, marts
from panelspark.schemas import RAW_COLUMNS
from panelspark.sources import landed, landing, tables

REPORT_COLUMNS = ("rule_id", "table_name", "check_name", "column_name", "evaluated", "violations", "passed")
STAGING_ROW_CHECKS = ("not_null", "positive", "min", "max", "forbidden_value", "pattern")


class Stopped(RuntimeError):
    """Raised when a refresh is told to stop after a step (used to rehearse restarts)."""


@dataclass
class Refresh:
    """One refresh of the tables in ``place``."""

    spark: SparkSession
    place: str
    tag: str
    rules: DataFrame
    stop_after: str | None = None

    def table(self, name: str, build: Callable[[], DataFrame], order: tuple[str, ...] | list[str] = ()) -> DataFrame:
        """The table ``name``, published from ``build()`` unless this refresh did so before."""
        return self._published(name, build, order)[0]

    def _published(self, name: str, build: Callable[[], DataFrame], order=(), checked: bool = False) -> tuple[DataFrame, dict[str, int]]:
        path = f"{self.place}/{name}"
        version = tables.current_version(self.spark, path)
        if version and version.endswith(f"-{self.tag}"):
            return self.spark.read.parquet(version), {}
        df = build()
        counts = quality.row_counts(df, quality.read_rules(self.rules, name)) if checked else ()
        return tables.publish(df, path, order, self.tag, counts)

    def layer(self, name: str, build: Callable[[], DataFrame], order=()) -> tuple[DataFrame, DataFrame]:
        """Publish a layer and its check report."""
        table, measured = self._published(name, build, order, checked=True)
        report = self.table(f"report-{name}", lambda: quality.quality_report(table, self.rules, name, measured).select(
            "rule_id", "table_name", "check_name", "column_name", F.lit(True).alias("evaluated"), "violations", "passed", "blocking").coalesce(1))
        return table, report

    def not_run(self, name: str) -> DataFrame:
        """The report of a blocked layer."""
        return self.rules.where(F.col("table_name") == name).select(
            "rule_id", "table_name", "check_name", "column_name", F.lit(False).alias("evaluated"),
            F.lit(None).cast("bigint").alias("violations"), F.lit(None).cast("boolean").alias("passed"), "blocking")

    def reached(self, step: str) -> None:
        if self.stop_after == step:
            raise Stopped(step)


def _blocked(report: DataFrame) -> bool:
    """True when a blocking rule did not pass (a handful of rows are read)."""
    return report.where(F.col("blocking") & ~F.coalesce(F.col("passed"), F.lit(False))).limit(1).count() > 0


def _together(reports: list[DataFrame]) -> DataFrame:
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out.select(*REPORT_COLUMNS)


def _from_staging(run: Refresh, raw: DataFrame) -> list[DataFrame]:
    """Publish and check staging and the marts; returns their reports."""
    staging, report = run.layer("staging", lambda: marts.stage(raw), ["country_code", "year"])
    run.table("staging_invalid", lambda: layers.invalid_rows(staging, run.rules, "staging", STAGING_ROW_CHECKS))
    run.reached("staging")
    if _blocked(report):
        return [report, *map(run.not_run, layers.MARTS)]
    reports = [report]
    built = layers.build_marts(staging)
    for layer in layers.MARTS:
        reports.append(run.layer(layer, lambda layer=layer: built[layer], layers.MART_ORDER[layer])[1])
        run.reached(layer)
    return reports


def refresh_all(spark: SparkSession, panel_raw: DataFrame, lines: DataFrame, runs: DataFrame, rules: DataFrame,
                place: str, tag: str, stop_after: str | None = None, zone: str | None = None) -> DataFrame:
    """Full run: land new files once, load them with the existing raw rows, then stage, build marts and check.

    Raw is the existing raw rows plus the rows parsed from every landed file; the
    load's malformed lines go to the table ``quarantine``. Files land in ``zone``, or else in ``place``.
    """
    run = Refresh(spark, place, tag, rules, stop_after)
    landing.land_new_files(runs, lines, zone or f"{place}/landing")
    run.reached("landing")
    judged = run.table("judged", lambda: landed.judge_lines(lines))
    run.table("quarantine", lambda: landed.quarantined(judged))
    raw, report = run.layer("raw", lambda: panel_raw.select(*RAW_COLUMNS).unionByName(landed.raw_rows(judged).select(*RAW_COLUMNS)))
    run.table("raw_invalid", lambda: layers.invalid_rows(raw, rules, "raw"))
    run.reached("raw")
    if _blocked(report):
        return _together([report, *map(run.not_run, ("staging", *layers.MARTS))])
    return _together([report, *_from_staging(run, raw)])


def refresh_from_staging(spark: SparkSession, panel_raw: DataFrame, rules: DataFrame, place: str, tag: str,
                         stop_after: str | None = None) -> DataFrame:
    """Rebuild staging and the marts from the raw table as it stands (raw is neither reloaded nor checked)."""
    return _together(_from_staging(Refresh(spark, place, tag, rules, stop_after), panel_raw))
