"""The five layer tables and their check reports.

``build_layers`` returns the lazy raw, staging and mart tables of one refresh;
the report functions evaluate a layer's declared rules over its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.operators import quality
from panelspark.plans import marts

LAYER_ORDER = ("raw", "staging", "growth", "share", "bubble")
MARTS = ("growth", "share", "bubble")

# Row order in which each report table is stored (and read by its consumers).
MART_ORDER = {"growth": ["year", "region"], "share": ["year", "region"], "bubble": ["country", "year"]}

# Raw columns the raw checks see, in their delivered names.
RAW_CHECKED = ("countrycode", "country", "region", "year", "pop", "gdppc")


def build_marts(staged: DataFrame) -> dict[str, DataFrame]:
    return {
        "growth": marts.regional_gdp_growth(staged, "forward"),
        "share": marts.regional_gdp_share(staged),
        "bubble": marts.gdp_bubble_map(staged),
    }


def build_layers(raw: DataFrame) -> dict[str, DataFrame]:
    staged = marts.stage(raw)
    return {"raw": raw, "staging": staged, **build_marts(staged)}


def layer_report(table: DataFrame, check_rules: DataFrame, layer: str,
                 columns: tuple[str, ...] = ("rule_id", "check_name", "column_name", "violations", "passed")
                 ) -> DataFrame:
    return quality.quality_report(table, check_rules, layer).select(*columns)


def invalid_rows(table: DataFrame, check_rules: DataFrame, layer: str,
                 checks: tuple[str, ...] = quality.ROW_CHECKS) -> DataFrame:
    rules = [r for r in quality.read_rules(check_rules, layer) if r.check_name in checks]
    return quality.invalid_rows(table, rules)


def gate_report(tables: dict[str, DataFrame], check_rules: DataFrame, layers: tuple[str, ...],
                gate_from: tuple[str, ...] = ()) -> tuple[DataFrame, dict[str, bool]]:
    """Evaluate layers in order; a layer runs only when no blocking rule failed upstream.

    ``gate_from`` names layers that were judged before this call and failed (their
    rules are not re-evaluated). Returns the report (one row per rule of
    ``layers``, with ``evaluated``) and which layers were built. Each layer's
    verdict is collected (a handful of rows) before the next layer is decided.
    """
    built: dict[str, bool] = {}
    blocked = bool(gate_from)
    parts = []
    for layer in layers:
        run = not blocked
        built[layer] = run
        if run:
            rep = quality.quality_report(tables[layer], check_rules, layer)
            rows = rep.collect()
            if any(r.blocking and r.passed is not True for r in rows) and layer not in MARTS:
                blocked = True
            parts.append(rep.sparkSession.createDataFrame(rows, rep.schema).withColumn("evaluated", F.lit(True)))
        else:
            rep = check_rules.where(F.col("table_name") == layer).select(
                "rule_id", "table_name", "check_name", "column_name",
                F.lit(None).cast("long").alias("violations"), F.lit(None).cast("boolean").alias("passed"),
                "blocking", F.lit(False).alias("evaluated"))
            parts.append(rep)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("rule_id", "table_name", "check_name", "column_name", "evaluated", "violations",
                      "passed"), built
