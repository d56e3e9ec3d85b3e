"""Declarative data-quality checks.

A check rule names a layer table, a column, a kind of check and an optional
argument. Row-level checks of one table are evaluated together in a single
aggregation (one scan); each table-level check is one grouped aggregation. The
rules themselves are a small configuration table, read to build expressions.

Every check yields a violation count: rows for row-level checks, groups for
grouped checks, and 0 or 1 for the balanced-panel check. NULL never violates a
value rule; NaN breaks only ``integer_valued``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from panelspark.functions import full_match, has_fraction, round_half_away

LAYERS = ("raw", "staging", "growth", "share", "bubble")
ROW_CHECKS = ("not_null", "positive", "non_negative", "min", "max", "integer_valued", "forbidden_value", "pattern")
TABLE_CHECKS = ("functional_dependency", "balanced_panel", "unique_key", "group_sum_range")
KNOWN_CHECKS = ROW_CHECKS + TABLE_CHECKS
NEEDS_ARGUMENT = ("min", "max", "forbidden_value", "pattern", "functional_dependency", "group_sum_range")


@dataclass(frozen=True)
class Rule:
    rule_id: int
    table_name: str
    column_name: str
    check_name: str
    argument: str | None
    blocking: bool

    @property
    def row_level(self) -> bool:
        return self.check_name in ROW_CHECKS


def read_rules(check_rules: DataFrame, table_name: str | None = None) -> list[Rule]:
    """The declared rules (a small, fixed configuration table), optionally of one layer."""
    df = check_rules if table_name is None else check_rules.where(F.col("table_name") == table_name)
    rows = df.select("rule_id", "table_name", "column_name", "check_name", "argument", "blocking").collect()
    return sorted((Rule(*r) for r in rows), key=lambda r: r.rule_id)


def _is_float(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, (DoubleType, FloatType))


def row_violation(df: DataFrame, rule: Rule) -> Column | None:
    """Boolean column: this row breaks ``rule``; None for rules that are not row-level or not valid."""
    c = F.col(rule.column_name)
    not_nan = ~F.isnan(c) if _is_float(df, rule.column_name) else F.lit(True)
    name, arg = rule.check_name, rule.argument
    if name == "not_null":
        v = c.isNull()
    elif name == "positive":
        v = c.isNotNull() & not_nan & (c <= 0)
    elif name == "non_negative":
        v = c.isNotNull() & not_nan & (c < 0)
    elif name in ("min", "max"):
        try:
            bound = float(arg)
        except (TypeError, ValueError):
            return None
        cmp = (c.cast("double") < F.lit(bound)) if name == "min" else (c.cast("double") > F.lit(bound))
        v = c.isNotNull() & not_nan & cmp
    elif name == "integer_valued":
        v = has_fraction(c.cast("double"))
    elif name == "forbidden_value":
        if arg is None:
            return None
        v = c.isNotNull() & (c == F.lit(arg))
    elif name == "pattern":
        if arg is None:
            return None
        v = c.isNotNull() & ~full_match(c.cast("string"), arg)
    else:
        return None
    return F.coalesce(v, F.lit(False))


def _split_args(arg: str | None) -> list[str]:
    return [a.strip() for a in (arg or "").split(",") if a.strip()]


def table_violations(df: DataFrame, rule: Rule) -> DataFrame | None:
    """One-row frame ``(rule_id, violations)`` for a table-level rule; None when not evaluable."""
    name, key = rule.check_name, rule.column_name
    rid = F.lit(rule.rule_id).cast("long").alias("rule_id")
    if name == "functional_dependency":
        cols = _split_args(rule.argument)
        if not cols:
            return None
        g = df.groupBy(key).agg(*[F.count_distinct(c).alias(f"_d{i}") for i, c in enumerate(cols)])
        bad = reduce(lambda a, b: a | b, [F.col(f"_d{i}") > 1 for i in range(len(cols))])
        return g.agg(rid, F.count_if(bad).cast("long").alias("violations"))
    if name == "balanced_panel":
        sizes = df.groupBy(key).count()
        return sizes.agg(rid, F.when(F.count_distinct("count") == 1, 0).otherwise(1).cast("long").alias("violations"))
    if name == "unique_key":
        keys = _split_args(rule.argument) or [key]
        g = df.groupBy(*keys).count()
        return g.agg(rid, F.count_if(F.col("count") > 1).cast("long").alias("violations"))
    if name == "group_sum_range":
        parts = _split_args(rule.argument)
        try:
            group, lo, hi = parts[0], *map(float, parts[1:])
        except (IndexError, ValueError):  # a part is missing, one too many or not a number
            return None
        totals = df.groupBy(group).agg(round_half_away(F.sum(F.col(key).cast("double")), 1).alias("_t"))
        bad = F.col("_t").isNotNull() & ((F.col("_t") < lo) | (F.col("_t") > hi))
        return totals.agg(rid, F.count_if(bad).cast("long").alias("violations"))
    return None


def row_counts(df: DataFrame, rules: list[Rule]) -> list[Column]:
    """For each row-level rule that can be evaluated, the number of rows that break it, named by the rule's id."""
    broken = {r.rule_id: row_violation(df, r) for r in rules if r.row_level}
    return [F.count_if(v).cast("long").alias(str(i)) for i, v in broken.items() if v is not None]


def violation_counts(df: DataFrame, rules: list[Rule], measured: dict[str, int] | None = None) -> DataFrame:
    """``(rule_id, violations)`` for every evaluable rule over ``df``.

    All row-level rules share one aggregation; its single output row is turned into one row per rule with
    ``stack``. If their ``row_counts`` were ``measured`` while ``df`` was written, it isn't read for them.
    """
    spark = df.sparkSession
    frames = []
    counts = row_counts(df, rules)
    names = [str(r.rule_id) for r in rules if r.row_level]
    if measured:
        frames.append(spark.createDataFrame([(int(i), n) for i, n in measured.items() if i in names], "rule_id bigint, violations bigint"))
    elif counts:
        found = df.agg(*counts)
        pairs = ", ".join(f"{name}L, `{name}`" for name in found.columns)
        frames.append(found.selectExpr(f"stack({len(counts)}, {pairs}) AS (rule_id, violations)"))
    for r in rules:
        if not r.row_level:
            t = table_violations(df, r)
            if t is not None:
                frames.append(t)
    if not frames:
        return spark.createDataFrame([], "rule_id bigint, violations bigint")
    return reduce(lambda a, b: a.unionByName(b), frames)


def quality_report(df: DataFrame, check_rules: DataFrame, table_name: str, measured: dict[str, int] | None = None) -> DataFrame:
    """Evaluate the rules of one layer over its table.

    Columns: rule_id, table_name, check_name, column_name, violations, passed,
    blocking; a rule that cannot be evaluated has NULL violations and passed.
    """
    rules = read_rules(check_rules, table_name)
    counts = violation_counts(df, rules, measured)
    declared = check_rules.where(F.col("table_name") == table_name).select(
        "rule_id", "table_name", "check_name", "column_name", "blocking")
    return declared.join(counts, "rule_id", "left").select(
        "rule_id", "table_name", "check_name", "column_name",
        F.col("violations").cast("long").alias("violations"),
        (F.col("violations") == 0).alias("passed"),
        "blocking",
    )


def rule_ids_broken(df: DataFrame, rules: list[Rule]) -> Column:
    """Array of the row-level rule ids a row breaks, ascending."""
    flagged = [F.when(v, F.lit(r.rule_id).cast("long")) for r in sorted(rules, key=lambda r: r.rule_id)
               if r.row_level and (v := row_violation(df, r)) is not None]
    if not flagged:
        return F.array().cast("array<bigint>")
    return F.filter(F.array(*flagged), lambda x: x.isNotNull())


def invalid_rows(df: DataFrame, rules: list[Rule], out: str = "rule_ids") -> DataFrame:
    """Rows of ``df`` breaking at least one row-level rule, with the rule ids they break."""
    return df.withColumn(out, rule_ids_broken(df, rules)).where(F.size(out) > 0)


def invalid_check_rules(check_rules: DataFrame) -> DataFrame:
    """Rules that cannot be evaluated as written, with sorted problem labels.

    Labels: ``unknown_table``, ``unknown_check``, ``missing_argument``,
    ``argument_not_number`` (min / max) and ``invalid_pattern``. Regular
    expressions are compiled with the JVM's own pattern compiler, the one the
    pattern check uses.
    """
    table, check, arg = F.col("table_name"), F.col("check_name"), F.col("argument")
    compiles = F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), arg).isNotNull()
    problems = F.array(
        F.when(table.isNull() | ~table.isin(*LAYERS), F.lit("unknown_table")),
        F.when(check.isNull() | ~check.isin(*KNOWN_CHECKS), F.lit("unknown_check")),
        F.when(check.isin(*NEEDS_ARGUMENT) & arg.isNull(), F.lit("missing_argument")),
        F.when(check.isin("min", "max") & arg.isNotNull() & arg.try_cast("double").isNull(),
               F.lit("argument_not_number")),
        F.when((check == "pattern") & arg.isNotNull() & ~compiles, F.lit("invalid_pattern")),
    )
    return (
        check_rules.select("rule_id", "table_name", "check_name",
                           F.array_sort(F.filter(problems, lambda x: x.isNotNull())).alias("problems"))
        .where(F.size("problems") > 0)
    )
