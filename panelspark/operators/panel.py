"""Panel and time-series operators: spines, dense grids, gap filling and shares.

Column names are parameters, so the same operators serve regions and countries,
GDP and population. The plans aggregate to one cell per (group, period) first,
with map-side partial aggregation, so a hot group never reaches one task as raw
rows; windows then run over groups bounded by the year range.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions import lerp, percent_of

# Helper column names; the leading underscore keeps them apart from user columns.
_LO, _HI, _CELLS, _KNOWN = "_lo", "_hi", "_cells", "_known"

#: Tasks for each part of the input that is read: a part of 128 MB holds about ten million panel rows.
PARTS_TO_TASKS = 8


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; the key columns appear once."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def dealt_by(df: DataFrame, *keys: str) -> DataFrame:
    """Rows dealt to tasks by ``keys``, to more tasks the larger the input, so that groups of a few rows each fit into memory.

    For groupings that hardly combine rows: grouped where they are read, they would fill memory by the size of a
    file's part. ``df`` is read from files without joins or groupings, whose number of parts is known beforehand.
    """
    tasks = PARTS_TO_TASKS * df.rdd.getNumPartitions()
    more = tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *keys) if more else df.repartition(*keys)


def known_cells(df: DataFrame, group: str, period: str, value: Column, condition: Column | None = None,
                name: str = "value") -> DataFrame:
    """One row per observed (group, period) with the sum of ``value`` over rows meeting ``condition``.

    A cell whose rows all fail the condition keeps a NULL sum, so it still counts
    as observed for the grid bounds but not as a known value.
    """
    v = value if condition is None else F.when(condition, value)
    return df.groupBy(group, period).agg(F.sum(v).alias(name))


def year_spine(df: DataFrame, period: str, name: str | None = None) -> DataFrame:
    """One row per integer period from the global minimum to the global maximum."""
    name = name or period
    bounds = df.agg(F.min(period).alias(_LO), F.max(period).alias(_HI))
    return bounds.select(
        F.explode(F.sequence(F.col(_LO).cast("long"), F.col(_HI).cast("long"), F.lit(1).cast("long"))).alias(name)
    )


def densify(cells: DataFrame, group: str, period: str, value: str, span: str = "global") -> DataFrame:
    """Expand cells onto the full group x period grid, NULL where no value exists.

    ``span="global"`` runs every group over the overall minimum to maximum period;
    ``span="group"`` runs each group over its own first to last period.

    Each group's cells are gathered into a map keyed by period (at most one entry
    per period, so the gather is bounded by the period range) and the grid is
    generated from it; this needs no cross join and no second join back.
    """
    per_group = cells.groupBy(group).agg(
        F.min(period).alias(_LO),
        F.max(period).alias(_HI),
        F.map_from_entries(F.collect_list(F.struct(F.col(period), F.col(value)))).alias(_CELLS),
    )
    if span == "global":
        # The overall bounds are scalar subqueries: each group's grid is then generated
        # in the task that holds the group, and the groups stay spread over the cluster.
        bounds = cells.agg(F.struct(F.min(period).alias("lo"), F.max(period).alias("hi"))).scalar()
        per_group = per_group.withColumn(_LO, bounds["lo"]).withColumn(_HI, bounds["hi"])
    grid = per_group.select(
        group,
        F.explode(F.sequence(F.col(_LO).cast("long"), F.col(_HI).cast("long"), F.lit(1).cast("long"))).alias(period),
        _CELLS,
    )
    return grid.select(group, period, F.element_at(F.col(_CELLS), F.col(period)).alias(value))


def _windows(group: str, period: str):
    back = Window.partitionBy(group).orderBy(F.col(period).asc()).rowsBetween(Window.unboundedPreceding,
                                                                              Window.currentRow)
    # "Current row to unbounded following" re-evaluated per row is quadratic in Spark;
    # the same rows as a growing frame over descending periods are linear.
    ahead = Window.partitionBy(group).orderBy(F.col(period).desc()).rowsBetween(Window.unboundedPreceding,
                                                                                Window.currentRow)
    return back, ahead


def nearest_known_bounds(dense: DataFrame, group: str, period: str, value: str) -> DataFrame:
    """Add the nearest known (period, value) at or before and at or after each cell.

    Adds ``prev_period``, ``prev_value``, ``next_period`` and ``next_value``; a known
    cell is its own bound on both sides; a missing side is NULL.
    """
    back, ahead = _windows(group, period)
    pt = F.when(F.col(value).isNotNull(), F.struct(F.col(period).alias("p"), F.col(value).alias("v")))
    prev = F.last(pt, ignorenulls=True).over(back)
    nxt = F.last(pt, ignorenulls=True).over(ahead)
    return (
        dense.withColumn("_prev", prev)
        .withColumn("_next", nxt)
        .select(
            *dense.columns,
            F.col("_prev.p").alias("prev_period"),
            F.col("_prev.v").alias("prev_value"),
            F.col("_next.p").alias("next_period"),
            F.col("_next.v").alias("next_value"),
        )
    )


def fill_forward(dense: DataFrame, group: str, period: str, value: str, edge: float = 0.0,
                 out: str | None = None, out_type: str = "double") -> DataFrame:
    """Carry the last known value across interior gaps; ``edge`` outside the known span.

    A cell keeps its own value when known; otherwise it is ``edge`` when the group
    has no known value at or before it or none after it, else the latest earlier
    known value.
    """
    out = out or value
    back = Window.partitionBy(group).orderBy(F.col(period).asc()).rowsBetween(Window.unboundedPreceding,
                                                                              Window.currentRow)
    whole = Window.partitionBy(group)
    prev = F.last(F.col(value), ignorenulls=True).over(back)
    last_known = F.max(F.when(F.col(value).isNotNull(), F.col(period))).over(whole)
    filled = (
        F.when(F.col(value).isNotNull(), F.col(value).cast(out_type))
        .when(prev.isNull() | (F.col(period) > last_known), F.lit(edge).cast(out_type))
        .otherwise(prev.cast(out_type))
    )
    return dense.select(*[c for c in dense.columns if c != out], filled.alias(out))


def fill_linear(dense: DataFrame, group: str, period: str, value: str, edge: float = 0.0,
                out: str | None = None) -> DataFrame:
    """Fill interior gaps on the straight line between the nearest known cells; ``edge`` outside."""
    out = out or value
    b = nearest_known_bounds(dense, group, period, value)
    filled = (
        F.when(F.col(value).isNotNull(), F.col(value).cast("double"))
        .when(F.col("prev_value").isNull() | F.col("next_value").isNull(), F.lit(edge).cast("double"))
        .otherwise(lerp(F.col(period), F.col("prev_period"), F.col("prev_value"),
                        F.col("next_period"), F.col("next_value")))
    )
    return b.select(*[c for c in dense.columns if c != out], filled.alias(out))


def filled_series(cells: DataFrame, group: str, period: str, value: str, fill: str = "forward", edge: float = 0.0,
                  out: str = "filled") -> DataFrame:
    """Each group's periods from its first to its last cell, with ``value`` and, in ``out``, its gaps filled.

    Gaps are filled as by ``fill_forward`` or ``fill_linear``, but no window sorts the dense grid: each known cell
    is paired with the next one in an array of the group, and the periods between them are then written out.
    """
    known = F.when(F.col(value).isNotNull(), F.struct(F.col(period).cast("long").alias("p"), F.col(value).alias("v")))
    per_group = cells.groupBy(group).agg(F.min(period).cast("long").alias(_LO), F.max(period).cast("long").alias(_HI),
                                         F.sort_array(F.collect_list(known)).alias(_CELLS))
    # nothing is known before the first known cell nor after the last
    starts = F.concat(F.array(F.lit(None)), _CELLS).alias("a")
    spans = per_group.select(group, _LO, _HI, F.inline(F.arrays_zip(starts, F.col(_CELLS).alias("b"))))
    spans = spans.withColumns({_LO: F.coalesce("a.p", _LO), _HI: F.coalesce(F.col("b.p") - 1, _HI)}).where(F.col(_LO) <= F.col(_HI))
    dense = spans.select(group, F.explode(F.sequence(_LO, _HI)).alias(period), "a", "b")
    x, a, b = F.col(period), F.col("a"), F.col("b")
    between = a["v"].cast("double") if fill == "forward" else lerp(x, a["p"], a["v"], b["p"], b["v"])
    filled = F.when(x == a["p"], a["v"].cast("double")).when(a.isNull() | b.isNull(), F.lit(edge)).otherwise(between)
    return dense.select(group, period, F.when(x == a["p"], a["v"]).alias(value), filled.alias(out))


def share_of_total(cells: DataFrame, by: list[str], value: str, total: str, share: str,
                   digits: int = 2) -> DataFrame:
    """Attach the total of ``value`` over ``by`` and each row's percentage of it.

    The totals come from a partial aggregation whose size is bounded by the
    distinct ``by`` values, joined back with NULL-safe keys; Spark's adaptive
    execution broadcasts it when its measured size is small, without ever
    buffering a hot group in one window partition.
    """
    totals = cells.groupBy(*by).agg(F.sum(value).alias(total))
    joined = null_safe_join(cells, totals, by, "inner")
    return joined.withColumn(share, percent_of(F.col(value), F.col(total), digits))
