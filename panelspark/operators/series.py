"""Gap filling for a series that is far longer than one task can hold.

A window over a whole series runs in one task. Here the series is cut into blocks of its axis. Within a block each
known point finds the next one by a window; the last point of a block takes the first one of the next block that has
any, from a table with one row for each block. Gaps are then written out block by block, so neither many
points nor one very long gap gathers in a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Length of a block in units of the axis.
BLOCK = 100_000


def fill_gaps(points: DataFrame, block: int = BLOCK) -> DataFrame:
    """Every whole ``x`` from the first point to the last with ``y``, ``forward`` and ``linear``.

    ``points`` has whole numbers ``x``, each once, with a value ``y``. Between points ``y`` is NULL, ``forward`` the value
    of the point before and ``linear`` that of the straight line to the next one.
    """
    point = F.struct("x", "y")
    cut = points.select("x", "y", F.floor(F.col("x") / block).alias("block"))
    firsts = cut.groupBy("block").agg(F.min(point).alias("first"))
    carried = firsts.select("block", F.lead("first").over(Window.orderBy("block")).alias("carried"))
    following = F.lead(point).over(Window.partitionBy("block").orderBy("x"))
    spans = cut.withColumn("following", following).join(carried, "block").select(
        F.col("x").alias("x0"), F.col("y").alias("y0"), F.coalesce("following", "carried").alias("next"))
    end = F.coalesce(F.col("next.x"), F.col("x0") + 1)  # the last point stands alone
    parts = spans.withColumn("end", end).withColumn("part", F.explode(F.sequence(F.floor(F.col("x0") / block), F.floor((F.col("end") - 1) / block))))
    inside = F.sequence(F.greatest("x0", F.col("part") * block), F.least("end", (F.col("part") + 1) * block) - 1)
    dense = parts.repartition("x0", "part").withColumn("x", F.explode(inside))
    line = F.col("y0") + (F.col("next.y") - F.col("y0")) * (F.col("x") - F.col("x0")) / (F.col("next.x") - F.col("x0"))
    known = F.col("x") == F.col("x0")
    return dense.select("x", F.when(known, F.col("y0")).alias("y"), F.col("y0").alias("forward"), F.when(known, F.col("y0")).otherwise(line).alias("linear"))
