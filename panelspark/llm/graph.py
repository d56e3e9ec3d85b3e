"""Helpers for large jobs: stored steps, bounded broadcasts, batches of texts and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.sources.tables import new_work_dir

#: Up to this many rows are sent to every task; beyond, both sides of a join are shuffled.
BROADCAST_ROWS = 1_000_000
#: Rows that a Python worker gets at a time.
TEXTS_PER_BATCH = 2_000


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write rows to the shared work folder and read them back, so that later steps don't repeat their making."""
    spark: SparkSession = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bounded(rows: DataFrame) -> DataFrame:
    """Mark stored rows to be sent to every task if they are few enough."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def in_small_batches(rows: DataFrame) -> DataFrame:
    """Hand rows to Python workers in batches that fit memory when texts are long; from now on this holds for the session."""
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_PER_BATCH))
    return rows


def connected_components(edges: DataFrame) -> DataFrame:
    """For each node of ``edges`` (a, b) that isn't the smallest of its component: (node, root), root being the smallest.

    Each round hangs every node's neighbours under the smallest node among them, first the larger
    neighbours, then the smaller ones, until nothing moves; the rounds grow with the logarithm of
    the longest path. Neighbours are never gathered in one row.
    """
    pairs = stored(edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "components")
    before = None
    while True:
        both = pairs.union(pairs.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        large = large.where("node != root").distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").select(F.explode(F.array(F.struct("node", F.col("least").alias("root")), F.struct(F.col("root").alias("node"), F.col("least").alias("root")))).alias("x"))
        pairs = stored(small.select("x.*").where("node != root").distinct(), "components")
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs
        before = state
