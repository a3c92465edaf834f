"""Connected components of a graph that is too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.llm.storage import stored


def _both(one: Column, two: Column, links: DataFrame) -> DataFrame:
    """Two edges for each row of ``links``, which is read once."""
    return links.select(F.explode(F.array(one, two)).alias("link")).select("link.*")


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b``: the smallest node it reaches.

    Large-star and small-star steps alternate: each node's neighbours are tied to the
    smallest node around it, first the larger neighbours, then the others. Distances
    shrink quickly, no step emits more edges than it reads, and the result is a star
    around each component's smallest node.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before, around = None, Window.partitionBy("a")
    while True:
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = state
        both = _both(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")), links)
        large = (both.withColumn("low", F.least(F.min("b").over(around), "a"))
                 .where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        small = large.withColumn("low", F.min("b").over(around))
        links = stored(_both(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")), small)
                       .where("a <> b").distinct(), "links")
