"""Connected components of a graph held in a DataFrame, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storetag.llm.frames import saved


def _attach(edges: DataFrame) -> DataFrame:
    """Join every edge (u, v) with ``m``, the smallest neighbour of u."""
    return edges.join(edges.groupBy("u").agg(F.min("v").alias("m")), "u")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    return _attach(both).where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    found = _attach(edges)
    return found.select("u", F.col("m").alias("v")).union(found.where("v != m").select("v", "m")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for each node that has an edge.

    ``edges`` has two BIGINT columns. Each round at least links every node to its smallest neighbour, so
    the number of rounds grows with the logarithm of a component's size. Only two sums per round reach
    the driver. Rounds are written to the shared folder, so a lost executor repeats one round at most.
    """
    u, v = edges.columns
    edges = edges.select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).where("u != v").distinct()
    edges, before = saved(edges, "links"), None
    while True:
        mark = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if mark == before or not mark[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select("v", "v").distinct()
            )
        before, edges = mark, saved(_small_star(_large_star(edges)), "links")
