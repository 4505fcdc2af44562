"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.sources.tables import materialize


def _point_up(links: DataFrame) -> DataFrame:
    """Each node passes its least neighbour on to its greater neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("least"))
    out = both.join(least, both["a"] == least["node"]).where(F.col("b") > F.col("a"))
    return out.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct()


def _point_down(links: DataFrame) -> DataFrame:
    """Each node's lesser neighbours, and itself, point to the least of them."""
    least = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    moved = links.join(least, links["a"] == least["node"]).select(F.col("b").alias("a"), F.col("least").alias("b"))
    kept = least.select(F.col("node").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(kept).where("a <> b").distinct()


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``root``, the least node reachable, for every node with a
    lesser one in reach.  ``links`` has columns ``a`` and ``b`` in any order.

    Alternates two steps that turn every component into a star around its
    least node; the number of steps grows with the logarithm of the graph.
    Each step is stored under ``folder``, so a lost executor costs one step."""
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links = materialize(links, f"{folder}/links-0")
    print_of = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    seen = links.agg(F.count(F.lit(1)), print_of).first()
    step = 0
    while seen[0]:
        step += 1
        links = materialize(_point_down(_point_up(links)), f"{folder}/links-{step}")
        now = links.agg(F.count(F.lit(1)), print_of).first()
        if now == seen:
            break
        seen = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
