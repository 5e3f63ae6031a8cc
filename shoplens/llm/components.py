"""Connected components of a graph that only Spark tables hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import store_rows


def _stars(edges: DataFrame, smaller: bool) -> DataFrame:
    """Link the neighbours of every node to the least of them and the node itself.

    With ``smaller`` that concerns the neighbours below the node, else those above it.
    """
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if smaller:
        around = both.where("a > b")
        least = around.groupBy("a").agg(F.min("b").alias("least"))
        out = around.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)
    else:
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        out = both.where("a < b").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return out.toDF("a", "b").where("a <> b").distinct()


def components(links: DataFrame, folder: str) -> DataFrame:
    """(node, component): each linked node with the least node that it can reach, itself included.

    ``links`` has two columns of numbers.  Alternating stars halve distances, so
    few rounds are enough even for long chains.  A round's edges are written
    below ``folder``; only their count and a checksum come to the driver.
    """
    last = None
    edges = links.toDF("a", "b").where("a <> b").distinct()
    for k in range(100):
        edges = store_rows(_stars(_stars(edges, False), True), f"{folder}/edges-{k}")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == last:
            break
        last = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
