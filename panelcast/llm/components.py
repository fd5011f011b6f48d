"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.storage import store


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) can reach, as (node, root).

    Every round hangs each node's larger neighbours, and then its smaller ones, on the smallest node it
    knows. Long chains halve at least, so the number of rounds grows with the logarithm of the longest.
    Nodes without an edge to another node aren't in the result.
    """
    down = lambda e: e.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now = store(down(edges), "edges")
    before, state = None, _fingerprint(now)
    while state != before:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = down(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a")
        now = store(down(smaller.select("b", "m").toDF("a", "b").union(least.toDF("a", "b"))), "edges")
        before, state = state, _fingerprint(now)
    return now.toDF("node", "root").union(now.select("b", "b").distinct())
