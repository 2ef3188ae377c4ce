"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huescope.functions.partitioning import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for the nodes of ``edges`` (columns ``a, b``) that are not roots.

    Every node ends up linked to the smallest node of its component.  Each
    round hangs the larger neighbours of a node, then the smaller ones, on the
    smallest; the number of rounds grows with the logarithm of the longest
    path.  Rounds are written to shared storage.
    """
    now = written(edges.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(smallest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        hung = large.join(smallest, "a")
        small = hung.filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = written(small.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct(), "components")
