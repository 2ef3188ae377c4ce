"""Near-duplicate pairs by histogram intersection, without comparing all pairs.

Two histograms are within distance ``t`` only if their overlap, the sum of
``min(a_i, b_i)``, reaches ``1 - t``.  Beyond that overlap a histogram has at most its
own weight less ``1 - t``.  So the level of a colour channel, summed over its weights, tells
the level of the overlap up to that rest.  Every row is put into the cells of levels, in three
channels, where an overlap of that size could lie; near copies share such a cell.
The rows of a cell are compared with one another in a NumPy kernel that screens
pairs by bounds in whole numbers and scores the rest exactly.  Large cells are cut
into parts, and each two parts are compared in a call of their own.
"""

from __future__ import annotations

import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huescope.functions.kernels import close_pairs
from huescope.functions.partitioning import written
from huescope.operators.components import connected_components
from huescope.operators.search import pairs_per_bucket
from huescope.schema import ROUND_DIGITS
from huescope.session import ship_package

# Levels of a colour channel, and width of a cell as a share of their range.
LEVELS = 16
CELL = 0.125
# Rows of a hot cell are compared in parts of this size.
HOT_BIN = 1 << 13


def level_cells(features: str, need: float) -> F.Column:
    """Cells, as an array of numbers, in which an overlap of ``need`` or more with a histogram can lie."""
    def level(e: F.Column, channel: int) -> F.Column:
        return F.pmod(F.floor(e["bin"] / LEVELS ** channel), F.lit(LEVELS)) / (LEVELS - 1)

    names = ("first", "second", "third")
    zero = F.struct(F.lit(0.0).alias("weight"), *[F.lit(0.0).alias(c) for c in names])

    def cells(s: F.Column) -> F.Column:
        rest = s["weight"] - need + 1e-9
        ranges = [F.sequence(F.floor(F.greatest(s[c] - rest, F.lit(0.0)) / CELL), F.floor((s[c] + 1e-9) / CELL))
                  for c in names]
        joined = F.flatten(F.transform(ranges[0], lambda a: F.flatten(F.transform(ranges[1], lambda b: F.transform(
            ranges[2], lambda c: (a * 1024 + b) * 1024 + c)))))
        return F.when(rest >= 0, joined)

    return F.aggregate(features, zero, lambda s, e: F.struct(
        (s["weight"] + e["weight"]).alias("weight"),
        *[(s[c] + e["weight"] * level(e, i)).alias(c) for i, c in enumerate(names)]), cells)


def near_duplicates(index: DataFrame, threshold: float) -> DataFrame:
    """``id_a, id_b, distance`` for id pairs in one cluster within ``threshold``.

    ``index``: ``id, features, cluster`` (repeats allowed; they are collapsed).
    """
    ship_package(index.sparkSession)
    rows = index.select("id", "features", "cluster").distinct()
    cell = F.explode(level_cells("features", 1.0 - threshold - 10.0 ** -ROUND_DIGITS)).alias("cell")
    placed = written(rows.select("id", F.col("features")["bin"].alias("bins"), F.col("features")["weight"].alias(
        "weights"), "cluster", cell), "cells")
    sizes = placed.groupBy("cluster", "cell").agg(F.count("*").alias("n")).where("n > 1")
    pairs = sizes.agg(F.sum(F.col("n") * F.col("n").cast("double"))).first()[0] or 0
    tasks = math.ceil(pairs / pairs_per_bucket(pairs, index.sparkSession.sparkContext.defaultParallelism)) or 1
    # A row meets every part of its cell, its own included.
    parts = placed.join(sizes.withColumn("parts", F.ceil(F.col("n") / HOT_BIN)), ["cluster", "cell"]).withColumn(
        "part", F.pmod(F.xxhash64("id", "bins", "weights"), "parts"))
    met = parts.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).select(
        "cluster", "cell", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
        "part", "id", "bins", "weights")
    keys = ["cluster", "cell", "low", "high"]

    def compare(key: tuple, both: pa.Table) -> pa.Table:
        low, high = (both.filter(pc.equal(both.column("part"), part)) for part in key[2:])
        return close_pairs(low, high, threshold, ROUND_DIGITS)

    found = met.repartition(tasks, *keys).groupBy(*keys).applyInArrow(
        compare, "ia string, ib string, distance double")
    return found.groupBy(F.least("ia", "ib").alias("id_a"), F.greatest("ia", "ib").alias("id_b")).agg(
        F.min("distance").alias("distance"))


def near_copy_groups(profiles: DataFrame, threshold: float) -> DataFrame:
    """``path, group_path, files, keep`` for every file that has a near copy.

    ``profiles``: ``path, pixels, features``.  Files within ``threshold`` of each
    other are linked, wherever they lie, and a group holds all that links connect.
    Files with the same histogram are one node of that graph, so copies cost no
    pairs.  ``group_path`` is the group's smallest path; ``keep`` marks the file with
    the most pixels, among equals the smallest path.
    """
    key = F.concat_ws(".", F.xxhash64("features"), F.xxhash64(F.lit("histogram"), "features"))
    files = written(profiles.withColumn("node", key), "profiles")
    nodes = files.groupBy("node").agg(F.first("features").alias("features"))
    links = near_duplicates(nodes.select(F.col("node").alias("id"), "features", F.lit(0).alias("cluster")), threshold)
    roots = connected_components(links.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")))
    placed = files.select("path", "pixels", "node").join(roots, "node", "left").select(
        "path", F.coalesce("root", "node").alias("root"), F.struct((-F.col("pixels")).alias("size"), "path").alias("order"))
    groups = placed.groupBy("root").agg(F.min("path").alias("group_path"), F.count("*").alias("files"),
                                        F.min("order").alias("best")).where("files > 1")
    return placed.join(groups, "root").select(
        "path", "group_path", "files", (F.col("order") == F.col("best")).alias("keep"))
