"""How well colour search keeps to the albums, the folders, of a collection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huescope.functions.partitioning import materialize
from huescope.functions.records import base_name
from huescope.operators.clustering import assign
from huescope.operators.search import search
from huescope.schema import NPROBE, TOP_N


def album_of(path: Column) -> Column:
    """The path before its last ``/``; empty without one."""
    return F.substring(path, F.lit(1), F.length(path) - F.length(base_name(path)) - 1)


def album_relevance(profiles: DataFrame, centers: DataFrame, nprobe: int = NPROBE,
                    top_n: int = TOP_N) -> DataFrame:
    """``album, images, hits, same_album, precision``: each image searches all others.

    ``profiles``: ``path`` (unique), ``features`` and ``smoothed``, the histogram that
    an image searches with.  One more hit than ``top_n`` is fetched, so that leaving
    out the image itself leaves enough.
    """
    files = materialize(profiles.select("path", "features", "smoothed"))
    index = materialize(assign(files.select("path", base_name(F.col("path")).alias("id"), "features",
                                            F.lit(1).cast("long").alias("copies")), centers))
    queries = files.select(F.col("path").alias("query"), F.col("smoothed").alias("features"))
    hits = search(queries, index, centers, nprobe, top_n + 1, query_cols=("query",))
    own = F.min(F.when(F.col("path") == F.col("query"), F.col("rank")))
    near = F.array_sort(F.collect_list(F.struct("rank", (
        album_of(F.col("path")) == album_of(F.col("query"))).alias("same"))))  # top_n + 1 at most
    answers = hits.groupBy("query").agg(own.alias("own"), near.alias("near")).select(
        F.col("query").alias("path"),
        F.slice(F.filter("near", lambda h: ~h["rank"].eqNullSafe(F.col("own"))), 1, top_n).alias("near"))
    found = files.select("path").join(answers, "path", "left")
    return (found.groupBy(album_of(F.col("path")).alias("album"))
            .agg(F.count("*").alias("images"),
                 F.sum(F.coalesce(F.size("near"), F.lit(0))).cast("long").alias("hits"),
                 F.sum(F.coalesce(F.size(F.filter("near", lambda h: h["same"])), F.lit(0))).cast("long")
                 .alias("same_album"))
            .withColumn("precision", F.try_divide("same_album", "hits")))
