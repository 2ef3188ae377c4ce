"""Storing the labelled index and the model centers.

The index is Parquet partitioned by ``cluster``, so a search that probes a
few clusters reads only their folders.  Rows are rebalanced by cluster before a
write: small clusters share tasks, and adaptive execution splits a large one
over as many tasks as its size asks for.

A collection's folder holds ``index`` (its labelled records), ``centers`` and,
once images were added, ``images`` (the same layout with their paths).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from huescope.operators.clustering import assign
from huescope.schema import FEATURES
from huescope.session import path_exists, shared_dir

MAX_RECORDS_PER_FILE = 1_000_000

_TYPES = {"path": T.StringType(), "id": T.StringType(), "features": FEATURES, "cluster": T.IntegerType()}


def save_index(index: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``index`` partitioned by cluster; by default refuse an existing path.

    With mode ``overwrite`` only the clusters that have rows in ``index`` are replaced.
    """
    (index.hint("rebalance", F.col("cluster"))
     .write.mode(mode).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("cluster").parquet(path))


def load_index(spark: SparkSession, path: str, columns=("id", "features")) -> DataFrame:
    """Read a saved index; ``cluster`` comes back from the folder names as an int.

    Rows without an id only hold the place of an emptied cluster and are skipped.
    """
    schema = T.StructType([T.StructField(c, _TYPES[c]) for c in (*columns, "cluster")])
    return (spark.read.schema(schema).option("basePath", path).parquet(path)
            .where("id IS NOT NULL"))


def save_centers(centers: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the ``cluster, center`` table (k rows) as Parquet."""
    centers.select("cluster", "center").write.mode(mode).parquet(path)


def load_centers(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved ``cluster, center`` table."""
    return spark.read.parquet(path).select(F.col("cluster").cast("int"), "center")


def upsert_by_path(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Add ``rows`` (``path, id, features, cluster``) to the index at ``path``.

    A row whose ``path`` is already indexed replaces the old one, so a rerun
    adds no copies.  Only the cluster folders that change are rewritten.
    """
    shared_dir(spark)
    rows = rows.checkpoint()  # read several times below, and images are slow to decode
    if not path_exists(spark, path):
        save_index(rows, path)
        return
    existing = load_index(spark, path, ("path", "id", "features"))
    touched = (rows.select("cluster")
               .union(existing.join(rows.select("path"), "path", "left_semi").select("cluster"))
               .distinct())
    kept = (existing.join(rows.select("path"), "path", "left_anti")
            .join(touched, "cluster", "left_semi"))
    merged = kept.unionByName(rows.select("path", "id", "features", "cluster"))
    # A cluster that loses its last image is overwritten too, by a row without values.
    merged = touched.join(merged, "cluster", "left").select("path", "id", "features", "cluster")
    # Materialise before overwriting folders that the merge itself reads.
    save_index(merged.checkpoint(), path, mode="overwrite")


def save_collection(corpus: DataFrame, centers: DataFrame, path: str) -> None:
    """Label ``corpus`` and write it with its centers as a collection that can be searched."""
    save_centers(centers, f"{path}/centers")
    save_index(assign(corpus, centers).select("id", "features", "cluster"), f"{path}/index")


def add_images(spark: SparkSession, images: DataFrame, path: str) -> None:
    """Add ``path, id, features`` rows to the collection at ``path``; known paths are replaced.

    Only the images' own part is rewritten, and of it only the clusters that change.
    """
    upsert_by_path(spark, assign(images, load_centers(spark, f"{path}/centers")), f"{path}/images")


def load_collection(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """A stored collection's index, ``id, path, features, cluster, copies``, and its centers.

    ``path`` is null for a record that isn't an added image.
    """
    index = load_index(spark, f"{path}/index").withColumn("path", F.lit(None).cast("string"))
    if path_exists(spark, f"{path}/images"):
        index = index.unionByName(load_index(spark, f"{path}/images", ("path", "id", "features")))
    return (index.select("id", "path", "features", "cluster", F.lit(1).cast("long").alias("copies")),
            load_centers(spark, f"{path}/centers"))
