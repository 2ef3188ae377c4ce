"""Reading the raw input tables of an image collection.

A collection folder holds one Parquet table per input:

- ``image_files``: ``path, modification_time, length, content`` -- the layout
  of Spark's ``binaryFile`` source, so a folder of real images can stand in.
- ``manifest_lines``: ``manifest, line_no, value`` -- lines of manifest files.
- ``feature_lines``: ``value`` -- sparse histogram text records of a corpus.
- ``query_lines``: ``seq, received_at, value`` -- the query stream as received.
- ``dense_lines``: ``value`` -- comma-separated dense records.
- ``result_lines``: ``received_at, value`` -- result records seen by a viewer.
- ``model_centers``: ``cluster_idx, cluster_center`` -- saved k-means centers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table of a collection folder."""
    return spark.read.parquet(table_path(folder, name))


def read_image_folder(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Read a folder tree of image files with the same columns as ``image_files``."""
    return (spark.read.format("binaryFile")
            .option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "true")
            .load(folder)
            .withColumnRenamed("modificationTime", "modification_time"))
