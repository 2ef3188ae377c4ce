"""Reading the corpus tables and keeping intermediate results on shared storage."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huescope.session import run_dir
from huescope.sources.tables import read_table

TRAINING_BYTES = 32 << 20  # text that a model is fitted on, at most
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table: ``doc_id, text, lang, source, n_chars``."""
    return read_table(spark, folder, "documents")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    The result has no lineage to recompute after an executor is lost, and its
    size on disk is known to the planner, which then decides by itself
    whether a join may broadcast it.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_of(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def row_hash(*columns: str) -> Column:
    """A 64-bit hash of several columns in which a null counts as a value of its own."""
    parts = [part for c in columns for part in (F.col(c), F.col(c).isNull())]
    return F.xxhash64(*parts)


def training_sample(docs: DataFrame, known: DataFrame, max_bytes: int = TRAINING_BYTES) -> pa.Table:
    """``doc_id, text`` and the label of the ``known`` documents, by id, for a fit on the driver.

    ``known`` has few rows, one for each ``doc_id``.  If their texts come to more than
    ``max_bytes``, the longest are left out.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    order = Window.orderBy("size", F.xxhash64("doc_id"), "doc_id")  # over the rows of known
    chosen = (docs.select("doc_id", size.alias("size")).join(F.broadcast(known), "doc_id")
              .groupBy(*known.columns).agg(F.sum("size").alias("size"))
              .withColumn("total", F.sum("size").over(order)).filter(F.col("total") <= max_bytes)
              .select(*known.columns))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toArrow().sort_by("doc_id")
