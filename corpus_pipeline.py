"""From raw documents to training shards.

The stages run in order, each on all that the one before kept: documents that
fail the quality rules go, one document of each near-copy class stays,
documents contaminated by the benchmark go, sources are mixed to their target
weights, and the result is put into shards of nearly equal size, where the copies
of a document are kept apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huescope.llm import decontamination, mixing, near_duplicates, quality_rules, sharding
from huescope.llm.corpus import DOCUMENT_COLUMNS, documents, stored
from huescope.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality_rules.passing_documents(docs, read_table(spark, folder, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_duplicates.one_of_each_class(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontamination.decontaminate(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixing.mix(docs).select(*DOCUMENT_COLUMNS)


def put_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    same = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id")
    return sharding.shard_documents(docs.withColumn("copy", F.row_number().over(same)),
                                    carried=("text", "lang", "source", "n_chars"), copy="copy")


STAGES = [
    ("quality rules", keep_quality),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("sharding", put_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written and read back."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
