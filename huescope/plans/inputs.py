"""Typed views of a collection folder's tables, shared by the job plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from huescope.operators import records
from huescope.operators.clustering import centers_from_model_table
from huescope.sources.tables import read_table


def corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Valid corpus records ``id, features``, repeats kept."""
    return records.valid_corpus(read_table(spark, folder, "feature_lines"))


def centers(spark: SparkSession, folder: str) -> DataFrame:
    """Saved model centers as ``cluster, center``."""
    return centers_from_model_table(read_table(spark, folder, "model_centers"))


def queries(spark: SparkSession, folder: str) -> DataFrame:
    """Valid distinct query arrivals ``seq, query_id, features``."""
    return records.valid_queries(read_table(spark, folder, "query_lines"))
