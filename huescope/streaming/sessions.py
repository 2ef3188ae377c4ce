"""Sessions of the query stream, to tell clients that replay images from real searches.

The stream only keeps a log of its arrivals, written exactly once; sessions are
worked out from the log.  So a row counts at the time it was received, however
late it is read, and may join two sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huescope.operators.search import vector_key
from huescope.streaming.queries import ingest

ARRIVALS = "seq bigint, received_at timestamp_ntz, query_id string, k1 bigint, k2 bigint"
GAP_SECONDS = 30 * 60


def start_arrival_log(stream: DataFrame, out: str, checkpoint: str, available_now: bool = False,
                      interval: str = "10 seconds"):
    """Log every distinct arrival; ``k1, k2`` name the histogram of a valid query, else they are null."""
    writer = (ingest(stream).select(
        "seq", "received_at", "query_id",
        *[F.when(F.col("reject_reason").isNull(), k).alias(n) for k, n in zip(vector_key(), ("k1", "k2"))])
        .writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now
            else writer.trigger(processingTime=interval)).start()


def sessions(arrivals: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """``query_id, first_at, last_at, arrivals, valid, images`` per session of logged arrivals.

    An arrival less than ``gap_seconds`` after the one before it, of the same
    ``query_id``, belongs to its session.  All arrivals within one interval of that
    length do, so they are counted together first, and an id that sends without a
    pause costs one row per interval.  Arrivals without a time are a session.
    """
    second = F.unix_micros(F.col("received_at").cast("timestamp")) / 1_000_000
    slots = (arrivals.withColumn("slot", F.floor(second / gap_seconds))
             .groupBy("query_id", "slot", "k1", "k2")
             .agg(F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at"),
                  F.count("*").alias("arrivals")))
    spans = slots.groupBy("query_id", "slot").agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    order = Window.partitionBy("query_id").orderBy("slot")
    joins = F.col("first_at") < F.lag("last_at").over(order) + F.make_dt_interval(secs=F.lit(gap_seconds))
    numbered = (spans.withColumn("new", (~F.coalesce(joins, F.lit(False))).cast("int"))
                .select(F.col("query_id").alias("_id"), F.col("slot").alias("_slot"),
                        F.sum("new").over(order).alias("session")))
    same = F.col("query_id").eqNullSafe(F.col("_id")) & F.col("slot").eqNullSafe(F.col("_slot"))
    by_image = slots.join(numbered, same).groupBy("query_id", "session", "k1", "k2").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("arrivals").alias("arrivals"))
    return (by_image.groupBy("query_id", "session")
            .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"),
                 F.sum("arrivals").alias("arrivals"),
                 F.coalesce(F.sum(F.when(F.col("k1").isNotNull(), F.col("arrivals"))), F.lit(0)).alias("valid"),
                 F.count("k1").alias("images")).drop("session"))
