"""Structured Streaming jobs: query ingestion, stream search, relay and reports.

Queries are independent of one another, so the only state kept is the set of
``seq`` numbers seen, which drops redelivered records.  It has no time limit: a
first delivery counts however late it arrives.  Search runs inside ``foreachBatch`` against an index
and centers that are loaded and cached once, before the stream starts.  Every
output is written to a folder of its own micro-batch (``batch_id=N``) with
overwrite, so a batch replayed after a failure replaces its earlier output
instead of adding to it.
"""

from __future__ import annotations

import threading

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from huescope.functions import records as R
from huescope.functions.partitioning import releasing
from huescope.operators import records
from huescope.operators import search as S
from huescope.schema import DIM, NPROBE, TOP_N
from huescope.session import path_exists

# Tables that the search stream writes, each in a folder per micro-batch.
TABLES = {
    "acks": "seq bigint, query_id string, accepted boolean, ack string",
    "quarantine": "seq bigint, received_at timestamp_ntz, value string, reject_reason string",
    "results": "seq bigint, query_id string, rank int, id string, path string, distance double",
    "records": "seq bigint, query_id string, ids array<string>, line string",
    "counters": "counter string, n bigint",
    "load": "batch_start timestamp_ntz, arrivals bigint, answered bigint, pairs bigint",
}
OBSERVED = "queries"
LOAD_INTERVAL = "10 seconds"
INGESTED = ("seq bigint, query_id string, ack string, accepted boolean, reject_reason string, "
            "features array<struct<bin:int,weight:double>>")


def ingest(stream: DataFrame, dim: int = DIM) -> DataFrame:
    """Drop redelivered records, then admit, acknowledge and validate each line.

    Output: ``seq, received_at, value, query_id, accepted, ack, reject_reason, features``.
    """
    scanned = records.scan_sparse(stream.dropDuplicates(["seq"]), dim=dim)
    return scanned.select("seq", "received_at", "value", F.col("id").alias("query_id"),
                          "accepted", "ack", "reject_reason", "features")


def result_lists(arrivals: DataFrame, hits: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """One result record per arrival: ``seq, query_id, ids, line``.

    ``ids`` are the hit ids in rank order; ``line`` is ``query_id,`` followed by
    each hit and a comma, padded with ``null`` to ``top_n`` slots.
    """
    per_seq = (hits.groupBy("seq")
               .agg(F.sort_array(F.collect_list(F.struct("rank", "id"))).alias("_h")))
    joined = arrivals.select("seq", "query_id").join(per_seq, "seq", "left")
    ids = F.coalesce(F.transform("_h", lambda h: h["id"]), F.array().cast("array<string>"))
    slots = F.concat(ids, F.array_repeat(F.lit("null"), F.greatest(F.lit(0), top_n - F.size(ids))))
    return joined.select("seq", "query_id", ids.alias("ids"),
                         F.concat(F.col("query_id"), F.lit(","), F.array_join(slots, ","),
                                  F.lit(",")).alias("line"))


class StreamSearch:
    """``foreachBatch`` handler answering each micro-batch against a fixed index.

    Per batch it writes, each under ``<out>/<table>/batch_id=N``:
    ``acks`` (reply per line), ``quarantine`` (rejected lines and reasons),
    ``results`` (ranked hits), ``records`` (one result record per valid
    arrival) and ``counters`` (received, valid, returned).  An empty batch
    writes nothing.  With the members ``n`` of every cluster as ``sizes`` it also
    writes ``load``: per ``LOAD_INTERVAL`` of arrival the queries that arrived and were
    answered, and the pairs that were scored for them.
    """

    def __init__(self, index: DataFrame, centers: DataFrame, out: str,
                 nprobe: int = NPROBE, top_n: int = TOP_N, dim: int = DIM,
                 sizes: DataFrame | None = None):
        self.sizes = sizes
        self.index = index
        self.centers = centers
        self.out = out.rstrip("/")
        self.nprobe, self.top_n, self.dim = nprobe, top_n, dim

    def _write(self, df: DataFrame, table: str, batch_id: int, fmt: str = "parquet") -> None:
        df.write.mode("overwrite").format(fmt).save(f"{self.out}/{table}/batch_id={batch_id}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with releasing():
            self._answer(batch, batch_id)

    def _answer(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if batch.isEmpty():
                return
            self._write(batch.select("seq", "query_id", "accepted", "ack"), "acks", batch_id)
            self._write(batch.where(F.col("reject_reason").isNotNull())
                        .select("seq", "received_at", "value", "reject_reason"),
                        "quarantine", batch_id)
            valid = batch.where(F.col("reject_reason").isNull()).select("seq", "query_id",
                                                                         "features")
            hits = S.search(valid, self.index, self.centers, self.nprobe, self.top_n,
                            self.dim).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                self._write(hits, "results", batch_id)
                self._write(result_lists(valid, hits, self.top_n), "records", batch_id)
            finally:
                hits.unpersist()
            answered = batch.sparkSession.read.schema(TABLES["records"]).parquet(
                f"{self.out}/records/batch_id={batch_id}")
            returned = answered.count()
            if self.sizes is not None:
                pairs = S.candidate_counts(valid, self.sizes, self.centers, self.nprobe, ("seq",))
                start = F.window("received_at", LOAD_INTERVAL)["start"].alias("batch_start")
                self._write(batch.join(answered.select("seq").join(pairs, "seq"), "seq", "left").groupBy(start).agg(
                    F.count("*").alias("arrivals"), F.count("candidates").alias("answered"),
                    F.coalesce(F.sum("candidates"), F.lit(0)).alias("pairs")), "load", batch_id)
            counts = batch.agg(
                F.count_if(F.col("accepted")).alias("received"),
                F.count_if(F.col("reject_reason").isNull()).alias("valid"))
            counters = counts.select(F.inline(F.array(
                F.struct(F.lit("received").alias("counter"), F.col("received").alias("n")),
                F.struct(F.lit("valid").alias("counter"), F.col("valid").alias("n")),
                F.struct(F.lit("returned").alias("counter"), F.lit(returned).cast("bigint").alias("n")))))
            self._write(counters, "counters", batch_id)
        finally:
            batch.unpersist()


def start_search_stream(spark: SparkSession, stream: DataFrame, index: DataFrame,
                        centers: DataFrame, out: str, checkpoint: str,
                        nprobe: int = NPROBE, top_n: int = TOP_N, dim: int = DIM,
                        interval: str | None = "10 seconds", available_now: bool = False,
                        with_load: bool = False):
    """Start the search stream; the index and centers are cached and loaded first.

    ``with_load`` adds the ``load`` table.  The counts of received and valid queries
    are also observed as ``OBSERVED``, for ``LiveCounts``.
    """
    index = index.persist(StorageLevel.MEMORY_AND_DISK)
    centers = centers.persist(StorageLevel.MEMORY_AND_DISK)
    index.count()
    centers.count()
    sizes = None
    if with_load:  # one row per cluster
        sizes = index.groupBy("cluster").agg(F.sum("copies").alias("n")).persist()
    handler = StreamSearch(index, centers, out, nprobe, top_n, dim, sizes)
    lines = ingest(stream, dim).observe(OBSERVED, F.count_if("accepted").alias("received"),
                                        F.count_if(F.col("reject_reason").isNull()).alias("valid"))
    writer = (lines.writeStream.foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=interval))
    return writer.start()


class LiveCounts(StreamingQueryListener):
    """Received and valid queries of a running search stream, as soon as a batch is read.

    Register it with ``spark.streams.addListener`` before the stream starts.
    """

    def __init__(self):
        self.totals = {"received": 0, "valid": 0}
        self.ended = threading.Event()

    def onQueryStarted(self, event):
        self.ended.clear()

    def onQueryProgress(self, event):
        seen = event.progress.observedMetrics.get(OBSERVED)
        if seen is not None:
            for name in self.totals:
                self.totals[name] += seen[name]

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        self.ended.set()


def load_by_interval(spark: SparkSession, out: str) -> DataFrame:
    """``batch_start, arrivals, answered, pairs`` over all micro-batches.

    An arrival counts in the interval in which it was received, however late
    it was read; a replayed batch replaces its earlier counts.
    """
    return read_batches(spark, out, "load").groupBy("batch_start").agg(
        *[F.sum(c).alias(c) for c in ("arrivals", "answered", "pairs")])


def read_batches(spark: SparkSession, out: str, table: str) -> DataFrame:
    """All micro-batch outputs of one of ``TABLES``, and their ``batch_id``; empty before the first batch."""
    schema, path = f"{TABLES[table]}, batch_id bigint", f"{out.rstrip('/')}/{table}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def counter_totals(spark: SparkSession, out: str) -> DataFrame:
    """Running totals ``counter, n`` over all batches; every counter present."""
    names = spark.createDataFrame([("received",), ("valid",), ("returned",)], "counter string")
    totals = read_batches(spark, out, "counters").groupBy("counter").agg(F.sum("n").alias("n"))
    return (names.join(totals, "counter", "left")
            .select("counter", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def start_query_ingest(stream: DataFrame, out: str, checkpoint: str, dim: int = DIM,
                       available_now: bool = False, interval: str = "10 seconds"):
    """Admit, acknowledge and validate a query stream into a Parquet table.

    The file sink and its checkpoint together write every record exactly once.
    """
    writer = (ingest(stream, dim)
              .select("seq", "query_id", "ack", "accepted", "reject_reason", "features")
              .writeStream.format("parquet").option("path", out)
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=interval))
    return writer.start()


class Relay:
    """``foreachBatch`` handler forwarding lines unchanged, with a printed preview."""

    def __init__(self, out: str, preview_rows: int = 5):
        self.out = out.rstrip("/")
        self.preview_rows = preview_rows

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        (batch.select("value").write.mode("overwrite").option("lineSep", "\n")
         .text(f"{self.out}/batch_id={batch_id}"))
        print(f"-- batch {batch_id}")
        for row in batch.select("value").limit(self.preview_rows).collect():
            print(row["value"])


def start_relay(stream: DataFrame, out: str, checkpoint: str, available_now: bool = False,
                interval: str = "3 seconds"):
    """Forward a text stream batch by batch into text files under ``out``."""
    writer = (stream.select("value").writeStream.foreachBatch(Relay(out))
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=interval))
    return writer.start()


def start_id_counts(stream: DataFrame, out: str, checkpoint: str, available_now: bool = False,
                    interval: str = "10 seconds"):
    """Arrivals per query id (distinct ``seq``), rewritten in full after each batch."""
    fields = R.trimmed_fields(F.col("value"))
    counts = (stream.dropDuplicates(["seq"]).select(F.get(fields, 0).alias("query_id"))
              .groupBy("query_id").agg(F.count(F.lit(1)).alias("arrivals")))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=interval))
    return writer.start()


def hot_ids(counts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent query ids: ``rank, query_id, arrivals``."""
    from pyspark.sql.window import Window
    top = counts.orderBy(F.desc("arrivals"), F.asc("query_id")).limit(n)
    return top.select(F.row_number().over(Window.orderBy(F.desc("arrivals"), F.asc("query_id")))
                      .cast("int").alias("rank"), "query_id", "arrivals")
