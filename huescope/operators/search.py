"""Approximate nearest-neighbour search over a clustered histogram index.

The plan, all lazy and all distributed:

1. Query vectors are de-duplicated and keyed by a 128-bit hash, so a client
   that replays the same image is scored once however often it asks.
2. Each vector is routed to its ``nprobe`` nearest centers (broadcast center
   bank, map-side).
3. Probes that are fewer than the corpus rows, such as those of a micro-batch, are
   sent to the corpus: they are collected within a size limit and broadcast, and
   each task scores the rows that it reads.  The corpus isn't shuffled, and of a stored index
   only the folders of probed clusters are read.
4. Otherwise, probes and corpus rows meet in buckets keyed by ``(cluster, qs, hs)``.  A
   cluster with many corpus rows is split into ``hs`` slices and one with many
   probing queries into ``qs`` slices; each probe is repeated once per corpus
   slice and each corpus row once per query slice, so no bucket grows with a
   hot cluster or a hot query.  Slice counts come from a k-row statistics
   table that is broadcast.
5. Either way a NumPy kernel scores and keeps only the best ``top_n`` per query,
   so only a few rows per query leave a task.
6. A ranking window (with Spark's per-partition group limit before the
   shuffle) keeps the global ``top_n`` per query vector; a join hands the
   ranking to every arrival that asked for that vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from huescope.functions.kernels import score_bucket
from huescope.functions.partitioning import materialize, spread
from huescope.operators.clustering import assign, route
from huescope.schema import DIM, NPROBE, ROUND_DIGITS, TOP_N
from huescope.session import ship_package

# Work bound of one scoring call, in (query, corpus row) pairs: a few minutes
# of kernel time.  Less work is shared out so that each core gets many calls, which evens
# out how long they take, of at least LEAST_PAIRS.  A cluster with more pairs is cut into several buckets;
# the split between query slices and corpus slices is chosen to repeat as few
# rows as possible (a probe is repeated once per corpus slice, a corpus row
# once per query slice), so large buckets keep the shuffle small.
PAIRS_PER_BUCKET = 1 << 30
LEAST_PAIRS = 1 << 22
CALLS_PER_CORE = 12
# Rows of either side in one scoring call, which bounds its memory when a
# large cluster is probed by few queries.
ROWS_PER_BUCKET = 1 << 16
# Probes that are collected and broadcast, in bytes.
PROBE_BYTES = 1 << 26
# Corpus rows that a task scores at a time against broadcast probes.
ROWS_IN_PLACE = 1 << 14


def vector_key(features: str = "features") -> list:
    """Two independent 64-bit hashes of a histogram, used together as its key."""
    return [F.xxhash64(F.col(features)).alias("k1"),
            F.xxhash64(F.lit("huescope"), F.col(features)).alias("k2")]


def prepare_index(corpus: DataFrame, centers: DataFrame | None = None) -> DataFrame:
    """Distinct ``(id, features, cluster)`` with the number of ``copies``.

    ``corpus`` holds ``id, features`` and either a ``cluster`` column or
    ``centers`` to label it.  Collapsing repeated records first means a record
    repeated millions of times costs one row.
    """
    if "cluster" in corpus.columns:
        index = (corpus.groupBy("id", "features", "cluster")
                 .agg(F.count(F.lit(1)).alias("copies")))
    else:
        distinct = corpus.groupBy("id", "features").agg(F.count(F.lit(1)).alias("copies"))
        index = assign(distinct, centers)
    # Searches read the index twice (bucket statistics and scoring); keep it.
    return materialize(index)


def probes_for(vectors: DataFrame, centers: DataFrame, nprobe: int, cached: bool = False) -> DataFrame:
    """``k1, k2, features`` of distinct vectors, and other columns, with ``probe_rank, cluster, sqdist``.

    ``cached`` keeps the routed vectors for probes that are read several times; a vector is held
    once, however many clusters it probes.
    """
    routed = route(vectors, centers, nprobe, "features", "_p")
    if cached:
        routed = materialize(routed)
    return (routed.select(*vectors.columns, F.posexplode("_p").alias("_r", "_s"))
            .select(*vectors.columns, (F.col("_r") + 1).alias("probe_rank"),
                    F.col("_s")["cluster"].alias("cluster"), F.col("_s")["sqdist"].alias("sqdist")))


def pairs_per_bucket(pairs: float, cores: int) -> float:
    """Pairs of one scoring call when ``pairs`` are to be scored in all."""
    return min(max(pairs / (CALLS_PER_CORE * cores), LEAST_PAIRS), PAIRS_PER_BUCKET)


def score_probes(probes: DataFrame, index: DataFrame, top_n: int = TOP_N, dim: int = DIM,
                 score_dims: int | None = None) -> DataFrame:
    """Score every probe against its cluster's members; best ``top_n`` per probe.

    ``probes``: ``k1, k2, features, cluster``; they are read several times, so they should come from cached rows.
    ``index``: ``id, features, cluster, copies`` and perhaps ``path``; read from
    storage or cached.  Returns ``cluster, k1, k2, id, path, distance`` (plus
    ``homes`` if the index has it) -- partial top lists per bucket or task; callers
    rank across them.  With ``score_dims`` only
    the bins below it count towards the distance; a corpus row without any
    stays a candidate, at distance 1.  An index with a time ``since`` is searched by each
    probe as it stood at the probe's time ``at``.
    """
    if "path" not in index.columns:
        index = index.withColumn("path", F.lit(None).cast("string"))
    scored = F.col("features")
    if score_dims is not None:
        scored = F.filter(scored, lambda e: e["bin"] < score_dims)
    query = ["k1", "k2", scored["bin"].alias("qbins"), scored["weight"].alias("qw"),
             *(["at"] if "since" in index.columns else [])]
    entry = ["id", "path", scored["bin"].alias("hbins"), scored["weight"].alias("hw"), "copies",
             *[c for c in ("homes", "since") if c in index.columns]]
    schema = "cluster int, k1 long, k2 long, id string, path string, distance double"
    if "homes" in index.columns:
        schema += ", homes array<int>"
    ship_package(probes.sparkSession)

    # At most one cluster id per center is collected.
    need = probes.agg(F.coalesce(F.sum(12 * F.size("features") + 40), F.lit(0)).alias("bytes"),
                      F.count("*").alias("n"), F.collect_set("cluster").alias("clusters")).first()
    if need["bytes"] <= PROBE_BYTES and index.limit(need["n"]).count() == need["n"]:
        sent = probes.sparkSession.sparkContext.broadcast(
            probes.select("cluster", *query).toArrow().sort_by("cluster").combine_chunks())
        members = spread(index.where(F.col("cluster").isin(need["clusters"])).select("cluster", *entry))
        return members.mapInArrow(partial(_score_in_place, sent=sent, dim=dim, top_n=top_n), schema)

    p_stats = probes.groupBy("cluster").agg(F.count(F.lit(1)).alias("nq"))
    h_stats = index.groupBy("cluster").agg(F.count(F.lit(1)).alias("nh"))
    met = materialize(p_stats.join(h_stats, "cluster"))
    pairs = met.agg(F.sum(F.col("nq") * F.col("nh").cast("double"))).first()[0] or 0
    per_bucket = pairs_per_bucket(pairs, probes.sparkSession.sparkContext.defaultParallelism)
    buckets = F.greatest(F.lit(1), F.ceil(F.col("nq") * F.col("nh") / per_bucket))
    # With B buckets, sq query slices and B / sq corpus slices repeat
    # nq * B / sq + nh * sq rows, least at sq = sqrt(B * nq / nh), within 1..B.
    sq = F.least(F.col("_b"), F.col("nq"), F.greatest(F.lit(1), F.ceil(F.sqrt(
        F.col("_b") * F.col("nq") / F.col("nh")))))
    sq = F.greatest(sq, F.ceil(F.col("nq") / ROWS_PER_BUCKET))
    stats = (met.withColumn("_b", buckets)
             .withColumn("sq", sq.cast("int"))
             .withColumn("sh", F.least(F.col("nh"), F.greatest(
                 F.ceil(F.col("nh") / ROWS_PER_BUCKET), F.ceil(F.col("_b") / F.col("sq")))).cast("int"))
             .select("cluster", "sq", "sh"))
    # stats has at most one row per center, so broadcasting it is bounded by k.
    left = (probes.join(F.broadcast(stats), "cluster")
            .select("cluster",
                    F.pmod(F.col("k1"), F.col("sq")).cast("int").alias("qs"),
                    F.explode(F.sequence(F.lit(0), F.col("sh") - 1)).alias("hs"),
                    *query))
    right = (index.join(F.broadcast(stats), "cluster")
             .select("cluster",
                     F.explode(F.sequence(F.lit(0), F.col("sq") - 1)).alias("qs"),
                     F.pmod(F.xxhash64("id", "features"), F.col("sh")).cast("int").alias("hs"),
                     *entry))
    kernel = partial(_bucket, dim=dim, top_n=top_n)
    keys = ["cluster", "qs", "hs"]
    # The work of a bucket is not told by its bytes, so the number of tasks follows the pairs.
    tasks = math.ceil(pairs / per_bucket) or 1
    return (left.repartition(tasks, *keys).groupBy(*keys)
            .cogroup(right.repartition(tasks, *keys).groupBy(*keys)).applyInArrow(kernel, schema))


def _bucket(key, left, right, dim, top_n):
    out = score_bucket(left, right, dim, top_n, ROUND_DIGITS)
    cluster = key[0].as_py() if hasattr(key[0], "as_py") else key[0]
    return out.add_column(0, "cluster", pa.array([cluster] * out.num_rows, pa.int32()))


def _score_in_place(batches: Iterator[pa.RecordBatch], sent: Broadcast, dim: int, top_n: int
                    ) -> Iterator[pa.RecordBatch]:
    """Score the corpus rows of a partition against the probes of their clusters."""
    probes = sent.value
    probed = probes.column("cluster").to_numpy()

    def score(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(held).sort_by("cluster")
        clusters, starts = np.unique(rows.column("cluster").to_numpy(), return_index=True)
        for cluster, start, end in zip(clusters, starts, [*starts[1:], len(rows)]):
            first, last = np.searchsorted(probed, [cluster, cluster + 1])
            found = _bucket([int(cluster)], probes.slice(first, last - first),
                            rows.slice(start, end - start), dim, top_n)
            yield from found.to_batches()

    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n >= ROWS_IN_PLACE:
            yield from score(held)
            held, n = [], 0
    if n:
        yield from score(held)


def rank_top(scored: DataFrame, keys: list[str], top_n: int) -> DataFrame:
    """Keep ``top_n`` rows per key by (distance, id, path), numbered from 1 as ``rank``."""
    w = Window.partitionBy(*keys).orderBy("distance", "id", "path")
    return (scored.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= top_n))


def search_vectors(vectors: DataFrame, index: DataFrame, centers: DataFrame | None,
                   nprobe: int = NPROBE, top_n: int = TOP_N, dim: int = DIM,
                   score_dims: int | None = None) -> DataFrame:
    """Rank for distinct query vectors ``k1, k2, features``: ``k1, k2, rank, id, distance``.

    An index with a ``path`` column gives the paths of the hits as well.
    ``centers`` None means exhaustive search: every corpus row is a candidate.
    Routing always looks at all bins, scoring at those below ``score_dims`` if given.
    """
    if top_n < 1:
        raise ValueError("top_n must be at least 1")
    if centers is None:
        probes = materialize(vectors.select("k1", "k2", "features")).withColumn("cluster", F.lit(0))
        index = index.withColumn("cluster", F.lit(0))
    else:
        probes = probes_for(vectors, centers, nprobe, cached=True)
    scored = score_probes(probes, index, top_n, dim, score_dims=score_dims)
    path = ["path"] if "path" in index.columns else []
    return rank_top(scored, ["k1", "k2"], top_n).select("k1", "k2", "rank", "id", *path, "distance")


def search(queries: DataFrame, index: DataFrame, centers: DataFrame | None,
           nprobe: int = NPROBE, top_n: int = TOP_N, dim: int = DIM,
           query_cols: tuple[str, ...] = ("seq", "query_id"),
           score_dims: int | None = None) -> DataFrame:
    """Top ``top_n`` corpus rows for every query row: ``*query_cols, rank, id, distance``.

    ``queries`` carries ``query_cols`` and ``features``; ``index`` is the
    output of ``prepare_index``, or a stored index with the ``path`` of every
    added image, which then is in the result too.  Each query row is answered on its own, even
    when several rows share an id or a histogram.  ``score_dims`` limits the
    distance, not the routing, to the first bins.
    """
    keyed = materialize(queries.select(*query_cols, "features", *vector_key()))
    vectors = keyed.select("k1", "k2", "features").dropDuplicates(["k1", "k2"])
    ranked = search_vectors(vectors, index, centers, nprobe, top_n, dim, score_dims)
    # The distinct vectors are cached by now, so the histograms of all queries needn't be held while they are scored.
    arrivals = materialize(keyed.select(*query_cols, "k1", "k2"))
    keyed.unpersist()
    return arrivals.join(ranked, ["k1", "k2"]).select(*query_cols, *ranked.columns[2:])


def candidate_counts(queries: DataFrame, index_sizes: DataFrame, centers: DataFrame,
                     nprobe: int = NPROBE,
                     query_cols: tuple[str, ...] = ("seq", "query_id")) -> DataFrame:
    """Corpus rows each query would score: sum of its probed clusters' sizes.

    Queries are routed where they are read; histograms are not shuffled.
    """
    routed = route(queries, centers, nprobe, out="_p", keep=list(query_cols))
    # The number tells apart queries that are equal in ``query_cols``.
    probes = (routed.withColumn("_row", F.monotonically_increasing_id())
              .select(*query_cols, "_row", F.explode(F.col("_p")["cluster"]).alias("cluster")))
    return (probes.join(F.broadcast(index_sizes), "cluster", "left").groupBy("_row", *query_cols)
            .agg(F.sum(F.coalesce(F.col("n"), F.lit(0))).cast("bigint").alias("candidates")).drop("_row"))
