"""Mixing sources to target weights by Poisson replication.

A source that should make up more of the mixture than of the corpus is
repeated, one that should make up less is thinned.  Each document draws its
number of copies from a Poisson distribution whose mean is the source's
repetition rate; the draw inverts the distribution at a uniform number hashed
from the document, so reruns repeat it and no state is shared between tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huescope.llm.corpus import documents, row_hash, stored

TEMPERING = 0.7  # exponent on a source's share when no weights are given
SEED = 20_240_601


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None,
                 epochs: float = 1.0) -> DataFrame:
    """``source, target_share, rate, steps`` for every source of the corpus.

    The rate is the mean number of copies that brings a source's text bytes to
    its share of ``epochs`` times the corpus.  Without ``weights`` a source's
    share is its share of the corpus, tempered; a source missing from
    ``weights`` gets none.  ``steps`` holds the cumulative probabilities of
    0, 1, 2, ... copies, up to where the rest vanishes in double precision.
    """
    size = F.octet_length(F.coalesce(F.col("text"), F.lit(""))).cast("double") + 1
    sizes = docs.groupBy("source").agg(F.sum(size).alias("size"))
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("size", F.lit(TEMPERING)))
    else:
        given = docs.sparkSession.createDataFrame(
            [(k, float(v)) for k, v in weights.items()], "source string, weight double")
        weighed = sizes.join(given, "source", "left").fillna(0.0, ["weight"])
    totals = weighed.agg(F.sum("size").alias("all_bytes"), F.sum("weight").alias("all_weight"))
    rated = (weighed.crossJoin(F.broadcast(totals))
             .withColumn("target_share", F.col("weight") / F.col("all_weight"))
             .withColumn("rate", F.col("target_share") * F.lit(epochs) * F.col("all_bytes")
                         / F.col("size")))
    return rated.select("source", "target_share", "rate", F.expr("""
        if(rate <= 0, array(1.0D), aggregate(
            sequence(1, cast(ceil(rate + 12 * sqrt(rate) + 20) as int)),
            struct(-rate as log_p, array(exp(-rate)) as steps),
            (s, k) -> named_struct(
                'log_p', s.log_p + ln(rate / k),
                'steps', concat(s.steps, array(element_at(s.steps, -1) + exp(s.log_p + ln(rate / k))))),
            s -> s.steps))""").alias("steps"))


def mix(docs: DataFrame, weights: dict[str, float] | None = None, epochs: float = 1.0,
        seed: int = SEED) -> DataFrame:
    """The mixed corpus in random order: every document as often as it was drawn.

    Adds ``copy`` (0, 1, ...), ``copies``, ``rate`` and ``target_share`` to the
    documents' columns; where the documents have a column of that name, the added
    one is called ``mixed_copy`` and so on.  Rows that agree in ``doc_id`` and ``text`` draw the
    same number; a null source is a source of its own (and has no weight if
    ``weights`` are given).  An empty table gives an empty mixture.
    """
    # One row per source, read back from storage: the planner sees its size and
    # broadcasts it only below the session's limit.
    rates = stored(source_rates(docs, weights, epochs), "source-rates").withColumnsRenamed(
        {"source": "_source", "target_share": "_share", "rate": "_rate", "steps": "_steps"})
    uniform = F.pmod(F.xxhash64(row_hash("doc_id", "text"), F.lit(seed)), F.lit(2 ** 52)) / 2.0 ** 52
    drawn = (docs.withColumn("_u", uniform)
             .join(rates, docs["source"].eqNullSafe(F.col("_source")))
             .withColumn("_copies", F.expr("size(filter(_steps, p -> p <= _u))"))
             .filter("_copies > 0")
             .withColumn("_copy", F.explode(F.expr("sequence(0, _copies - 1)"))))
    order = F.xxhash64(row_hash("doc_id", "text"), F.lit(seed + 1), F.col("_copy"))
    added = {"copy": "_copy", "copies": "_copies", "rate": "_rate", "target_share": "_share"}
    return drawn.orderBy(order).select(*[docs[c] for c in docs.columns], *[
        F.col(c).alias(f"mixed_{name}" if name in docs.columns else name) for name, c in added.items()])


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One epoch of the ``documents`` table with tempered source shares."""
    return mix(documents(spark, folder))
