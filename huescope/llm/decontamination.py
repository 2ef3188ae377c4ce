"""Benchmark decontamination by a prefix-filtered join.

A benchmark item is cut into windows of consecutive words.  A document holds a
window only if it holds the window's rarest shingle, so that one shingle is
all that is joined: every occurrence in a document proposes one position of
the window, which must fit between the document's ends and is then compared
word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huescope.functions.partitioning import fence
from huescope.llm.corpus import documents, row_hash, stored
from huescope.sources.tables import read_table

WINDOW = 13  # words of an item that must follow each other in a document
SHINGLE = 3  # words per joined shingle
HIT_SHARE = 0.05  # of a document's words, from which it counts as contaminated
BLOCK = 200_000  # windows matched in one pass over the corpus, which bounds the broadcast
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words of a text: runs of digits, letters and non-ASCII characters, A-Z in lower case."""
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(F.coalesce(lowered, F.lit("")), NOT_WORD), lambda w: w != "")


def shingle_hash(words: str, at: str, length: int) -> Column:
    """Hash of ``length`` words of the array ``words`` from the 0-based position ``at``."""
    return F.xxhash64(*[F.get(F.col(words), F.col(at) + i) for i in range(length)])


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows ``window_id, words, length, items`` of all items.

    An item with fewer words than a window is one window; one without words
    has none.  ``items`` lists the ids of the items that hold the window.
    """
    worded = fence(items.select(F.col("item_id").cast("string").alias("item_id"),
                                words_of(F.col("text")).alias("words"))).filter(F.size("words") > 0)
    cut = worded.select("item_id", "words", F.explode(F.sequence(
        F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))).alias("at"))
    return (cut.select("item_id", F.slice("words", F.col("at"), window).alias("words"))
            .groupBy("words").agg(F.collect_set("item_id").alias("items"))
            .select(F.xxhash64("words").alias("window_id"), "words",
                    F.size("words").alias("length"), "items"))


def shingled(docs: DataFrame, lengths: list[int], per_document: bool = False) -> DataFrame:
    """Adds ``at, shingle``: one row per word position and shingle length.

    With ``per_document``, every document also gets a row at position -1
    without a shingle.
    """
    first = -1 if per_document else 0
    placed = docs.select("*", F.explode(F.when(F.size("words") > first, F.sequence(
        F.lit(first), F.size("words") - 1))).alias("at"))
    hashes = [F.when(F.col("at") >= 0, shingle_hash("words", "at", n)) for n in lengths]
    if len(hashes) == 1:
        return placed.withColumn("shingle", hashes[0])
    return placed.withColumn("shingle", F.explode(
        F.when(F.col("at") < 0, F.array(F.lit(None).cast("long"))).otherwise(F.array(*hashes))))


def rarest_shingles(docs: DataFrame, windows: DataFrame, lengths: list[int]) -> DataFrame:
    """The windows with the shingle they are joined by: ``shingle, offset``.

    Shingles are ordered by how often the corpus holds them.
    """
    size = F.least(F.col("length"), F.lit(SHINGLE))
    cut = windows.withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("length") - size)))
    hashed = cut.withColumn("shingle", reduce(
        lambda other, n: F.when(size == n, shingle_hash("words", "offset", n)).otherwise(other),
        lengths, F.lit(None).cast("long")))
    wanted = hashed.select("shingle").distinct()
    # At most WINDOW shingles for each of a block's windows.
    counts = (shingled(docs, lengths).join(F.broadcast(wanted), "shingle")
              .groupBy("shingle").agg(F.count("*").alias("n")))
    order = Window.partitionBy("window_id", "words").orderBy("n", "offset")
    # A shingle that the corpus lacks proves that the window does not occur.
    return (hashed.join(counts, "shingle", "left").fillna(0, ["n"])
            .withColumn("nth", F.row_number().over(order))
            .filter("nth = 1 and n > 0").drop("nth", "n"))


def window_hits(docs: DataFrame, windows: DataFrame, per_document: bool) -> DataFrame:
    """Every occurrence of a window: ``doc_id, doc, n_words, start, stop, items``.

    With ``per_document``, each document also gives a row whose ``start`` is null.
    """
    lengths = sorted(r[0] for r in windows.select(
        F.least("length", F.lit(SHINGLE))).distinct().collect())  # SHINGLE values at most
    lengths = lengths or [SHINGLE]
    keyed = stored(rarest_shingles(docs, windows, lengths), "rarest-shingles").select(
        "shingle", "offset", "length", "items", F.col("words").alias("window"))
    start = F.col("at") - F.col("offset")
    fits = (start >= 0) & (start + F.col("length") <= F.size("words"))
    same = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("length")) == F.col("window")
    return (shingled(docs, lengths, per_document)
            .join(F.broadcast(keyed), "shingle", "left" if per_document else "inner")
            .filter((F.col("at") < 0) | (fits & same))
            .select("doc_id", "doc", F.size("words").cast("long").alias("n_words"),
                    start.alias("start"), (start + F.col("length")).alias("stop"), "items"))


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                  block: int = BLOCK) -> DataFrame:
    """Overlap of every document with a benchmark, one row per input row.

    Returns ``doc_id, doc, n_words, n_hit, items``; ``doc`` is a hash of doc_id
    and text, and ``items`` the sorted ids of the items with a window in the
    document.  Benchmarks beyond ``block`` windows are matched in several passes.
    """
    prepared = fence(docs.select("doc_id", row_hash("doc_id", "text").alias("doc"),
                                 words_of(F.col("text")).alias("words")))
    windows = stored(item_windows(items, window), "benchmark-windows")
    passes = -(-windows.count() // block) or 1
    found = stored(reduce(DataFrame.unionByName, [
        window_hits(prepared, windows.filter(F.pmod("window_id", F.lit(passes)) == k), k == 0)
        for k in range(passes)]), "benchmark-hits")
    # Words covered by overlapping occurrences count once.
    before = (Window.partitionBy("doc").orderBy("start", "stop")
              .rowsBetween(Window.unboundedPreceding, -1))
    covered = (found.filter("start is not null").select("doc", "start", "stop", "items").distinct()
               .withColumn("reached", F.coalesce(F.max("stop").over(before), F.lit(0)))
               .groupBy("doc").agg(
                   F.sum(F.greatest(F.col("stop") - F.greatest("start", "reached"), F.lit(0)))
                   .alias("n_hit"),
                   F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    return (found.filter("start is null").select("doc_id", "doc", "n_words")
            .join(covered, "doc", "left")
            .select("doc_id", "doc", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def is_contaminated(share: float = HIT_SHARE) -> Column:
    """Whether the benchmark covers at least ``share`` of a document's words."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * round(1 / share) >= F.col("n_words"))


def contamination_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, items_sha256, contaminated`` per document.

    One row per input row.  A null or empty text has no words and is never
    contaminated; without benchmark items no document is.
    """
    return contamination(docs, items).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"))


def decontaminate(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents without the contaminated ones."""
    bad = contamination(docs, items).filter(is_contaminated()).select("doc").distinct()
    rejected = stored(bad, "contaminated")
    return docs.join(rejected, row_hash("doc_id", "text") == rejected["doc"], "left_anti")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Overlap of the ``documents`` table with the ``benchmark`` table."""
    return contamination_report(documents(spark, folder), read_table(spark, folder, "benchmark"))
