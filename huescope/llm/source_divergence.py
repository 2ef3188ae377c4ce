"""How the word use of sources differs from each other and from their language.

For every language the counts of its terms by source form a sparse matrix, since
most terms are missing from most sources.  Bands of its columns are held as
k2-trees: a square is split into quarters until it is empty or small, and
only quarters with counts are kept.  Two sources are compared by walking their
parts of the tree together.  Where both are empty, every term costs the same,
so the whole quarter is priced at once; only where one has counts are single
terms looked at.

All values are integers: a term's share of a source is ``1 + floor(10^9 *
(count + 2) / (total + 2 * terms))``, and the difference of two shares is
``floor((p - q)^2 / (p + q))``.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huescope.llm.corpus import documents, stored
from huescope.session import ship_package

MIN_DOCUMENTS = 10  # of a language in which a term must occur to be compared
TOP_TERMS = 10
CELLS = 1 << 17  # counts in one band of columns, about
SOURCES = 256  # sources whose pairs one task compares with those of another such group
LEAF = 8  # side of the smallest squares of the tree

_TERM = re.compile(rb"[a-z\x80-\xff]+")
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_PIECE = 1 << 20  # bytes of a text split into terms at a time
_HELD = 1 << 19  # terms counted in memory before they are passed on
_LEAVES = 4096  # pairs of leaves compared at a time

COUNTS = "lang string, source string, term string, n long, docs long"


def text_terms(text: bytes) -> Counter:
    """How often each term occurs: runs of letters and other characters beyond ASCII, A-Z lower-cased."""
    data = text.translate(_LOWER)
    found, start = Counter(), 0
    while start < len(data):
        end = min(len(data), start + _PIECE)
        if end < len(data):  # up to the end of the term that the border cuts
            rest = _TERM.match(data, end)
            end = rest.end() if rest else end
        found.update(_TERM.findall(data, start, end))
        start = end
    return found


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term by language and source, summed within the task.

    A row without a term stands for the source itself, which may have no terms.
    """
    held: dict[tuple[str, str], dict[bytes | None, list[int]]] = {}
    size = 0

    def flush() -> pa.RecordBatch:
        rows = [(lang, source, term, *n) for (lang, source), terms in held.items() for term, n in terms.items()]
        columns = list(zip(*rows))
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0]), pa.array(columns[1]), pa.array(columns[2], pa.binary()).cast(pa.string()),
             pa.array(columns[3], pa.int64()), pa.array(columns[4], pa.int64())],
            ["lang", "source", "term", "n", "docs"])

    for batch in batches:
        keys = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())
        for key, text in zip(keys, batch.column("text").cast(pa.binary())):
            terms = held.setdefault(key, {None: [0, 0]})
            before = len(terms)
            for term, n in text_terms(text.as_py()).items():
                seen = terms.setdefault(term, [0, 0])
                seen[0] += n
                seen[1] += 1
            size += len(terms) - before
            if size >= _HELD:
                yield flush()
                held, size = {}, 0
    if held:
        yield flush()


def share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of a source or language, in billionths."""
    exact = (count + 2).cast("decimal(28,0)") * F.lit(1_000_000_000).cast("decimal(10,0)")
    return F.call_function("div", exact, F.greatest(F.lit(1), total + 2 * terms).cast("decimal(38,0)")) + 1


def difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _differences(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def pair_values(rows: np.ndarray, columns: np.ndarray, shares: np.ndarray, absent: np.ndarray,
                width: int) -> np.ndarray:
    """Summed differences over a band of terms for every pair of sources; entry (i, j) holds it for i < j.

    ``rows``, ``columns`` and ``shares`` list the terms that occur, ``absent`` has
    every source's share of a term that it lacks, and ``width`` is the number of terms.
    """
    high, wide = -(-len(absent) // LEAF), -(-width // LEAF)
    absent = np.append(absent, np.ones(high * LEAF - len(absent), dtype=np.int64))

    # The leaves with counts, then for every level which squares have any.
    nodes, leaf = np.unique(rows // LEAF * max(wide, 1) + columns // LEAF, return_inverse=True)
    number = np.full(high * wide, -1)
    number[nodes] = np.arange(len(nodes))
    number = number.reshape(high, wide)
    lacking = np.repeat(absent.reshape(high, LEAF, 1), LEAF, axis=2)
    leaves = lacking[nodes // max(wide, 1)]
    leaves[leaf, rows % LEAF, columns % LEAF] = shares
    tree = [number >= 0]
    while max(tree[-1].shape) > 1:
        below = np.pad(tree[-1], [(0, n % 2) for n in tree[-1].shape])
        tree.append(below[::2, ::2] | below[1::2, ::2] | below[::2, 1::2] | below[1::2, 1::2])

    # Walk the squares of rows a and rows b in columns c, from the whole tree to its leaves.
    a = b = c = np.zeros(min(wide, 1), dtype=np.int64)
    empty = np.zeros((high, high), dtype=np.int64)  # columns in which both sources lack the term
    for level in reversed(range(len(tree))):
        square = tree[level]
        if level < len(tree) - 1:
            half = np.indices((2, 2, 2)).reshape(3, -1, 1)
            a, b, c = (2 * np.stack([a, b, c])[:, None] + half).reshape(3, -1)
            inside = (a <= b) & (b < square.shape[0]) & (c < square.shape[1])
            a, b, c = a[inside], b[inside], c[inside]
        counted = square[a, c] | square[b, c]
        size = LEAF << level
        priced = np.zeros((square.shape[0],) * 2, dtype=np.int64)
        np.add.at(priced, (a[~counted], b[~counted]), np.minimum(size, width - c * size)[~counted])
        empty += priced.repeat(1 << level, 0).repeat(1 << level, 1)[:high, :high]
        a, b, c = a[counted], b[counted], c[counted]

    total = np.zeros((high, high, LEAF, LEAF), dtype=np.int64)
    for first in range(0, len(a), _LEAVES):
        i, j, k = (x[first:first + _LEAVES] for x in (a, b, c))
        p, q = (np.where((number[x, k] >= 0)[:, None, None], leaves[number[x, k]], lacking[x]) for x in (i, j))
        np.add.at(total, (i, j), _differences(p[:, :, None], q[:, None]).sum(axis=3))
    # Columns beyond the last term were taken as lacking everywhere.
    np.subtract.at(empty, (a, b), np.maximum(0, (c + 1) * LEAF - width))
    return (total.swapaxes(1, 2).reshape(len(absent), -1)
            + empty.repeat(LEAF, 0).repeat(LEAF, 1) * _differences(absent[:, None], absent))


def _compare(key: tuple, table: pa.Table) -> pa.Table:
    """Values of the pairs of sources in one band of a language's terms.

    A row without a term gives a source's share of terms that it lacks, and the
    number of terms in the band as ``docs``.
    """
    source, part = table.column("source").to_pylist(), table.column("part").to_numpy()
    share, docs = table.column("share").to_numpy(), table.column("docs").to_numpy()
    known = table.column("term").is_valid().to_numpy()
    own = sorted(np.flatnonzero(~known), key=source.__getitem__)  # every band names a pair the same way
    names = [source[i] for i in own]
    number = {name: i for i, name in enumerate(names)}
    group = part[own]
    terms = table.column("term").filter(pa.array(known)).combine_chunks().dictionary_encode()
    code = terms.indices.to_numpy()
    frequent = np.zeros(len(terms.dictionary), dtype=np.int64)  # common terms first, so that empty squares are large
    frequent[code] = docs[known]
    column = np.empty_like(frequent)
    column[np.argsort(-frequent, kind="stable")] = np.arange(len(frequent))
    rows = np.array([number[source[i]] for i in np.flatnonzero(known)], dtype=np.int64)
    values = pair_values(rows, column[code], share[known], share[own], int(docs[own[0]]))
    i, j = np.triu_indices(len(names), 1)
    if key[2].as_py() != key[3].as_py():
        across = group[i] != group[j]
        i, j = i[across], j[across]
    return pa.table({"lang": pa.array([key[0].as_py()] * len(i), pa.string()),
                     "source": pa.array([names[x] for x in i], pa.string()),
                     "item": pa.array([names[x] for x in j], pa.string()), "value": values[i, j]})


def term_counts(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sources, the terms that are compared and their counts by source, all stored.

    Sources: ``lang, source, total, lang_total, terms`` with the occurrences of
    compared terms in the source and the language, and their number.  Terms:
    ``lang, term, lang_n, docs``.  Counts: also ``source`` and ``n``, for every source
    in which the term occurs.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = stored(texts.mapInArrow(_count, COUNTS).groupBy("lang", "source", "term")
                    .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")
    common = stored(counts.filter("term is not null").groupBy("lang", "term").agg(
        F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
        .filter(F.col("docs") >= MIN_DOCUMENTS), "common-terms")
    kept = stored(counts.drop("docs").join(common, ["lang", "term"]), "compared-terms")
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("cells"))
    langs = common.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count("*").alias("terms"))
    sources = (counts.filter("term is null").select("lang", "source")
               .join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
               .fillna(0, ["total", "cells", "lang_total", "terms"]))
    return stored(sources, "sources"), common, kept


def compare_sources(docs: DataFrame) -> DataFrame:
    """How much each source's words differ from every other source of its language, and by which terms.

    Returns ``lang, source, part, item, value, rank``.  In part ``pair`` the items
    are all other sources; in part ``term`` they are the up to ``TOP_TERMS`` terms
    that the source uses more than its language does.  Ranks count from the
    largest value, and from the smaller item where values are equal.

    A null language, source or text counts as empty; repeated rows count each
    time.  A source without terms is compared like any other, and a language without
    common terms has differences of 0.  An empty table gives an empty result.
    """
    sources, common, kept = term_counts(docs)
    totals = ("total", "terms")
    placed = kept.join(sources.select("lang", "source", "total", "lang_total", "terms"), ["lang", "source"]).select(
        "lang", "source", "term", "docs", share(F.col("n"), *map(F.col, totals)).alias("share"),
        share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("usual"))
    top = placed.filter("share > usual").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        difference(F.col("share"), F.col("usual")).alias("value"))

    layout = sources.groupBy("lang").agg(
        F.greatest(F.lit(1), F.ceil(F.sum("cells") / CELLS)).cast("int").alias("bands"),
        F.ceil(F.count("*") / SOURCES).cast("int").alias("parts"))
    layout = stored(layout, "source-layout")
    band = F.pmod(F.xxhash64("term"), F.col("bands")).cast("int").alias("band")
    widths = common.join(layout, "lang").groupBy("lang", band).agg(F.count("*").alias("docs"))
    absent = sources.join(layout, "lang").select(
        "lang", "source", F.lit(None).cast("string").alias("term"),
        share(F.lit(0), *map(F.col, totals)).alias("share"), "parts",
        F.explode(F.sequence(F.lit(0), F.col("bands") - 1)).alias("band")).join(
        widths, ["lang", "band"], "left").fillna(0, ["docs"])
    present = placed.join(layout, "lang").select(
        "lang", "source", "term", "docs", "share", "parts", band)
    part = F.pmod(F.xxhash64("source"), F.col("parts")).cast("int")
    dealt = (present.unionByName(absent).withColumn("part", part)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumn("first", F.least("part", "other")).withColumn("second", F.greatest("part", "other")))
    pairs = (dealt.groupBy("lang", "band", "first", "second")
             .applyInArrow(_compare, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    both = pairs.select("lang", "value", F.inline(F.array(
        F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [rows.withColumn("rank", F.row_number().over(order)) for rows in (
        both.select("lang", "source", F.lit("pair").alias("part"), "item", "value"), top)]
    return ranked[0].unionByName(ranked[1].filter(F.col("rank") <= TOP_TERMS))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Differences between the sources of the ``documents`` table."""
    return compare_sources(documents(spark, folder))
