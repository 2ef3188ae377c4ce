"""Similarity join of documents on word n-grams with a MinHash forest.

Every text gets one MinHash signature per tree.  Texts that agree in a prefix
of a signature stand together in that tree; the prefix is shortened until a
pair at the similarity threshold meets in some tree with the wanted
probability.  Pairs that meet are compared exactly, each in the first tree in
which it does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huescope.llm import text_arrays as ta
from huescope.llm.corpus import documents, stored
from huescope.operators.components import connected_components
from huescope.session import ship_package

WORDS = 5
SIMILARITY = 0.8
TREES = 16
DEPTH = 8  # full length of a signature
RECALL = 0.999
GROUP = 500  # texts of one group compared in a task; larger groups are split into pairs of parts
COLUMNS = 4096  # shingles compared at a time

_SEEDS = np.random.default_rng(11).integers(1, 1 << 63, TREES * DEPTH, dtype=np.uint64) | np.uint64(1)


def prefix_length(similarity: float = SIMILARITY, recall: float = RECALL, trees: int = TREES,
                  depth: int = DEPTH) -> int:
    """The longest prefix that still finds pairs at ``similarity`` with probability ``recall``."""
    while depth > 1 and 1 - (1 - similarity ** depth) ** trees < recall:
        depth -= 1
    return depth


def _shingles(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, number of rows, shingle hashes and their row numbers for blocks of texts."""
    for first, data, offsets in ta.text_blocks(texts):
        starts, ends, owner = ta.word_spans(data, offsets)
        hashes, owner = ta.shingle_hashes(ta.word_hashes(data, starts, ends), owner, WORDS)
        yield first, len(offsets) - 1, hashes, owner


def _tree_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id, copy, keys``: a hashed signature prefix per tree, null for a text without words."""
    depth = prefix_length()
    for batch in batches:
        keys: list = [None] * len(batch)
        for first, _, hashes, owner in _shingles(batch.column("text")):
            if not len(hashes):
                continue
            rows, begins = np.unique(owner, return_index=True)
            found = np.zeros((len(rows), TREES), dtype=np.uint64)
            for tree in range(TREES):
                for level in range(depth):
                    seed = _SEEDS[tree * DEPTH + level]
                    permuted = (hashes ^ (seed >> np.uint64(7))) * seed
                    permuted ^= permuted >> np.uint64(32)
                    lowest = np.minimum.reduceat(permuted, begins)
                    found[:, tree] = ta.mixed(found[:, tree] * np.uint64(31) + lowest)
            for row, own in zip(rows, found.view(np.int64)):
                keys[first + row] = own
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("copy"), pa.array(keys, pa.list_(pa.int64()))],
            ["doc_id", "copy", "keys"])


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of equal ``tree, key, part, other``, which arrive next to each other."""
    rest = None
    for batch in batches:
        if not len(batch):
            continue
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        marks = np.stack([table.column(c).to_numpy() for c in ("tree", "key", "part", "other")])
        cuts = [0, *(np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(axis=0)) + 1)]
        for start, end in zip(cuts, cuts[1:]):
            yield table.slice(start, end - start)
        rest = table.slice(cuts[-1])
    if rest is not None:
        yield rest


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """Number of shingles that each two of the sets share."""
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = count > 1
    number = np.cumsum(shared) - 1
    row, column = row[shared[column]], number[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(sets), len(sets)), dtype=np.float64)
    for start in range(0, int(shared.sum()), COLUMNS):
        own = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        holds = np.zeros((len(sets), COLUMNS), dtype=np.float32)
        holds[row[own], column[own] - start] = 1
        total += holds @ holds.T
    return total


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact links within the groups: ``copy, linked`` (documents) and ``root``.

    ``root`` is the first text of the group that a text is connected to.
    """
    out: list[tuple] = []
    for group in _groups(batches):
        tree, part, other = (group.column(c)[0].as_py() for c in ("tree", "part", "other"))
        keys = np.stack(group.column("keys").to_numpy())
        mine = group.column("own_part").to_numpy()
        n = len(group)
        open_ = np.triu(np.ones((n, n), dtype=bool), 1)
        if part != other:
            open_ &= mine[:, None] != mine[None, :]
        for earlier in range(tree):
            open_ &= keys[:, None, earlier] != keys[None, :, earlier]
        if not open_.any():
            continue
        sets: list = [np.zeros(0, dtype=np.uint64)] * n
        for first, rows, hashes, owner in _shingles(group.column("text").combine_chunks()):
            cuts = np.searchsorted(owner, np.arange(rows + 1))
            for i in range(rows):
                sets[first + i] = np.unique(hashes[cuts[i]:cuts[i + 1]])
        size = np.array([len(s) for s in sets], dtype=np.float64)
        common = _common(sets)
        linked = open_ & (common / np.maximum(size[:, None] + size[None, :] - common, 1) >= SIMILARITY)
        linked |= linked.T
        weight = linked @ group.column("copies").to_numpy().astype(np.float64)
        root = np.arange(n)
        while True:
            lowest = np.minimum(root, np.where(linked, root[None, :], n).min(axis=1))
            lowest = lowest[lowest]
            if (lowest == root).all():
                break
            root = lowest
        names = group.column("copy").to_pylist()
        out += [(names[i], int(weight[i]), names[root[i]]) for i in np.flatnonzero(weight)]
        if len(out) > 10_000:
            yield _link_rows(out)
            out = []
    yield _link_rows(out)


def _link_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.string()))],
        ["copy", "linked", "root"])


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, class_id, n_links, copy`` for every document.

    Two documents are linked if at least ``SIMILARITY`` of their distinct
    five-word sequences are common; a class is connected by links and named
    after its smallest ``doc_id``.  ``n_links`` counts all documents linked to
    this one, copies included.  Equal texts are always linked, empty ones too;
    a null text is empty.  Texts that are equal are compared once, and groups
    of any size are split over tasks.  ``copy`` identifies the text.
    """
    ship_package(docs.sparkSession)
    plain = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    plain = plain.select("doc_id", F.md5("text").alias("copy"), "text")
    signed = stored(plain.mapInArrow(_tree_keys, "doc_id long, copy string, keys array<long>"),
                    "signatures")
    texts = stored(signed.groupBy("copy").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"),
        F.first("keys").alias("keys")), "distinct-texts")

    placed = texts.select("copy", F.posexplode("keys").alias("tree", "key"))
    groups = (placed.groupBy("tree", "key")
              .agg(F.count("*").alias("n"), F.sum(F.hash("copy").cast("long")).alias("members"),
                   F.bit_xor(F.xxhash64("copy")).alias("mark"))
              .filter("n > 1")
              # The same texts often meet in several trees; the first one decides.
              .groupBy("n", "members", "mark").agg(F.min(F.struct("tree", "key")).alias("at"))
              .select("at.*", F.ceil(F.col("n") / GROUP).alias("parts")))
    member = stored(placed.join(groups, ["tree", "key"]).groupBy("copy").agg(
        F.collect_list(F.struct("tree", "key", "parts")).alias("groups")), "groups")
    # The text is fetched once for each distinct text that shares a group.
    wanted = texts.join(member, "copy").select("copy", "first_id", "copies", "keys", "groups")
    first = (plain["copy"] == wanted["copy"]) & plain["doc_id"].eqNullSafe(wanted["first_id"])
    with_text = plain.select("doc_id", "copy", "text").join(wanted, first).select(
        wanted["copy"], "copies", "keys", "groups", "text").dropDuplicates(["copy"])
    spread = (with_text.select("copy", "copies", "keys", "text", F.explode("groups").alias("g"))
              .withColumn("own_part", F.pmod(F.xxhash64("copy"), F.col("g.parts")))
              .withColumn("with", F.explode(F.expr("sequence(0L, g.parts - 1)")))
              .select("g.tree", "g.key", F.least("own_part", "with").alias("part"),
                      F.greatest("own_part", "with").alias("other"), "own_part",
                      "copy", "copies", "keys", "text"))
    key = ["tree", "key", "part", "other"]
    links = stored(spread.repartition(*key).sortWithinPartitions(*key).mapInArrow(
        _links, "copy string, linked long, root string"), "links")

    roots = connected_components(links.select(F.col("copy").alias("a"), F.col("root").alias("b")))
    linked = links.groupBy("copy").agg(F.sum("linked").alias("linked"))
    classed = (texts.select("copy", "first_id", "copies")
               .join(roots, F.col("copy") == F.col("node"), "left").join(linked, "copy", "left")
               .select("copy", "first_id", F.coalesce("root", "copy").alias("root"),
                       (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    named = classed.groupBy("root").agg(F.min("first_id").alias("class_id"))
    result = stored(classed.join(named, "root").select("copy", "class_id", "n_links"), "classes")
    return signed.select("doc_id", "copy").join(result, "copy").select(
        "doc_id", "class_id", "n_links", "copy")


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """The documents without near copies: the one with the smallest ``doc_id`` of each class stays."""
    kept = similar_documents(docs).filter(F.col("doc_id").eqNullSafe(F.col("class_id")))
    keepers = stored(kept.select(F.col("copy").alias("_copy"), F.col("doc_id").alias("_id"))
                     .distinct(), "kept-documents")
    row = docs.withColumn("_text", F.md5(F.coalesce("text", F.lit(""))))
    same = (row["_text"] == keepers["_copy"]) & row["doc_id"].eqNullSafe(keepers["_id"])
    return row.join(keepers, same).dropDuplicates(["_copy"]).select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy classes of the ``documents`` table."""
    return similar_documents(documents(spark, folder))
