"""Language-model scores of documents by stupid backoff.

A word is scored by how often it follows the word before it,
count(previous, word) / count(previous); a pair seen less than ``MIN_COUNT``
times backs off to ``BACKOFF`` * count(word) / count(all words).  The counts of
words and pairs cover all documents.

Documents are handled in batches.  A batch counts its own words and pairs and
sends each of them once to the part of the count table that its hash belongs
to, so a frequent pair costs one entry per batch however often it occurs.  The
table adds up the counts of all batches and answers each batch with the totals,
in the order asked.  The batch then scores its documents.  What is sent grows
with the number of words, and no part of the table grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huescope.llm import text_arrays as ta
from huescope.llm.corpus import documents
from huescope.session import ship_package

BACKOFF = 0.4
MIN_COUNT = 2
BUCKET_BYTES = 12 << 20  # of text whose words and pairs share a part of the count table
BATCH_WORDS = 1_500_000  # a batch is complete when it has so many words
_SCHEMA = pa.schema([
    ("bucket", pa.int32()),
    ("batch", pa.int64()),
    ("part", pa.int32()),  # the bucket asked, or -1 for the texts of the batch
    ("keys", pa.binary()),  # hashes of words and pairs; of the texts: their distinct words
    ("counts", pa.binary()),  # of the keys; of the texts: their numbers of words
    ("words", pa.binary()),  # of the texts: the place of each word among the distinct ones
    ("docs", pa.list_(pa.int64())),
])
_DDL = "bucket int, batch long, part int, keys binary, counts binary, words binary, docs array<long>"


def packed(values: np.ndarray) -> bytes:
    """Non-negative integers in as few bytes as the largest needs, after that number of bytes.

    All lowest bytes stand first, then the next: the upper ones hardly differ and compress well.
    """
    width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    return bytes([width]) + values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    columns = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    values = np.zeros((columns.shape[1], 8), dtype=np.uint8)
    values[:, :data[0]] = columns.T
    return values.view("<u8").ravel()


def packed_ascending(values: np.ndarray) -> bytes:
    return packed(np.diff(values, prepend=np.uint64(0)))


def unpacked_ascending(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data), dtype=np.uint64)


def _pairs(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word with the one before it, and whether it has one in its text."""
    before = np.append(np.uint64(0), words[:-1])[:len(words)]
    inside = np.ones(len(words) + 1, dtype=bool)
    inside[np.cumsum(lengths) - lengths] = False
    return ta.mixed(words * np.uint64(3) + before), inside[:-1]


def _questions(buckets: int):
    """The words and pairs of each batch of texts with their counts, and the texts themselves."""
    def asked(batch: int, words: np.ndarray, lengths: np.ndarray, docs: list) -> pa.RecordBatch:
        pairs, inside = _pairs(words, lengths)
        keys, counts = np.unique(np.concatenate([words, pairs[inside]]), return_counts=True)
        owner = (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
        cuts = np.searchsorted(owner, np.arange(buckets + 1))
        rows = [(b, batch, b, packed_ascending(keys[cuts[b]:cuts[b + 1]]),
                 packed(counts[cuts[b]:cuts[b + 1]]), None, None) for b in np.flatnonzero(np.diff(cuts)).tolist()]
        distinct, place = np.unique(words, return_inverse=True)
        spread = ((batch >> 32) + batch % (1 << 32)) % buckets
        rows.append((spread, batch, -1, packed_ascending(distinct), packed(lengths), packed(place), docs))
        return pa.RecordBatch.from_pylist([dict(zip(_SCHEMA.names, r)) for r in rows], _SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        words, lengths, docs = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], []
        for batch in batches:
            names = batch.column("doc_id").to_pylist()
            for first, data, offsets in ta.text_blocks(batch.column("text")):
                starts, ends, owner = ta.word_spans(data, offsets)
                words.append(ta.word_hashes(data, starts, ends))
                lengths.append(np.bincount(owner, minlength=len(offsets) - 1))
                docs += names[first:first + len(offsets) - 1]
                if sum(map(len, words)) >= BATCH_WORDS:
                    yield asked(number, np.concatenate(words), np.concatenate(lengths), docs)
                    number += 1
                    words, lengths, docs = words[:1], lengths[:1], []
        if docs:
            yield asked(number, np.concatenate(words), np.concatenate(lengths), docs)
    return run


def _answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Total counts for every question of a bucket; texts pass through."""
    def totals(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        keys = [unpacked_ascending(r["keys"]) for r in rows]
        _, place = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(place, np.concatenate([unpacked(r["counts"]) for r in rows]))[place]
        for row, counts in zip(rows, np.split(total, np.cumsum([len(k) for k in keys])[:-1])):
            yield pa.RecordBatch.from_pylist([row | {"keys": None, "counts": packed(counts)}], _SCHEMA)

    rows: list[dict] = []
    for batch in batches:
        texts = np.array(batch.column("part").to_pylist()) < 0
        yield batch.filter(pa.array(texts, pa.bool_()))
        for row in batch.filter(pa.array(~texts, pa.bool_())).to_pylist():
            if rows and rows[0]["bucket"] != row["bucket"]:
                yield from totals(rows)
                rows = []
            rows.append(row)
    if rows:
        yield from totals(rows)


def _scores(total: int):
    """Scores the texts of each batch; its rows arrive together, the texts first."""
    def scored(texts: dict, answers: list[bytes]) -> pa.RecordBatch:
        lengths = unpacked(texts["counts"]).astype(np.int64)
        words = unpacked_ascending(texts["keys"])[unpacked(texts["words"]).astype(np.int64)]
        score = np.zeros(len(words))
        if len(words):
            pairs, inside = _pairs(words, lengths)
            keys = np.unique(np.concatenate([words, pairs[inside]]))
            counts = np.concatenate([unpacked(a) for a in answers]).astype(float)
            single = counts[np.searchsorted(keys, words)]
            score = np.log(BACKOFF * single / total)
            after = np.flatnonzero(inside)
            both = counts[np.searchsorted(keys, pairs[after])]
            after, both = after[both >= MIN_COUNT], both[both >= MIN_COUNT]
            score[after] = np.log(both / single[after - 1])
        owner = np.repeat(np.arange(len(lengths)), lengths)
        return pa.RecordBatch.from_arrays(
            [pa.array(texts["docs"], pa.int64()), pa.array(lengths),
             pa.array(np.bincount(owner, score, len(lengths)))], ["doc_id", "n_words", "log_score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, answers = None, []
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                if row["part"] >= 0:
                    answers.append(row["counts"])
                    continue
                if texts:
                    yield scored(texts, answers)
                texts, answers = row, []
        if texts:
            yield scored(texts, answers)
    return run


def score_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, log_score, mean_log_score`` for every document.

    Words are runs without white space.  A text without words, or null, has
    score 0 and no mean.  Repeated rows count as often as they occur and get
    the same score.  ``docs`` should come from a stored table, whose rows keep
    their order when a lost task is run again.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    total, size = texts.agg(
        F.sum(F.size(F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")).cast("long")),
        F.sum(F.octet_length("text").cast("long"))).first()
    buckets = max(1, -(-(size or 0) // BUCKET_BYTES))
    answers = (texts.mapInArrow(_questions(buckets), _DDL)
               .repartitionById(buckets, F.col("bucket")).sortWithinPartitions("bucket")
               .mapInArrow(_answers, _DDL))
    return (answers.repartition("batch").sortWithinPartitions("batch", "part")
            .mapInArrow(_scores(total or 1), "doc_id long, n_words long, log_score double")
            .withColumn("mean_log_score", F.try_divide("log_score", "n_words")))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of the ``documents`` table under its own counts."""
    return score_documents(documents(spark, folder))
