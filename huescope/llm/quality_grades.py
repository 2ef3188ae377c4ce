"""Quality grades by ordinal regression with cumulative links.

Graded ratings have an order but no distances.  One set of hashed-text weights
places a document on a line, and ordered thresholds cut the line into grades,
so that every rating teaches the same weights.  The expected grade ranks
documents; the probability of reaching a grade selects them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from huescope.llm import text_arrays as ta
from huescope.llm.corpus import documents, training_sample
from huescope.session import ship_package
from huescope.sources.tables import read_table

BITS = 16  # log2 of the number of hashed weights
TRAINING_ROWS = 6_000  # rated documents the model is fitted on, at most
STEPS = 200
PENALTY = 1e-4
KEPT_CHANCE = 0.5  # of grade 1 or better, from which a document is kept
_SHAPES = 4  # weights for the shares of capitals, marks, digits and repeated words

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CAPITAL = np.zeros(256, dtype=bool)
_CAPITAL[65:91] = True
_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[48:58] = True
_LETTER = _CAPITAL | np.isin(np.arange(256), [*range(97, 123), *range(128, 256)])
_MARK = ta.NOT_SPACE & ~_LETTER & ~_DIGIT


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, feature number and value of a block's features.

    Words and runs of marks are hashed; their values sum to 1 over a text.
    """
    n = len(offsets) - 1
    size = np.maximum(np.diff(offsets), 1)

    def share(kind: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(kind[data]))
        return np.diff(total[offsets]) / size

    lowered = _LOWER[data]
    starts, ends, owner = ta.word_spans(data, offsets, _LETTER)
    words = ta.word_hashes(lowered, starts, ends)
    triples, triple_owner = ta.shingle_hashes(words, owner, 3)
    _, place, count = np.unique(triples ^ ta.mixed(triple_owner.astype(np.uint64) + np.uint64(1)),
                                return_inverse=True, return_counts=True)
    repeated = np.bincount(triple_owner, count[place] > 1, n) / np.maximum(
        np.bincount(triple_owner, minlength=n), 1)
    starts, ends, mark_owner = ta.word_spans(data, offsets, _MARK)
    marks = ta.word_hashes(lowered, starts, ends)
    tokens = np.concatenate([words, marks]) >> np.uint64(64 - BITS)
    texts = np.concatenate([owner, mark_owner])
    value = 1 / np.maximum(np.bincount(texts, minlength=n), 1)[texts]
    shapes = np.stack([share(_CAPITAL), share(_MARK), share(_DIGIT), repeated])
    return (np.concatenate([texts, np.tile(np.arange(n), _SHAPES)]),
            np.concatenate([tokens.astype(np.int64), np.repeat((1 << BITS) + np.arange(_SHAPES), n)]),
            np.concatenate([10 * value, 10 * shapes.ravel()]))


def _chance(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -500, 500)))


def fit(texts: pa.Array, grades: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending thresholds for grades 0 to ``top`` by maximum likelihood."""
    weights, thresholds = np.zeros((1 << BITS) + _SHAPES), np.linspace(-1, 1, top)
    parts = [(rows + first, feature, value) for first, data, offsets in ta.text_blocks(texts)
             for rows, feature, value in [text_features(data, offsets)]]
    if not parts:
        return weights, thresholds
    rows, feature, value = (np.concatenate(p) for p in zip(*parts))
    n = len(texts)
    # The first threshold and the logarithms of the gaps between thresholds are free.
    free = np.concatenate([weights, thresholds[:1], np.log(np.maximum(np.diff(thresholds), 1e-3))])
    mean, square = np.zeros_like(free), np.zeros_like(free)
    for step in range(1, STEPS + 1):
        weights, gaps = free[:len(weights)], np.exp(free[len(weights) + 1:])
        thresholds = free[len(weights)] + np.append(0, np.cumsum(gaps))
        place = np.bincount(rows, weights[feature] * value, n)
        reach = np.hstack([np.ones((n, 1)), _chance(place[:, None] - thresholds), np.zeros((n, 1))])
        own = np.maximum(reach[np.arange(n), grades] - reach[np.arange(n), grades + 1], 1e-9)
        steep = reach * (1 - reach)
        slope = -(steep[np.arange(n), grades] - steep[np.arange(n), grades + 1]) / own
        up = np.zeros((n, top))
        up[np.arange(n)[grades > 0], grades[grades > 0] - 1] += (
            steep[np.arange(n), grades] / own)[grades > 0]
        up[np.arange(n)[grades < top], grades[grades < top]] -= (
            steep[np.arange(n), grades + 1] / own)[grades < top]
        by_threshold = up.sum(axis=0)
        later = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate([
            np.bincount(feature, slope[rows] * value, len(weights)), later[:1], later[1:] * gaps]) / n
        gradient[:len(weights)] += PENALTY * weights
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient ** 2 - square)
        free = free - 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    return weights, thresholds


def grade_chances(texts: pa.Array, weights: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Chance of each text to reach grade 1, 2, ..., one column per grade."""
    parts = [np.zeros((0, len(thresholds)))]
    for _, data, offsets in ta.text_blocks(texts):
        rows, feature, value = text_features(data, offsets)
        place = np.bincount(rows, weights[feature] * value, len(offsets) - 1)
        parts.append(_chance(place[:, None] - thresholds))
    return np.concatenate(parts)


def grade() -> Column:
    """The rating of a labelled document: 0 poor, 1 good but toxic, 2 good and clean."""
    return F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(2)


def grade_documents(docs: DataFrame, ratings: DataFrame, top: int = 2) -> DataFrame:
    """``doc_id, expected_grade, reaches_1 .. reaches_<top>, kept`` for every document.

    ``ratings`` has ``doc_id`` and ``grade`` (0 to ``top``); of several ratings
    the lowest counts.  The model is fitted on up to ``TRAINING_ROWS`` of them,
    chosen by a hash of the id, and scores whole texts.  Null and empty texts
    are scored like a text without features, and repeated rows each on their own.
    """
    ship_package(docs.sparkSession)
    known = (ratings.filter("grade is not null").groupBy("doc_id").agg(F.min("grade").alias("grade"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    sample = training_sample(docs, known)
    texts = sample.column("text").cast(pa.large_string()).combine_chunks()
    model = docs.sparkSession.sparkContext.broadcast(
        fit(texts, sample.column("grade").to_numpy().astype(np.int64), top))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = grade_chances(batch.column("text"), *model.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(chances.sum(axis=1)),
                 *[pa.array(c) for c in chances.T]], names)

    names = ["doc_id", "expected_grade", *[f"reaches_{k}" for k in range(1, top + 1)]]
    schema = ", ".join(f"{n} {'long' if n == 'doc_id' else 'double'}" for n in names)
    return docs.select("doc_id", "text").mapInArrow(score, schema).withColumn(
        "kept", F.col("reaches_1") >= KEPT_CHANCE)


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Quality grades of the ``documents`` table, learned from the ``labels`` table."""
    ratings = read_table(spark, folder, "labels").filter("quality is not null").select(
        "doc_id", grade().alias("grade"))
    return grade_documents(documents(spark, folder), ratings)
