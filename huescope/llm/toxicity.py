"""Toxicity by multiple-instance learning.

Only whole documents are labelled, but a few sentences make a document toxic.
The model scores sentences; a document is toxic unless all its sentences are
clean (noisy-or).  Training needs no sentence labels, and the trained model
also shows the sentence that offends most.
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

BITS = 18  # log2 of the number of hashed word weights
TRAINING_ROWS = 8_000  # labelled documents the model is fitted on, at most
STEPS = 150
TOXIC = 0.7
MIN_DOCUMENTS = 4  # a word of fewer training documents has no weight
PENALTY = 0.2  # on a weight of 1, as a share of one document's likelihood

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD = np.zeros(256, dtype=bool)
_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_END = np.zeros(256, dtype=np.int64)
_END[[ord(c) for c in ".!?\n"]] = 1


def sentence_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hashed words of a block of texts: weight number, sentence number, text number and start byte."""
    starts, ends, owner = ta.word_spans(data, offsets, _WORD)
    words = ta.word_hashes(_LOWER[data], starts, ends) >> np.uint64(64 - BITS)
    marks = np.cumsum(_END[data])[starts] + owner
    sentence = np.cumsum(np.diff(marks, prepend=marks[:1]) != 0)
    return words.astype(np.int64), sentence, owner, starts


def _chance(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -500, 500)))


def fit(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """Word weights, with the bias last, that maximise the likelihood of the document labels.

    A word can make a sentence toxic but not clean it, so no weight is
    negative; a word counts once per sentence.
    """
    parts, sentences = [], 0
    for first, data, offsets in ta.text_blocks(texts):
        words, sentence, owner, _ = sentence_words(data, offsets)
        parts.append((words, sentence + sentences, owner + first))
        sentences += int(sentence[-1]) + 1 if len(sentence) else 0
    weights = np.zeros((1 << BITS) + 1)
    weights[-1] = -6.0
    if not parts or not sentences or toxic.min() == toxic.max():
        return weights
    words, sentence, owner = (np.concatenate(p) for p in zip(*parts))
    text_of = np.zeros(sentences, dtype=np.int64)
    text_of[sentence] = owner
    pairs = np.unique(words * len(texts) + owner) // len(texts)
    common = np.bincount(pairs, minlength=1 << BITS) >= MIN_DOCUMENTS
    pairs = np.unique((sentence[common[words]] << BITS) | words[common[words]])
    sentence = pairs >> BITS
    used, words = np.unique(pairs & ((1 << BITS) - 1), return_inverse=True)
    value = np.zeros(len(used) + 1)
    value[-1] = weights[-1]
    mean, square = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, STEPS + 1):
        score = np.bincount(sentence, value[words], sentences) + value[-1]
        hazard = np.bincount(text_of, np.logaddexp(0, score), len(texts))
        slope = np.where(toxic == 1, -1 / np.expm1(np.clip(hazard, 1e-6, 50)), 1.0)
        by_sentence = slope[text_of] * _chance(score)
        gradient = np.append(np.bincount(words, by_sentence[sentence], len(used)), by_sentence.sum())
        gradient[:-1] += PENALTY
        gradient /= len(texts)
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient ** 2 - square)
        value -= 0.2 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-5)
        value[:-1] = np.maximum(value[:-1], 0)
    weights[used], weights[-1] = value[:-1], value[-1]
    return weights


def scored(texts: pa.Array, weights: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Score, worst sentence's score and its first word's byte, for blocks of texts."""
    for _, data, offsets in ta.text_blocks(texts):
        n = len(offsets) - 1
        words, sentence, owner, starts = sentence_words(data, offsets)
        at = np.full(n, -1, dtype=np.int64)
        hazard, worst = np.zeros(n), np.zeros(n)
        if len(words):
            heavy = weights[words] > 0
            pairs = np.unique((sentence[heavy] << BITS) | words[heavy])
            score = weights[-1] + np.bincount(pairs >> BITS, weights[pairs & ((1 << BITS) - 1)],
                                              int(sentence[-1]) + 1)
            first = np.flatnonzero(np.diff(sentence, prepend=-1))
            text_of = owner[first]
            hazard = np.bincount(text_of, np.logaddexp(0, score), n)
            order = np.lexsort((-first, score, text_of))
            last = order[np.append(np.diff(text_of[order]) != 0, True)]
            worst[text_of[last]] = _chance(score[last])
            at[text_of[last]] = starts[first[last]] - offsets[text_of[last]]
        yield -np.expm1(-hazard), worst, at


def held_out() -> Column:
    """Documents that are never trained on: a third, by their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted, worst_score, worst_at`` for every document.

    The model is fitted on up to ``TRAINING_ROWS`` labelled documents outside
    the held-out third, chosen by a hash of their id.  ``worst_at`` is the
    byte at which the most toxic sentence starts, -1 for a text without words
    (score 0), such as a null one.  Repeated rows are scored each; of several
    labels of a document, toxic counts.  Without labels of both kinds all scores are near 0.
    """
    ship_package(docs.sparkSession)
    known = (labels.filter("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .filter(~held_out()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    sample = training_sample(docs, known)
    texts = sample.column("text").cast(pa.large_string()).combine_chunks()
    weights = docs.sparkSession.sparkContext.broadcast(
        fit(texts, sample.column("toxic").to_numpy()) if len(sample) else
        np.append(np.zeros(1 << BITS), -6.0))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = list(scored(batch.column("text"), weights.value))
            if parts:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *[pa.array(np.concatenate(c)) for c in zip(*parts)]],
                    ["doc_id", "score", "worst_score", "worst_at"])

    result = docs.select("doc_id", "text").mapInArrow(
        score, "doc_id long, score double, worst_score double, worst_at long")
    return result.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"),
                         "worst_score", "worst_at")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the ``documents`` table, learned from the ``labels`` table."""
    return score_toxicity(documents(spark, folder), read_table(spark, folder, "labels"))
