"""Language identification by a string kernel.

Two texts are alike if they share many n-grams: the kernel counts the n-grams of
one to three bytes that occur in both, scaled to 1 for equal sets.  Some labelled
texts of every language serve as landmarks; a text is described by its
kernel values with them (the Nyström approximation), and one ridge regression
per language tells that language from the rest.  Texts are scored in batches by
matrix products.

Letters are lower-cased and every other ASCII character counts as a blank, so
digits and punctuation don't tell languages apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huescope.llm import text_arrays as ta
from huescope.llm.corpus import documents, stored
from huescope.session import ship_package

TRAINING_ROWS = 600  # labelled documents of each language that the model is fitted on, at most
LANDMARKS = 256  # of all languages together, but at least one of each
GRAMS = 16_384  # n-grams compared: those in most landmarks
RIDGE = 0.01
UNKNOWN = "und"
_LETTERS = 155  # blank, a-z and the bytes above ASCII
_CODES = ((_LETTERS + 1) * (_LETTERS + 1) - 1) * (_LETTERS + 1) + _LETTERS  # all n-grams
PIECE = 2048  # bytes of a text that are compared at a time
_BATCH = 256  # pieces in one matrix product

_CODE = np.zeros(256, dtype=np.int32)
_CODE[97:123] = _CODE[65:91] = np.arange(1, 27)
_CODE[128:] = np.arange(27, 155)


def gram_codes(data: np.ndarray) -> np.ndarray:
    """Codes of all n-grams of one to three bytes, in no particular order."""
    one = _CODE[data]
    two = (one[:-1] + 1) * (_LETTERS + 1) + one[1:]
    three = (two[:-1] + 1) * (_LETTERS + 1) + one[2:]
    return np.concatenate([one, two, three])


def kernel(rows: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Shared n-grams of two sets of 0/1 rows, over the geometric mean of their numbers."""
    sizes = np.sqrt(np.outer(rows.sum(axis=1), landmarks.sum(axis=1)))
    return (rows @ landmarks.T) / np.maximum(sizes, 1)


def kernel_values(texts: pa.Array, columns: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Each text's kernel values with the landmarks: the mean over its pieces, weighed by length.

    In a very long text nearly every n-gram occurs somewhere, and a text may
    quote another language, so pieces tell more than the whole.  ``columns``
    gives each n-gram's column by its code, 0 for one that isn't compared.
    """
    out = np.zeros((len(texts), len(landmarks)))
    rows = np.zeros((_BATCH, landmarks.shape[1]), dtype=np.float32)
    owner, shares = [], []

    def add() -> None:
        rows[:, 0] = 0
        np.add.at(out, owner, kernel(rows[:len(owner)], landmarks) * np.array(shares)[:, None])
        rows[:] = 0
        owner.clear()
        shares.clear()

    for first, data, offsets in ta.text_blocks(texts):
        for text, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist()), first):
            for at in range(start, end, PIECE):
                piece = data[at:min(end, at + PIECE)]
                rows[len(owner), columns[gram_codes(piece)]] = 1
                owner.append(text)
                shares.append(len(piece) / (end - start))
                if len(owner) == _BATCH:
                    add()
    if owner:
        add()
    return out


def _gram_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The n-grams of one piece from the middle of every text, as a list of codes."""
    for batch in batches:
        sets = []
        for _, data, offsets in ta.text_blocks(batch.column("text")):
            for start, end in zip(offsets[:-1], offsets[1:]):
                at = start + max(0, end - start - PIECE) // 2
                sets.append(np.unique(gram_codes(data[at:min(end, at + PIECE)])).astype(np.int32))
        yield pa.RecordBatch.from_arrays([pa.array(sets, pa.list_(pa.int32()))], ["grams"])


def _describe(batches: Iterator[pa.RecordBatch], shared: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang"), batch.column("nth"),
             pa.array(list(kernel_values(batch.column("text"), *shared.value)), pa.list_(pa.float64()))],
            ["lang", "nth", "values"])


def held_out() -> Column:
    """Documents that are never trained on: a quarter, by their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def landmark_matrix(sets: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The column of every n-gram, 0 for those not compared, and the landmarks as 0/1 rows."""
    common = np.bincount(np.concatenate([np.asarray(s, dtype=np.int64) for s in sets]), minlength=_CODES)
    kept = np.argsort(-common, kind="stable")[:min(GRAMS, np.count_nonzero(common))]
    columns = np.zeros(_CODES, dtype=np.int16)
    columns[np.sort(kept)] = np.arange(1, len(kept) + 1)
    rows = np.zeros((len(sets), len(kept) + 1), dtype=np.float32)
    for row, codes in zip(rows, sets):
        row[columns[codes]] = 1
    rows[:, 0] = 0
    return columns, rows


def ridge(values: np.ndarray, landmarks: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the kernel values and biases, a column for each language.

    ``values`` are the training texts' kernel values with the landmarks and
    ``target`` the numbers of their languages, all of which count the same.
    """
    size, axes = np.linalg.eigh(kernel(landmarks, landmarks).astype(float))
    real = size > 1e-6 * size[-1]
    root = axes[:, real] / np.sqrt(size[real])
    features = np.column_stack([values @ root, np.ones(len(values))])
    weighed = features / np.bincount(target)[target][:, None]
    weights = np.linalg.solve(weighed.T @ features + RIDGE * np.eye(features.shape[1]),
                              weighed.T @ np.eye(target.max() + 1)[target])
    return root @ weights[:-1], weights[-1]


def training_texts(docs: DataFrame) -> DataFrame:
    """``lang, nth, text`` of up to ``TRAINING_ROWS`` labelled documents of every language.

    They are chosen by a hash of their id among those outside the held-out
    quarter that have a letter.  A large language is thinned by the same hash
    first, to about four times as many, so that no task sorts all its documents.
    """
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    order = Window.partitionBy("lang").orderBy(drawn, "doc_id")
    known = docs.filter(F.col("lang").isNotNull() & has_letter() & ~held_out())
    sizes = stored(known.groupBy("lang").agg(F.count("*").alias("size")), "language-sizes")
    chosen = stored(known.select("doc_id", "lang").join(sizes, "lang")
                    .filter(drawn / 2.0 ** 40 <= 4 * TRAINING_ROWS / F.col("size"))
                    .select("doc_id", "lang", F.row_number().over(order).alias("nth"))
                    .filter(F.col("nth") <= TRAINING_ROWS), "language-sample")
    return stored(known.select("doc_id", "lang", "text").join(chosen, ["doc_id", "lang"])
                  .select("lang", "nth", "text"), "language-texts")


def identify(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every row of ``doc_id, text, lang``.

    ``lang`` is read only to fit the model.  A text that is null or has no letter
    is ``und`` with score 0, and so is every text if no language can be learned.
    The score is the regression's value for the predicted language, within 0 to 1;
    of equal values the first language by name wins.  Repeated rows are
    answered one by one.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sample = training_texts(docs)
    names = [row["lang"] for row in sample.select("lang").distinct().orderBy("lang").collect()]
    if not names:
        return docs.select("doc_id", held_out().alias("held_out"), F.lit(UNKNOWN).alias("lang_pred"),
                           F.lit(0.0).alias("score"))
    sets = (sample.filter(F.col("nth") <= max(1, LANDMARKS // len(names))).orderBy("lang", "nth")
            .select("text").mapInArrow(_gram_sets, "grams array<int>").collect())
    columns, landmarks = landmark_matrix([row["grams"] for row in sets])
    shared = spark.sparkContext.broadcast((columns, landmarks))
    described = sample.mapInArrow(partial(_describe, shared=shared), "lang string, nth int, values array<double>")
    known = described.orderBy("lang", "nth").toArrow()
    values = np.array(known.column("values").to_pylist())
    target = np.searchsorted(names, known.column("lang").to_pylist())
    model = spark.sparkContext.broadcast((columns, landmarks, *ridge(values, landmarks, target)))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns, landmarks, weights, bias = model.value
        for batch in batches:
            scores = kernel_values(batch.column("text"), columns, landmarks) @ weights + bias
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("lettered"),
                 pa.array([names[i] for i in scores.argmax(axis=1)], pa.string()),
                 pa.array(np.clip(scores.max(axis=1), 0, 1))], ["doc_id", "lettered", "lang", "value"])

    found = docs.select("doc_id", "text", has_letter().alias("lettered")).mapInArrow(
        predict, "doc_id long, lettered boolean, lang string, value double")
    return found.select("doc_id", held_out().alias("held_out"),
                        F.when(F.col("lettered"), F.col("lang")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(F.col("lettered"), F.col("value")).otherwise(0.0).alias("score"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted languages of the ``documents`` table."""
    return identify(documents(spark, folder))
