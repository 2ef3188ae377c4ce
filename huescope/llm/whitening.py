"""Whitening of embeddings: uncorrelated components of unit variance.

The centred rows are reduced to one small triangular matrix by QR steps, first
within each partition and then over groups of their results.  Its singular
values and directions are those of the whole table, and every row is then
projected on them.  No product of rows with themselves is ever formed, so small
components keep their digits.

Entries are used as integers, ``floor(SCALE * entry) + OFFSET``, so that sums
over the table are exact and don't depend on its partitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huescope.llm.bidiagonal import right_directions
from huescope.llm.corpus import stored
from huescope.session import ship_package
from huescope.sources.tables import read_table

SCALE, OFFSET = 1024, 100_000
COMPONENTS = 8
STACKED_BYTES = 1 << 26  # triangular matrices that one task combines, at least two

SUMS = "dimension int, n long, total long"
TRIANGLE = "block long, place int, entries array<double>"


def integer_rows(column: pa.Array) -> np.ndarray:
    """The vectors of a batch as integers, one per row of the result."""
    flat = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    return (np.floor(SCALE * flat).astype(np.int64) + OFFSET).reshape(len(column), -1)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n, total = 0, 0
    for batch in batches:
        if batch.num_rows:
            n += batch.num_rows
            total = total + integer_rows(batch.column("vector")).sum(axis=0)
    if n:
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(total), dtype=np.int32)), pa.array([n] * len(total)),
             pa.array(total)], ["dimension", "n", "total"])


def _triangle_rows(block: int, triangle: np.ndarray) -> dict[str, pa.Array]:
    rows, width = triangle.shape
    return {"block": pa.array([block] * rows, pa.int64()),
            "place": pa.array(np.arange(rows, dtype=np.int32)),
            "entries": pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * width,
                                                triangle.ravel())}


def _reduce_rows(batches: Iterator[pa.RecordBatch], n: int, total: np.ndarray
                 ) -> Iterator[pa.RecordBatch]:
    triangle = np.zeros((0, len(total)))
    for batch in batches:
        if batch.num_rows:
            centred = (n * integer_rows(batch.column("vector")) - total) / n
            triangle = np.linalg.qr(np.vstack([triangle, centred]), "r")
    if len(triangle):
        yield pa.RecordBatch.from_pydict(_triangle_rows(TaskContext.get().partitionId(), triangle))


def _combine(key: tuple, table: pa.Table) -> pa.Table:
    table = table.sort_by([("block", "ascending"), ("place", "ascending")])
    stack = table.column("entries").combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    return pa.table(_triangle_rows(key[0].as_py(), np.linalg.qr(stack, "r")))


def triangle_of(vectors: DataFrame, n: int, total: np.ndarray) -> np.ndarray:
    """The triangular factor of all centred rows, as a square matrix."""
    width = len(total)
    reduced = vectors.select("vector").mapInArrow(partial(_reduce_rows, n=n, total=total), TRIANGLE)
    fan_in = max(2, STACKED_BYTES // (8 * width * width))
    blocks = vectors.rdd.getNumPartitions()
    while blocks > 1:
        reduced = reduced.groupBy(F.floor(F.col("block") / fan_in).alias("group")).applyInArrow(
            _combine, TRIANGLE)
        blocks = -(-blocks // fan_in)
    out = np.zeros((width, width))
    for row in reduced.toLocalIterator():  # at most ``width`` rows
        out[row["place"]] = row["entries"]
    return out


def _project(batches: Iterator[pa.RecordBatch], n: int, total: np.ndarray, weights: np.ndarray
             ) -> Iterator[pa.RecordBatch]:
    count = weights.shape[1]
    for batch in batches:
        if not batch.num_rows:
            continue
        offset = n * integer_rows(batch.column("vector")) - total
        largest = float(np.abs(offset).max()) ** 2 * offset.shape[1]
        squares = ((offset ** 2).sum(axis=1).tolist() if largest < 2 ** 62 else
                   [sum(int(x) ** 2 for x in row) for row in offset])
        white = (offset / n) @ weights
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), pa.array([str(s) for s in squares]),
             pa.ListArray.from_arrays(np.arange(len(white) + 1, dtype=np.int32) * count, white.ravel())],
            ["vec_id", "deviation", "whitened"])


def usable(embeddings: DataFrame) -> DataFrame:
    """``vec_id, vector`` of the rows whose vector holds finite numbers only and at least one.

    Vectors of another length than most (the longer one, if two lengths are as
    common) can't be compared with the rest and are left out too.
    """
    rows = embeddings.select("vec_id", F.col("embedding").alias("vector")).filter(
        "size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) "
        "and abs(x) < double('Infinity'))")
    lengths = rows.groupBy(F.size("vector").alias("width")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("width")).first()
    return rows.filter(F.size("vector") == (common["width"] if common else 0))


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened components of every usable row of ``vec_id, embedding``.

    Returns one row per input row: ``vec_id``, the size ``n`` of the table,
    ``deviation`` (decimal: the exact sum over dimensions of (n*x - sum)^2),
    ``whitened`` and ``explained`` (arrays by falling variance; the share of the
    total variance) and ``identity_error``, the largest difference between the
    covariance of the results and the identity.

    There are at most as many components as dimensions.  Rows with nulls or
    infinite numbers are left out; repeated rows count each time; a null id is
    kept.  Components without variance, as in a table of equal rows, are 0.
    Their variance is then 0, so ``identity_error`` is 1.  An empty table
    gives an empty result.
    """
    ship_package(embeddings.sparkSession)
    vectors = usable(embeddings)
    sums = vectors.select("vector").mapInArrow(_sums, SUMS).groupBy("dimension").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("dimension").collect()
    n = sums[0]["n"] if sums else 1
    total = np.array([row["total"] for row in sums] or [0])
    count = min(components, len(total))
    triangle = triangle_of(vectors, n, total)
    values, directions = right_directions(triangle, count)
    real = values > np.finfo(float).eps * len(total) * values[0]
    explained = np.where(real, values, 0) / max((triangle ** 2).sum(), np.finfo(float).tiny)
    weights = np.where(real, directions / np.sqrt(np.where(real, values / n, 1)), 0.0)
    projected = stored(vectors.mapInArrow(
        partial(_project, n=n, total=total, weights=weights),
        "vec_id long, deviation string, whitened array<double>"), "whitened")
    pairs = [F.abs(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - float(i == j))
             for i in range(count) for j in range(i + 1)]
    error = projected.agg(F.greatest(*pairs, F.lit(0.0)).alias("identity_error"))
    return projected.crossJoin(F.broadcast(error)).select(
        "vec_id", F.lit(n).cast("long").alias("n"),
        F.col("deviation").cast("decimal(38,0)").alias("deviation"),
        "whitened", F.lit(explained.tolist()).alias("explained"), "identity_error")


def whitened_components(spark: SparkSession, folder: str) -> DataFrame:
    """The ``embeddings`` table whitened, with one row per vector and component, numbered from 1.

    A ``deviation`` beyond 64 bits is null here; ``whiten`` returns it whole.
    """
    rows = whiten(read_table(spark, folder, "embeddings"))
    return rows.select(
        "vec_id", "n", F.expr("try_cast(deviation as long)").alias("deviation"), "identity_error",
        F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "c")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation",
        F.col("c.whitened").alias("whitened"), F.col("c.explained").alias("explained"), "identity_error")
