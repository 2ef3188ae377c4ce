"""Partitioning helpers."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huescope.session import run_dir

_held = threading.local()


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a small input over the cluster's cores before heavy per-row work.

    A large input already arrives in many file splits and is returned as is
    (no shuffle); only an input read as fewer partitions than the default
    parallelism -- say one Parquet row group -- is redistributed.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def fence(df: DataFrame) -> DataFrame:
    """Evaluate the columns of ``df`` once, below any later filter on them.

    The optimizer pushes a filter on a computed column down through the
    projection that computes it (and through a repartition), which would run
    an expensive parse twice and before the repartition.  Emitting the row
    through a one-element ``inline`` generator keeps later filters above it;
    the generator itself is compiled with the rest of the stage.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def materialize(df: DataFrame) -> DataFrame:
    """Persist ``df`` (memory, spilling to disk) and compute it now.

    Used for intermediate results that several branches of one plan read;
    without the eager pass those branches would each compute it concurrently.
    Lost blocks are recomputed from lineage, so executor loss is survivable.
    Within ``releasing`` the data is dropped at the end of the block.
    """
    from pyspark import StorageLevel
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    getattr(_held, "frames", []).append(df)
    df.count()
    return df


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back.

    The result needs nothing that was cached for it, so that can be released.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def releasing() -> Iterator[None]:
    """Unpersist at its end what ``materialize`` persisted in the block.

    For work that is finished within the block, such as a micro-batch whose
    results are written.
    """
    outer, _held.frames = getattr(_held, "frames", []), []
    try:
        yield
    finally:
        for df in _held.frames:
            df.unpersist()
        _held.frames = outer
