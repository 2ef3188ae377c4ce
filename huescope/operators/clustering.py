"""K-means centers: routing histograms to clusters, costs and cluster sizes.

The centers of a model are few (``k`` rows of ``dim`` doubles).  Their size is
checked, and if they fit the limit they are broadcast as one dense matrix;
each histogram row then gets its squared distance to every center as

    |h - c|^2 = |h|^2 + |c|^2 - 2 h.c

with the dot products of a block of rows taken in one matrix product,
map-side in Arrow batches with NumPy (rows are never shuffled for routing).  A model too large for one
broadcast is routed slice by slice, each slice within the limit, keeping the
best ``nprobe`` so far and checkpointing between slices.  Distances are
rounded before comparison and ties go to the lower cluster id, so routing is
deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from huescope.schema import K, MAX_ITER, ROUND_DIGITS
from huescope.session import run_dir

# Largest center bank (k * dim doubles) broadcast to every task.  Beyond it,
# centers are processed in slices that each fit (see ``route``).
MAX_BANK_BYTES = 256 * 1024 * 1024


def centers_from_model_table(model_centers: DataFrame) -> DataFrame:
    """``cluster_idx, cluster_center`` as the ``cluster, center`` table."""
    return model_centers.select(F.col("cluster_idx").cast("int").alias("cluster"),
                                F.col("cluster_center").alias("center"))


_BANKS: dict = {}


def _bank_key(centers: DataFrame):
    """A key naming the exact centers a DataFrame reads, or None if not file-backed.

    It combines the analysed plan with the input files and their modification
    times, so a rewritten model never reuses a stale broadcast.
    """
    files = centers.inputFiles()
    if not files:
        return None
    spark = centers.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    stamps = []
    for f in sorted(files):
        path = jvm.org.apache.hadoop.fs.Path(f)
        stamps.append((f, path.getFileSystem(conf).getFileStatus(path).getModificationTime()))
    plan = centers._jdf.queryExecution().analyzed().semanticHash()
    return (spark.sparkContext.applicationId, plan, tuple(stamps))


def _center_stats(centers: DataFrame) -> tuple[int, int]:
    """Number and dimension of the centers, from a one-row aggregate."""
    stats = centers.agg(F.count(F.lit(1)).alias("k"),
                        F.max(F.size("center")).alias("dim")).first()
    return int(stats["k"]), int(stats["dim"] or 0)


def _center_matrix(centers: DataFrame, dim: int):
    """Cluster ids and a dense ``float64[k, dim]`` matrix (callers check the size)."""
    import numpy as np
    table = centers.select("cluster", "center").orderBy("cluster").toArrow()
    ids = np.asarray(table.column("cluster").to_numpy(), dtype=np.int32)
    mat = np.zeros((table.num_rows, dim))
    for i, vec in enumerate(table.column("center").to_pylist()):
        mat[i, :len(vec)] = vec
    return ids, mat


def _route_partitions(batches, bank, nprobe, digits, passthrough, out):
    import numpy as np
    import pyarrow as pa
    from huescope.functions.kernels import route_batch
    ids, mat = bank.value
    norms = (mat * mat).sum(axis=1)
    fields = [pa.field("sqdist", pa.float64()), pa.field("cluster", pa.int32())]
    for batch in batches:
        if batch.num_rows == 0:
            continue
        clusters, dists = route_batch(batch, mat, norms, ids, nprobe, digits)
        keep = clusters.shape[1]
        flat = pa.StructArray.from_arrays(
            [pa.array(dists.ravel()), pa.array(clusters.ravel().astype(np.int32))],
            fields=fields)
        offsets = pa.array(np.arange(0, batch.num_rows * keep + 1, keep, dtype=np.int32))
        cols = [batch.column(c) for c in passthrough] + [pa.ListArray.from_arrays(offsets, flat)]
        yield pa.RecordBatch.from_arrays(cols, names=list(passthrough) + [out])


_PROBE_TYPE = T.ArrayType(T.StructType([T.StructField("sqdist", T.DoubleType()),
                                        T.StructField("cluster", T.IntegerType())]))


def _route_slice(df: DataFrame, centers: DataFrame, dim: int, nprobe: int, features: str,
                 out: str, keep: list[str] | None = None) -> DataFrame:
    from functools import partial
    spark = df.sparkSession
    # One broadcast per set of centers, reused by every routing over them.
    key = _bank_key(centers)
    bank = _BANKS.get(key) if key else getattr(centers, "_huescope_bank", None)
    if bank is None:
        bank = spark.sparkContext.broadcast(_center_matrix(centers, dim))
        if key:
            _BANKS[key] = bank
        else:
            centers._huescope_bank = bank
    kept = df.select(*(df.columns if keep is None else keep))
    staged = df.select(*kept.columns, F.col(features)["bin"].alias("_bins"),
                       F.col(features)["weight"].alias("_w"))
    schema = T.StructType(list(kept.schema.fields) + [T.StructField(out, _PROBE_TYPE)])
    fn = partial(_route_partitions, bank=bank, nprobe=nprobe, digits=ROUND_DIGITS,
                 passthrough=kept.columns, out=out)
    return staged.mapInArrow(fn, schema)


def route(df: DataFrame, centers: DataFrame, nprobe: int = 1, features: str = "features",
          out: str = "_probes", max_bank_bytes: int = MAX_BANK_BYTES,
          keep: list[str] | None = None) -> DataFrame:
    """Add ``out``: the ``nprobe`` nearest ``(sqdist, cluster)`` sorted nearest first.

    ``nprobe`` above the number of centers keeps every center.  Runs map-side
    in Arrow batches against a broadcast copy of the centers; rows are not
    shuffled.  Centers larger than ``max_bank_bytes`` are taken in slices.
    With ``keep`` only those columns come back beside ``out``, so histograms that are
    not needed any more aren't returned from Python.
    """
    from huescope.session import ship_package, shared_dir
    if nprobe < 1:
        raise ValueError("nprobe must be at least 1")
    ship_package(df.sparkSession)
    key = _bank_key(centers)
    stats = _BANKS.get(("stats", key)) if key else getattr(centers, "_huescope_stats", None)
    k, dim = stats or _center_stats(centers)
    if key:
        _BANKS[("stats", key)] = (k, dim)
    else:
        centers._huescope_stats = (k, dim)
    if k == 0:
        raise ValueError("no centers")
    per_slice = max(1, max_bank_bytes // max(1, dim * 8))
    if k <= per_slice:
        return _route_slice(df, centers, dim, nprobe, features, out, keep)
    ranked = centers.withColumn(
        "_slice", F.floor((F.row_number().over(Window.orderBy("cluster")) - 1) / per_slice))
    shared_dir(df.sparkSession)
    for i in range(-(-k // per_slice)):
        part = ranked.where(F.col("_slice") == i).drop("_slice")
        routed = _route_slice(df, part, dim, nprobe, features, "_part")
        if i == 0:
            df = routed.withColumnRenamed("_part", out)
        else:
            df = routed.withColumn(out, F.slice(F.sort_array(F.concat(out, "_part")), 1, nprobe)
                                   ).drop("_part")
        # Materialise so that only one slice of centers is held by a task.
        df = df.checkpoint()
    return df if keep is None else df.select(*keep, out)


def assign(df: DataFrame, centers: DataFrame, features: str = "features",
           keep_sqdist: bool = False) -> DataFrame:
    """Label each row with the ``cluster`` of its nearest center."""
    routed = route(df, centers, 1, features, "_near")
    out = routed.withColumn("cluster", F.col("_near")[0]["cluster"])
    if keep_sqdist:
        out = out.withColumn("sqdist", F.col("_near")[0]["sqdist"])
    return out.drop("_near")


def cluster_cost(labelled: DataFrame, centers: DataFrame) -> DataFrame:
    """Sum of unrounded squared distances of rows to their assigned center.

    ``labelled`` carries ``features`` and ``cluster``.
    """
    return distances_to_center(labelled, centers).agg(F.sum("sqdist").alias("cost"))


def distances_to_center(labelled: DataFrame, centers: DataFrame) -> DataFrame:
    """``labelled`` with the unrounded squared distance ``sqdist`` to each row's own center.

    It is |c|^2, taken once for every center, plus h(h - 2c) over the row's bins.
    Spark broadcasts the centers if they are small enough.
    """
    norm = F.aggregate("center", F.lit(0.0), lambda s, c: s + c * c)
    placed = labelled.join(centers.select("cluster", "center", norm.alias("_norm")), "cluster")
    rest = F.aggregate("features", F.lit(0.0), lambda s, e: s + e["weight"] * (
        e["weight"] - 2 * F.coalesce(F.get("center", e["bin"]), F.lit(0.0))))
    return placed.withColumn("sqdist", F.col("_norm") + rest).drop("center", "_norm")


def cluster_sizes(labelled: DataFrame, centers: DataFrame) -> DataFrame:
    """Members of every center's cluster, 0 for an empty one: ``cluster, n``."""
    counts = labelled.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))
    return (centers.select("cluster").join(counts, "cluster", "left")
            .select("cluster", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def largest_cluster(sizes: DataFrame) -> DataFrame:
    """The biggest cluster; the lowest id wins a tie.  One row ``cluster, n``."""
    return sizes.orderBy(F.desc("n"), F.asc("cluster")).limit(1)


def sparse_vectors(df: DataFrame, dim: int, features: str = "features") -> DataFrame:
    """The histograms as MLlib sparse vectors, in the column ``vector``.

    MLlib has no function that makes sparse vectors.  Parquet holds one as a struct,
    so the structs are written to shared storage and read back as vectors.
    """
    from pyspark.ml.linalg import VectorUDT
    parts = F.struct(F.lit(0).cast("byte").alias("type"), F.lit(dim).alias("size"),
                     F.col(features)["bin"].alias("indices"), F.col(features)["weight"].alias("values"))
    path = run_dir(df.sparkSession, "vectors")
    df.select(parts.alias("vector")).write.parquet(path)
    return df.sparkSession.read.schema(T.StructType().add("vector", VectorUDT())).parquet(path)


def kmeans_train(corpus: DataFrame, dim: int, k: int = K, max_iter: int = MAX_ITER,
                 seed: int = 1):
    """Fit MLlib k-means on the histograms; returns the fitted model.

    MLlib keeps its input cached while it iterates.
    """
    from pyspark.ml.clustering import KMeans
    return KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="vector",
                  predictionCol="cluster").fit(sparse_vectors(corpus, dim))


def model_centers(spark, model) -> DataFrame:
    """Centers of a fitted model as the ``cluster, center`` table (k rows)."""
    rows = [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]
    return spark.createDataFrame(rows, "cluster int, center array<double>")
