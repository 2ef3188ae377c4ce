"""Jobs over the saved k-means centers: labels, cost, sizes, probes, load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huescope.operators import clustering
from huescope.operators.search import candidate_counts as _candidate_counts
from huescope.operators.search import probes_for, vector_key
from huescope.plans import inputs
from huescope.schema import NPROBE


def _labelled(spark: SparkSession, folder: str):
    centers = inputs.centers(spark, folder)
    return clustering.assign(inputs.corpus(spark, folder), centers), centers


def _sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster sizes counted on distinct records (weighted by copies) to spare routing."""
    centers = inputs.centers(spark, folder)
    distinct = (inputs.corpus(spark, folder).groupBy("id", "features")
                .agg(F.count(F.lit(1)).alias("copies")))
    counts = (clustering.assign(distinct, centers).groupBy("cluster")
              .agg(F.sum("copies").alias("n")))
    return (centers.select("cluster").join(counts, "cluster", "left")
            .select("cluster", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def cluster_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid corpus record labelled with its nearest saved center."""
    labelled, _ = _labelled(spark, folder)
    return labelled.select("id", "features", "cluster")


def cluster_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of squared distances from corpus records to their nearest center."""
    labelled, centers = _labelled(spark, folder)
    return clustering.cluster_cost(labelled, centers)


def cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Members per saved cluster, empty clusters included."""
    return _sizes(spark, folder)


def largest_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """The saved cluster with the most corpus members (lowest id on a tie)."""
    return clustering.largest_cluster(_sizes(spark, folder))


def probe_clusters(spark: SparkSession, folder: str, nprobe: int = NPROBE) -> DataFrame:
    """The ``nprobe`` nearest centers of every valid query arrival."""
    centers = inputs.centers(spark, folder)
    keyed = inputs.queries(spark, folder).select("seq", "query_id", "features", *vector_key())
    vectors = keyed.select("k1", "k2", "features").dropDuplicates(["k1", "k2"])
    probes = probes_for(vectors, centers, nprobe).drop("features")
    return (keyed.select("seq", "query_id", "k1", "k2").join(probes, ["k1", "k2"])
            .select("seq", "query_id", F.col("probe_rank").cast("int"), "cluster", "sqdist"))


def center_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded squared distance from every valid query arrival to every saved center."""
    return probe_clusters(spark, folder, nprobe=1 << 30).select(
        "seq", "query_id", "cluster", "sqdist")


def candidate_counts(spark: SparkSession, folder: str, nprobe: int = NPROBE) -> DataFrame:
    """Corpus candidates each valid query arrival scores under cluster probing."""
    return _candidate_counts(inputs.queries(spark, folder), _sizes(spark, folder),
                             inputs.centers(spark, folder), nprobe)


def probe_load(spark: SparkSession, folder: str, nprobe: int = NPROBE) -> DataFrame:
    """Per cluster: probing arrivals, members and the pairs they cost to score."""
    sizes = _sizes(spark, folder)
    centers = inputs.centers(spark, folder)
    keyed = inputs.queries(spark, folder).select("features", *vector_key())
    arrivals = keyed.groupBy("k1", "k2").agg(F.first("features").alias("features"),
                                             F.count(F.lit(1)).alias("arrivals"))
    probed = (probes_for(arrivals.select("k1", "k2", "features"), centers, nprobe)
              .join(arrivals.select("k1", "k2", "arrivals"), ["k1", "k2"])
              .groupBy("cluster").agg(F.sum("arrivals").alias("probes")))
    return (sizes.join(probed, "cluster", "left")
            .select("cluster", F.coalesce(F.col("probes"), F.lit(0)).cast("bigint").alias("probes"),
                    F.col("n").alias("members"),
                    (F.coalesce(F.col("probes"), F.lit(0)) * F.col("n")).cast("bigint").alias("pairs")))
