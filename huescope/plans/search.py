"""Search jobs: probed and exhaustive search, recall, the k-NN graph, near copies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huescope.functions.partitioning import materialize, releasing, written
from huescope.operators import clustering, images
from huescope.operators import search as S
from huescope.operators.index import add_images, load_collection, save_collection
from huescope.operators.neardup import near_duplicates
from huescope.operators.recall import compare_searches
from huescope.plans import inputs
from huescope.plans.index import listed_images
from huescope.schema import DIM, MAX_ITER, NPROBE, TOP_N
from huescope.session import path_exists, run_dir
from huescope.sources.tables import read_table

# Probe counts of the recall curve.
RECALL_NPROBES = (1, 2, 3, 5, 10, 20, 75)
# Numbers of clusters compared when an index is tuned.
CLUSTER_COUNTS = (25, 50, 75, 100)


def corpus_index(spark: SparkSession, folder: str, saved: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The index to search and its centers: the collection stored at ``saved``, or else the
    folder's corpus, labelled now and cached."""
    if saved:
        return load_collection(spark, saved)
    centers = inputs.centers(spark, folder)
    return S.prepare_index(inputs.corpus(spark, folder), centers), centers


def search_batch(spark: SparkSession, folder: str, nprobe: int = NPROBE, top_n: int = TOP_N,
                 score_dims: int | None = None, saved: str | None = None) -> DataFrame:
    """The ``top_n`` nearest corpus images of every valid query among its ``nprobe`` clusters.

    ``score_dims`` limits the distance to the first bins; routing uses all of them.
    With ``saved`` the queries are answered from the collection stored there, of
    which only probed clusters are read, and hits have the ``path`` of added images.
    """
    with releasing():
        index, centers = corpus_index(spark, folder, saved)
        return written(S.search(inputs.queries(spark, folder), index, centers, nprobe, top_n,
                                score_dims=score_dims), "search")


def search_by_image(spark: SparkSession, folder: str, nprobe: int = NPROBE, top_n: int = TOP_N,
                    smoothed: bool = True, saved: str | None = None) -> DataFrame:
    """Search with every decodable image, smoothed before its histogram is taken.

    ``saved`` names a stored collection to search, as in ``search_batch``; the path
    of a hit is then in ``hit_path``.
    """
    with releasing():
        index, centers = corpus_index(spark, folder, saved)
        queries = (images.color_histogram(read_table(spark, folder, "image_files"), smoothed=smoothed)
                   .select(F.col("path").alias("query_path"), F.col("id").alias("query_id"), "features"))
        hits = S.search(queries, index, centers, nprobe, top_n, query_cols=("query_path", "query_id"))
        return written(hits.withColumnsRenamed({"path": "hit_path", "query_path": "path"}), "search-by-image")


def search_exhaustive(spark: SparkSession, folder: str, top_n: int = TOP_N) -> DataFrame:
    """The exact ``top_n`` nearest corpus images of every valid query, no pruning."""
    with releasing():
        index = S.prepare_index(inputs.corpus(spark, folder).withColumn("cluster", F.lit(0)))
        return written(S.search(inputs.queries(spark, folder), index, None, top_n=top_n), "exhaustive")


def search_recall(spark: SparkSession, folder: str, nprobe: int = NPROBE,
                  top_n: int = TOP_N) -> DataFrame:
    """Recall of probed search against exhaustive search, per valid query arrival."""
    with releasing():
        counts = compare_searches(inputs.queries(spark, folder), inputs.corpus(spark, folder),
                                  [inputs.centers(spark, folder)], [(0, nprobe)], top_n)
        return written(counts.select("seq", "query_id", "n_exact", F.col("n_hit")[0].alias("n_hit"))
                       .withColumn("recall", F.try_divide("n_hit", "n_exact")), "recall")


def _mean_recalls(counts: DataFrame, searches: int) -> DataFrame:
    """``search, queries, mean_recall`` over the queries that have an exact answer."""
    each = [F.struct(F.lit(i).alias("search"), F.try_divide(F.col("n_hit")[i], "n_exact").alias("recall"))
            for i in range(searches)]
    return counts.select(F.inline(F.array(*each))).groupBy("search").agg(
        F.count("recall").alias("queries"), F.avg("recall").alias("mean_recall"))


def nprobe_recall_curve(spark: SparkSession, folder: str, nprobes=RECALL_NPROBES,
                        top_n: int = TOP_N) -> DataFrame:
    """Mean recall over valid query arrivals for several numbers of probed clusters."""
    with releasing():
        counts = compare_searches(inputs.queries(spark, folder), inputs.corpus(spark, folder),
                                  [inputs.centers(spark, folder)], [(0, p) for p in nprobes], top_n)
        return written(_mean_recalls(counts, len(nprobes)).where("queries > 0").select(
            F.get(F.lit(list(nprobes)), F.col("search")).alias("nprobe"), "queries", "mean_recall"), "recall-curve")


def tune_clusters(spark: SparkSession, folder: str, counts: tuple[int, ...] = CLUSTER_COUNTS,
                  nprobe: int = NPROBE, top_n: int = TOP_N, seed: int = 1) -> DataFrame:
    """Compare indexes with different numbers ``k`` of clusters, to choose one.

    For each: the ``clusters`` in use, the ``cost`` of the corpus, the mean
    ``scored_share`` of the corpus that a query is compared with, and the
    ``mean_recall``.  All models are held against one exact answer.
    """
    with releasing():
        corpus = materialize(inputs.corpus(spark, folder))
        queries = materialize(inputs.queries(spark, folder))
        models, reports = [], []
        for i, k in enumerate(counts):
            model = clustering.kmeans_train(corpus, DIM, k, MAX_ITER, seed)
            centers = clustering.model_centers(spark, model)
            labelled = materialize(clustering.assign(corpus, centers))
            sizes = labelled.groupBy("cluster").agg(F.count("*").alias("n"))
            share = S.candidate_counts(queries, sizes, centers, nprobe).agg(F.avg("candidates").alias("scored"))
            use = sizes.agg(F.count("*").cast("int").alias("clusters"), F.sum("n").alias("rows"))
            reports.append(use.crossJoin(clustering.cluster_cost(labelled, centers)).crossJoin(share).select(
                F.lit(i).alias("search"), F.lit(k).alias("k"), "clusters", "cost",
                (F.col("scored") / F.col("rows")).alias("scored_share")))
            models.append(centers)
        recalls = compare_searches(queries, corpus, models, [(i, nprobe) for i in range(len(models))], top_n)
        report = reduce(DataFrame.unionByName, reports).join(_mean_recalls(recalls, len(models)), "search", "left")
        return written(report.select("k", "clusters", "cost", "scored_share", "mean_recall"), "cluster-counts")


def corpus_knn_graph(spark: SparkSession, folder: str, nprobe: int = NPROBE,
                     top_n: int = TOP_N) -> DataFrame:
    """For every distinct corpus record, its ``top_n`` nearest corpus records."""
    with releasing():
        index, centers = corpus_index(spark, folder)
        sources = index.select(F.col("id").alias("src_id"), "features", *S.vector_key())
        vectors = sources.select("k1", "k2", "features").dropDuplicates(["k1", "k2"])
        ranked = S.search_vectors(vectors, index, centers, nprobe, top_n)
        return written(sources.join(ranked, ["k1", "k2"])
                       .select("src_id", F.col("features").alias("src_features"),
                               F.col("rank").cast("int"), "id", "distance"), "knn-graph")


def near_duplicate_ids(spark: SparkSession, folder: str, threshold: float = 0.05) -> DataFrame:
    """Pairs of different ids with nearly identical histograms in one cluster."""
    with releasing():
        index, _ = corpus_index(spark, folder)
        return written(near_duplicates(index, threshold), "near-duplicates")


def search_saved_index(spark: SparkSession, folder: str, saved: str | None = None, nprobe: int = NPROBE,
                       top_n: int = TOP_N, score_dims: int | None = None) -> DataFrame:
    """Answer the queries from a stored collection to which the listed images are added first.

    A collection not yet at ``saved`` is written there from the folder's corpus
    and centers.  Adding the same images again changes nothing.
    """
    saved = saved or run_dir(spark, "collection")
    if not path_exists(spark, f"{saved}/index/_SUCCESS"):
        save_collection(inputs.corpus(spark, folder), inputs.centers(spark, folder), saved)
    add_images(spark, listed_images(spark, folder), saved)
    return search_batch(spark, folder, nprobe, top_n, score_dims, saved)
