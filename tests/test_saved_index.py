"""Stored collections: building, adding images, searching by folder, streams.  All inputs are made up."""

import os

import pytest
from pyspark.sql import functions as F

from huescope.operators import index as store
from huescope.operators import search as S
from huescope.plans import search
from pngs import png

FEATURES = "array<struct<bin:int,weight:double>>"
KEY = ["seq", "query_id", "rank", "id", "distance"]


@pytest.fixture(scope="module")
def collection(spark, tmp_path_factory):
    """Three clusters (bins 0, 1 and 2), two of them with records, and three images of which two are listed."""
    folder = str(tmp_path_factory.mktemp("collection"))

    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")

    records = ["a.png\t0:1.0,", "a.png\t0:1.0,", "b.png\t0:0.75,1:0.25,", "c.png\t1:1.0,", "bad\t1;1,"]
    save("feature_lines", [(r,) for r in records], "value string")
    save("model_centers", [(i, [float(i == b) for b in range(4096)]) for i in range(3)],
         "cluster_idx int, cluster_center array<double>")
    black = png([[(0, 0, 0)] * 4] * 4)
    save("image_files", [("file:/p/x/a.png", black), ("file:/p/y/a.png", black), ("file:/p/z.png", black)],
         "path string, content binary")
    save("manifest_lines", [("m", i, p) for i, p in enumerate(["/p/y/a.png", "file:///p/x/a.png", "/p/x/a.png"])],
         "manifest string, line_no int, value string")
    save("query_lines", [(1, "q\t0:1.0,"), (2, "r\t1:1.0,"), (2, "r\t1:1.0,"), (3, "wrong")],
         "seq bigint, value string")
    lines = spark.read.parquet(f"{folder}/query_lines.parquet")
    lines.withColumn("received_at", F.lit("2026-01-05").cast("timestamp_ntz")).select(
        "seq", "received_at", "value").coalesce(1).write.parquet(f"{folder}/stream/query_lines.parquet")
    return folder


def test_added_images_are_found_and_adding_again_changes_nothing(spark, collection, out_dir):
    saved = f"{out_dir}/saved"
    first = search.search_saved_index(spark, collection, saved, nprobe=1, top_n=5)
    rows = sorted(map(tuple, first.collect()))
    # Equal distances are ranked by id, then by path, records before images.
    assert rows == [(1, "q", 1, "a.png", None, 0.0), (1, "q", 2, "a.png", None, 0.0),
                    (1, "q", 3, "a.png", rows[2][4], 0.0), (1, "q", 4, "a.png", rows[3][4], 0.0),
                    (1, "q", 5, "b.png", None, 0.25), (2, "r", 1, "c.png", None, 0.0)]
    assert rows[2][4].endswith("/p/x/a.png") and rows[3][4].endswith("/p/y/a.png")
    again = search.search_saved_index(spark, collection, saved, nprobe=1, top_n=5)
    assert sorted(map(tuple, again.collect())) == rows
    # Scoring only bin 1: routing stays, no record of cluster 0 but b shares it.
    part = search.search_batch(spark, collection, 1, 5, score_dims=1, saved=saved)
    assert {r["distance"] for r in part.where("seq = 2").collect()} == {1.0}


def test_only_probed_clusters_are_read(spark, collection, out_dir):
    search.search_saved_index(spark, collection, out_dir + "/s")
    index, centers = store.load_collection(spark, out_dir + "/s")
    vectors = spark.createDataFrame([([(1, 1.0)],)], f"features {FEATURES}").select("features", *S.vector_key())
    found = S.search_vectors(vectors, index, centers, nprobe=1, top_n=3)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("PartitionFilters: [isnotnull(cluster") + plan.count("PartitionFilters: [(cluster") >= 2
    assert "FlatMapCoGroups" not in plan and [r["id"] for r in found.collect()] == ["c.png"]


def test_both_ways_of_scoring_agree(spark, small, monkeypatch):
    wanted = search.search_batch(spark, small).select(KEY).collect()
    monkeypatch.setattr(S, "PROBE_BYTES", -1)  # never sends the probes to the corpus
    assert sorted(map(tuple, wanted)) == sorted(map(tuple, search.search_batch(spark, small).select(KEY).collect()))
