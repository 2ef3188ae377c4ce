import os

from huescope.operators import search as S
from huescope.plans import inputs
from huescope.streaming import queries as Q


def test_result_lists_padding(spark):
    arrivals = spark.createDataFrame([(1, "q"), (2, "r")], "seq bigint, query_id string")
    hits = spark.createDataFrame([(1, 2, "b.png"), (1, 1, "a.png")], "seq bigint, rank int, id string")
    got = {r["seq"]: (r["ids"], r["line"]) for r in Q.result_lists(arrivals, hits, 3).collect()}
    assert got[1] == (["a.png", "b.png"], "q,a.png,b.png,null,")
    assert got[2] == ([], "r,null,null,null,")


def test_micro_batches_release_what_they_cache(spark, small, out_dir):
    centers = inputs.centers(spark, small)
    index = S.prepare_index(inputs.corpus(spark, small), centers)
    answer = Q.StreamSearch(index, centers, os.path.join(out_dir, "out"))
    lines = Q.ingest(spark.read.parquet(f"{small}/query_lines.parquet").where("seq < 100"))
    cached = spark.sparkContext._jsc.getPersistentRDDs
    before = cached().size()
    for batch_id in range(3):
        answer(lines, batch_id)
    assert cached().size() == before > 0
    index.unpersist()
