import os

import pytest

from huescope.operators import clustering, index as store
from huescope.operators.neardup import near_duplicates
from huescope.plans import clusters, inputs

FEAT = "array<struct<bin:int,weight:double>>"


def test_sizes_sum_to_corpus(spark, small):
    sizes = clusters.cluster_sizes(spark, small).collect()
    assert len(sizes) == 75
    assert sum(r["n"] for r in sizes) == inputs.corpus(spark, small).count()
    big = clusters.largest_cluster(spark, small).first()
    assert big["n"] == max(r["n"] for r in sizes)
    assert big["cluster"] == min(r["cluster"] for r in sizes if r["n"] == big["n"])


def test_near_duplicates_match_all_pairs(spark):
    # Made-up histograms: near copies, exact copies and unrelated rows.
    base = [(0, 0.5), (1, 0.3), (2, 0.2)]
    rows = [("a", base, 0), ("b", [(0, 0.48), (1, 0.32), (2, 0.2)], 0),
            ("c", [(0, 0.5), (1, 0.3), (3, 0.2)], 0), ("d", base, 1), ("e", base, 0),
            ("A", [(5, 1.0)], 0), ("f", [(0, 0.49), (1, 0.31), (2, 0.19), (7, 0.01)], 0)]
    df = spark.createDataFrame(rows, f"id string, features {FEAT}, cluster int")
    got = {(r["id_a"], r["id_b"]): r["distance"] for r in near_duplicates(df, 0.05).collect()}
    want = {}
    for i, (ia, fa, ca) in enumerate(rows):
        for ib, fb, cb in rows[i + 1:]:
            if ca != cb or ia == ib:
                continue
            da, db = dict(fa), dict(fb)
            d = round(1 - sum(min(da.get(k, 0), db.get(k, 0)) for k in set(da) | set(db)), 9)
            if d <= 0.05:
                key = tuple(sorted((ia, ib)))
                want[key] = min(d, want.get(key, 9))
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_moved_image_leaves_its_emptied_cluster(spark, out_dir):
    path = os.path.join(out_dir, "moved")
    schema = f"path string, id string, features {FEAT}, cluster int"

    def upsert(*places):
        rows = [(p, p[1:], [(0, 1.0)], c) for p, c in places]
        store.upsert_by_path(spark, spark.createDataFrame(rows, schema), path)
        found = store.load_index(spark, path, ("path", "id", "features")).select("path", "cluster")
        return sorted(map(tuple, found.collect()))

    assert upsert(("/a", 1), ("/b", 2)) == [("/a", 1), ("/b", 2)]
    assert upsert(("/a", 2)) == [("/a", 2), ("/b", 2)]
    assert upsert(("/c", 1)) == [("/a", 2), ("/b", 2), ("/c", 1)]
