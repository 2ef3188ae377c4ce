import numpy as np

from huescope.operators import clustering

FEAT = "array<struct<bin:int,weight:double>>"


def test_kmeans_recovers_separated_groups(spark):
    rng = np.random.default_rng(5)
    rows = []
    for g in range(3):
        for i in range(30):
            bins = [g * 10 + j for j in range(4)]
            w = rng.random(4) + 5
            w = w / w.sum()
            rows.append((f"g{g}-{i}", [(b, float(x)) for b, x in zip(bins, w)], g))
    df = spark.createDataFrame(rows, f"id string, features {FEAT}, group int")
    model = clustering.kmeans_train(df, 64, k=3, max_iter=20, seed=1)
    centers = clustering.model_centers(spark, model)
    labelled = clustering.assign(df, centers).select("group", "cluster").collect()
    by_group = {}
    for r in labelled:
        by_group.setdefault(r["group"], set()).add(r["cluster"])
    assert all(len(v) == 1 for v in by_group.values())
    assert len({next(iter(v)) for v in by_group.values()}) == 3
