"""Recall of probed searches against two plain searches.  All histograms are made up."""

import random
from huescope.plans import search

FEATURES = "array<struct<bin:int,weight:double>>"


def made(rng, n):
    """Few bins and coarse weights, so that many distances and names are equal."""
    rows = []
    for _ in range(n):
        bins = sorted(rng.sample(range(6), 2))
        rows.append((rng.choice("abc"), [(bins[0], 0.25), (bins[1], 0.75)] if rng.random() < 0.5
                     else [(bins[0], 1.0)]))
    return rows


def test_tuning_report(spark, small):
    rows = {r["k"]: r for r in search.tune_clusters(spark, small, counts=(2, 10)).collect()}
    assert rows.keys() == {2, 10}
    assert rows[2]["scored_share"] == 1 and rows[2]["mean_recall"] == 1
    assert 0 < rows[10]["scored_share"] < 1 and rows[10]["cost"] < rows[2]["cost"]
