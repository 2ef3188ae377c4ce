import math
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from huescope.functions.kernels import decimal_distance, decimal_distances, score_bucket
from huescope.operators import clustering, search as S
from huescope.plans import search as plans
from huescope.plans.expected_sql import SEARCH_BATCH

FEAT = "array<struct<bin:int,weight:double>>"


def _round(x, d=9):
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-d), rounding=ROUND_HALF_UP)) + 0.0


def _random_hists(rng, n, dim, lo=1, hi=12, prefix="h"):
    out = []
    for i in range(n):
        k = int(rng.integers(lo, hi))
        bins = np.sort(rng.choice(dim, size=k, replace=False))
        w = rng.integers(1, 9, size=k).astype(float)
        w = w / w.sum()
        out.append((f"{prefix}{int(rng.integers(0, n))}", [(int(b), float(x)) for b, x in zip(bins, w)]))
    return out


def _brute(queries, corpus, centers, nprobe, top_n, dim, score_dims=None):
    cmat = np.array([c for _, c in centers])
    cids = [c for c, _ in centers]

    def dense(f):
        v = np.zeros(dim)
        for b, w in f:
            v[b] = w
        return v

    def sqd(f):
        v = dense(f)
        return [(_round(math.fsum((v - c) ** 2)), cid) for cid, c in zip(cids, cmat)]

    label = [min(sqd(f))[1] for _, f in corpus]
    out = {}
    for qi, (qid, qf) in enumerate(queries):
        probes = {c for _, c in sorted(sqd(qf))[:nprobe]}
        qd = dense(qf)
        scored = []
        for (hid, hf), cl in zip(corpus, label):
            if cl in probes:
                s = math.fsum(min(qd[b], w) for b, w in hf if score_dims is None or b < score_dims)
                scored.append((_round(1 - s), hid))
        out[qi] = sorted(scored)[:top_n]
    return out


@pytest.mark.parametrize("nprobe", [1, 2, 5])
def test_search_matches_brute_force(spark, nprobe):
    rng = np.random.default_rng(7 + nprobe)
    dim = 64
    corpus = _random_hists(rng, 120, dim)
    corpus += corpus[:10]                      # repeated records stay candidates
    queries = _random_hists(rng, 25, dim, prefix="q")
    queries.append(queries[0])                 # a repeated query vector
    centers = [(c, [float(x) for x in rng.random(dim) / dim * 2]) for c in range(5)]
    centers.append((5, centers[0][1]))         # two identical centers
    cdf = spark.createDataFrame(centers, "cluster int, center array<double>")
    hdf = spark.createDataFrame(corpus, f"id string, features {FEAT}")
    qdf = spark.createDataFrame([(i, q, f) for i, (q, f) in enumerate(queries)],
                                f"seq bigint, query_id string, features {FEAT}")
    index = S.prepare_index(hdf, cdf)
    got = {}
    for r in S.search(qdf, index, cdf, nprobe, 4, dim).collect():
        got.setdefault(r["seq"], []).append((r["rank"], r["distance"], r["id"]))
    want = _brute(queries, corpus, centers, nprobe, 4, dim)
    for qi, hits in want.items():
        assert [(d, i) for _, d, i in sorted(got.get(qi, []))] == hits


@pytest.mark.parametrize("score_dims", [6, 30])
def test_scoring_the_first_bins_routes_on_all(spark, score_dims):
    rng = np.random.default_rng(23)
    dim = 64
    corpus = _random_hists(rng, 90, dim)  # many have no bin below 6
    queries = _random_hists(rng, 15, dim, prefix="q")
    centers = [(c, [float(x) for x in rng.random(dim) / dim * 2]) for c in range(5)]
    cdf = spark.createDataFrame(centers, "cluster int, center array<double>")
    hdf = spark.createDataFrame(corpus, f"id string, features {FEAT}")
    qdf = spark.createDataFrame([(i, q, f) for i, (q, f) in enumerate(queries)],
                                f"seq bigint, query_id string, features {FEAT}")
    got = {}
    for r in S.search(qdf, S.prepare_index(hdf, cdf), cdf, 2, 7, dim, score_dims=score_dims).collect():
        got.setdefault(r["seq"], []).append((r["rank"], r["distance"], r["id"]))
    want = _brute(queries, corpus, centers, 2, 7, dim, score_dims)
    assert want != _brute(queries, corpus, centers, 2, 7, dim)
    for qi, hits in want.items():
        assert [(d, i) for _, d, i in sorted(got.get(qi, []))] == hits


def test_exhaustive_equals_all_probes(spark):
    rng = np.random.default_rng(3)
    dim = 32
    corpus = _random_hists(rng, 80, dim)
    queries = _random_hists(rng, 10, dim, prefix="q")
    centers = [(c, [float(x) for x in rng.random(dim) / dim]) for c in range(4)]
    cdf = spark.createDataFrame(centers, "cluster int, center array<double>")
    hdf = spark.createDataFrame(corpus, f"id string, features {FEAT}")
    qdf = spark.createDataFrame([(i, q, f) for i, (q, f) in enumerate(queries)],
                                f"seq bigint, query_id string, features {FEAT}")
    probed = sorted(map(tuple, S.search(qdf, S.prepare_index(hdf, cdf), cdf, 4, 9, dim).collect()))
    flat = hdf.groupBy("id", "features").count().withColumnRenamed("count", "copies")
    exhaustive = sorted(map(tuple, S.search(qdf, flat, None, top_n=9, dim=dim).collect()))
    assert probed == exhaustive


def test_assign_is_nearest_center(spark):
    rng = np.random.default_rng(11)
    dim = 16
    corpus = _random_hists(rng, 50, dim)
    centers = [(c, [float(x) for x in rng.random(dim) / 4]) for c in range(6)]
    cdf = spark.createDataFrame(centers, "cluster int, center array<double>")
    hdf = spark.createDataFrame(corpus, f"id string, features {FEAT}")
    got = [r["cluster"] for r in clustering.assign(hdf, cdf).collect()]
    for (_, f), cl in zip(corpus, got):
        v = np.zeros(dim)
        for b, w in f:
            v[b] = w
        best = min((_round(math.fsum((v - np.array(c)) ** 2)), cid) for cid, c in centers)
        assert cl == best[1]


def _oracle(folder, sql):
    con = duckdb.connect()
    for t in ("query_lines", "feature_lines", "model_centers"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.execute(sql).fetchall()


def test_search_batch_matches_expected_sql(spark, small):
    got = sorted(tuple(r) for r in plans.search_batch(spark, small).collect())
    want = sorted(_oracle(small, SEARCH_BATCH))
    assert got == want


def test_recall_curve_monotone(spark, small):
    rows = sorted((r["nprobe"], r["mean_recall"], r["queries"])
                  for r in plans.nprobe_recall_curve(spark, small).collect())
    recalls = [r for _, r, _ in rows]
    assert recalls == sorted(recalls)
    assert rows[-1][0] == 75 and abs(rows[-1][1] - 1.0) < 1e-12


def test_split_buckets_give_the_same_answer(spark, monkeypatch):
    # A tiny work bound forces every cluster into many query and corpus slices.
    monkeypatch.setattr(S, "PAIRS_PER_BUCKET", 20)
    rng = np.random.default_rng(21)
    dim = 48
    corpus = _random_hists(rng, 150, dim)
    corpus += [corpus[0]] * 40                 # one record repeated many times
    queries = _random_hists(rng, 30, dim, prefix="q")
    queries += [queries[1]] * 20               # a client replaying one image
    centers = [(c, [float(x) for x in rng.random(dim) / dim]) for c in range(3)]
    cdf = spark.createDataFrame(centers, "cluster int, center array<double>")
    hdf = spark.createDataFrame(corpus, f"id string, features {FEAT}")
    qdf = spark.createDataFrame([(i, q, f) for i, (q, f) in enumerate(queries)],
                                f"seq bigint, query_id string, features {FEAT}")
    got = {}
    for r in S.search(qdf, S.prepare_index(hdf, cdf), cdf, 2, 6, dim).collect():
        got.setdefault(r["seq"], []).append((r["rank"], r["distance"], r["id"]))
    want = _brute(queries, corpus, centers, 2, 6, dim)
    for qi, hits in want.items():
        assert [(d, i) for _, d, i in sorted(got.get(qi, []))] == hits


def test_one_query_against_a_large_cluster_is_split_by_rows(spark, monkeypatch):
    monkeypatch.setattr(S, "ROWS_PER_BUCKET", 10)
    corpus = [(f"h{i:03}", [(0, (i + 1) / 128), (1, 1 - (i + 1) / 128)]) for i in range(100)]
    hdf = spark.createDataFrame(corpus, f"id string, features {FEAT}")
    index = S.prepare_index(hdf.selectExpr("*", "0 AS cluster"))
    probe = spark.createDataFrame([([(0, 1.0)],)], f"features {FEAT}").select(
        "features", *S.vector_key()).selectExpr("*", "0 AS cluster")
    best = S.score_probes(probe, index, top_n=1, dim=4).collect()  # one row per bucket
    assert 5 < len(best) <= 10
    assert min((r["distance"], r["id"]) for r in best) == (0.21875, "h099")


def test_buckets_of_few_bytes_are_scored_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(S, "PROBE_BYTES", -1)
    monkeypatch.setattr(S, "LEAST_PAIRS", 10)
    rows = [(f"h{i:03}", [(0, (i + 1) / 128), (1, 1 - (i + 1) / 128)], i % 20) for i in range(100)]
    schema = f"id string, features {FEAT}, cluster int"
    index = S.prepare_index(spark.createDataFrame(rows, schema))
    probes = spark.createDataFrame(rows, schema).select("features", "cluster", *S.vector_key())
    scored = S.score_probes(probes, index, top_n=1, dim=4)
    assert scored.select(F.spark_partition_id()).distinct().count() > 4


def test_routing_in_slices_matches_one_broadcast(spark):
    rng = np.random.default_rng(17)
    dim = 32
    corpus = _random_hists(rng, 60, dim)
    centers = [(c, [float(x) for x in rng.random(dim) / dim]) for c in range(7)]
    cdf = spark.createDataFrame(centers, "cluster int, center array<double>")
    hdf = spark.createDataFrame(corpus, f"id string, features {FEAT}")
    whole = clustering.route(hdf, cdf, 3).collect()
    # A limit of two centers per broadcast forces four slices.
    sliced = clustering.route(hdf, cdf, 3, max_bank_bytes=2 * dim * 8).collect()
    key = lambda r: (r["id"], str(r["features"]))
    assert sorted(((key(r), [tuple(p) for p in r["_probes"]]) for r in whole)) == \
        sorted(((key(r), [tuple(p) for p in r["_probes"]]) for r in sliced))


def test_decimal_distances_equal_single_sums():
    rng = np.random.default_rng(5)
    # Weights with few and with many decimals, some so large that sums exceed one.
    runs = [np.round(rng.random(n) * rng.choice([0.01, 0.3, 2]), int(rng.integers(2, 17)))
            for n in rng.integers(1, 30, 500)]
    starts = np.cumsum([0] + [len(r) for r in runs[:-1]])
    for digits in (9, 3):
        got = decimal_distances(np.concatenate(runs), starts, digits)
        assert got.tolist() == [decimal_distance(r, digits) for r in runs]


def test_long_decimals_are_summed_as_whole_numbers(monkeypatch):
    mins = np.array([0.000052083335123, 0.25, 0.1234567891235])
    want = decimal_distance(mins, 9)
    monkeypatch.setattr("huescope.functions.kernels.decimal_distance", None)
    assert decimal_distances(mins, np.array([0]), 9).tolist() == [want]


def test_common_and_rare_bins_in_a_large_bucket():
    rng = np.random.default_rng(8)
    corpus = [{0: 0.5, int(b): 0.25, 60: 0.25} if i % 2 else {int(b): 1.0}
              for i, b in enumerate(rng.integers(1, 50, 2000))]
    queries = [{0: 0.4, 7: 0.6}, {7: 1.0}, {55: 1.0}, {}]  # the last two share no bin with any row
    def lists(rows):
        return (pa.array([list(r) for r in rows], pa.list_(pa.int32())),
                pa.array([list(r.values()) for r in rows], pa.list_(pa.float64())))
    (qbins, qw), (hbins, hw) = lists(queries), lists(corpus)
    left = pa.table({"k1": pa.array(range(4)), "k2": pa.array(range(4)), "qbins": qbins, "qw": qw})
    right = pa.table({"id": pa.array([f"h{i:04}" for i in range(2000)]), "path": pa.nulls(2000, pa.string()),
                      "hbins": hbins, "hw": hw, "copies": pa.array([1] * 2000)})
    got = score_bucket(left, right, 64, 5, 9).to_pylist()
    for k, q in enumerate(queries):
        want = sorted((_round(1 - math.fsum(min(w, h.get(b, 0.0)) for b, w in q.items())), f"h{i:04}")
                      for i, h in enumerate(corpus))[:5]
        assert sorted((r["distance"], r["id"]) for r in got if r["k1"] == k) == want


def test_much_work_is_not_cut_into_many_buckets():
    # Rows are repeated about as often as the square root of the number of buckets.
    assert 4e11 / S.pairs_per_bucket(4e11, 12) < 400
    assert 4e8 / S.pairs_per_bucket(4e8, 12) >= 12


def test_large_searches_are_shared_out_finely():
    assert S.pairs_per_bucket(1.2e10, 8) * 8 * 10 <= 1.2e10
    assert S.pairs_per_bucket(1e6, 8) == S.LEAST_PAIRS


def test_a_query_is_cached_once_however_many_clusters_it_probes(spark, monkeypatch):
    rng = np.random.default_rng(23)
    dim = 32
    cdf = spark.createDataFrame([(c, [float(x) for x in rng.random(dim) / dim]) for c in range(4)],
                                "cluster int, center array<double>")
    index = S.prepare_index(spark.createDataFrame(_random_hists(rng, 20, dim), f"id string, features {FEAT}"), cdf)
    queries = spark.createDataFrame([(i, q, f) for i, (q, f) in enumerate(_random_hists(rng, 12, dim, prefix="q"))],
                                    f"seq bigint, query_id string, features {FEAT}")
    held, materialize = [], S.materialize
    monkeypatch.setattr(S, "materialize", lambda df: held.append(df) or materialize(df))
    S.search(queries, index, cdf, 3, 5, dim).collect()
    assert [df.count() for df in held if "features" in df.columns] == [12, 12]


def test_candidates_are_counted_without_shuffling_histograms(spark):
    cdf = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [9.0, 9.0])], "cluster int, center array<double>")
    sizes = spark.createDataFrame([(0, 5), (2, 7)], "cluster int, n bigint")
    queries = spark.createDataFrame([(1, "a", [(0, 1.0)]), (1, "a", [(0, 1.0)]), (2, "b", [(1, 1.0)])],
                                    f"seq bigint, query_id string, features {FEAT}")
    counts = S.candidate_counts(queries, sizes, cdf, 1)
    assert sorted(map(tuple, counts.collect())) == [(1, "a", 5), (1, "a", 5), (2, "b", 0)]
    assert counts._jdf.queryExecution().sparkPlan().toString().count("Join") == 1
