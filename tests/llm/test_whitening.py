"""Whitening against a dense eigenvalue solver, with odd rows.  All vectors are made up."""

import math

import numpy as np
import pytest

from huescope.llm import whitening
from huescope.llm.bidiagonal import right_directions

SCHEMA = "vec_id long, embedding array<float>, n long, whitened string"


def table(spark, vectors, parts=5):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], 7, "x")
            for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(parts)


def test_components_match_dense_solver(spark, monkeypatch):
    monkeypatch.setattr(whitening, "STACKED_BYTES", 1)  # combines the partitions two by two
    rng = np.random.default_rng(5)
    good = (rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12)) / 9).astype(np.float32)
    good[7] = good[8]
    odd = [None, [], [None] + [0.0] * 11, [math.nan] + [0.0] * 11, [math.inf] * 12, [1.0, 2.0]]
    got = {r["vec_id"]: r for r in whitening.whiten(table(spark, [*good, *odd])).collect()}
    x = np.floor(1024 * good.astype(float)).astype(int) + 100_000
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1][:8], axes[:, ::-1][:, :8]
    want = centred @ axes / np.sqrt(values)
    white = np.array([got[i]["whitened"] for i in range(300)])
    assert sorted(got) == list(range(300))
    assert np.abs(np.abs(white) - np.abs(want)).max() < 1e-9
    assert np.abs(white.T @ white / 300 - np.eye(8)).max() < 1e-10 > got[0]["identity_error"]
    assert got[3]["explained"] == pytest.approx(values / np.trace(np.cov(x.T, bias=True)))
    exact = [sum((300 * int(v) - int(s)) ** 2 for v, s in zip(row, x.sum(axis=0))) for row in x]
    assert [int(got[i]["deviation"]) for i in range(300)] == exact and got[0]["n"] == 300


def test_tables_without_variance(spark):
    assert whitening.whiten(table(spark, [])).count() == 0
    assert whitening.whiten(table(spark, [None, [math.nan]])).count() == 0
    rows = whitening.whiten(table(spark, [[1.0, 2.0, 3.0]] * 4)).collect()
    assert [r["whitened"] for r in rows] == [[0.0] * 3] * 4 and rows[0]["identity_error"] == 1
    flat = whitening.whiten(table(spark, [[i, 5.0] for i in range(6)])).collect()
    assert all(r["whitened"][1] == 0 for r in flat) and flat[0]["explained"] == [1.0, 0.0]


@pytest.mark.parametrize("values", [[5.0] * 6 + [1.0] * 9, [3.0, 3.0, 0.0, 0.0], [2.0],
                                    [1 + 1e-9 * i for i in range(12)]])
def test_equal_and_close_values(values):
    n = len(values)
    turned = np.diag(values) @ np.linalg.qr(np.random.default_rng(n).normal(size=(n, n)))[0]
    found, axes = right_directions(np.linalg.qr(turned, "r"), n)
    assert found == pytest.approx(np.sort(np.square(values))[::-1], abs=1e-13 * max(values) ** 2)
    assert np.abs(axes.T @ axes - np.eye(n)).max() < 1e-10
