"""Albums, groups of near copies, sessions and live search against brute-force versions."""

import os
from datetime import datetime, timedelta

import pytest

from huescope.operators import albums, neardup
from huescope.operators.clustering import route
from huescope.streaming import sessions
from pngs import png

FEAT = "array<struct<bin:int,weight:double>>"
START = datetime(2026, 5, 1, 12, 0, 0)


def _distance(a, b):
    a, b = dict(a), dict(b)
    return round(1 - sum(min(w, b.get(i, 0.0)) for i, w in a.items()), 9)


def _eighths(*weights):
    """A histogram over the first bins, in eighths so that sums are exact."""
    return [(i, w / 8) for i, w in enumerate(weights) if w]


def test_near_copy_groups_follow_chains(spark):
    chain = [[(0, 0.50), (1, 0.50)], [(0, 0.54), (1, 0.46)], [(0, 0.58), (1, 0.42)]]  # ends differ by 0.08
    rows = [("/b/1", 10, chain[0]), ("/a/2", 20, chain[1]), ("/c/3", 20, chain[2]), ("/c/0", 5, chain[2]),
            ("/x/alone", 99, [(7, 1.0)]), ("/y/twin", 4, [(9, 1.0)]), ("/z/twin", 4, [(9, 1.0)])]
    files = spark.createDataFrame(rows, f"path string, pixels long, features {FEAT}")
    got = {r["path"]: tuple(r)[1:] for r in neardup.near_copy_groups(files, 0.05).collect()}
    assert got == {"/b/1": ("/a/2", 4, False), "/a/2": ("/a/2", 4, True), "/c/3": ("/a/2", 4, False),
                   "/c/0": ("/a/2", 4, False), "/y/twin": ("/y/twin", 2, True), "/z/twin": ("/y/twin", 2, False)}
    assert neardup.near_copy_groups(files.limit(0), 0.05).count() == 0


def test_only_histograms_of_like_levels_share_a_cell(spark):
    rows = [("dark", [(0, 0.5), (17, 0.5)]), ("darker", [(0, 0.54), (17, 0.46)]), ("light", [(17, 0.04), (4095, 0.96)])]
    cells = {r["id"]: set(r["cells"]) for r in spark.createDataFrame(rows, f"id string, features {FEAT}").select(
        "id", neardup.level_cells("features", 0.95).alias("cells")).collect()}
    assert cells["dark"] & cells["darker"]
    assert not cells["dark"] & cells["light"]  # though they share a bin


def test_near_copies_on_both_sides_of_a_cell_are_grouped(spark):
    # All levels of /a lie just below the border of a cell, those of /b just above.
    files = spark.createDataFrame([("/a", 1, [(0, 0.88), (4095, 0.12)]), ("/b", 2, [(0, 0.87), (4095, 0.13)])],
                                  f"path string, pixels long, features {FEAT}")
    assert {r["path"]: r["keep"] for r in neardup.near_copy_groups(files, 0.05).collect()} == {"/a": False, "/b": True}


def test_near_duplicates_of_a_hot_bin_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(neardup, "HOT_BIN", 3)
    rows = [(f"i{n:02d}", [(0, 0.5 + n / 100), (1, 0.5 - n / 100)], 0) for n in range(20)]
    index = spark.createDataFrame(rows, f"id string, features {FEAT}, cluster int")
    got = {(r["id_a"], r["id_b"]) for r in neardup.near_duplicates(index, 0.055).collect()}
    assert got == {(a[0], b[0]) for a in rows for b in rows if a[0] < b[0] and _distance(a[1], b[1]) <= 0.055}


@pytest.fixture()
def centers(spark):
    return spark.createDataFrame([(0, [1.0, 0.0, 0.0, 0.0]), (1, [0.0, 1.0, 0.0, 0.0]), (2, [0.0, 0.0, 0.5, 0.5])],
                                 "cluster int, center array<double>").persist()


def test_album_relevance(spark, centers):
    plain = [_eighths(8), _eighths(7, 1), _eighths(1, 7), _eighths(0, 8), _eighths(0, 4, 4), _eighths(0, 0, 4, 4)]
    paths = ["/a/1.png", "/a/2.png", "/a/b/1.png", "/a/b/3.png", "4.png", "/lone/5.png"]
    rows = [(p, f, plain[(i + i % 2) % 6]) for i, (p, f) in enumerate(zip(paths, plain))]
    profiles = spark.createDataFrame(rows, f"path string, features {FEAT}, smoothed {FEAT}")

    def clusters(column):
        routed = route(profiles.select("path", column), centers, 3, column, "p").collect()
        return {r["path"]: [p["cluster"] for p in r["p"]] for r in routed}

    for nprobe in (1, 2):
        home, probed, want = clusters("features"), clusters("smoothed"), {}
        for path, _, query in rows:
            near = sorted((_distance(query, f), p.rsplit("/", 1)[-1], p) for p, f, _ in rows
                          if p != path and home[p][0] in probed[path][:nprobe])[:2]
            album = path.rpartition("/")[0]
            total = want.setdefault(album, [0, 0, 0])
            total[0] += 1
            total[1] += len(near)
            total[2] += sum(p.rpartition("/")[0] == album for _, _, p in near)
        got = albums.album_relevance(profiles, centers, nprobe, 2).collect()
        assert {r["album"]: [r["images"], r["hits"], r["same_album"]] for r in got} == want
        assert all(r["precision"] == (r["same_album"] / r["hits"] if r["hits"] else None) for r in got)


def test_sessions(spark):
    def at(seconds):
        return None if seconds is None else START + timedelta(seconds=seconds)

    # id, second, image; the pause of exactly 1800 s ends a session, one of 1799.999999 s doesn't.
    rows = [("a", 0, 1), ("a", 1799, 1), ("a", 3598, 2), ("a", 5398, None), ("a", 7197.999999, 3),
            ("", 100, None), ("", 90000, 5), ("b", None, 1), ("b", 10, 1)]
    log = spark.createDataFrame([(i, at(s), q, k, k) for i, (q, s, k) in enumerate(rows)], sessions.ARRIVALS)
    got = {tuple(r) for r in sessions.sessions(log).collect()}
    assert got == {("a", at(0), at(3598), 3, 3, 2), ("a", at(5398), at(7197.999999), 2, 1, 1),
                   ("", at(100), at(100), 1, 0, 0), ("", at(90000), at(90000), 1, 1, 1),
                   ("b", None, None, 1, 1, 1), ("b", at(10), at(10), 1, 1, 1)}
