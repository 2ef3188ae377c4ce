"""Extraction, indexing and search by image over a collection small enough to work out by hand."""

import pytest

from huescope.operators.index import load_index
from huescope.plans import images, search
from pngs import png

RED, BLUE = 15, 15 * 256  # bins of (255, 0, 0) and (0, 0, 255)


@pytest.fixture()
def collection(spark, tmp_path):
    def table(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))

    red, blue = (255, 0, 0), (0, 0, 255)
    files = {"file:/p/red.png": png([[red] * 4] * 4), "file:/p/half.png": png([[red, red, blue, blue]] * 4),
             "file:/p/junk.png": b"junk"}
    table("image_files", [(path, len(data), bytearray(data)) for path, data in files.items()],
          "path string, length long, content binary")
    table("manifest_lines", [("m", 1, "/p/red.png"), ("m", 2, "file:///p/half.png"), ("m", 3, "/p/junk.png"),
                             ("m", 4, "/p/gone.png"), ("m", 5, "/p/red.png")],
          "manifest string, line_no int, value string")
    table("feature_lines", [(f"r1\t{RED}:1.0,",), (f"r2\t{RED}:0.75,{BLUE}:0.25,",), (f"b1\t{BLUE}:1.0,",),
                            ("broken",)], "value string")
    centers = [[0.0] * 4096, [0.0] * 4096]
    centers[0][RED] = centers[1][BLUE] = 1.0
    table("model_centers", list(enumerate(centers)), "cluster_idx int, cluster_center array<double>")
    return str(tmp_path)


def test_extract_features(spark, collection, out_dir):
    rows = images.extract_features(spark, collection, out=f"{out_dir}/extracted").collect()
    got = sorted((r["line_no"], r["id"], [tuple(f) for f in r["features"]]) for r in rows)
    assert got == [(1, "red.png", [(RED, 1.0)]), (2, "half.png", [(RED, 0.5), (BLUE, 0.5)]),
                   (5, "red.png", [(RED, 1.0)])]
    lines = [r["value"] for r in spark.read.text(f"{out_dir}/extracted/records").collect()]
    assert sorted(line.split("\t")[0] for line in lines) == ["half.png", "red.png", "red.png"]


def test_search_by_image(spark, collection):
    rows = search.search_by_image(spark, collection, nprobe=1, top_n=2, smoothed=False).collect()
    got = sorted((r["query_id"], r["rank"], r["id"], r["distance"]) for r in rows)
    # half.png is equally far from both centers and goes to the first.
    assert got == [("half.png", 1, "r2", 0.25), ("half.png", 2, "r1", 0.5),
                   ("red.png", 1, "r1", 0.0), ("red.png", 2, "r2", 0.25)]
