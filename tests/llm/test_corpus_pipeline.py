"""The corpus pipeline on small tables.  All texts are made up."""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def folder_with(spark, path, docs):
    save = {"documents": (docs, COLUMNS), "labels": ([(1, 1, 0)], "doc_id long, quality int, toxic int"),
            "benchmark": ([(1, "one two three")], "item_id long, text string")}
    for name, (rows, schema) in save.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return path


def test_copies_are_kept_apart(spark, out_dir):
    rng = random.Random(1)
    docs = [(i, " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(60)), "en", "small" if i % 20 == 0 else "large", 400)
            for i in range(1000)]
    rows = corpus_pipeline.run(spark, folder_with(spark, out_dir, docs)).orderBy("shard", "slot").collect()
    copies = {}
    for place, r in enumerate(rows):
        copies.setdefault(r["doc_id"], []).append((r["shard"], place))
    repeated = [c for c in copies.values() if len(c) > 1]
    assert len(repeated) > 50 and {r["text"] for r in rows} <= {d[1] for d in docs}
    side_by_side = sum(b[1] - a[1] == 1 for c in repeated for a, b in zip(c, c[1:]))
    assert side_by_side <= 0.05 * len(repeated)
    assert sum(len({shard for shard, _ in c}) > 1 for c in repeated) > 0.6 * len(repeated)


@pytest.mark.parametrize("docs", [[], [(1, None, None, None, None), (2, "", "en", "s", 0)]])
def test_nothing_to_keep(spark, out_dir, docs):
    assert corpus_pipeline.run(spark, folder_with(spark, out_dir, docs)).count() == 0
