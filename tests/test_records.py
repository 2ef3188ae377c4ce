from datetime import datetime

from pyspark.sql import functions as F

from huescope.operators import records
from huescope.functions.records import sparse_line

# Made-up query lines covering every validation outcome.
QUERY_LINES = [
    ("001\t15:0.5,240:0.5,", None, "001 received", [(15, 0.5), (240, 0.5)]),
    ("001\t0:1.0", None, "001 received", [(0, 1.0)]),
    ("a\t1:1.0E-4,\t", None, "a received", [(1, 1e-4)]),
    ("b\t9:0.5,1:0.5,", None, "b received", [(1, 0.5), (9, 0.5)]),
    ("c", "field_count", "c wrong dimension", None),
    ("d\t", "field_count", "d wrong dimension", None),
    ("e\t1:0.5\tx", "field_count", "e wrong dimension", None),
    ("f\t,", "empty", "f received", None),
    ("g\tx:y,", "malformed", "g received", None),
    ("h\t4096:0.5,", "bin_range", "h received", None),
    ("i\t4097:0.5,", "bin_range", "i received", None),
    ("j\t1:1.5,", "weight_range", "j received", None),
    ("k\t1:-0.5,", "weight_range", "k received", None),
    ("l\t1:NaN,", "weight_range", "l received", None),
    ("m\t1:0.5,1:0.5,", "duplicate_bin", "m received", None),
    ("n\t1;0.5,", "malformed", "n received", None),
    ("o\t1:0.5\r", None, "o received", [(1, 0.5)]),
    ("\t\t", "field_count", " wrong dimension", None),
    ("p\t1:0.5,2:0.25:1,", "malformed", "p received", None),
    ("q\t 1:0.5,", "malformed", "q received", None),
]


def _query_frame(spark, lines):
    rows = [(i, datetime(2026, 1, 1), v) for i, v in enumerate(lines)]
    # A redelivered copy of the first record.
    rows.append((0, datetime(2026, 1, 1), lines[0]))
    return spark.createDataFrame(rows, "seq bigint, received_at timestamp_ntz, value string")


def test_query_validation_golden(spark):
    df = _query_frame(spark, [q[0] for q in QUERY_LINES])
    got = {r["seq"]: r for r in records.query_validate(df).collect()}
    assert len(got) == len(QUERY_LINES)
    for i, (_, reason, _, feats) in enumerate(QUERY_LINES):
        assert got[i]["reject_reason"] == reason, QUERY_LINES[i]
        if feats is None:
            assert got[i]["features"] is None
        else:
            assert [(e["bin"], e["weight"]) for e in got[i]["features"]] == feats


def test_query_admit_replies(spark):
    df = _query_frame(spark, [q[0] for q in QUERY_LINES])
    got = {r["seq"]: r["ack"] for r in records.query_admit(df).collect()}
    assert [got[i] for i in range(len(QUERY_LINES))] == [q[2] for q in QUERY_LINES]


def test_reason_counts_cover_all_arrivals(spark):
    df = _query_frame(spark, [q[0] for q in QUERY_LINES])
    counts = {r["reason"]: r["n"] for r in records.reason_counts(records.query_validate(df)).collect()}
    assert sum(counts.values()) == len(QUERY_LINES)
    assert counts["valid"] == 5


def test_dense_records(spark):
    # Made-up dense records, including the short and long cases.
    df = spark.createDataFrame([("a,1,2.5,3",), ("b,1,2,3,4",), ("c,1,2",), ("",), ("d, 1e-4,NaN,-0.0",),
                                ("e,1,x,3",), ("f,Infinity,1e7,0.001",)], "value string")
    conv = {r["id"]: r for r in records.dense_parse(df, 3, exact=False)
            .withColumn("line", records.dense_line(F.col("id"), F.col("vector"))).collect()}
    assert conv["a"]["line"] == "a\t1.0,2.5,3.0,"
    assert conv["b"]["line"] == "b\t1.0,2.0,3.0,"
    assert conv["c"]["vector"] is None and conv["c"]["line"] is None
    assert conv["d"]["line"] == "d\t1.0E-4,NaN,-0.0,"
    assert conv["e"]["vector"] is None
    assert conv["f"]["line"] == "f\tInfinity,1.0E7,0.001,"
    exact = {r["id"]: r["vector"] for r in records.dense_parse(df, 3, exact=True).collect()}
    assert exact["a"] == [1.0, 2.5, 3.0]
    assert exact["b"] is None and exact["c"] is None
    assert len(exact) == 6


def test_sparse_line_float32_text(spark):
    df = spark.createDataFrame([("x.png", [(15, 0.5), (240, 1 / 3), (3840, 1e-4)])], "id string, f array<struct<bin:int,weight:double>>")
    line = df.select(sparse_line(F.col("id"), F.col("f")).alias("l")).first()["l"]
    assert line == "x.png\t15:0.5,240:0.33333334,3840:1.0E-4,"


def test_text_round_trip(spark):
    df = spark.createDataFrame([("x.png", [(1, 0.5), (7, 0.25), (4095, 0.25)])], "id string, features array<struct<bin:int,weight:double>>")
    line = df.select(sparse_line(F.col("id"), F.col("features")).alias("value"))
    back = records.valid_corpus(line).first()
    assert back["id"] == "x.png"
    assert [(e["bin"], e["weight"]) for e in back["features"]] == [(1, 0.5), (7, 0.25), (4095, 0.25)]


def test_record_with_every_bin_parses(spark):
    line = "wide.png\t" + "".join(f"{b}:0.000244140625," for b in range(4096))
    row = records.scan_sparse(spark.createDataFrame([(line,)], "value string")).first()
    assert row["reject_reason"] is None and len(row["features"]) == 4096
