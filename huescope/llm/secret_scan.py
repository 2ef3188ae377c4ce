"""Secret scans with an incremental ledger of text versions.

Texts are addressed by their content.  The ledger records, for each content
and version of the rules, what was found, so that a later run scans only
contents it has not seen under the current rules and takes the rest from the
ledger; findings are then joined back to every document with that content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huescope.llm.corpus import documents, stored
from huescope.session import path_exists, run_dir, ship_package

RULES_VERSION = 1
#: Pattern, group that is measured and its least length, by kind.
RULES = {
    "assign": (re.compile(
        r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]"""
        r"""|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?"""
        r"""([A-Za-z0-9+/_.=-]+)"""), 1, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
FOUND = "array<struct<start:int,kind:string,end:int>>"


def secret_spans(text: str) -> list[tuple[int, str, int]]:
    """``start, kind, end`` of the secrets in a text, in code points, by start and then kind."""
    found = []
    for order, (kind, (pattern, group, least)) in enumerate(RULES.items()):
        for match in pattern.finditer(text):
            if match.end(group) - match.start(group) >= least:
                found.append((match.start(), order, kind, match.end()))
    return [(start, kind, end) for start, _, kind, end in sorted(found)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``blob, found`` for the contents of a partition; a repeated one is scanned once."""
    seen = set()
    for batch in batches:
        blobs, found = [], []
        for blob, text in zip(batch.column("blob").to_pylist(), batch.column("text")):
            if blob not in seen:
                seen.add(blob)
                blobs.append(blob)
                found.append([dict(zip(("start", "kind", "end"), span))
                              for span in secret_spans(text.as_py())])
        span = pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())])
        yield pa.RecordBatch.from_arrays(
            [pa.array(blobs, pa.string()), pa.array(found, pa.list_(span))], ["blob", "found"])


def update_ledger(docs: DataFrame, ledger: str, rules_version: int = RULES_VERSION) -> DataFrame:
    """Scan what the ledger lacks, record it and return the ledger for these rules.

    ``docs`` has ``blob`` (a content's address) and ``text``.  Contents are
    scanned where they are read: only the addresses are shuffled, unless the
    new ones are too many to broadcast.
    """
    spark = docs.sparkSession
    path, schema = f"{ledger}/rules={rules_version}", f"blob string, found {FOUND}"
    if path_exists(spark, path):  # without any file if the first run was interrupted
        known = spark.read.schema(schema).parquet(path).select("blob")
        new = stored(docs.select("blob").distinct().join(known, "blob", "left_anti"), "new-blobs")
        docs = docs.join(new, "blob", "left_semi")
    (docs.mapInArrow(_scan, schema).dropDuplicates(["blob"])
     .write.mode("append").parquet(path))
    return spark.read.schema(schema).parquet(path)


def find_secrets(docs: DataFrame, ledger: str) -> DataFrame:
    """Secrets in every document, with one row per input row.

    Returns ``doc_id``, the number of findings of each kind, all ``spans`` as
    ``kind:start:end`` joined by commas, their SHA-256 and the content address
    ``blob``.  A null text counts as empty.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    versions = docs.select("doc_id", F.sha2(text, 256).alias("blob"), text.alias("text"))
    found = update_ledger(versions.select("blob", "text"), ledger).filter(F.size("found") > 0)
    joined = versions.select("doc_id", "blob").join(found, "blob", "left").withColumn(
        "spans", F.coalesce(F.array_join(F.transform("found", lambda s: F.concat_ws(
            ":", s["kind"], s["start"], s["end"])), ","), F.lit("")))
    counts = [F.coalesce(F.size(F.expr(f"filter(found, s -> s.kind = '{kind}')")), F.lit(0))
              .cast("long").alias(f"n_{kind}") for kind in RULES]
    return joined.select("doc_id", *counts, F.sha2("spans", 256).alias("base_sha256"),
                         "spans", "blob")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in the ``documents`` table, with a ledger that starts empty."""
    return find_secrets(documents(spark, folder), run_dir(spark, "secret-ledger"))
