"""Parsing and validating text records: corpus lines, query lines, dense lines.

All functions take and return DataFrames and never collect.  Bad lines are
kept with a reason rather than raising, so one broken record cannot fail a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huescope.functions import records as R
from huescope.functions.partitioning import fence, spread
from huescope.schema import DIM


def scan_sparse(lines: DataFrame, value_col: str = "value", dim: int = DIM) -> DataFrame:
    """Admit, validate and parse sparse records, one output row per input row.

    Every input column is carried through, so callers select the columns
    they need before calling (the parse is fenced and would keep them read).

    Adds ``id`` (first tab field, exactly as written), ``accepted`` (exactly two
    fields after trailing CR and tabs are dropped), ``ack`` (reply to the
    sender), ``features`` (sorted, null unless valid) and ``reject_reason``.
    """
    df = spread(lines).withColumn("_fields", R.trimmed_fields(F.col(value_col)))
    df = (df.withColumn("id", F.get(F.col("_fields"), 0))
            .withColumn("accepted", R.admitted(F.col("_fields")))
            .withColumn("_payload", F.when(F.col("accepted"), F.get(F.col("_fields"), 1)))
            .drop("_fields"))
    df = df.withColumn("ack", R.ack(F.col("id"), F.col("accepted")))
    return fence(R.parse_sparse(df, "_payload", dim).drop("_payload"))


def features_text_scan(feature_lines: DataFrame, dim: int = DIM) -> DataFrame:
    """Corpus records as ``value, id, features, reject_reason``; repeats kept."""
    return scan_sparse(feature_lines, dim=dim).select("value", "id", "features", "reject_reason")


def valid_corpus(feature_lines: DataFrame, dim: int = DIM) -> DataFrame:
    """The corpus that later jobs use: valid records only, ``id, features``."""
    return (scan_sparse(feature_lines, dim=dim)
            .where(F.col("reject_reason").isNull())
            .select("id", "features"))


def distinct_arrivals(query_lines: DataFrame) -> DataFrame:
    """One row per ``seq``: a redelivered record counts once.

    Rows sharing a ``seq`` are copies, so any one of them stands for all.
    """
    return query_lines.dropDuplicates(["seq"])


def query_admit(query_lines: DataFrame) -> DataFrame:
    """``seq, query_id, accepted, ack`` for every distinct arrival."""
    fields = R.trimmed_fields(F.col("value"))
    return (distinct_arrivals(query_lines.select("seq", "value"))
            .select("seq", fields.alias("_f"))
            .select("seq", F.get(F.col("_f"), 0).alias("query_id"),
                    R.admitted(F.col("_f")).alias("accepted"))
            .withColumn("ack", R.ack(F.col("query_id"), F.col("accepted"))))


def query_validate(query_lines: DataFrame, dim: int = DIM) -> DataFrame:
    """``seq, query_id, features, reject_reason`` for every distinct arrival."""
    # Parse before removing redeliveries: copies parse identically, and the
    # parse then runs over the scan's partitions rather than after a shuffle.
    return distinct_arrivals(scan_sparse(query_lines.select("seq", "value"), dim=dim)
                             .select("seq", F.col("id").alias("query_id"), "features",
                                     "reject_reason"))


def valid_queries(query_lines: DataFrame, dim: int = DIM) -> DataFrame:
    """Valid distinct arrivals: ``seq, query_id, features``."""
    return (query_validate(query_lines, dim)
            .where(F.col("reject_reason").isNull())
            .drop("reject_reason"))


def reason_counts(checked: DataFrame) -> DataFrame:
    """Rows per validation outcome: ``reason`` ('valid' for a null reason), ``n``."""
    return (checked.groupBy(F.coalesce(F.col("reject_reason"), F.lit("valid")).alias("reason"))
            .agg(F.count(F.lit(1)).alias("n")))


def dense_parse(dense_lines: DataFrame, dim: int = 3, exact: bool = True) -> DataFrame:
    """Parse ``id,f1,f2,...`` records into ``id, vector``, skipping blank lines.

    With ``exact`` the vector is null unless there are exactly ``dim`` numbers;
    otherwise the first ``dim`` numbers are used and later fields ignored.
    Any unparsable number in the used fields nulls the vector.
    """
    parts = F.split(F.col("value"), ",", -1)
    nums = F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(1)))
    used = nums if exact else F.slice(parts, 2, dim)
    ok_len = (F.size(parts) - 1 == dim) if exact else (F.size(parts) - 1 >= dim)
    parses = F.forall(used, lambda s: F.coalesce(s.rlike(R.DENSE_NUM_RE), F.lit(False)))
    values = F.transform(used, lambda s: F.regexp_replace(F.trim(s), r"[fFdD]$", "")
                         .try_cast("double"))
    return (dense_lines.where(F.col("value") != "")
            .select(F.get(parts, 0).alias("id"),
                    F.when(ok_len & parses, values).alias("vector")))


def dense_line(record_id, vector):
    """``id<TAB>v1,v2,v3,`` with each value as Java prints a double."""
    body = F.array_join(F.transform(vector, lambda v: F.concat(v.cast("string"), F.lit(","))), "")
    return F.when(vector.isNotNull(), F.concat(record_id, F.lit("\t"), body))
