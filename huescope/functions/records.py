"""Column expressions for the text records exchanged by the system.

Sparse records look like ``id<TAB>bin:weight,bin:weight,`` for corpus and
queries alike.  Everything here is a built-in Spark expression (string
functions and higher-order array functions), so parsing runs in the JVM and
never throws on bad input: a malformed line gets a reject reason instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huescope.schema import DIM, FEATURES

# A whole payload: comma-separated pieces, each empty or ``bin:weight``, where
# a bin is a decimal integer with an optional sign and a weight a decimal
# number (optional point and exponent) or NaN / Infinity, with no spaces.
_PIECE = r"[+-]?[0-9]+:[+-]?(?:NaN|Infinity|(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)"
PAYLOAD_RE = r"^(?:" + _PIECE + r")?+(?:,(?:" + _PIECE + r")?+)*+$"
# A dense field is read the way Java reads a double: surrounding white space
# allowed, and an optional float/double type suffix.
DENSE_NUM_RE = (r"^\s*[+-]?(NaN|Infinity|([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)\s*$")


def trimmed_fields(value: Column) -> Column:
    """Fields of a line after dropping trailing carriage returns, then trailing tabs."""
    stripped = F.regexp_replace(F.regexp_replace(value, r"\r+$", ""), r"\t+$", "")
    return F.split(stripped, "\t", -1)


def admitted(fields: Column) -> Column:
    """A line is admitted when exactly two tab-separated fields remain."""
    return F.size(fields) == 2


def ack(query_id: Column, accepted: Column) -> Column:
    """The reply sent back to a client for one line."""
    return F.concat(query_id, F.when(accepted, F.lit(" received"))
                    .otherwise(F.lit(" wrong dimension")))


def parse_sparse(df: DataFrame, payload: str, dim: int = DIM) -> DataFrame:
    """Add ``features`` and ``reject_reason`` parsed from the ``payload`` column.

    ``reject_reason`` is null for a valid payload, whose ``features`` are then
    sorted by bin; ``payload`` null means the line was not admitted.  The
    payload's syntax is checked with one regular expression; a well-formed
    payload is then split on both separators and cast to numbers as one
    array (native code), and bins and weights are paired by position.
    """
    pl = F.col(payload)
    df = df.select("*", F.size(F.array_remove(F.split(pl, ",", -1), "")).alias("_n"),
                   pl.rlike(PAYLOAD_RE).alias("_wellformed"))
    usable = F.col("_wellformed") & (F.col("_n") > 0)
    df = df.withColumn("_flat", F.when(usable, F.array_remove(F.split(pl, "[,:]", -1), "")
                                       .try_cast("array<double>")))
    df = df.withColumn("_entries", F.when(usable, F.transform(
        F.sequence(F.lit(0), F.col("_n") - 1),
        lambda i: F.struct(F.get(F.col("_flat"), i * 2).alias("bin"),
                           F.get(F.col("_flat"), i * 2 + 1).alias("weight")))))
    bins, weights = F.col("_entries")["bin"], F.col("_entries")["weight"]
    bad_bin = ((F.size(F.array_compact(bins)) != F.size(bins))
               | (F.array_min(bins) < 0) | (F.array_max(bins) >= F.lit(dim)))
    # Spark orders NaN above every number, so a NaN weight fails the upper bound.
    bad_weight = ((F.size(F.array_compact(weights)) != F.size(weights))
                  | (F.array_min(weights) < 0) | (F.array_max(weights) > 1))
    duplicate = F.size(F.array_distinct(bins)) != F.size(bins)
    df = df.withColumn("reject_reason",
                       F.when(pl.isNull(), F.lit("field_count"))
                       .when(F.col("_n") == 0, F.lit("empty"))
                       .when(~F.col("_wellformed"), F.lit("malformed"))
                       .when(bad_bin, F.lit("bin_range"))
                       .when(bad_weight, F.lit("weight_range"))
                       .when(duplicate, F.lit("duplicate_bin")))
    df = df.withColumn("features", F.when(F.col("reject_reason").isNull(), F.sort_array(
        F.col("_entries").cast(FEATURES))))
    return df.drop("_n", "_wellformed", "_flat", "_entries")


def java_float_text(weight: Column) -> Column:
    """A weight rounded to float32 and printed as Java prints a float."""
    return weight.cast("float").cast("string")


def sparse_line(record_id: Column, features: Column, weight_text=java_float_text) -> Column:
    """``id<TAB>bin:weight,bin:weight,`` with a trailing comma."""
    body = F.array_join(F.transform(features, lambda e: F.concat(
        e["bin"].cast("string"), F.lit(":"), weight_text(e["weight"]), F.lit(","))), "")
    return F.concat(record_id, F.lit("\t"), body)


def base_name(path: Column) -> Column:
    """The text after the last '/' (all of it when there is none)."""
    return F.substring_index(path, "/", -1)


def suffix_of(name: Column) -> Column:
    """From the last '.' of a base name to its end, lower-cased; '' without a dot."""
    return F.lower(F.regexp_extract(name, r"([.][^.]*)$", 1))


def normal_path(path: Column) -> Column:
    """Drop a leading ``file:`` and reduce leading slashes to one."""
    return F.regexp_replace(F.regexp_replace(path, r"^file:", ""), r"^/+", "/")


def is_blank(value: Column) -> Column:
    """True for an empty line or one of white space only."""
    return value.rlike(r"^\s*$")
