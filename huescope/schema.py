"""Shared column types and defaults.

A histogram is held as ``FEATURES``: an array of ``(bin, weight)`` structs,
sorted by bin with no bin repeated.  Unlike an MLlib vector it is visible to SQL
expressions, comparable for equality and compact when most bins are empty.
"""

from pyspark.sql import types as T

FEATURES = T.ArrayType(
    T.StructType([
        T.StructField("bin", T.IntegerType()),
        T.StructField("weight", T.DoubleType()),
    ])
)

# Colour quantisation: 16 levels per channel gives a 16^3 = 4096-bin cube.
BIN_SIZE = 16
DIM = (256 // BIN_SIZE) ** 3

# Search defaults: 75 clusters trained for at most 20 iterations; a query
# probes its 3 nearest clusters and returns 9 hits.
K = 75
MAX_ITER = 20
NPROBE = 3
TOP_N = 9

# Squared distances and intersection distances are compared after rounding
# to this many decimals, so ties do not depend on summation order.
ROUND_DIGITS = 9


def dim_for(bin_size: int) -> int:
    """Number of histogram bins for a quantisation step that divides 256."""
    if bin_size < 1 or 256 % bin_size:
        raise ValueError(f"bin_size must divide 256, got {bin_size}")
    return (256 // bin_size) ** 3
