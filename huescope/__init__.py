"""huescope: similar-image search on Spark.

Images become sparse colour histograms, k-means centers split the corpus into
an inverted file, and queries are answered by probing the nearest clusters and
ranking their members by histogram intersection.  Every step is a DataFrame
transformation, so the same code serves batch jobs and Structured Streaming.
"""

from huescope.schema import FEATURES, DIM, BIN_SIZE

__all__ = ["FEATURES", "DIM", "BIN_SIZE"]
