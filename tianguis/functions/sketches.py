"""Mergeable approximate distinct counts using HyperLogLog sketches, with a standard error of about 1%."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LOG2_BUCKETS = 13


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate non-null values into a sketch of at most 8 KiB, regardless of cardinality."""
    return F.hll_sketch_agg(value, LOG2_BUCKETS)


def estimate_union(sketch: Column | str) -> Column:
    """Merge a group's sketches and return the estimated distinct count, or 0 if there are none."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))
