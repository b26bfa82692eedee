"""Mergeable sketches and approximate statistics, all Spark built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# log2 of the HLL register count; 2^14 registers give about 0.8% relative error.
HLL_LG_K = 14


def distinct_sketch(c: Column, lg_k: int = HLL_LG_K) -> Column:
    """A binary HLL sketch of the distinct values of ``c`` (mergeable)."""
    return F.hll_sketch_agg(c, lg_k)


def distinct_estimate(c: Column, lg_k: int = HLL_LG_K) -> Column:
    """Estimated number of distinct values of ``c`` (HLL sketch, one pass)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))


def quantiles(c: Column, probs: list[float], accuracy: int = 10000) -> Column:
    """Approximate quantiles with rank error about 1/accuracy of the rows."""
    return F.percentile_approx(c, probs, accuracy)
