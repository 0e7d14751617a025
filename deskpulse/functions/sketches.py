"""Mergeable sketches for approximate aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# log2 of the HLL sketch's register count: relative standard error ~0.8 %.
HLL_LG_K = 14


def approx_distinct(col: Column | str, lg_k: int = HLL_LG_K) -> Column:
    """Approximate distinct count as a double, from an HLL sketch per group.

    Sketches are built per task and merged, so a group of any size costs
    one fixed-size sketch.  Small groups are kept as exact hash lists until
    they outgrow them, so few-element counts are exact, unlike register-only
    HyperLogLog where one collision already costs 20 % of a count of five.
    With 2^14 registers the standard error is about 0.8 %, so the 5 % bound
    sits beyond six standard errors.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")
