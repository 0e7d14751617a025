"""Exact medians of groups of any size.

An approximate quantile sketch, which merges across tasks, brackets each
group's median.  Only the few values within the bracket are then ordered, so no
task holds a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The sketch misses a rank by at most one part in this many, less than the bracket leaves on each side.
ACCURACY = 10_000
BRACKET = (0.499, 0.501)


def exact_medians(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group, the median of a whole-number column: ``keys`` and ``median`` (double).

    With an even count it is the mean of the middle two.  Rows with a NULL key
    or value don't count.  ``rows`` is read twice, so it should be a stored
    table if it is costly to compute.
    """
    keys = list(keys)
    rows = rows.select(*keys, value).dropna()
    bounds = rows.groupBy(*keys).agg(
        F.percentile_approx(value, list(BRACKET), ACCURACY).alias("bracket"), F.count(F.lit(1)).alias("of_all")
    )
    placed = rows.join(bounds, keys)
    low, high = F.col("bracket")[0], F.col("bracket")[1]
    # Everything below the bracket counts as one value, everything above it as none.
    times = (
        placed.where(F.col(value) <= high)
        .groupBy(*keys, "of_all", F.when(F.col(value) >= low, F.col(value)).alias("near"))
        .agg(F.count(F.lit(1)).alias("times"))
    )
    up_to = F.sum("times").over(Window.partitionBy(*keys).orderBy(F.col("near").asc_nulls_first()))
    ranked = times.withColumn("up_to", up_to)
    middle = [F.min(F.when(F.col("up_to") >= F.floor((F.col("of_all") + i) / 2), F.col("near"))) for i in (1, 2)]
    return ranked.groupBy(*keys).agg(((middle[0] + middle[1]) / 2).alias("median"))
