"""Connected components of a link table, as joins and aggregations.

Links are rewritten in alternating star steps until each node points
straight at the smallest node it can reach.  Every round is written to the
work area, so the plan stays short and a lost executor repeats one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.session import fresh_path, store


def _small_star(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return least.toDF("high", "low").unionByName(moved).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Tie the larger neighbours of each node to the smallest node around it."""
    least = links.groupBy("high").agg(F.min("low").alias("least")).withColumnRenamed("high", "low")
    return (
        links.join(least, "low", "left")
        .select("high", F.coalesce("least", "low").alias("low"))
        .distinct()
    )


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Per linked node, the smallest node of its component.

    ``links`` has two columns of one orderable type, its ends in any order.
    Links with a NULL end or equal ends say nothing and are ignored.  Returns
    ``node`` and ``root``, one row per node that is linked to a smaller one.
    """
    one, other = links.columns
    spark = links.sparkSession
    links = links.where(F.col(one) != F.col(other)).select(
        F.greatest(one, other).alias("high"), F.least(one, other).alias("low")
    )
    links = store(links.distinct(), fresh_path(spark, "links"))
    before = None
    while True:
        state = links.agg(
            F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("high", "low")).alias("x")
        ).first()
        if state == before:
            return links.toDF("node", "root")
        before = state
        links = store(_small_star(_large_star(links)), fresh_path(spark, "links"))
