"""Keeping one row of each group of copies, without moving the rows that have none.

Which keys several rows share is told by a bitmap of fixed size, sent to the
executors.  It may name a key too many, never one too few, so rows that it
clears are settled where they are.  Only the others are shuffled, and each task
first cuts its own down to one row per group.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the bitmap: eight megabytes.
BITS = 1 << 26


def slot(*key: Column | str) -> Column:
    """The bit of a bitmap that stands for a key."""
    return F.pmod(F.xxhash64(*key), F.lit(BITS))


def bitmap(slots: DataFrame, bits: int = BITS) -> np.ndarray:
    """A bitmap, as 64-bit words, with the bits set that the single column of ``slots`` numbers."""
    words = (
        slots.toDF("slot")
        .groupBy(F.shiftright("slot", 6).alias("word"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("slot").cast("int") % 64)).alias("bits"))
        .toArrow()
    )
    found = np.zeros(-(-bits // 64), dtype=np.int64)
    found[words["word"].to_numpy()] = words["bits"].to_numpy()
    return found


def is_set(words: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (words[slots >> 6] >> (slots & 63)) & 1 == 1


def may_be_among(keys: DataFrame) -> Callable[..., Column]:
    """A test for columns like those of ``keys``: false only if no row of ``keys`` equals them."""
    sent = keys.sparkSession.sparkContext.broadcast(bitmap(keys.select(slot(*keys.columns))))

    @F.arrow_udf("boolean")
    def look_up(slots: pa.Array) -> pa.Array:
        return pa.array(is_set(sent.value, slots.to_numpy()))

    return lambda *key: look_up(slot(*key))


def repeated(rows: DataFrame, *keys: str) -> DataFrame:
    """The values of ``keys`` that several rows have."""
    return rows.groupBy(*keys).count().where("count > 1").select(*keys)


def keep_first(rows: DataFrame, group_col: str, id_col: str) -> DataFrame:
    """The row with the smallest id of each group, without ``group_col``; rows without an id come last."""
    columns = [c for c in rows.columns if c != group_col]
    order = F.struct(F.col(id_col).isNull(), F.col(id_col))
    first = rows.groupBy(group_col).agg(F.min_by(F.struct(*columns), order).alias("first"))
    return first.select("first.*")
