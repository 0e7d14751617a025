"""Column helpers that several text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space: the space and the characters from tab to carriage return.
WHITE_SPACE = "[\\x20\\x09-\\x0D]+"
WORD = "[^\\x20\\x09-\\x0D]+"


def one_space(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; NULL becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def unused_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until ``df`` has no column of that name in any case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def without_ids(docs: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """The rows of ``docs`` whose id is not in the single column of ``ids``; NULL ids stay."""
    name = unused_name(docs, "dropped_id")
    dropped = ids.toDF(name)
    return docs.join(dropped, docs[id_col] == dropped[name], "left_anti")
