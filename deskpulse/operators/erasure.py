"""Removing what one author wrote from the message archive and the keyword log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.text import log_time_text
from deskpulse.sources.messages import MESSAGE_KEY


def _trimmed(text: Column) -> Column:
    """``text`` without spaces, tabs and line breaks at either end; NULL if nothing is left."""
    return F.nullif(F.btrim(text, F.lit(" \t\r\n")), F.lit(""))


def authored_by(authors: DataFrame, author_id: int) -> DataFrame:
    """The keys of the messages that ``authors`` gives to an author."""
    return authors.where(F.col("author_id") == author_id).select(*MESSAGE_KEY).distinct()


def without_messages(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Message versions, or author rows, but for the messages in ``keys``."""
    return rows.join(keys, list(MESSAGE_KEY), "left_anti").select(*rows.columns)


def log_without(log: DataFrame, messages: DataFrame, keys: DataFrame, channel: str) -> DataFrame:
    """The keyword log without rows that some version of a message in ``keys`` explains.

    A version explains a row if it was posted at the row's time and their texts
    agree but for white space at either end.  Rows without a text stay.
    """
    versions = messages.where(F.col("channel") == channel).join(keys, list(MESSAGE_KEY), "left_semi")
    explained = versions.select(log_time_text("sent_at").alias("of_date"), _trimmed(F.col("text")).alias("of_text"))
    explained = explained.where("of_text IS NOT NULL").distinct()
    same = (log["log_date"] == explained["of_date"]) & (_trimmed(log["log_text"]) == explained["of_text"])
    return log.join(explained, same, "left_anti")
