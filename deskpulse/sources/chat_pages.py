"""Raw history pages of the chat service: nested JSON, one page with up to 100 messages per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.schemas import MESSAGES

CHAT_PAGES = (
    "channel string,"
    " messages array<struct<id: long, date: string, edit_date: string, text: string, fetched_at: string>>"
)


def page_messages(pages: DataFrame) -> DataFrame:
    """The message versions on ``pages``, typed.  Times name their offset, so the session's zone has no say."""
    return pages.select("channel", F.inline("messages")).select(
        F.col("id").alias("message_id"),
        "channel",
        F.to_timestamp("date").alias("sent_at"),
        F.to_timestamp("edit_date").alias("edited_at"),
        "text",
        F.to_timestamp("fetched_at").alias("fetched_at"),
    )


def load_chat_pages(spark: SparkSession, pages_path: str, archive_path: str) -> DataFrame:
    """Append the pages that ``archive_path`` does not have yet, and return its versions.

    Spark's stream checkpoint, kept beside the archive, remembers which files
    are loaded.  A run that broke off goes on where it stopped.  Versions that
    several pages hold are returned once.
    """
    stream = (
        page_messages(spark.readStream.schema(CHAT_PAGES).json(pages_path))
        .writeStream.format("parquet")
        .option("path", f"{archive_path}/versions")
        .option("checkpointLocation", f"{archive_path}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    stream.awaitTermination()
    versions = spark.read.schema(MESSAGES).parquet(f"{archive_path}/versions")
    return versions.dropDuplicates(["channel", "message_id", "fetched_at"])
