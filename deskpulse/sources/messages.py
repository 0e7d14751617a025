"""The chat-message archive: one row per fetched version of a message."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.schemas import CHANNELS, MESSAGES

MESSAGE_KEY = ("channel", "message_id")


def scan_messages(
    spark: SparkSession, path: str, channel: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Read message versions with the declared schema, optionally for one channel.

    The channel test is an exact comparison that Spark pushes into the scan;
    an archive partitioned by channel reads only that channel's files.
    """
    df = spark.read.format(fmt).schema(MESSAGES).load(path)
    if channel is not None:
        df = df.where(F.col("channel") == F.lit(channel))
    return df


def scan_channels(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the channel directory."""
    return spark.read.format(fmt).schema(CHANNELS).load(path)


def current_messages(versions: DataFrame) -> DataFrame:
    """One row per (channel, message_id): the version with the latest ``fetched_at``.

    Versions that agree on (channel, message_id, fetched_at) are copies of
    one fetch, so the choice is deterministic.  Each task
    reduces its versions before the shuffle, and no message key gathers more
    than its own versions.
    """
    payload = [c for c in versions.columns if c not in MESSAGE_KEY]
    latest = F.max_by(F.struct(*payload), F.col("fetched_at")).alias("v")
    return versions.groupBy(*MESSAGE_KEY).agg(latest).select(*MESSAGE_KEY, "v.*")
