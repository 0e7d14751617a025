"""Session settings and the shared work area that jobs write to.

Jobs write their tables under the checkpoint folder of the session.  On a
cluster it must be shared storage, so the library never picks one itself.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC so instants print as UTC clock time."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables: the session's checkpoint folder.

    It is ``spark.checkpoint.dir``, or else the folder given to
    ``SparkContext.setCheckpointDir``; without either this raises.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    in_use = spark.sparkContext.getCheckpointDir()
    if configured and in_use is None:
        spark.sparkContext.setCheckpointDir(configured)
    root = configured or in_use
    if not root:
        raise ValueError(
            "no folder for written tables: set spark.checkpoint.dir to shared storage "
            "when building the session, or call SparkContext.setCheckpointDir"
        )
    return root


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the work area for one run's output."""
    root = work_root(spark).rstrip("/")
    return f"{root}/deskpulse/{name}-{uuid.uuid4().hex[:12]}"


def table_path(folder: str, name: str) -> str:
    """Path of a stored Parquet table in a folder of tables."""
    return os.path.join(folder, f"{name}.parquet")


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` and return it read back.

    An existing path is an error, never replaced.  Reading the written files
    back cuts the lineage, so a lost executor recomputes nothing upstream of
    the stored table.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark deletes the shuffle files of each write or other action as soon as that ends.

    Otherwise they stay until the driver happens to collect its garbage.  It is
    for steps that store what they need later; frames that are used again
    should be made outside.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)
