"""Extraction requests as users typed them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskpulse.schemas import SYNC_REQUESTS


def scan_sync_requests(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the request table with its declared schema."""
    return spark.read.format(fmt).schema(SYNC_REQUESTS).load(path)
