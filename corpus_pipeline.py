"""The training-corpus pipeline: documents in, tokenised training mix out.

Each stage takes the session, its documents and the folder of corpus tables,
and returns the documents that go on.  Each stage is written before the next one
starts, so a broken run can go on after its last finished stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.exact_dedup import drop_copies
from deskpulse.llm.jobs import piece_model_path, read_table
from deskpulse.llm.mixing import take_mix
from deskpulse.llm.sentencepiece_codec import encode_pieces, token_count
from deskpulse.llm.simhash import drop_near_copies
from deskpulse.llm.toxicity import drop_toxic, fit_toxicity
from deskpulse.session import fresh_path, store


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that a model of the labelled ones finds toxic."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its weight."""
    return take_mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its token ids, packed as 32-bit integers."""
    encoded = docs.withColumn("token_ids", encode_pieces(spark, F.col("text"), piece_model_path()))
    return encoded.select("doc_id", "lang", "source", token_count(F.col("token_ids")).alias("n_tokens"), "token_ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix),
    ("tokens", tokenize),
]


def _finished(spark: SparkSession, marker: str) -> str | None:
    """Where a finished stage has its documents, if it has finished."""
    try:
        return spark.read.schema("path string").parquet(marker).agg(F.max("path")).first()[0]
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def run(spark: SparkSession, sf_dir: str, run_path: str | None = None) -> DataFrame:
    """All stages over the stored documents; returns the tokenised mix.

    ``run_path`` names the run.  A run that broke off goes on when it is
    started again with the same one.
    """
    run_path = run_path or fresh_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        marker = f"{run_path}/{name}-finished"
        path = _finished(spark, marker)
        if path:
            docs = spark.read.parquet(path)
            continue
        path = fresh_path(spark, f"corpus-{name}")
        docs = store(stage(spark, docs, sf_dir), path)
        spark.createDataFrame([(path,)], "path string").coalesce(1).write.mode("append").parquet(marker)
    return docs
