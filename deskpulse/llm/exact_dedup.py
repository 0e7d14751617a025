"""Exact duplicates by progressive refinement.

Documents are compared by length first, then by a hash of their first
characters.  Only those that may still have a partner are compared by a hash of
their full content.  Lengths, prefixes and hashes are aggregated, never
gathered, so a group of copies may hold any share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.keep_one import keep_first, may_be_among, repeated
from deskpulse.llm.texts import one_space, unused_name
from deskpulse.session import fresh_path, store

PREFIX_CHARS = 128
#: A text with more rows than this is looked up in as many lanes as below, so no task holds all its rows.
LARGE_GROUP = 10_000
LANES = 256


def _length(body: Column) -> Column:
    return F.length(body).alias("length")


def _prefix(body: Column) -> Column:
    return F.xxhash64(F.substring(body, 1, PREFIX_CHARS)).alias("prefix")


def _may_have_copies(docs: DataFrame, body: Column) -> Column:
    """A test for the rows of ``docs``: false only if no other text has the length and prefix of ``body``."""
    marks = store(docs.select(_length(body), _prefix(body)), fresh_path(docs.sparkSession, "text-marks"))
    same_length = marks.where(may_be_among(repeated(marks, "length"))("length"))
    return may_be_among(repeated(same_length, "length", "prefix"))(_length(body), _prefix(body))


def find_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest_col: str | None = None
) -> DataFrame:
    """Per row of ``docs``, the document that stands for its text.

    Texts are equal if they agree after every run of ASCII white space became
    one space; a NULL text is an empty one.  Returns ``id_col``, ``keep_id``
    (the smallest id among equal texts), ``group_size`` (rows with that text)
    and ``kept``, true for exactly one row of each text.  Rows that repeat an id
    are told apart by their texts.  A row without an id is kept only if no
    equal one has an id.  An empty table gives an empty result.
    ``digest_col`` names a further column for the SHA-256 of each row's text.
    """
    spark = docs.sparkSession
    body = F.col("body")
    texts = docs.select(F.col(id_col).alias("id"), one_space(F.col(text_col)).alias("body"))
    shared = _may_have_copies(texts, body)
    digest = F.sha2(body, 256)
    rows = store(
        texts.select(
            "id",
            F.monotonically_increasing_id().alias("row"),
            F.when(shared, digest).alias("content"),
            *([digest.alias("digest")] if digest_col else []),
        ),
        fresh_path(spark, "text-hashes"),
    )
    groups = store(
        rows.where("content IS NOT NULL")
        .groupBy("content")
        .agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("first"), F.count(F.lit(1)).alias("size"))
        .where("size > 1"),
        fresh_path(spark, "text-groups"),
    )
    # Rows and groups judge by the text's hash alone, so they agree on the lanes.
    large = may_be_among(groups.where(F.col("size") > LARGE_GROUP).select("content"))("content")
    lanes = F.when(large, F.sequence(F.lit(0), F.lit(LANES - 1))).otherwise(F.array(F.lit(0)))
    lane = F.when(large, F.col("row") % LANES).otherwise(0).cast("int")
    # Rows that cannot have a copy have no content, and need no join.
    group_columns = [F.lit(None).cast(groups.schema[c].dataType).alias(c) for c in ("first", "size")]
    known = rows.where("content IS NULL").select("*", *group_columns).unionByName(
        rows.where("content IS NOT NULL")
        .withColumn("lane", lane)
        .join(groups.withColumn("lanes", lanes).select("*", F.explode("lanes").alias("lane")), ["content", "lane"], "left")
        .drop("lane", "lanes")
    )
    return known.select(
        F.col("id").alias(id_col),
        F.when(F.col("size") > 1, F.col("first.id")).otherwise(F.col("id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("first.row") == F.col("row"), F.lit(True)).alias("kept"),
        *([F.col("digest").alias(digest_col)] if digest_col else []),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each text, the one that ``find_copies`` keeps, columns unchanged.

    Texts that have no copy by length and prefix stay where they are; only the
    others are shuffled.
    """
    body, content = one_space(F.col(text_col)), unused_name(docs, "content")
    shared = _may_have_copies(docs, body)
    return docs.where(~shared).union(
        keep_first(docs.where(shared).withColumn(content, F.sha2(body, 256)), content, id_col)
    )
