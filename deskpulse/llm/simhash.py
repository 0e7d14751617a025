"""Near-duplicates by SimHash fingerprints.

A fingerprint is eight bytes.  Two fingerprints that differ in at most three
bits differ in at most three bytes, so at least five bytes agree position by
position.  An inverted index over positional bytes finds them.  Its postings
are keyed by four positions at once, because one byte alone is shared by a
256th of all documents.  Fourteen such sets are enough to meet every pair
within three bits.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.components import smallest_reachable
from deskpulse.llm.keep_one import keep_first, may_be_among, repeated
from deskpulse.llm.texts import unused_name
from deskpulse.session import fresh_path, store

HASH_SEED = 42
MAX_BITS = 3

#: Position sets whose numbers cancel out bit by bit.  Any three positions
#: lie in one of them, and the other four positions form a set of this list.
POSITION_SETS = [p for p in combinations(range(8), 4) if p[0] ^ p[1] ^ p[2] ^ p[3] == 0]


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a UTF-8 text, 0 if it has no word.

    Words are separated by ASCII white space and compared with A-Z in lower
    case.  A text with fewer words than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), HASH_SEED) for i in range(n)),
        dtype=">u8",
        count=n,
    )
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, n, 65_536):
        block = hashes[start : start + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of a text column as a long that holds its 64 bits."""

    @F.arrow_udf("long")
    def of_texts(texts: pa.Array) -> pa.Array:
        prints = np.array([fingerprint(t, shingle_words) for t in texts.to_pylist()], dtype=np.uint64)
        return pa.array(prints.view(np.int64))

    return of_texts(text.cast("binary"))


def _byte(value: Column, position: int) -> Column:
    return F.shiftrightunsigned(value, 8 * position).bitwiseAND(F.lit(0xFF))


def _mask(positions: tuple[int, ...]) -> int:
    bits = sum(0xFF << (8 * p) for p in positions)
    return bits - (1 << 64) if bits >> 63 else bits


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """All pairs of distinct fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` has one long column.  Pairs that meet in a posting are tallied
    by the positional bytes they share; those below the guaranteed number of
    matches are dropped, the rest compared bit by bit.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}, not {max_bits}")
    distinct = prints.toDF("print").where("print IS NOT NULL").distinct()
    keys = [
        F.struct(F.lit(i).alias("set"), F.col("print").bitwiseAND(F.lit(_mask(p))).alias("bytes"))
        for i, p in enumerate(POSITION_SETS)
    ]
    postings = distinct.select("print", F.explode(F.array(*keys)).alias("key")).select("print", "key.*")
    left = postings.withColumnRenamed("print", "left")
    right = postings.withColumnRenamed("print", "right")
    differing = F.col("left").bitwiseXOR(F.col("right"))
    shared = sum((_byte(differing, p) == 0).cast("int") for p in range(8))
    found = left.join(right, ["set", "bytes"]).where(
        (F.col("left") < F.col("right")) & (shared >= 8 - max_bits) & (F.bit_count(differing) <= max_bits)
    )
    return found.select("left", "right").distinct()


def near_copy_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Per row of ``docs``, its fingerprint and its group of near copies.

    Documents link if their fingerprints differ in at most ``max_bits`` bits,
    and links chain.  Returns ``id_col``, ``simhash`` (long) and
    ``component_id``, the smallest id reachable, itself included.  Texts
    without a word, NULL ones too, have fingerprint 0 and link like any
    others.  Equal fingerprints are compared once, however many rows have
    them.  Rows without an id take part, but never name a group.
    """
    prints = store(
        docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col), shingle_words).alias("print")),
        fresh_path(docs.sparkSession, "simhash"),
    )
    roots = smallest_reachable(close_pairs(prints.select("print"), max_bits))
    members = (
        prints.groupBy("print")
        .agg(F.min("id").alias("first_id"))
        .join(roots.withColumnRenamed("node", "print"), "print", "left")
        .withColumn("root", F.coalesce("root", "print"))
    )
    named = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = members.join(named, "root").select("print", "component_id")
    return prints.join(groups, "print").select(
        F.col("id").alias(id_col), F.col("print").alias("simhash"), "component_id"
    )


def drop_near_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``docs`` with one row of each group of near copies, columns unchanged.

    It is the row with the smallest id; a row without an id stays only if its
    group has no ids.  Rows that repeat an id are told apart by their texts.
    Rows without near copies stay where they are; only the others are shuffled.
    """
    spark = docs.sparkSession
    name = unused_name(docs, "near_copy_print")
    marked = store(docs.withColumn(name, simhash(F.col(text_col), shingle_words)), fresh_path(spark, "simhash-texts"))
    prints = marked.select(F.col(name).alias("print"))
    roots = store(smallest_reachable(close_pairs(prints, max_bits)), fresh_path(spark, "near-copy-roots"))
    grouped = repeated(prints, "print").unionByName(roots.select(F.explode(F.array("node", "root")).alias("print")))
    has_copies = may_be_among(grouped)(name)
    root = unused_name(marked, "near_copy_root")
    copies = marked.where(has_copies).join(roots.toDF(name, root), name, "left")
    copies = copies.withColumn(root, F.coalesce(root, name)).select(*docs.columns, root)
    return marked.where(~has_copies).select(*docs.columns).union(keep_first(copies, root, id_col))
