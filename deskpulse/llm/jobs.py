"""Jobs that apply the operators to stored corpus tables.

Each takes the session and the folder of tables, reads the whole table it is
for and returns one row per document (or conversation).
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.chat_snapshots import format_conversations
from deskpulse.llm.exact_dedup import find_copies
from deskpulse.llm.language_id import fit_language_model
from deskpulse.llm.licenses import scan_licenses
from deskpulse.llm.mixing import mix_sources
from deskpulse.llm.perplexity import document_perplexity
from deskpulse.llm.sentencepiece_codec import decode_pieces, encode_pieces, token_count
from deskpulse.llm.simhash import near_copy_groups
from deskpulse.llm.successors import map_with_next
from deskpulse.llm.syncmers import anchors, likeness, to_text
from deskpulse.llm.text_likelihood import text_likelihoods
from deskpulse.llm.toxicity import fit_toxicity
from deskpulse.session import table_path

PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table with all its rows."""
    return spark.read.parquet(table_path(tables_dir, name))


def piece_model_path(tokenizer_dir: str | None = None) -> str:
    """The SentencePiece model in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def _fold(folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def license_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document states, and the sentences that state them."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near copies."""
    groups = near_copy_groups(read_table(spark, tables_dir, "documents"))
    return groups.select(
        "doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id"
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the training mix takes from every document."""
    return mix_sources(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token count, and digests of its token ids and of their decoded text."""
    model = piece_model_path(tokenizer_dir)
    docs = read_table(spark, tables_dir, "documents")
    encoded = docs.select("doc_id", encode_pieces(spark, F.col("text"), model).alias("ids"))
    return encoded.select(
        "doc_id",
        token_count(F.col("ids")).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode_pieces(spark, F.col("ids"), model), 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of being toxic; a fifth of the documents is held out from training."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(_fold(5) != 0)
    return fit_toxicity(docs, labels).score(docs.select("doc_id", "text")).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language; a quarter of the documents is held out from training."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_language_model(docs.where(_fold(4) != 2))
    found = docs.select("doc_id", model.predict(F.col("text")).alias("found"))
    return found.select(
        "doc_id", (_fold(4) == 2).alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score"
    )


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's perplexity under a model of the documents labelled good, and the verdict."""
    good = read_table(spark, tables_dir, "labels").where("quality = 1").select("doc_id")
    return document_perplexity(read_table(spark, tables_dir, "documents"), good)


def chat_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged conversation in its longest form, as one training text."""
    return format_conversations(read_table(spark, tables_dir, "conversations"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document, the one that stands for its text, and a digest of that text."""
    return find_copies(read_table(spark, tables_dir, "documents"), digest_col="text_sha256")


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is under a language model; a tenth of the documents is held out from training.

    A document without an id is never held out.
    """
    held_out = F.coalesce(_fold(10) == 0, F.lit(False))
    return text_likelihoods(read_table(spark, tables_dir, "documents"), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def _fingerprint_rows(documents: Iterator[tuple[int, str, str]]) -> Iterator[tuple]:
    """Fingerprints of a text, of the text with its last quarter exchanged, and of the next text."""
    following: tuple | None = None
    for doc_id, text, after in documents:
        own = following[1] if following and following[0] == text else anchors(text)
        following = (after, anchors(after))
        cut = len(text) // 4
        edited = text[: len(text) - cut] + after[:cut]
        changed = anchors(edited)
        yield (
            doc_id,
            len(text),
            hashlib.sha256(edited.encode()).hexdigest(),
            to_text(own),
            to_text(changed),
            likeness(own, changed),
            likeness(own, following[1]),
        )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's syncmer fingerprint, and how well it survives an edit.

    The edit puts the start of the next document in place of the text's last
    quarter.  A good fingerprint stays close to that of the edited text and
    far from that of the next document.
    """
    return map_with_next(
        read_table(spark, tables_dir, "documents"),
        _fingerprint_rows,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
        " near_edited double, near_next double",
    )
