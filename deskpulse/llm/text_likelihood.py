"""How likely whole texts are under a gated recurrent language model.

The model learns from all training texts.  Its vocabulary comes from word
counts over all of them: frequent words have weights of their own, the others
are grouped by their last letters and share a group's probability by their
counts.  Training goes in rounds.  In each, every task trains a copy of the
network on its share of the texts, and the copies' mean starts the next round.
Texts are then scored whole, the network's state carried from start to end.

Counts of common words, a bounded number, are sent to the executors.  Those of
rarer words are joined to the texts that have them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.gated_model import Adam, GatedModel
from deskpulse.session import fresh_path, store

#: Stands for a text's end among the words; no word has a line break.
END = "\n"

#: Words with weights of their own, groups of other words, and the size of the state.
FREQUENT_WORDS = 1_024
ENDINGS = 64
HIDDEN = 16

#: Words whose counts are sent to each executor.
COMMON_WORDS = 1 << 18

#: The shares of the training texts that each round learns from, and its learning rate.
ROUNDS = ((1, 0.01), (2, 0.01), (5, 0.004))

#: Words that a task packs into lanes at once; a longer text is packed whole.
CHUNK_WORDS = 4_000_000

#: What each count is raised by, so that unknown words are possible.
ADDED = 0.1

#: Weights that are averaged together.
PART_WEIGHTS = 4_096


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of the texts, A-Z in lower case, and where each text's words start and stop."""
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, ""))))
    empty = pc.equal(split.values, "").to_numpy(zero_copy_only=False)
    offsets = np.concatenate([[0], np.cumsum(~empty)])[split.offsets.to_numpy()]
    return split.values.filter(pa.array(~empty)).dictionary_encode(), offsets


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word counts of the texts, with one end for each."""
    for batch in batches:
        words, _ = _words(batch.column(0))
        times = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
        yield pa.RecordBatch.from_arrays([words.dictionary, pa.array(times)], names=["word", "n"])
        yield pa.RecordBatch.from_arrays([pa.array([END]), pa.array([batch.num_rows])], names=["word", "n"])


def _ending(word: Column) -> Column:
    """The group of a word that has no weights of its own."""
    return F.pmod(F.crc32(F.right(word, F.lit(2)).cast("binary")), F.lit(ENDINGS)).cast("long")


@dataclass
class Vocabulary:
    """The counts of common words, most frequent first, and of each group of endings."""

    words: pa.Array
    counts: np.ndarray
    frequent: int
    endings: np.ndarray
    model_words: int

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.DictionaryArray]:
        """For each word of the texts its token and its place among the common words, -1 if it has none."""
        words, offsets = _words(texts)
        place = pc.fill_null(pc.index_in(words.dictionary, value_set=self.words), -1).to_numpy()
        last = pc.utf8_slice_codeunits(words.dictionary, -2).dictionary_encode()
        groups = np.array([zlib.crc32(e.encode()) % ENDINGS for e in last.dictionary.to_pylist()], dtype=np.int32)
        rare = (place < 0) | (place >= self.frequent)
        token = np.where(rare, self.model_words + groups[last.indices.to_numpy()], place)
        at = words.indices.to_numpy()
        return token[at], place[at], offsets, words


def _learn_vocabulary(counts: DataFrame) -> Vocabulary:
    order = [F.desc(F.col("word") == END), F.desc("n"), "word"]
    common = counts.orderBy(*order).limit(COMMON_WORDS).toArrow().combine_chunks()
    words, times = common["word"].combine_chunks(), common["n"].to_numpy()
    frequent = min(FREQUENT_WORDS, len(words))
    groups = counts.groupBy(_ending(F.col("word")).alias("ending")).agg(F.sum(F.col("n") + ADDED).alias("n")).collect()
    endings = np.full(ENDINGS, ADDED)
    for row in groups:
        endings[row.ending] += row.n
    for word, n in zip(words[:frequent].to_pylist(), times[:frequent].tolist(), strict=True):
        endings[zlib.crc32(word[-2:].encode()) % ENDINGS] -= n + ADDED
    return Vocabulary(words, times, frequent, np.maximum(endings, ADDED), GatedModel(frequent, ENDINGS, HIDDEN).words)


def _chunks(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[list[np.ndarray]]:
    """The tokens of texts, a bounded number of words at a time."""
    texts, size = [], 0
    for batch in batches:
        tokens, _, offsets, _ = vocabulary.tokens(batch.column(0))
        texts.extend(np.split(tokens, offsets[1:-1]))
        size += len(tokens)
        if size >= CHUNK_WORDS:
            yield texts
            texts, size = [], 0
    if texts:
        yield texts


def _trained(texts: DataFrame, vocabulary: Vocabulary, weights: np.ndarray, rate: float) -> np.ndarray:
    """The mean of the weights that the tasks learn from their texts, by the number of words."""
    sent = texts.sparkSession.sparkContext.broadcast((vocabulary, weights))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, start = sent.value
        model = GatedModel(known.frequent, ENDINGS, HIDDEN, start.copy())
        adam, words = Adam(len(start), rate), 0
        for some in _chunks(batches, known):
            model.learn(some, 0, adam)
            words += sum(len(t) + 1 for t in some)
        if words:
            parts = np.split(model.weights, range(PART_WEIGHTS, len(start), PART_WEIGHTS))
            columns = [pa.array(range(len(parts))), pa.array([words] * len(parts)), pa.array([p.tobytes() for p in parts])]
            yield pa.RecordBatch.from_arrays(columns, names=["part", "words", "weights"])

    def mean(copies: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, words, part = 0, 0, None
        for batch in copies:
            part = batch.column(0)[0]
            for n, copy in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                total, words = total + n * np.frombuffer(copy, dtype=np.float32).astype(float), words + n
        if part is not None:
            merged = (total / words).astype(np.float32).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([part.as_py()]), pa.array([words]), pa.array([merged])], names=["part", "words", "weights"])

    schema = "part long, words long, weights binary"
    rows = texts.mapInArrow(learn, schema).groupBy("part").applyInArrow(mean, schema).orderBy("part").collect()
    return np.concatenate([np.frombuffer(r.weights, dtype=np.float32) for r in rows]) if rows else weights


def text_likelihoods(
    docs: DataFrame, learns: Column, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The log10 probability of every row's whole text, under the network and under word counts alone.

    The model learns from the rows for which ``learns`` is true.  Words are
    separated by ASCII white space and compared with A-Z in lower case; each
    text has an end, which counts as a word.  Returns ``id_col``, ``n_tokens``,
    ``n_known`` (words that training texts have), ``train_tokens`` (all words of
    training texts), ``base_score`` (words drawn one by one by their counts,
    each raised by 0.1) and ``score`` (the network's).  A NULL text is an empty
    one, whose end is all it has.  Rows may repeat ids and have none.  Without
    any training text, both scores are those of equally unknown words.
    """
    spark = docs.sparkSession
    training = docs.where(learns).select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.xxhash64(id_col, text_col).alias("draw"))
    counts = store(
        training.select("text").mapInArrow(_count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")),
        fresh_path(spark, "word-counts"),
    )
    train_tokens, different = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    if not different:
        counts = spark.createDataFrame([(END, 0)], "word string, n long")
    vocabulary = _learn_vocabulary(counts)
    model = GatedModel(vocabulary.frequent, ENDINGS, HIDDEN)
    model.start(vocabulary.counts[: vocabulary.frequent] + ADDED, vocabulary.endings)
    weights, seen, shares = model.weights, 0, sum(share for share, _ in ROUNDS)
    for share, rate in ROUNDS:
        drawn = F.pmod("draw", F.lit(shares)).between(seen, seen + share - 1)
        weights = _trained(training.where(drawn).select("text"), vocabulary, weights, rate)
        seen += share
    scored = store(
        _scored(docs.select(F.col(text_col).alias("text"), F.col(id_col).alias("id")), vocabulary, weights),
        fresh_path(spark, "text-likelihoods"),
    )
    rare = scored.select("row", F.inline("rare")).join(counts.where("n > 0"), "word", "left")
    more = rare.groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + ADDED)).alias("more"),
    )
    everything = float(np.log10(train_tokens + ADDED * (different + 1)))
    added = F.coalesce("more", F.lit(0.0))
    return scored.join(more, "row", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("counted") + added - F.col("n_tokens") * everything).alias("base_score"),
        (F.col("network") + added).alias("score"),
    )


def _scored(texts: DataFrame, vocabulary: Vocabulary, weights: np.ndarray) -> DataFrame:
    """Each text's scores but for the counts of words that are not common; those words are listed."""
    sent = texts.sparkSession.sparkContext.broadcast((vocabulary, weights))
    rare_type = pa.list_(pa.struct([("word", pa.string()), ("times", pa.int64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, learned = sent.value
        model = GatedModel(known.frequent, ENDINGS, HIDDEN, learned)
        logs = np.log10(np.append(known.counts, 1 - ADDED) + ADDED)
        end_known = int(known.counts[0] > 0)
        for batch in batches:
            tokens, place, offsets, words = known.tokens(batch.column(0))
            texts = np.split(tokens, offsets[1:-1])
            owner = np.repeat(np.arange(len(texts)), np.diff(offsets))

            def sums(values: np.ndarray, owner: np.ndarray = owner, n: int = len(texts)) -> np.ndarray:
                return np.bincount(owner, weights=values, minlength=n)

            shared = tokens >= known.model_words
            of_group = np.zeros(len(tokens))
            of_group[shared] = logs[place[shared]] - np.log10(known.endings[tokens[shared] - known.model_words])
            unlisted = np.flatnonzero(place < 0)
            pairs, times = np.unique(
                owner[unlisted] * len(words.dictionary) + words.indices.to_numpy()[unlisted], return_counts=True
            )
            listed = pa.StructArray.from_arrays(
                [words.dictionary.take(pa.array(pairs % max(1, len(words.dictionary)))), pa.array(times)], fields=list(rare_type.value_type)
            )
            starts = np.searchsorted(pairs, np.arange(len(texts) + 1) * len(words.dictionary)).astype(np.int32)
            columns = [
                batch.column(1),
                batch.column(2),
                pa.array(np.diff(offsets) + 1),
                pa.array((sums(place >= 0) + end_known).astype(np.int64)),
                pa.array(sums(logs[place]) + logs[0]),
                pa.array(model.log_probabilities(texts, 0) / np.log(10) + sums(of_group)),
                pa.ListArray.from_arrays(pa.array(starts), listed, type=rare_type),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "row", "n_tokens", "n_known", "counted", "network", "rare"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("text", "id", F.monotonically_increasing_id().alias("row")).mapInArrow(
        score,
        f"id {kind}, row long, n_tokens long, n_known long, counted double, network double, rare array<struct<word:string,times:long>>",
    )
