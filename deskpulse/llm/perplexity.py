"""Text quality by the perplexity of a word n-gram model.

An interpolated modified Kneser-Ney model is counted on trusted text.  Pairs of
words that it has once, and words that it has once, only add to what is left
for unseen ones.  So the model is a table of words, of contexts and of known
pairs, and a text's log-probability is the sum of their values; whatever the
table lacks adds nothing.  The commonest values, a bounded number, are sent to
each executor; the others are joined to the documents that need them, a portion
of the documents at a time, so that only one portion's n-grams are on disk twice.
A document is good if its perplexity is within what trusted text of its language
shows.

A pair is one long: a 31-bit hash for each of its two words.  So a text of
known words in an order that trusted text does not have is an unlikely one.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.keep_one import bitmap, is_set, slot
from deskpulse.session import brief_shuffles, fresh_path, store

ORDER = 2
BITS = 31

#: Stands before a text's first word; words have smaller numbers, from 1 on.
START = (1 << BITS) - 1

#: Values that are sent to each executor, twelve bytes each.
COMMON_VALUES = 1 << 20

#: Occurrences in trusted text from which on a word or a pair has a value of its own.
LEAST_SEEN = 2

#: Bits that tell which other values exist: a prime, so that remainders spread.
FILTER_BITS = (1 << 27) - 39

#: Portions of the documents whose rarer values are looked up one after the other.
PORTIONS = 4

#: Words whose n-grams a task holds at once; a longer text is held whole.
COUNTED_WORDS = 2_000_000

#: Thai, Lao, Burmese, Khmer, Japanese and Chinese: no spaces between words.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_WORD = re.compile(rf"[{_UNSPACED}]|[^\W{_UNSPACED}]+|[^\w\s{_UNSPACED}]+")


def ngrams(text: str) -> np.ndarray:
    """One packed n-gram per word, the first ones padded at the start.

    Words are runs of letters and digits, and runs of signs.  In scripts that
    put no spaces between words, each character is one.
    """
    words = _WORD.findall(text)
    hashes = {w: zlib.crc32(w.encode("utf-8", "surrogatepass")) % (START - 1) + 1 for w in set(words)}
    padded = np.array([START] * (ORDER - 1) + [hashes[w] for w in words], dtype=np.int64)
    packed = np.zeros(len(words), dtype=np.int64)
    for i in range(ORDER):
        packed = (packed << BITS) | padded[i : i + len(words)]
    return packed


def _squeezed(trusted: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Picks texts by the bitmap of trusted ids and compresses them, for a shuffle of whole documents."""

    def squeeze(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=5).compress
        for batch in batches:
            some = batch.filter(pa.array(is_set(trusted.value, batch["slot"].to_numpy())))
            texts = [compress((t.as_py() or "").encode()) for t in some["body"]]
            yield pa.RecordBatch.from_arrays([some["id"], pa.array(texts, pa.binary())], names=["id", "squeezed"])

    return squeeze


def _count(grams: list[np.ndarray]) -> pa.RecordBatch:
    found, times = np.unique(np.concatenate(grams), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(found), pa.array(times)], names=["gram", "n"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts of squeezed texts, a bounded number of words at a time."""
    expand = zstandard.ZstdDecompressor().decompress
    grams, size = [], 0
    for batch in batches:
        for squeezed in batch.column(0).to_pylist():
            grams.append(ngrams(expand(squeezed).decode()))
            size += len(grams[-1])
            if size >= COUNTED_WORDS:
                yield _count(grams)
                grams, size = [], 0
    if size:
        yield _count(grams)


def discounts(times: dict[int, int]) -> list[float]:
    """What is taken off counts of one, two, and three or more, from the number of n-grams seen 1 to 4 times."""
    one, two, three, four = (times.get(i, 0) for i in range(1, 5))
    if not (one and two and three and four):
        return [0.5, 0.75, 0.9]
    base = one / (one + 2 * two)
    found = [1 - 2 * base * two / one, 2 - 3 * base * three / two, 3 - 4 * base * four / three]
    return [min(max(d, 0.05), i + 0.95) for i, d in enumerate(found)]


def _discounted(counts: DataFrame, n: str) -> Column:
    """A count less the discount for counts like it."""
    taken = discounts({r[n]: r["count"] for r in counts.where(F.col(n) <= 4).groupBy(n).count().collect()})
    return F.col(n) - F.when(F.col(n) == 1, taken[0]).when(F.col(n) == 2, taken[1]).otherwise(taken[2])


def model_values(pairs: DataFrame) -> tuple[DataFrame, float]:
    """What each known word, context and pair adds to a text's log-probability, and what each word adds anyway.

    ``pairs`` is a stored table of ``gram`` and ``n``.  Returns ``key``,
    ``value`` and ``n``.  The keys are a word, a context followed by no word,
    and a pair.
    """
    spark = pairs.sparkSession
    context, word = F.shiftright("gram", BITS), F.col("gram").bitwiseAND(F.lit((1 << BITS) - 1))
    known = F.col("n") >= LEAST_SEEN
    words = store(
        pairs.groupBy(word.alias("word")).agg(F.count(F.lit(1)).alias("starts"), F.sum("n").alias("n")),
        fresh_path(spark, "model-words"),
    )
    own = _discounted(words, "starts")
    total, given, once = words.agg(F.sum("starts"), F.sum(F.when(known, own)), F.count_if(~known)).first()
    unknown = (1 - (given or 0) / total) / (once + 1) if total else 1.0
    unknown = max(unknown, 1e-12)
    words = words.where(known).select("word", (own / total if total else own).alias("p"), "n")
    kept = F.when(known, _discounted(pairs, "n"))
    contexts = (
        pairs.groupBy(context.alias("context"))
        .agg(F.sum("n").alias("total"), F.sum(kept).alias("given"))
        .where("given IS NOT NULL")
        .withColumn("left", 1 - F.col("given") / F.col("total"))
    )
    contexts = store(contexts, fresh_path(spark, "model-contexts"))
    seen = (
        pairs.where(known)
        .select("gram", "n", kept.alias("kept"), context.alias("context"), word.alias("word"))
        .join(contexts.select("context", "total", "left"), "context")
        .join(words.select("word", "p"), "word")
    )
    more = F.log1p(F.col("kept") / F.col("total") / (F.col("left") * F.col("p")))
    values = (
        words.select(F.col("word").alias("key"), F.log(F.col("p") / unknown).alias("value"), "n")
        .union(contexts.select(F.shiftleft("context", BITS), F.log("left"), "total"))
        .union(seen.select("gram", more, "n"))
    )
    return store(values, fresh_path(spark, "model-values")), float(np.log(unknown))


def _common(values: DataFrame, most: int) -> tuple[int, DataFrame]:
    """The count from which on there are at most ``most`` values, and those values."""
    sizes = values.groupBy(F.floor(F.log2("n")).alias("power")).count().orderBy(F.desc("power")).collect()
    least, total = 1 << 62, 0
    for power, n in sizes:
        total += n
        if total > most:
            break
        least = 1 << power
    return least, values.where(F.col("n") >= least)


def _keys(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all values that a text's pairs call for, and how often."""
    mask = np.int64((1 << BITS) - 1)
    return np.unique(np.concatenate([grams & mask, grams & ~mask, grams]), return_counts=True)


def _perplexities(texts: DataFrame, learns: DataFrame, common_values: int) -> DataFrame:
    """The stored perplexity of each text, by a model of those whose ids ``learns`` lists."""
    spark = texts.sparkSession
    # Only trusted texts move.  Their list grows with the documents, so it is
    # joined by a shuffle at any size.
    among = spark.sparkContext.broadcast(bitmap(learns.select(slot("trusted_id"))))
    pairs = store(
        texts.select("id", slot("id").alias("slot"), "body")
        .mapInArrow(_squeezed(among), f"id {texts.schema['id'].dataType.simpleString()}, squeezed binary")
        .join(learns.hint("merge"), F.col("id") == F.col("trusted_id"), "left_semi")
        .select("squeezed")
        .mapInArrow(_counted, "gram long, n long")
        .groupBy("gram")
        .agg(F.sum("n").alias("n")),
        fresh_path(spark, "ngrams"),
    )
    values, unknown = model_values(pairs)
    least, common = _common(values, common_values)
    table = common.select("key", F.col("value").cast("float")).orderBy("key").toArrow()
    others = values.where(F.col("n") < least)
    exists = bitmap(others.select(F.pmod("key", F.lit(FILTER_BITS))), FILTER_BITS)
    sent = spark.sparkContext.broadcast((table.column(0).to_numpy(), table.column(1).to_numpy(), exists))

    @F.arrow_udf("n_chars long, n_words long, log_p double, rare array<struct<key:long,times:long>>")
    def look_up(bodies: pa.Array) -> pa.Array:
        known, added, exist = sent.value
        n_chars, n_words, log_p = [], [], []
        rare_keys, rare_times, ends = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [0]
        for body in bodies:
            text = body.as_py() or ""
            grams = ngrams(text)
            keys, times = _keys(grams)
            at = np.minimum(np.searchsorted(known, keys), max(0, len(known) - 1))
            here = known[at] == keys if len(known) else np.zeros(len(keys), dtype=bool)
            rare = ~here & is_set(exist, keys % FILTER_BITS)
            n_chars.append(len(text))
            n_words.append(len(grams))
            log_p.append(float((added[at[here]] * times[here]).sum()) + unknown * len(grams))
            rare_keys.append(keys[rare])
            rare_times.append(times[rare])
            ends.append(ends[-1] + len(rare_keys[-1]))
        pairs = pa.StructArray.from_arrays([np.concatenate(rare_keys), np.concatenate(rare_times)], names=["key", "times"])
        return pa.StructArray.from_arrays(
            [
                pa.array(n_chars, pa.int64()),
                pa.array(n_words, pa.int64()),
                pa.array(log_p, pa.float64()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs),
            ],
            names=["n_chars", "n_words", "log_p", "rare"],
        )

    scored = store(
        texts.select("id", "lang", look_up("body").alias("found"), F.monotonically_increasing_id().alias("row")).select(
            "id", "lang", "row", "found.*"
        ),
        fresh_path(spark, "text-scores"),
    )
    log_p = F.col("log_p") + F.coalesce("more", F.lit(0.0))
    results = []
    for portion in range(PORTIONS):
        some = scored.where(F.pmod(F.xxhash64("row"), F.lit(PORTIONS)) == portion)
        rare = some.select("row", F.inline("rare")).join(others, "key")
        more = rare.groupBy("row").agg(F.sum(F.col("times") * F.col("value")).alias("more"))
        perplexity = F.when(F.col("n_words") > 0, F.exp(-log_p / F.col("n_words"))).alias("perplexity")
        found = some.drop("rare").join(more, "row", "left").select("id", "lang", "n_chars", perplexity)
        results.append(store(found, fresh_path(spark, "text-perplexities")))
    return reduce(DataFrame.union, results)


def document_perplexity(
    docs: DataFrame,
    trusted: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    quantile: float = 0.99,
    common_values: int = COMMON_VALUES,
) -> DataFrame:
    """Perplexity per word of each row of ``docs``, and whether it is acceptable.

    ``trusted`` has one column, the ids of trusted documents.  Four fifths of
    them are counted.  The others set each language's ``limit``: the
    ``quantile`` of their perplexities.  Languages without trusted
    text, and rows without a language, go by the limit over all languages.
    Returns ``id_col``, ``lang_col``, ``n_chars``, ``perplexity``, ``limit``
    and ``good``.  A text without words has no perplexity and is not good.
    """
    spark = docs.sparkSession
    folds = (
        trusted.toDF("trusted_id")
        .where("trusted_id IS NOT NULL")
        .distinct()
        .withColumn("fold", F.pmod(F.xxhash64("trusted_id"), F.lit(5)))
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("body"))
    # Both the limits and the result need the perplexities.
    with brief_shuffles(spark):
        results = _perplexities(texts, folds.where("fold > 0").select("trusted_id"), common_values)
        held = results.join(folds.where("fold = 0"), F.col("id") == F.col("trusted_id"))
        bound = F.percentile_approx("perplexity", quantile)
        common_limit = held.agg(bound).first()[0]
    limits = held.where("lang IS NOT NULL").groupBy("lang").agg(bound.alias("own_limit"))
    limit = F.coalesce(F.col("own_limit"), F.lit(common_limit).cast("double"))
    return results.join(limits, "lang", "left").select(
        F.col("id").alias(id_col),
        F.col("lang").alias(lang_col),
        "n_chars",
        "perplexity",
        limit.alias("limit"),
        F.coalesce(F.col("perplexity") <= limit, F.lit(False)).alias("good"),
    )
