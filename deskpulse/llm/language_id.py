"""Language identification by sparse logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed runs of one to three characters.  A
multinomial model is trained with follow-the-regularised-leader updates under
an elastic-net penalty, which leaves most weights at zero.  A temperature,
fitted on rows kept apart, makes its probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.session import fresh_path, store

BUCKETS = 1 << 15
UNDETERMINED = "und"


def has_letter(text: str) -> bool:
    """Whether any character is a Unicode letter; ``²`` and ``½`` are none."""
    return any(map(str.isalpha, text))


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the text's one- to three-character runs, and how often each occurs."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype="<u4")
    one = points * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ (one[1:] >> np.uint32(7))) * np.uint32(0x85EBCA6B)
    three = (two[:-1] ^ (one[2:] >> np.uint32(11))) * np.uint32(0xC2B2AE35)
    shift = np.uint32(32 - BUCKETS.bit_length() + 1)
    counts = np.bincount(np.concatenate([one, two, three]) >> shift, minlength=BUCKETS)
    found = np.flatnonzero(counts)
    return found, counts[found]


def tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text's vector of unit length as buckets and values."""
    found, counts = ngram_counts(text)
    values = (1 + np.log(counts)) * idf[found]
    return found, values / max(1e-12, np.sqrt(values @ values))


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def train_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray, int]],
    classes: int,
    passes: int = 3,
    rate: float = 2.0,
    smooth: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.01,
) -> np.ndarray:
    """Weights by bucket and class from (buckets, values, class) rows, in their order."""
    z = np.zeros((BUCKETS, classes))
    n = np.zeros((BUCKETS, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((smooth + np.sqrt(n)) / rate + l2)

    for _ in range(passes):
        for found, values, label in rows:
            z_here, n_here = z[found], n[found]
            current = weights(z_here, n_here)
            error = _softmax(values @ current)
            error[label] -= 1
            slope = np.outer(values, error)
            grown = n_here + slope * slope
            z[found] = z_here + slope - (np.sqrt(grown) - np.sqrt(n_here)) / rate * current
            n[found] = grown
    return weights(z, n)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which the labels are likeliest."""
    if not len(scores):
        return 1.0

    def loss(temperature: float) -> float:
        return -np.log(_softmax(scores / temperature)[np.arange(len(labels)), labels] + 1e-12).mean()

    return min(np.geomspace(0.05, 5, 60).tolist(), key=loss)


@dataclass
class LanguageModel:
    """Languages in order, with IDF, weights and temperature held by each executor."""

    languages: list[str]
    parts: Broadcast

    def predict(self, text: Column) -> Column:
        """A struct of ``lang``, ``und`` for a text without letters, and ``score``, its probability."""
        languages, parts = self.languages, self.parts

        @F.arrow_udf("lang string, score double")
        def of_texts(texts: pa.Array) -> pa.Array:
            idf, weights, temperature = parts.value
            names, scores = [], []
            for text in texts.to_pylist():
                if not languages or not text or not has_letter(text):
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                found, values = tf_idf(text, idf)
                chances = _softmax(values @ weights[found] / temperature)
                names.append(languages[int(chances.argmax())])
                scores.append(float(chances.max()))
            return pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["lang", "score"]
            )

        return of_texts(text)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of a task's texts each bucket occurs."""
    total = np.zeros(BUCKETS, dtype=np.int64)
    for batch in batches:
        for text in batch.column(0).to_pylist():
            total[ngram_counts(text)[0]] += 1
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["bucket", "texts"])


def fit_language_model(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    rows_per_language: int = 1_000,
    seed: int = 5,
) -> LanguageModel:
    """Learn languages from ``docs``.

    Rows with a language and a text with letters teach.  IDF counts all of
    them.  The weights are fitted on about ``rows_per_language`` rows of each
    language, chosen by a hash of id and text; a fifth of those sets the
    temperature.  Without such rows the model finds every text undetermined.
    """
    spark = docs.sparkSession
    taught = docs.select(
        F.col(text_col).alias("body"),
        F.col(lang_col).alias("lang"),
        F.xxhash64(id_col, text_col, F.lit(seed)).alias("draw"),
    ).where(F.col("lang").isNotNull() & F.col("body").rlike(r"\p{L}"))
    rows = {r.lang: r["count"] for r in taught.groupBy("lang").count().collect()}
    languages = sorted(rows)
    share = F.create_map(*[F.lit(v) for lang, n in rows.items() for v in (lang, 1e6 * rows_per_language / n)])
    counts = taught.select("body").mapInArrow(_document_counts, "bucket long, texts long").groupBy("bucket").sum("texts")
    seen = counts.collect()
    total = sum(rows.values())
    idf = np.full(BUCKETS, np.log(1.0 + total) + 1)
    for bucket, texts in seen:
        idf[bucket] = np.log((1 + total) / (1 + texts)) + 1

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn = sorted((r["draw"], r["body"], r["lang"]) for batch in batches for r in batch.to_pylist())
        vectors = [(*tf_idf(body, idf), languages.index(lang)) for _, body, lang in drawn]
        kept, tested = [v for i, v in enumerate(vectors) if i % 5], vectors[::5]
        weights = train_ftrl(kept, len(languages))
        scores = np.array([values @ weights[found] for found, values, _ in tested])
        temperature = fit_temperature(scores, np.array([label for *_, label in tested], dtype=int))
        yield pa.RecordBatch.from_arrays(
            [pa.array([weights.astype("<f8").tobytes()], pa.binary()), pa.array([temperature])], names=["weights", "temperature"]
        )

    if languages:
        sample = store(
            taught.where(F.pmod("draw", F.lit(1_000_000)) < share[F.col("lang")]), fresh_path(spark, "language-sample")
        )
        fitted = sample.coalesce(1).mapInArrow(fit, "weights binary, temperature double").first()
        weights, temperature = np.frombuffer(fitted.weights, "<f8").reshape(BUCKETS, -1), fitted.temperature
    else:
        weights, temperature = np.zeros((BUCKETS, 1)), 1.0
    return LanguageModel(languages, spark.sparkContext.broadcast((idf, weights, temperature)))
