"""Toxic documents by boosted trees over a few dense features.

The features are densities: words of a learned lexicon, such words close to a
second-person pronoun, capitals, punctuation, and words disguised by digits or
signs.  Isotonic regression turns the trees' output into a probability.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.texts import unused_name
from deskpulse.session import fresh_path, store

#: Second-person pronouns of English, German, French and Spanish.
PRONOUNS = (
    "you your yours yourself du dich dir dein deine deiner ihr euch euer tu te toi ton ta tes vous votre vos"
    " tú ti tus usted ustedes vosotros"
).split()

#: Signs read as letters, as in "1d10t" or "$tup!d".
DISGUISES = str.maketrans("013457@$!", "oieastasi")

NEAR_CHARS = 40
STEM_CHARS = (4, 5, 6)
LEXICON_TERMS = 1_000

_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_MARKS = b"!?*#$%&@"
_NO_LETTERS = re.compile(r"[\W\d_]+")
_DISGUISED = re.compile(r"(?<![^\W\d_])[^\W\d_]+[013457@$!*][013457@$!*\w]*[^\W\d_]|(?<!\S)[@$013457][^\W\d_]{2,}")


def lexicon_automaton(terms: list[str]) -> ahocorasick.Automaton:
    """Finds lexicon terms and pronouns in text whose words stand between single spaces."""
    found = ahocorasick.Automaton()
    for term in terms:
        found.add_word(term, True)
    for pronoun in PRONOUNS:
        found.add_word(f" {pronoun} ", False)
    found.make_automaton()
    return found


def features(text: str, lexicon: ahocorasick.Automaton) -> list[float]:
    """The dense features of a text, all 0 for an empty one."""
    raw = text.encode()
    words = f" {_NO_LETTERS.sub(' ', text.lower())} "
    n_words = max(1, words.count(" ") - 1)
    hits, near, you, waiting = 0, 0, -math.inf, []
    for end, term in lexicon.iter(words):
        if term:
            hits += 1
            if end - you <= NEAR_CHARS:
                near += 1
            else:
                waiting.append(end)
        else:
            near += sum(end - hit <= NEAR_CHARS for hit in waiting)
            waiting, you = [], end
    disguised = _DISGUISED.findall(text)
    plain = f" {_NO_LETTERS.sub(' ', ' '.join(disguised).lower().translate(DISGUISES))} "
    revealed = sum(term for _, term in lexicon.iter(plain)) if disguised else 0
    return [
        100 * hits / n_words,
        math.log1p(hits),
        100 * near / n_words,
        (len(raw) - len(raw.translate(None, _UPPER))) / max(1, len(raw)),
        (len(raw) - len(raw.translate(None, _MARKS))) / max(1, len(raw)),
        len(disguised) / n_words,
        math.log1p(revealed),
    ]


def learn_lexicon(texts: DataFrame, terms: int = LEXICON_TERMS) -> list[str]:
    """Words and word beginnings that mark toxic texts.

    ``texts`` has ``body`` and ``label``.  A term must occur in at least a
    hundredth of the toxic texts, and eight times as often there as in others.
    """
    totals = {r.label: r["count"] for r in texts.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    words = texts.select(
        "label", F.explode(F.array_distinct(F.split(F.lower("body"), r"[^\p{L}]+"))).alias("word")
    ).where("length(word) >= 3")
    stems = [F.concat(F.lit(" "), F.substring("word", 1, n)) for n in STEM_CHARS]
    candidates = F.array_distinct(F.array(F.concat(F.lit(" "), "word", F.lit(" ")), *stems))
    counts = words.select("label", F.explode(candidates).alias("term")).groupBy("term").agg(
        F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean")
    )
    lift = (F.col("toxic") + 0.5) / (toxic + 1) / ((F.col("clean") + 0.5) / (clean + 1))
    found = counts.where((F.col("toxic") >= max(3, toxic / 100)) & (lift >= 8)).orderBy(F.desc("toxic"), "term")
    return [r.term for r in found.limit(terms).collect()]


@dataclass
class ToxicityModel:
    """A fitted scorer.  Without both labels to learn from, every score is 0."""

    lexicon: Broadcast
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def with_features(self, docs: DataFrame, text_col: str, name: str) -> DataFrame:
        terms = self.lexicon

        @F.arrow_udf("array<double>")
        def measure(texts: pa.Array) -> pa.Array:
            automaton = lexicon_automaton(terms.value)
            return pa.array([features(t or "", automaton) for t in texts.to_pylist()], pa.list_(pa.float64()))

        return docs.withColumn(name, array_to_vector(measure(text_col)))

    def _raw(self, rows: DataFrame, vector: str, name: str) -> DataFrame:
        made = [unused_name(rows, n) for n in ("trees_raw", "trees_probability", "trees_label")]
        model = self.trees.copy()
        model.setFeaturesCol(vector).setRawPredictionCol(made[0]).setProbabilityCol(made[1]).setPredictionCol(made[2])
        return model.transform(rows).withColumn(name, vector_to_array(made[1])[1]).drop(*made)

    def score(self, docs: DataFrame, text_col: str = "text", score_col: str = "score") -> DataFrame:
        """``docs`` with the probability that each text is toxic; NULL counts as empty."""
        if self.trees is None or self.calibration is None:
            return docs.withColumn(score_col, F.lit(0.0))
        vector, raw, fitted = (unused_name(docs, n) for n in ("toxicity_vector", "toxicity_raw", "toxicity_fitted"))
        rows = self._raw(self.with_features(docs, text_col, vector), vector, raw)
        calibrated = self.calibration.copy().setFeaturesCol(raw).setPredictionCol(fitted).transform(rows)
        value = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col(fitted)))
        return calibrated.withColumn(score_col, value).drop(vector, raw, fitted)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_rows: int = 12_000,
    seed: int = 3,
) -> ToxicityModel:
    """Learn from labelled documents, at most about ``max_rows`` of them, chosen by a hash of the id.

    Rows without an id, text or label teach nothing.  A quarter of the rows
    calibrates, the rest grows the trees and the lexicon.
    """
    spark = docs.sparkSession
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where(
        "id IS NOT NULL AND label IN (0, 1)"
    )
    share = min(1.0, max_rows / max(1, known.count()))
    draw = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1_000_000))
    picked = known.where(draw < int(share * 1_000_000))
    sample = store(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
        .where("body IS NOT NULL")
        .join(picked, "id")
        .withColumn("calibrates", F.pmod(F.xxhash64("id", F.lit(seed + 1)), F.lit(4)) == 0),
        fresh_path(spark, "labelled-texts"),
    )
    model = ToxicityModel(spark.sparkContext.broadcast(learn_lexicon(sample.where("NOT calibrates"))))
    rows = store(
        model.with_features(sample, "body", "vector").select("vector", F.col("label").cast("double"), "calibrates"),
        fresh_path(spark, "toxicity-features"),
    )
    seen = {(r.calibrates, r.label) for r in rows.select("calibrates", "label").distinct().collect()}
    if len(seen) < 4:
        return model
    trees = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=12, maxDepth=3, stepSize=0.3, seed=seed)
    model.trees = trees.fit(rows.where("NOT calibrates").coalesce(4))
    held = model._raw(rows.where("calibrates"), "vector", "raw")
    model.calibration = IsotonicRegression(featuresCol="raw", labelCol="label").fit(held.coalesce(4))
    return model


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", limit: float = 0.5) -> DataFrame:
    """``docs`` without those whose score reaches ``limit``, columns unchanged."""
    name = unused_name(docs, "toxicity_score")
    return model.score(docs, text_col, name).where(F.col(name) < limit).drop(name)
