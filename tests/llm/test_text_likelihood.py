import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from deskpulse.llm.gated_model import Adam, GatedModel
from deskpulse.llm.text_likelihood import text_likelihoods


def two_languages(texts, seed=4):
    """Made-up texts, each in one of two languages that share no word."""
    draw = random.Random(seed)
    return [" ".join(f"{'ab'[i % 2]}{int(draw.paretovariate(1))}" for _ in range(draw.randrange(5, 60))) for i in range(texts)]


def base_scores(rows, learns):
    counts = Counter()
    for doc_id, text in rows:
        if learns(doc_id):
            counts.update([*(text or "").lower().split(), "\n"])
    total, different = sum(counts.values()), len(counts)
    found = {}
    for doc_id, text in rows:
        words = [*(text or "").lower().split(), "\n"]
        score = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (different + 1))) for w in words)
        found[doc_id] = (len(words), sum(counts[w] > 0 for w in words), total, pytest.approx(score, abs=1e-6))
    return found


def test_scores_of_unseen_texts(make_docs):
    rows = [*enumerate(two_languages(600)), (1_001, None), (1_002, ""), (1_003, "never seen Words"), (1_004, "\n A1 a1\t")]
    got = {r.doc_id: r for r in text_likelihoods(make_docs(*rows), F.col("doc_id") % 5 != 0).collect()}
    expected = base_scores(rows, lambda i: i % 5 != 0)
    assert {i: (r.n_tokens, r.n_known, r.train_tokens, r.base_score) for i, r in got.items()} == expected
    unseen = [got[i] for i in range(0, 600, 5)]
    assert sum(r.score for r in unseen) > 0.95 * sum(r.base_score for r in unseen)
    assert all(math.isfinite(r.score) and r.score < 0 for r in got.values())


def test_missing_and_repeated_rows(make_docs):
    docs = make_docs((1, "a b"), (1, "a b"), (None, "a b"), (None, None)).withColumns({"row": F.lit(1), "word": F.lit("x")})
    got = text_likelihoods(docs, F.lit(True)).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens) for r in got) == [(0, 1, 1, 10), (0, 3, 3, 10), (1, 3, 3, 10), (1, 3, 3, 10)]
    assert text_likelihoods(docs.limit(0), F.lit(True)).count() == 0
    nothing_learned = text_likelihoods(docs, F.lit(False)).collect()
    assert {(r.n_known, r.train_tokens) for r in nothing_learned} == {(0, 0)}


def small_model(seed=2):
    model = GatedModel(70, 3, 4)
    model.start(np.arange(70) + 1.0, np.ones(3), seed)
    model.weights *= 3
    draw = np.random.default_rng(seed)
    return model, [draw.integers(0, model.words + 3, n) for n in (5, 0, 9, 3)]


def test_gradients_equal_differences():
    model, texts = small_model()
    slopes = []

    class Keep(Adam):
        def update(self, weights, slope):
            slopes.append(slope.copy())

    model.learn(texts, 0, Keep(len(model.weights), 0))
    tokens = sum(len(t) + 1 for t in texts)
    for i in np.argsort(-np.abs(slopes[0]))[:200:10]:
        kept, step = model.weights[i], 1e-2
        model.weights[i] = kept + step
        up = model.log_probabilities(texts, 0).sum()
        model.weights[i] = kept - step
        down = model.log_probabilities(texts, 0).sum()
        model.weights[i] = kept
        assert slopes[0][i] == pytest.approx((down - up) / (2 * step * tokens), rel=0.03, abs=1e-4)


def test_state_goes_on_through_windows_and_packing():
    model, texts = small_model()
    long = np.arange(500) % 60
    alone = [model.log_probabilities([t], 0)[0] for t in [*texts, long]]
    assert model.log_probabilities([*texts, long], 0) == pytest.approx(alone, rel=1e-4)
    halves = model.log_probabilities([long[:250], long[250:]], 0).sum()
    assert abs(halves - alone[-1]) > 0.01


def test_probabilities_of_all_next_tokens_sum_to_one():
    model, _ = small_model()
    start = np.array([4, 7])
    ends = model.log_probabilities([start], 0)[0] - model.log_probabilities([start[:0]], 0)[0]
    assert math.isfinite(ends)
    state, tokens = np.zeros((1, 4), dtype=np.float32), np.arange(model.words + 3)
    states = np.repeat(model._steps(np.array([[4]]), np.array([[True]]), state, None)[0], len(tokens), axis=0)
    assert np.exp(model._outputs(states, tokens, None)[0]).sum() == pytest.approx(1, abs=1e-4)
