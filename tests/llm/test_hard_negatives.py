import math
import random

import numpy as np
import pytest

from deskpulse.llm.hard_negatives import SEGMENTS, mine_hard_negatives, summarize

VECTORS = "vec_id long, embedding array<float>, label int"


def brute_force(rows, every=3, positives=5, negatives=10):
    whole = {
        i: (label, [math.floor(256 * x) for x in v])
        for i, v, label in rows
        if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    found = []
    for anchor in (i for i in whole if i % every == 0):
        label, own = whole[anchor]
        scores = sorted((-sum(x * y for x, y in zip(own, v)), i) for i, (_, v) in whole.items() if i != anchor)
        for minus, positive in [s for s in scores if whole[s[1]][0] == label][:positives]:
            hard = [(-m, i) for m, i in scores if whole[i][0] != label and -30 * minus <= -100 * m <= -90 * minus]
            found += [(anchor, positive, n + 1, i, -minus, s) for n, (s, i) in enumerate(hard[:negatives])]
    return sorted(found)


def some_vectors(count, dims=20, labels=3):
    draw = random.Random(5)
    rows = [
        (i, [float(np.float32(draw.gauss(i % labels == d % labels, 0.4))) for d in range(dims)], draw.randrange(labels))
        for i in range(count)
    ]
    # A common vector, so that many scores tie.
    return [(i, rows[1][1], label) if i % 4 == 1 else (i, v, label) for i, v, label in rows]


@pytest.mark.parametrize("block", [7, 1_000])
def test_equals_scoring_all_pairs(spark, block):
    rows = some_vectors(160)
    rows += [(300, None, 1), (303, [1.0, None], 1), (306, [float("nan")], 1), (309, [float("inf")], 1), (312, rows[0][1], None)]
    got = mine_hard_negatives(spark.createDataFrame(rows, VECTORS), lambda i: i % 3 == 0, block_anchors=block)
    expected = brute_force(rows)
    assert len(expected) > 1_000
    assert sorted(tuple(r) for r in got.collect()) == expected


def test_bounds_hold_the_score():
    vectors = np.random.default_rng(1).normal(0.3, 1, (50, 32)) * 100
    scores = vectors @ vectors.T
    widths = []
    for n in SEGMENTS:
        low, high = summarize(vectors, n).bounds(summarize(vectors, n))
        assert (low <= scores).all() and (scores <= high).all()
        widths.append((high - low).mean())
    assert widths[1] < widths[0]


def test_odd_rows(spark):
    rows = [(0, [1.0, 1.0], 0), (0, [1.0, 1.0], 0), (1, [1.0], 0), (2, [0.5, 0.1], 1), (3, [], 1), (None, [9.0], 1), (4, [1e30], 1)]
    got = mine_hard_negatives(spark.createDataFrame(rows, VECTORS), lambda i: i == 0)
    assert [tuple(r) for r in got.collect()] == [(0, 1, 1, 2, 65536, 39168)]
    assert mine_hard_negatives(spark.createDataFrame([], VECTORS), lambda i: i == 0).count() == 0
    assert mine_hard_negatives(spark.createDataFrame(rows[:1], VECTORS), lambda i: i == 0).count() == 0
