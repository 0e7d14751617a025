import random

import numpy as np
import pyarrow as pa
import pytest

from deskpulse.llm import mixing
from deskpulse.llm.mixing import _round_in_pairs, mix_sources, source_targets, take_mix


def reshared(sizes, weights, total, most):
    """Targets found by filling sources one after the other."""
    left, open_sources, targets = total, dict(weights), {}
    while open_sources:
        share = {s: left * w / sum(open_sources.values()) for s, w in open_sources.items()}
        full = [s for s in open_sources if share[s] >= most * sizes[s]]
        if not full:
            return targets | share
        for s in full:
            targets[s] = most * sizes[s]
            left -= targets[s]
            del open_sources[s]
    return targets


@pytest.mark.parametrize("seed", range(4))
def test_targets_equal_repeated_resharing(spark, seed):
    pick = random.Random(seed)
    sizes = {f"s{i}": pick.choice([0, 5, 100, 10_000]) * pick.randint(1, 9) for i in range(7)} | {None: 300}
    order = sorted((s for s in sizes if s is not None)) + [None]
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"))
    expected = reshared(sizes, weights, 1.5 * sum(sizes.values()), 2)
    assert {r.source: r.target for r in got.collect()} == pytest.approx(expected)


def mixed_docs(make_docs, n=3000):
    pick = random.Random(8)
    return make_docs(
        *[(i, "w " * int(pick.paretovariate(0.9) * 20 % 9000), None, pick.choice(["a", "a", "a", "a", "b", None])) for i in range(n)],
        (n, None, None, "a"), (n + 1, "", None, "c"),
    )


def test_words_taken_come_near_the_targets(make_docs, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP_ROWS", 40)  # several levels of groups
    docs = mixed_docs(make_docs)
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count()
    for source in ("a", "b", None, "c"):
        own = [r for r in rows if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.005, abs=1)
        assert {r.copies for r in own if r.size} <= {int(own[0].target / max(1, own[0].source_size)) + d for d in (0, 1)}
        assert all(r.taken == r.copies * r.size <= 2 * r.size for r in own)
    again = mix_sources(docs.repartition(5)).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


@pytest.mark.parametrize("share", [0.3, 0.7])
def test_a_document_is_taken_at_its_share_whatever_its_size(share):
    pick = np.random.default_rng(3)
    sizes = np.sort(pick.integers(128, 256, 100))
    taken = np.zeros(100)
    times = 3_000
    for _ in range(times):
        draws, coins = pick.random((2, 100))
        table = pa.table({"row": range(100), "size": sizes, "share": [share] * 100, "draw": draws, "coin": coins})
        rounded = _round_in_pairs(table)
        taken[rounded["row"].to_numpy()] += rounded["share"].to_numpy()
    fifths = taken.reshape(5, 20).mean(axis=1) / times
    assert fifths == pytest.approx([share] * 5, abs=0.01)


def test_documents_are_repeated_or_left_out(make_docs):
    docs = mixed_docs(make_docs, 200).withColumnRenamed("n_chars", "mix_id")
    copies = {r.doc_id: r.copies for r in mix_sources(docs).collect() if r.copies}
    mix = take_mix(docs)
    assert mix.columns == docs.columns
    assert {r.doc_id: r["count"] for r in mix.groupBy("doc_id").count().collect()} == copies


def test_odd_rows(make_docs):
    rows = mix_sources(make_docs((1, "a b"), (1, "a b"), (None, "c"), (None, None), (2, "d"))).collect()
    assert sorted((r.doc_id or 0, r.size) for r in rows) == [(0, 0), (0, 1), (1, 2), (1, 2), (2, 1)]
    assert mix_sources(make_docs((1, "a")).limit(0)).count() == 0
