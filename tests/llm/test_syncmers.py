import hashlib
import random

import numpy as np

from deskpulse.llm import successors
from deskpulse.llm.jobs import _fingerprint_rows
from deskpulse.llm.successors import map_with_next
from deskpulse.llm.syncmers import KMER, SMER, _mixed, _runs, anchors, likeness, syncmer_fingerprint, to_text


def prose(seed, n=300):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdeéilnorst", k=pick.randint(2, 9))) for _ in range(n))


def one_by_one(text):
    """Closed syncmers by looking at every run of characters alone."""
    found = []
    for i in range(len(text) - KMER + 1):
        run = text[i : i + KMER]
        inner = [
            int(_mixed(_runs(np.array([ord(c) + 1 for c in run[j : j + SMER]], dtype=np.uint64), 1, SMER))[0])
            for j in range(KMER - SMER + 1)
        ]
        if min(inner) in (inner[0], inner[-1]):
            found.append(run)
    return found


def test_anchors_are_the_closed_syncmers():
    text = prose(1, 60)
    runs = one_by_one(text)
    assert len(anchors(text)) == len(runs)
    assert [int(anchors(r)[0]) for r in runs] == anchors(text).tolist()


def test_shared_passages_have_shared_anchors():
    one, other = prose(1), prose(2)
    assert likeness(anchors(one), anchors(one)) == 1
    assert likeness(anchors(one), anchors(other)) < 0.05
    assert likeness(anchors(one), anchors("intro " + one)) > 0.98
    assert likeness(anchors(one), anchors(one[len(one) // 2 :] + one[: len(one) // 2])) < 0.55
    assert likeness(anchors(""), anchors("")) == 1
    assert likeness(anchors(""), anchors(one)) == 0
    assert likeness(anchors("was " * 900), anchors("was " * 1000)) > 0.9


def test_next_document_in_id_order(spark, make_docs):
    texts = {i * 7: prose(i, 20) for i in range(500)} | {3: None, 4: ""}
    docs = make_docs(*texts.items()).repartition(5)
    schema = "id long, n long, edited string, f string, g string, near_edited double, near_next double"
    rows = map_with_next(docs, _fingerprint_rows, schema, block_rows=30).collect()
    order = sorted(texts)
    assert sorted(r.id for r in rows) == order
    following = dict(zip(order, order[1:] + order[:1], strict=True))
    for r in rows:
        text, after = texts[r.id] or "", texts[following[r.id]] or ""
        cut = len(text) // 4
        assert r.edited == hashlib.sha256((text[: len(text) - cut] + after[:cut]).encode()).hexdigest()
        assert r.f == to_text(anchors(text))


def test_large_ids_keep_every_document(spark, make_docs):
    ids = [(1 << 62) + 7_919 * i for i in range(300)] + [(1 << 63) - 1]
    docs = make_docs(*[(i, str(i)) for i in ids])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = map_with_next(docs, list, "id long, text string, after string", block_rows=30).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted((r.id, r.after) for r in rows) == list(zip(ids, map(str, ids[1:] + ids[:1]), strict=True))


def test_single_and_no_documents(make_docs):
    schema = "id long, text string, after string"
    assert [tuple(r) for r in map_with_next(make_docs((5, "a")), list, schema).collect()] == [(5, "a", "a")]
    assert map_with_next(make_docs((5, "a")).limit(0), list, schema).count() == 0
    twice = map_with_next(make_docs((5, "b"), (5, "a"), (6, "c")), list, schema).collect()
    assert sorted(tuple(r) for r in twice) == [(5, "a", "b"), (5, "b", "c"), (6, "c", "a")]
    unplaced = map_with_next(make_docs((5, "b"), (None, "a"), (None, None)), list, schema).collect()
    assert sorted((r.id or 0, r.text, r.after) for r in unplaced) == [(0, "", ""), (0, "a", "a"), (5, "b", "b")]


def test_block_number_is_bounded(make_docs, monkeypatch):
    monkeypatch.setattr(successors, "MOST_BLOCKS", 3)
    rows = map_with_next(make_docs(*[(i, str(i)) for i in range(200)]), list, "id long, text string, after string", block_rows=2)
    assert sorted((r.id, r.after) for r in rows.collect()) == [(i, str((i + 1) % 200)) for i in range(200)]


def common_in_order(one, other):
    """Longest common subsequence by the table of all prefixes."""
    best = [0] * (len(other) + 1)
    for a in one:
        before = 0
        for j, b in enumerate(other):
            before, best[j + 1] = best[j + 1], before + 1 if a == b else max(best[j], best[j + 1])
    return best[-1]


def test_likeness_equals_brute_force_on_repeated_anchors():
    pick = np.random.default_rng(4)
    pairs = [([1, 2, 7], [2, 1, 2, 9])] + [
        (pick.integers(0, kinds, pick.integers(1, 60)), pick.integers(0, kinds, pick.integers(1, 60)))
        for kinds in (1, 2, 5, 40)
        for _ in range(50)
    ]
    for one, other in pairs:
        one, other = np.array(one, dtype=np.uint64), np.array(other, dtype=np.uint64)
        assert likeness(one, other) == 2 * common_in_order(one.tolist(), other.tolist()) / (len(one) + len(other))


def test_fingerprint_is_much_shorter_than_the_text():
    text = prose(5, 3_000)
    assert len(to_text(anchors(text))) < 0.5 * len(text)


def test_fingerprint_column(make_docs):
    got = make_docs((1, "some text of a few words"), (2, None)).select(syncmer_fingerprint("text").alias("f")).collect()
    assert [r.f for r in got] == [to_text(anchors("some text of a few words")), ""]
