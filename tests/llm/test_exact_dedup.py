import hashlib
import re

from pyspark.sql import functions as F

from deskpulse.llm import exact_dedup
from deskpulse.llm.exact_dedup import drop_copies, find_copies
from deskpulse.llm.jobs import exact_copies


def test_equal_texts_share_the_smallest_id(make_docs):
    long = "word " * 30_000
    rows = [
        (5, "a  b"), (3, "a\tb"), (9, "a b "), (4, None), (7, ""), (2, "x" * 200 + "1"), (1, "x" * 200 + "2"),
        (11, long), (10, long.replace(" ", "\n")), (12, "a b"), (13, "a b"),
    ]
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in find_copies(make_docs(*rows)).collect()}
    by_text = {}
    for doc_id, text in rows:
        by_text.setdefault(re.sub("[ \t-\r]+", " ", text or ""), []).append(doc_id)
    assert got == {d: (min(ids), len(ids), d == min(ids)) for ids in by_text.values() for d in ids}


def test_repeated_rows_and_missing_ids(make_docs):
    docs = make_docs((1, "a"), (1, "a"), (2, "a"), (None, "a"), (None, "b"), (None, "b"), (5, "a"), (5, "a unique text"))
    got = find_copies(docs).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in got) == [
        (0, 0, 2, False), (0, 0, 2, True), (0, 1, 5, False), (1, 1, 5, False), (1, 1, 5, True), (2, 1, 5, False),
        (5, 1, 5, False), (5, 5, 1, True),
    ]
    left = drop_copies(docs).collect()
    assert sorted((r.doc_id or 0, r.text) for r in left) == [(0, "b"), (1, "a"), (5, "a unique text")]


def test_large_groups_are_spread_and_stay_whole(make_docs, monkeypatch):
    monkeypatch.setattr(exact_dedup, "LARGE_GROUP", 5)
    docs = make_docs(*[(i, "hot" if i % 3 else f"pair {i // 6}") for i in range(600)])
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in find_copies(docs).collect()}
    pairs = {i: (i - i % 6, 2, i % 6 == 0) for i in range(0, 600, 3)}
    assert got == pairs | {i: (1, 400, i == 1) for i in range(600) if i % 3}


def test_each_stored_row_has_its_own_digest(spark, make_docs, scratch):
    rows = [(1, "a"), (1, "b"), (2, "a  c"), (None, "d"), (None, None)]
    make_docs(*rows).write.parquet(f"{scratch}/documents.parquet")
    got = [(r.doc_id or 0, r.text_sha256) for r in exact_copies(spark, scratch).collect()]
    digests = [(i or 0, hashlib.sha256((t or "").replace("  ", " ").encode()).hexdigest()) for i, t in rows]
    assert sorted(got) == sorted(digests)


def test_dropping_keeps_columns_and_clashing_names(make_docs):
    docs = make_docs((1, "a"), (2, "a"), (3, "b"), (None, "a"))
    docs = docs.withColumns({"dropped_id": F.lit(1), "keep_id": F.lit(2), "length": F.lit(3)})
    left = drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [1, 3]


def test_empty_table(make_docs):
    assert find_copies(make_docs((1, "a")).limit(0)).count() == 0
