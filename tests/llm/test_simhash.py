import random

import pytest
import xxhash

from deskpulse.llm.components import smallest_reachable
from deskpulse.llm.simhash import close_pairs, drop_near_copies, fingerprint, near_copy_groups


def bit_by_bit(text):
    words = "".join(c.lower() if c.isascii() else c for c in text).translate(dict.fromkeys(range(9, 14), " ")).split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_matches_its_definition():
    for text in ["", "  \n", "One", "one TWO", "Ä b c D\x0be f g", "a b c " * 40, "é " * 5]:
        assert fingerprint(text.encode()) == bit_by_bit(text)
    assert fingerprint(None) == 0


def test_all_pairs_within_three_bits_are_found(spark):
    pick = random.Random(5)
    seeds = [pick.getrandbits(64) for _ in range(40)]
    near = [s ^ sum(1 << b for b in pick.sample(range(64), n)) for s in seeds for n in (1, 2, 3, 4, 5)]
    values = list({*seeds, *near, 0, 7, (1 << 64) - 1})
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    expected = {
        (min(a, b), max(a, b)) for i, a in enumerate(signed) for b in signed[:i] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3
    }
    got = close_pairs(spark.createDataFrame([(v,) for v in [*signed, None, signed[0]]], "p long"))
    assert {tuple(r) for r in got.collect()} == expected
    assert len(expected) > 100
    with pytest.raises(ValueError):
        close_pairs(got.select("left"), 4)


def test_components_match_union_find(spark):
    pick = random.Random(2)
    links = [(i, i + 1) for i in range(100, 160)] + [(pick.randrange(90), pick.randrange(90)) for _ in range(60)]
    parent = {n: n for link in links for n in link}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    got = smallest_reachable(spark.createDataFrame([*links, (None, 3), (5, 5)], "a long, b long"))
    assert {tuple(r) for r in got.collect()} == {(n, find(n)) for n in parent if find(n) != n}
    assert smallest_reachable(got.limit(0)).count() == 0


def test_groups_chain_and_one_document_stays(make_docs):
    base = " ".join(f"w{i}" for i in range(4000))
    rows = [(4, base), (2, base.upper().lower() + " end"), (9, base), (1, "something else entirely here"), (7, ""), (6, None), (None, base)]
    docs = make_docs(*rows)
    groups = {r.doc_id: r.component_id for r in near_copy_groups(docs).collect()}
    assert groups == {4: 2, 2: 2, 9: 2, 1: 1, 7: 6, 6: 6, None: 2}
    left = drop_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [1, 2, 6]
    assert near_copy_groups(docs.limit(0)).count() == 0


def test_rows_that_repeat_an_id_are_told_apart(make_docs):
    left = drop_near_copies(make_docs((1, "a b c"), (5, "a b c"), (5, "other words here"), (5, "other words here"), (None, "alone")))
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == [(0, "alone"), (1, "a b c"), (5, "other words here")]
