import random

import pytest
from pyspark.sql import functions as F

from deskpulse.llm.periodic_runs import find_runs, summarize_runs


def all_runs(words):
    """Every run by its definition: each period is tried at each place."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i - start >= q and i - start + q >= 12:
                    found.setdefault((start, i - start + q), q)
                start = i + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def made_up_texts():
    """Random words with planted repetitions of many periods, few different words and many."""
    draw = random.Random(3)
    texts = []
    for size in [0, 1, 5, 11, 12, 13, 24, 40, 100, 300, 700]:
        for letters in [1, 2, 3, 30]:
            words = [f"w{draw.randrange(letters)}" for _ in range(size)]
            for _ in range(draw.randrange(4)):
                at, q = draw.randrange(size + 1), draw.randint(1, size // 3 + 1)
                times = draw.randint(2, 5)
                group = words[at : at + q]
                words[at : at + q] = (group * times)[: q * times - draw.randrange(q)]
            texts.append(" ".join(words))
    return texts


def test_runs_equal_a_search_of_every_period_at_every_place(make_docs):
    texts = made_up_texts()
    got = {r.doc_id: r for r in find_runs(make_docs(*enumerate(texts))).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = text.split()
        expected = all_runs(words)
        assert [tuple(r) for r in got[i].runs] == expected, i
        dropped = {w for start, length, q in expected for w in range(start + q, start + length)}
        assert got[i].collapsed == " ".join(w for at, w in enumerate(words) if at not in dropped)


@pytest.mark.parametrize("period", [1, 7, 8, 1_000, 33_000])
def test_very_long_text_is_one_run(make_docs, period):
    words = [f"w{i % period}" for i in range(100_000)]
    row = find_runs(make_docs((1, "\n".join(["start", *words, "end"])))).first()
    assert [tuple(r) for r in row.runs] == [(1, 100_000, period)]
    assert row.collapsed == " ".join(["start", *words[:period], "end"])


def test_missing_repeated_and_clashing_input(make_docs):
    again = "la " * 12
    docs = make_docs((1, again), (1, again), (None, again), (None, None), (2, ""), (2, "la la " * 11))
    docs = docs.withColumns({"key": F.lit(1), "runs": F.lit(2), "period": F.lit(3)})
    got = find_runs(docs).collect()
    assert sorted((r.doc_id or 0, len(r.runs), r.collapsed) for r in got) == [
        (0, 0, ""), (0, 1, "la"), (1, 1, "la"), (1, 1, "la"), (2, 0, ""), (2, 0, ("la la " * 11).strip()),
    ]
    assert find_runs(docs.limit(0)).count() == 0


def test_summary_names_the_longest_run(make_docs):
    text = "x y " * 10 + "- " + "a " * 20 + "+ " + "b " * 5
    row = summarize_runs(make_docs((1, text), (2, "none"))).where("doc_id = 1").first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (2, 0, 20, 2, 10_000)
    row = summarize_runs(make_docs((2, "none"))).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (0, None, None, None, None)
