import math
import random
import time
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from deskpulse.llm.perplexity import BITS, discounts, document_perplexity, ngrams

WORDS = "the thing is in there and then their other ring sings on".split()


def prose(seed, n=40):
    pick = random.Random(seed)
    return " ".join(pick.choices(WORDS, k=n))


def kneser_ney(texts):
    """A plain dictionary model: a pair's probability from its count, then from the words before its second word."""
    pairs = Counter(g for t in texts for g in ngrams(t).tolist())
    starts = Counter(g % (1 << BITS) for g in pairs)
    times, followed = Counter(), {}
    for gram, n in pairs.items():
        times[gram % (1 << BITS)] += n
        followed.setdefault(gram >> BITS, []).append(n)
    off_pair, off_word = discounts(Counter(pairs.values())), discounts(Counter(starts.values()))

    def less(n, off):
        return n - off[min(n, 3) - 1]

    known = {w: less(starts[w], off_word) / len(pairs) for w in starts if times[w] > 1}
    unknown = (1 - sum(known.values())) / (len(starts) - len(known) + 1)

    def p(gram):
        below = known.get(gram % (1 << BITS), unknown)
        seen = followed.get(gram >> BITS)
        if not seen:
            return below
        left = 1 - sum(less(n, off_pair) for n in seen if n > 1) / sum(seen)
        return (less(pairs[gram], off_pair) if pairs[gram] > 1 else 0) / sum(seen) + left * below

    return p


def some_text(seed):
    return prose(seed) + f" once{seed}"


def test_perplexity_equals_a_plain_model(make_docs):
    texts = {i: some_text(i) for i in range(40)} | {50: "strange zebra", 51: some_text(99), 52: "é漢🙂", 53: "the the"}
    docs = make_docs(*texts.items())
    trusted = docs.select("doc_id").where("doc_id < 40")
    taught = trusted.where(F.pmod(F.xxhash64("doc_id"), F.lit(5)) > 0).collect()
    p = kneser_ney([texts[r.doc_id] for r in taught])
    for r in document_perplexity(docs, trusted).collect():
        logs = [math.log(p(g)) for g in ngrams(texts[r.doc_id]).tolist()]
        assert r.perplexity == pytest.approx(math.exp(-sum(logs) / len(logs)), rel=1e-4)


@pytest.mark.parametrize("common", [1 << 20, 40, 0])
def test_perplexity_with_common_and_joined_ngrams(spark, make_docs, common):
    texts = {i: prose(i) for i in range(60)} | {100: "x$ %q " * 30, 101: None, 102: "", 103: "t"}
    docs = make_docs(*[(i, t, "en" if i % 2 else None) for i, t in texts.items()])
    rows = {r.doc_id: r for r in document_perplexity(docs, docs.select("doc_id").where("doc_id < 60"), common_values=common).collect()}
    assert set(rows) == set(texts)
    assert not rows[100].good and not rows[101].good and rows[102].perplexity is None
    assert sum(rows[i].good for i in range(60)) >= 57
    baseline = document_perplexity(docs, docs.select("doc_id").where("doc_id < 60")).collect()
    for r in baseline:
        if r.perplexity is None:
            assert rows[r.doc_id].perplexity is None
        else:
            assert math.isfinite(r.perplexity)
            assert rows[r.doc_id].perplexity == pytest.approx(r.perplexity, rel=1e-4)


def test_empty_and_repeated_rows(make_docs):
    docs = make_docs((1, "a b"), (1, "a b"), (None, "a b"))
    assert document_perplexity(docs, docs.select("doc_id")).count() == 3
    assert document_perplexity(docs.limit(0), docs.select("doc_id").limit(0)).count() == 0


def test_known_words_in_a_meaningless_order_are_not_good(make_docs):
    follows = {w: WORDS[(5 * i + 3) % 12 :][:2] or WORDS[:2] for i, w in enumerate(WORDS)}

    def ordered(seed):
        pick = random.Random(seed)
        words = [pick.choice(WORDS)]
        while len(words) < 80:
            words.append(pick.choice(follows[words[-1]]))
        return words

    texts = {i: " ".join(ordered(i)) for i in range(300)}
    for i in range(300, 340):
        words = ordered(i)
        texts[i] = " ".join(words)
        random.Random(i).shuffle(words)
        texts[i + 100] = " ".join(words)
    docs = make_docs(*texts.items())
    good = {r.doc_id: r.good for r in document_perplexity(docs, docs.select("doc_id").where("doc_id < 300")).collect()}
    assert sum(good[i] for i in range(300, 340)) >= 36
    assert sum(good[i] for i in range(400, 440)) <= 2


def test_characters_of_unspaced_scripts_are_words_of_their_own():
    assert len(set(ngrams("".join(map(chr, range(0x4E00, 0x9FFF)))).tolist())) == 0x9FFF - 0x4E00
    assert len(ngrams("one two, 漢字")) == 5


def test_perplexities_are_worked_out_once(make_docs):
    docs = make_docs(*[(i, prose(i)) for i in range(40)])
    files = document_perplexity(docs, docs.select("doc_id")).inputFiles()
    assert any("text-perplexities" in f for f in files)
    assert not any("model-values" in f or "text-scores" in f for f in files)


def test_no_shuffled_rows_stay_on_disk(spark, make_docs):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()

    def shuffled():
        return {f for folder in folders for f in Path(folder).glob("*/shuffle_*.data")}

    before = shuffled()
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    was = spark.conf.get(setting)
    docs = make_docs(*[(i, prose(i)) for i in range(40)])
    found = document_perplexity(docs, docs.select("doc_id"), common_values=0)
    until = time.time() + 20
    while shuffled() - before and time.time() < until:
        time.sleep(0.2)
    assert not shuffled() - before
    assert spark.conf.get(setting) == was
    assert found.count() == found.where("perplexity > 1").count() == 40
