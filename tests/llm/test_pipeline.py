from collections import Counter

import pytest

import corpus_pipeline
from deskpulse.llm.jobs import read_table


def test_stages_keep_columns_and_end_in_tokens(spark, sf0_01):
    docs = read_table(spark, sf0_01, "documents")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, sf0_01)
        assert left.columns == docs.columns
    tokens = corpus_pipeline.run(spark, sf0_01)
    assert tokens.count() == left.count()
    assert tokens.where("n_tokens < 2").count() == 0


STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture()
def corpus(spark, make_docs, scratch):
    """Made-up documents and labels; insults stand for toxic texts."""
    clean = "the report about the harbour describes ships number {} and {} and their cargo in plain words"
    rows = [(i, clean.format(i, i * 7), "en", "ab"[i % 2]) for i in range(300)]
    rows += [(1_000 + i, f"you are a stupid idiot {i}, shut up you worthless moron!!!", "en", "a") for i in range(60)]
    labels = spark.createDataFrame([(r[0], 1, int(r[0] >= 1_000)) for r in rows], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    return scratch, rows


def test_toxicity_stage_removes_insults_only(spark, make_docs, corpus):
    folder, rows = corpus
    left = {r.doc_id for r in STAGES["toxicity"](spark, make_docs(*rows), folder).collect()}
    assert left == set(range(300))


def test_copy_stages_keep_one_of_each(spark, make_docs, scratch):
    long = " ".join(f"w{i}" for i in range(4_000))
    docs = make_docs((3, long), (2, long.replace(" ", "\n")), (1, long + " end"), (4, None), (5, ""), (6, "else"))
    left = STAGES["exact_dedup"](spark, docs, scratch)
    assert sorted(r.doc_id for r in left.collect()) == [1, 2, 4, 6]
    assert sorted(r.doc_id for r in STAGES["near_dedup"](spark, left, scratch).collect()) == [1, 4, 6]


def test_mix_stage_repeats_the_heavier_source(spark, make_docs, scratch):
    docs = make_docs(*[(i, "one two three", "en", "ab"[i % 2]) for i in range(400)])
    times = Counter(r.source for r in STAGES["source_mix"](spark, docs, scratch).collect())
    assert times == {"a": 400, "b": 200}


def test_empty_and_odd_tables(spark, odd, make_docs, scratch):
    assert corpus_pipeline.run(spark, odd).count() > 100
    make_docs((1, "a", "en", "a")).limit(0).write.parquet(f"{scratch}/documents.parquet")
    spark.read.parquet(f"{odd}/labels.parquet").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_broken_run_goes_on_after_its_last_finished_stage(spark, sf0_001, scratch, monkeypatch):
    ran = []

    def stage(name, breaks=False):
        def run(spark, docs, folder):
            ran.append(name)
            if breaks and ran.count(name) == 1:
                raise RuntimeError("lost")
            return docs.limit(docs.count() - 1)

        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("one"), stage("two", breaks=True)])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, sf0_001, f"{scratch}/run")
    assert corpus_pipeline.run(spark, sf0_001, f"{scratch}/run").count() == 198
    assert ran == ["one", "two", "two"]
