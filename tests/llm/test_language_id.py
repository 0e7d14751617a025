import random

from pyspark.sql import functions as F

from deskpulse.llm.jobs import document_languages
from deskpulse.llm.language_id import fit_language_model

#: Made-up languages that share some letters.
SYLLABLES = {"aa": "the ing er on".split(), "bb": "sch ung en er".split(), "cc": "ción los que on".split()}


def made_up_texts(n, seed):
    pick = random.Random(seed)
    for i in range(n):
        lang = pick.choice(list(SYLLABLES))
        yield i, " ".join("".join(pick.choices(SYLLABLES[lang], k=2)) for _ in range(pick.randint(3, 40))), lang


def test_held_out_texts_are_recognised(make_docs):
    model = fit_language_model(make_docs(*made_up_texts(300, 1), (900, "no language"), (901, None, "aa")))
    assert model.languages == ["aa", "bb", "cc"]
    tested = make_docs(*made_up_texts(200, 2)).select("lang", model.predict(F.col("text")).alias("found")).collect()
    assert sum(r.lang == r.found.lang for r in tested) >= 196
    assert all(0 <= r.found.score <= 1 for r in tested)


def test_rows_without_ids_teach(make_docs):
    docs = make_docs(*[(None, text, lang) for _, text, lang in made_up_texts(600, 4)])
    tested = make_docs(*made_up_texts(100, 5))
    for seed in range(3):
        model = fit_language_model(docs, rows_per_language=50, seed=seed)
        found = tested.select("lang", model.predict(F.col("text")).alias("found")).collect()
        assert sum(r.lang == r.found.lang for r in found) >= 90


def test_texts_without_letters_are_undetermined(make_docs):
    docs = make_docs((1, None), (2, ""), (3, "12 -- 3"), (4, "the ing " * 20_000), (5, "5² ½"))
    model = fit_language_model(make_docs(*made_up_texts(60, 3)))
    got = {r.doc_id: r.found.lang for r in docs.select("doc_id", model.predict(F.col("text")).alias("found")).collect()}
    assert got == {1: "und", 2: "und", 3: "und", 4: "aa", 5: "und"}
    untaught = fit_language_model(docs)
    assert {r[0] for r in docs.select(untaught.predict(F.col("text")).alias("f")).select("f.lang").collect()} == {"und"}


def test_stored_documents(spark, sf0_01):
    found = document_languages(spark, sf0_01).where("held_out")
    docs = spark.read.parquet(f"{sf0_01}/documents.parquet").select("doc_id", "lang")
    right = found.join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95
