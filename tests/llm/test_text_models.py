"""Language and quality models on held-out rows, and on odd ones."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tablecraft.llm.common import bounded_sample, held_out, running_total
from tablecraft.llm.language import document_languages, language, learn_languages
from tablecraft.llm.quality import document_quality, learn_quality, quality_score
from tablecraft.sources.tables import table_path

ODD = [(1, None), (2, ""), (3, " 12 ?!"), (4, "a"), (5, "the " * 100_000), (None, "the end of the day"), (4, "a")]


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(table_path(sf001, "documents")).select("doc_id", "lang")
    found = document_languages(spark, sf001).join(docs, "doc_id").where("held_out and lang is not null")
    right, total = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 100 and right >= 0.97 * total


def test_far_and_letterless_texts_are_rejected(spark):
    rng = random.Random(1)
    made_up = {"aa": "the of and ing er tion", "bb": "der die und ung ver ein"}
    rows = [(i, " ".join(rng.choices(words.split(), k=30)), lang) for i, (lang, words) in enumerate(made_up.items()) for _ in range(40)]
    rows += [(None, None, "aa"), (1, "x", None)]
    model = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([*ODD, (6, "жизнь идёт своим чередом"), (7, "und die ver der")], "doc_id long, text string")
    found = {r["doc_id"]: r["l"] for r in asked.select("doc_id", language("text", model).alias("l")).collect()}
    assert [found[i]["lang"] for i in (1, 2, 3)] == ["und"] * 3 and not found[3]["accepted"]
    assert found[7]["lang"] == "bb" and found[7]["accepted"] and found[5]["lang"] == "aa"
    assert found[6]["lang"] in made_up and not found[6]["accepted"]
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_unknown_languages_are_rejected_at_any_length(spark, sf001):
    docs = spark.read.parquet(table_path(sf001, "documents")).where("lang is not null and length(text) > 500")
    model = learn_languages(docs.where(~held_out("doc_id")))
    rng = random.Random(5)
    # random letters that stand for languages without labelled texts
    alphabets = [[chr(i) for i in range(a, b)] for a, b in ((0x430, 0x450), (0x4E00, 0x5600), (0x3B1, 0x3C9), (0x61, 0x7B))]
    word = lambda letters: "".join(rng.choices(letters, k=rng.randint(2, 9)))
    for words in (5, 20, 200, 1000, 5000):
        found = model.predict([" ".join(word(a) for _ in range(words)) for a in alphabets]).to_pylist()
        assert not any(f["accepted"] for f in found[:3 if words < 20 else 4]), (words, found)
    known = [r["text"].split() for r in docs.where(held_out("doc_id")).orderBy("doc_id").limit(100).collect()]
    for words in (5, 20, 80):
        accepted = [f["accepted"] for f in model.predict([" ".join(t[:words]) for t in known]).to_pylist()]
        assert sum(accepted) >= 0.97 * len(known), words


def test_languages_are_learned_from_rows_without_or_with_repeated_ids(spark):
    rng = random.Random(2)
    made_up = {"aa": "the of and ing er tion", "bb": "der die und ung ver ein"}
    rows = [(None if lang == "aa" else 7, " ".join(rng.choices(words.split(), k=30)), lang) for lang, words in made_up.items() for _ in range(40)]
    rows += [(8, "ein ein", "bb")] * 2000
    model = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample=20)
    found = model.predict(["the of the and tion", "und die ver der"]).to_pylist()
    assert [(f["lang"], f["accepted"]) for f in found] == [("aa", True), ("bb", True)]


def test_quality_of_held_out_documents(spark, sf001):
    labels = spark.read.parquet(table_path(sf001, "labels"))
    rows = document_quality(spark, sf001).join(labels, "doc_id").where("held_out").select("predicted", "quality").collect()
    good = [p for p, q in rows if q == 1]
    assert len(rows) > 50 and sum(p == q for p, q in rows) >= 0.93 * len(rows) and sum(good) >= 0.98 * len(good)


def test_models_without_rows(spark):
    asked = spark.createDataFrame(ODD, "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, text string, lang string, quality int")
    model = learn_languages(none)
    assert {r[0]["lang"] for r in asked.select(language("text", model)).collect()} == {"und"}
    scores = asked.select(quality_score("text", learn_quality(none, none))).collect()
    assert len(scores) == len(ODD) and all(r[0] == 0.5 for r in scores)
    assert none.select(language("text", model)).count() == 0


def test_sample_and_running_total(spark):
    rows = spark.range(20_000).select(F.col("id").alias("k"), F.when(F.col("id") < 50, "rare").otherwise("common").alias("s"))
    counts = dict(bounded_sample(rows, "k", 1000, "s").groupBy("s").count().collect())
    assert counts == {"rare": 50, "common": 1000}
    totals = running_total(rows, ["s", "k"], F.lit(2)).orderBy("s", "k").select("before").collect()
    assert [r[0] for r in totals] == list(range(0, 40_000, 2))


def test_held_out_share(spark):
    share = spark.range(5000).agg(F.avg(held_out("id").cast("int"))).first()[0]
    assert 0.17 < share < 0.23
