"""Held-out accuracy on the documents, and odd texts."""

from __future__ import annotations

from pyspark.sql import functions as F

from callcost.llm import language


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = language.document_language(spark, f"{data_root}/sf0.01").join(docs, "doc_id")
    right, n = found.where("held_out and lang is not null").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 250 and right > 0.97
    assert language.in_known_language(docs).count() > 0.97 * docs.count()


def test_short_clean_texts_stay_and_other_languages_go(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    # Made up for the test, in the manner of the documents.
    short = ["Ereaea.", "The esingor.", "Re.", "A.", "A.\nAll rights reserved.", "Die tz.", "Avec."]
    foreign = ["Съешь ещё этих мягких французских булок", "これは日本語の文章です。", "Η γλώσσα είναι ελληνική", "Привет", "今日"]
    more = spark.createDataFrame([(-1 - i, t, None) for i, t in enumerate(short + foreign)], docs.schema)
    kept = {r.doc_id for r in language.in_known_language(docs.unionByName(more)).select("doc_id").collect()}
    assert {i for i in kept if i < 0} == {-1 - i for i in range(len(short))}
    clean = {r.doc_id for r in docs.where("lang is not null and length(text) < 100").collect()}
    assert clean and clean <= kept


def test_odd_texts(spark):
    rows = [(i, t, lang, "x") for i, (t, lang) in enumerate(
        [("the cat and the dog", "en"), ("der hund und die katze", "de")] * 20
        + [(None, "en"), ("", "de"), ("123 ?!", "en"), ("the dog", None), ("und die katze " * 50_000, None)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    got = {r.doc_id: r._language for r in language.with_language(docs).collect()}
    assert [got[i].lang for i in range(40, 45)] == ["und", "und", "und", "en", "de"]
    assert all(0 <= r.score <= 1 for r in got.values()) and got[40].score == 0
    kept = language.in_known_language(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {*range(40), 43, 44}


def test_without_labels_everything_is_unknown(spark):
    docs = spark.createDataFrame([(1, "the cat", None)], "doc_id long, text string, lang string")
    assert [r._language.lang for r in language.with_language(docs).collect()] == ["und"]
    assert language.with_language(docs.limit(0)).count() == 0
