"""Stages of the corpus pipeline on small invented documents."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string"


def test_languages_are_optional_and_long_texts_teach_them(spark):
    texts = {1: "some plain words", 2: None, 3: "12 + 7", 4: "слова", 5: ""}
    unlabelled = spark.createDataFrame([(i, t, None) for i, t in texts.items()], SCHEMA)
    assert {r.doc_id for r in corpus_pipeline.identify_languages(spark, unlabelled, "").collect()} == {1, 4}
    long = spark.createDataFrame([(1, "the old house " * 2000, "en"), (2, "das alte Haus " * 2000, "de"), (3, "!", None)], SCHEMA)
    assert {r.doc_id for r in corpus_pipeline.identify_languages(spark, long, "").collect()} == {1, 2}


def test_languages_are_filled_in_and_unknown_ones_dropped(spark):
    learned = [(1, "the old house " * 50, "en"), (2, "das alte Haus " * 50, "de"), (3, "una casa vieja " * 50, "es")]
    docs = spark.createDataFrame([*learned, (4, "the house", None), (5, "слова и дела " * 20, None), (5, "das Haus", None)], SCHEMA)
    found = corpus_pipeline.identify_languages(spark, docs, "")
    assert found.columns == docs.columns
    assert {(r.doc_id, r.lang) for r in found.collect()} == {(1, "en"), (2, "de"), (3, "es"), (4, "en"), (5, "de")}


def test_rows_are_dropped_one_by_one_whatever_their_id(spark, tmp_path):
    item = "which river runs through the old town and then on to the sea"
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    copied = "some longer words that stand here twice for no reason at all"
    rows = [(1, copied, "en"), (1, copied, "en"), (2, None, "en"), (2, "a clean text of its own", "en"), (None, item, "en"), (None, copied, "en")]
    docs = spark.createDataFrame(rows, SCHEMA)
    for stage in (corpus_pipeline.identify_languages, corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_benchmark_leaks):
        docs = stage(spark, docs, str(tmp_path))
    assert docs.columns == ["doc_id", "text", "lang"]
    assert sorted(r.text for r in docs.collect()) == ["a clean text of its own", copied]


def test_every_text_is_judged_once(spark):
    docs = spark.createDataFrame([(1, "the old house " * 50, "en"), (2, "das alte Haus " * 50, "de")], SCHEMA)
    plan = corpus_pipeline.identify_languages(spark, docs, "")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
