"""Syncmer fingerprints against a plain version, and how they tell texts apart."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from feederflow.llm import fingerprints
from tests.llm.rows import documents, sample_texts


def _hash(spark, values: list[tuple]) -> list[int]:
    table = spark.createDataFrame([(i, *v) for i, v in enumerate(values)], "i int, " + ", ".join(f"c{j} {'string' if isinstance(x, str) else 'bigint'}" for j, x in enumerate(values[0])))
    return [r.h for r in table.select("i", F.xxhash64(*table.columns[1:]).alias("h")).orderBy("i").collect()]


def test_anchors_are_runs_whose_smallest_inner_run_lies_at_an_edge(spark):
    text = sample_texts()[91][:3000]
    words = [h for h in _hash(spark, [(w,) for w in text.split()])]
    pairs = _hash(spark, list(zip(words, words[1:], strict=False)))
    want = [i for i in range(len(words) - 4) if min(pairs[i : i + 4]) in (pairs[i], pairs[i + 3])]
    found = spark.createDataFrame([(text,)], "text string").select(fingerprints.anchors(F.col("text")).alias("a")).first().a
    assert [a.place for a in found] == want
    # The same passage has the same anchors wherever it stands.
    moved = spark.createDataFrame([("Some other words first. " + text,)], "text string").select(fingerprints.anchors(F.col("text")).alias("a")).first().a
    assert {(a.place + 4, a.hash) for a in found} <= {(a.place, a.hash) for a in moved}


def test_odd_texts_and_likeness(spark):
    texts = {0: None, 1: "", 2: " \n ", 3: "one", 4: "one two", 5: "漢字仮名交じり文です", 6: "漢字仮名交じり文でした", 7: "x" * 5000, 8: "one"}
    prints = {r.doc_id: r.f for r in documents(spark, texts).select("doc_id", fingerprints.fingerprint(F.col("text")).alias("f")).collect()}
    assert prints[0] == prints[1] == prints[2] == "" and prints[3] == prints[8] != ""
    assert all(re.fullmatch(r"[0-9A-F]{16}( [0-9A-F]{16})*", prints[i]) for i in range(3, 9))
    pairs = spark.createDataFrame([(prints[a], prints[b]) for a, b in [(0, 1), (0, 3), (3, 8), (3, 4), (5, 6)]], "a string, b string")
    near = [r.n for r in pairs.select(fingerprints.likeness(F.col("a"), F.col("b")).alias("n")).collect()]
    assert near[:4] == [1.0, 0.0, 1.0, 0.5] and 0.3 < near[4] < 1


def test_next_row_across_ranges(spark):
    texts = sample_texts()
    rows = documents(spark, texts)
    want = {i: texts[(i + 1) % len(texts)] for i in texts}
    for size in (1, 7, 1000):
        found = fingerprints.with_next(rows, "doc_id", {"text": F.col("text")}, range_rows=size).collect()
        assert len(found) == len(want) and {r.doc_id: r.next_text for r in found} == want
    odd = spark.createDataFrame([(None, "a"), (3, "b"), (3, "c"), (5, None)], "doc_id bigint, text string")
    found = fingerprints.with_next(odd, "doc_id", {"text": F.col("text")}, range_rows=1).collect()
    assert {(r.text, r.next_text) for r in found} == {("a", "b"), ("b", "c"), ("c", None), (None, "a")}
    assert fingerprints.with_next(odd.limit(0), "doc_id", {"text": F.col("text")}).count() == 0
