"""Line, passage and near-duplicate removal against plain Python versions."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from feederflow.llm import line_dedup, minhash_dedup, suffix_dedup
from feederflow.llm.cuckoo import CuckooFilter
from tests.llm.rows import documents, sample_texts


def _line_key(line: str) -> str | None:
    key = line.encode().strip(b" \t\n\v\f\r").lower().decode()
    return key if len(key) >= 10 else None


def _kept_lines(texts):
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[_line_key(line)].add(i)
    holders.pop(None, None)
    return {i: "\n".join(x for x in (t or "").split("\n") if min(holders.get(_line_key(x), {i})) == i) for i, t in texts.items()}


def test_lines_stay_with_the_smallest_document(spark):
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(documents(spark)).collect()}
    want = _kept_lines(sample_texts())
    assert {i: r.kept_text for i, r in got.items()} == want
    assert any(r.n_dropped for r in got.values()) and got[80].n_lines == 1


def test_line_index_takes_documents_in_and_gives_them_back(spark):
    texts = sample_texts()
    first = {i: t for i, t in texts.items() if i % 2}
    index = line_dedup.insert(documents(spark, first))
    index = line_dedup.insert(documents(spark, {i: t for i, t in texts.items() if i not in first}), index)
    kept = lambda docs, index: {r.doc_id: r.kept_text for r in line_dedup.without_shared_lines(docs, index).collect()}
    assert kept(documents(spark), index) == _kept_lines(texts)
    gone = {0, 1, 5, 90}
    index = line_dedup.remove(spark.createDataFrame([(i,) for i in gone], "id bigint"), index)
    left = {i: t for i, t in texts.items() if i not in gone}
    assert kept(documents(spark, left), index) == _kept_lines(left)
    index = line_dedup.insert(documents(spark, {i: texts[i] for i in gone}), index)
    assert kept(documents(spark), index) == _kept_lines(texts)


def test_cuckoo_filter_finds_all_and_forgets_removed():
    keys = np.random.default_rng(1).integers(1, 2**63, 20_000, dtype=np.uint64)
    held = CuckooFilter.sized(len(keys))
    assert held.add(keys).mean() < 0.01 and held.holds(keys).all()
    assert held.holds(keys + np.uint64(12345)).mean() < 0.01
    assert CuckooFilter.from_bytes(*held.to_bytes()).holds(keys).all()
    small = CuckooFilter.sized(10)
    small.add(keys[:500])  # far too many: the rest spills and is still found
    assert small.holds(keys[:500]).all()
    own = CuckooFilter.sized(4000)
    fresh = ~own.add(keys[:1000])
    own.remove(keys[:1000][fresh])
    assert own.holds(keys[:1000]).mean() < 0.01


def _without_passages(texts, length):
    first, out = {}, {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - length + 1):
            if first.setdefault(data[at : at + length], i) < i:
                gone[at : at + length] = True
        runs = int((gone & ~np.concatenate([[False], gone[:-1]])).sum()) if len(data) else 0
        out[i] = (np.frombuffer(data, np.uint8)[~gone].tobytes(), len(data), int(gone.sum()), runs)
    return out


@pytest.mark.parametrize("common_slices", [200, 0])
def test_passages_stay_with_the_smallest_document(spark, common_slices):
    settings = suffix_dedup.PassageSettings(common_slices=common_slices)
    got = suffix_dedup.without_repeated_passages(documents(spark), settings).collect()
    want = _without_passages(sample_texts(), 50)
    assert {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in got} == want


def test_minimisers_spread_evenly_over_shards():
    data = np.random.default_rng(2).integers(97, 123, 200_000).astype(np.uint8)
    keys = suffix_dedup.stretches(data, 50)[2]
    counts = np.bincount((keys >> np.uint64(61)).astype(np.int64), minlength=8)
    assert counts.max() < 1.2 * len(keys) / 8


def test_only_differing_stretches_are_compared_as_text():
    """Marks made up for the test: minimiser, checksum, document, start, size."""
    copies = [(1, 10, 5, 0, 60), (1, 10, 7, 90, 60), (1, 10, 6, 0, 60)]
    differing = [(2, 20, 5, 60, 70), (2, 21, 6, 60, 65), (2, 21, 8, 0, 65)]
    same_document = [(3, 30, 9, 0, 60), (3, 31, 9, 80, 60)]
    marks = np.array(copies + differing + same_document, suffix_dedup.MARK)
    gone, compared, keys, counts = suffix_dedup.settled(marks)
    assert sorted(gone["id"].tolist()) == [6, 7, 8]
    assert sorted(compared.tolist()) == differing[:2]
    assert keys.tolist() == [2] and counts.tolist() == [2]


def test_suffix_array_is_the_sorted_order():
    data = np.frombuffer(b"banana bandana" * 3 + b"\0\0ab", np.uint8)
    text = data.tobytes()
    assert suffix_dedup.suffix_array(data).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def _components(texts, words, percent):
    sets = {}
    for i, text in texts.items():
        own = (text or "").encode().lower().split()
        sets[i] = {tuple(own[a : a + words]) for a in range(len(own) - words + 1)} or ({tuple(own)} if own else set())
    root = {i: i for i in texts}
    for i in sorted(texts):
        for j in sorted(texts):
            if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root[i], root[j]))
                root = {k: a if r == b else r for k, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in texts}


@pytest.mark.parametrize("rounds", [3, 1, 0])
def test_near_duplicate_groups(spark, rounds):
    settings = minhash_dedup.MinHashSettings(shingle_words=4, pivot_rounds=rounds, pivots=1)
    got = minhash_dedup.near_duplicate_groups(documents(spark), settings).collect()
    want = _components(sample_texts(), 4, 80)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_empty_tables_and_missing_ids(spark):
    empty = documents(spark).limit(0)
    assert line_dedup.drop_repeated_lines(empty).count() == 0
    assert suffix_dedup.without_repeated_passages(empty).count() == 0
    assert minhash_dedup.near_duplicate_groups(empty).count() == 0
    line = "the same long line of text in both rows, longer than fifty bytes"
    rows = spark.createDataFrame([(None, line), (3, line), (3, line)], "doc_id bigint, text string")
    assert {r.kept_text for r in line_dedup.drop_repeated_lines(rows).collect()} == {line}
    assert {r.n_removed for r in suffix_dedup.without_repeated_passages(rows).collect()} == {0}
    assert {(r.doc_id, r.component_id, r.kept) for r in minhash_dedup.near_duplicate_groups(rows).collect()} == {(None, None, True), (3, 3, True)}
