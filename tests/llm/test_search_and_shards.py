"""Exact top-k search and the Feistel shuffle."""

from __future__ import annotations

import numpy as np
import pytest

from feederflow.llm import block_topk, feistel_shards


@pytest.mark.parametrize("size", [1, 2, 7, 1000, 4097])
def test_permutation_and_its_inverse(size):
    order = feistel_shards.FeistelPermutation(size, seed=9)
    rows = np.arange(size)
    places = order.place(rows)
    assert sorted(places.tolist()) == rows.tolist()
    assert order.row(places).tolist() == rows.tolist()


def test_shards_are_even_gapless_and_reproducible(spark):
    rows = spark.createDataFrame([(i, "clash") for i in [*range(100), None, None, 5, 5]], "doc_id bigint, slot string")
    found = [feistel_shards.shuffled_shards(x, ["doc_id"], 8).collect() for x in (rows, rows.repartition(5, "doc_id"))]
    by_shard = {s: sorted(r.slot for r in found[0] if r.shard == s) for s in range(8)}
    assert all(v == list(range(13)) for v in by_shard.values())
    same = [sorted((r.doc_id or -1, r.shard, r.slot) for r in x) for x in found]
    assert same[0] == same[1]
    assert feistel_shards.shuffled_shards(rows.limit(0), ["doc_id"], 8).count() == 0


@pytest.mark.parametrize("largest", [1, 40_000_000])
def test_top_k_equals_brute_force(spark, largest):
    make = np.random.default_rng(4)
    held = make.integers(-9, 9, (700, 6))
    held[40] *= 64 * largest  # scores beyond the exact range of doubles
    held[100:400] = held[100]  # many equal vectors: ties go to the smaller id
    raw = [(i, [float(x) / 64 for x in v]) for i, v in enumerate(held)] + [(None, [1.0] * 6), (900, None), (901, [None] * 6), (902, [float("nan")] * 6), (903, [float("inf")] * 6)]
    rows = block_topk.integer_vectors(spark.createDataFrame(raw, "vec_id bigint, embedding array<double>"), "vec_id", "embedding", 64)
    settings = block_topk.BlockSettings(block_vectors=16, segment_vectors=128, query_group=10)
    found = block_topk.top_inner_products(rows, rows.where("id % 20 = 0"), 20, settings).collect()
    scores = held @ held.T
    want = set()
    for q in range(0, 700, 20):
        best = sorted((-scores[q, i], i) for i in range(700) if i != q)[:20]
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    assert {tuple(r) for r in found} == want
    few = rows.where("id < 5")
    assert block_topk.top_inner_products(few, few.where("id = 0"), 20).count() == 4
    assert block_topk.top_inner_products(few.limit(0), few, 20).count() == 0
