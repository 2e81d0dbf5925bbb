"""Hard negatives and whitening against plain numpy versions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from feederflow.llm import hard_negatives, whitening
from feederflow.llm.jacobi_davidson import leading_eigenpairs
from feederflow.llm.score_tree import LEAF, ScoreTree, tiled_order

SCHEMA = "vec_id bigint, embedding array<double>, label int, score string"
ODD = [(None, [1.0] * 6, 1, ""), (9001, None, 1, ""), (9002, [None] * 6, 1, ""), (9003, [float("nan")] * 6, 1, ""), (9004, [float("-inf")] * 6, 1, "")]


def _vectors(count: int, seed: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Clustered whole vectors with many copies of one of them, and labels."""
    make = np.random.default_rng(seed)
    held = make.integers(-40, 40, (8, 6))[make.integers(0, 8, count)] + make.integers(-5, 6, (count, 6))
    held[100:300] = held[100]
    return held, make.integers(0, 4, count)


def _negatives(held: np.ndarray, labels: np.ndarray, every: int) -> list[tuple]:
    found = []
    for anchor in range(0, len(held), every):
        scores = [int(sum(int(a) * int(b) for a, b in zip(held[anchor], row, strict=True))) for row in held]
        order = sorted((i for i in range(len(held)) if i != anchor), key=lambda i: (-scores[i], i))
        for positive in [i for i in order if labels[i] == labels[anchor]][:5]:
            p = scores[positive]
            fit = [i for i in order if labels[i] != labels[anchor] and 50 * p <= 100 * scores[i] <= 95 * p][:3]
            found += [(anchor, positive, n + 1, i, p, scores[i]) for n, i in enumerate(fit)]
    return sorted(found)


@pytest.mark.parametrize("largest", [1, 30_000_000])
def test_hard_negatives_equal_brute_force(spark, largest):
    held, labels = _vectors(1500)
    held[7] *= largest  # scores beyond the exact range of doubles
    rows = [(i, [float(x) for x in v], int(l), "clash") for i, (v, l) in enumerate(zip(held, labels, strict=True))]
    table = spark.createDataFrame([*rows, *ODD, (9005, [1.0] * 6, None, "")], SCHEMA).repartition(3)
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 30 == 0, scale=1).collect()
    assert sorted(map(tuple, found)) == _negatives(held, labels, 30)


def test_hard_negatives_of_small_and_empty_tables(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], 1, ""), (1, [1.0], 1, ""), (2, [0.75, 9.0], 2, ""), (2, [0.75, 9.0], 2, "")], SCHEMA)
    found = hard_negatives.hard_negatives(table, F.col("vec_id") == 0).collect()
    # The shorter vector counts as (1, 0); a repeated row is a row of its own.
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 65536, 49152), (0, 1, 2, 2, 65536, 49152)]
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_tree_skips_boxes_that_cannot_hold_a_wanted_score():
    make = np.random.default_rng(1)
    centres = np.repeat(np.diag([1000] * 8), 4 * LEAF, 0)
    held = centres + make.integers(-9, 9, centres.shape)
    held = held[tiled_order(held)]
    tree = ScoreTree(np.arange(len(held)), np.zeros(len(held)), held)
    read = []

    class Watched(np.ndarray):
        def __getitem__(self, rows):
            if isinstance(rows, slice) and self.ndim == 2:
                read.append(rows)
            return super().__getitem__(rows)

    tree.vectors = held.view(Watched)
    query = np.diag([1000] * 8)[:1]
    full = np.full((1, 1), -(1 << 63)), np.full((1, 1), (1 << 63) - 1)
    ids, scores = tree.search(query, np.zeros(1), np.full(1, -1), *full, k=3, same=True)
    assert sorted(scores[0, 0], reverse=True) == sorted(held @ query[0], reverse=True)[:3]
    assert 0 < len(read) <= tree.leaves // 2


def test_eigenpairs_equal_a_dense_solver():
    make = np.random.default_rng(3)
    data = make.standard_normal((500, 90)) * np.linspace(3, 1, 90)
    matrix = data.T @ data
    values, vectors = leading_eigenpairs(lambda x: matrix @ x, 90, 4)
    want, axes = np.linalg.eigh(matrix)
    assert np.allclose(values, want[::-1][:4], rtol=1e-12)
    assert np.allclose(np.abs(axes[:, ::-1][:, :4].T @ vectors), np.eye(4), atol=1e-10)


def test_whitening_equals_a_dense_solver(spark):
    held, _ = _vectors(400)
    rows = [(i, [float(x) for x in v], 0, "clash") for i, v in enumerate(held)]
    found = whitening.whitened_components(spark.createDataFrame([*rows, *ODD[1:]], SCHEMA), scale=1).collect()
    distinct = np.unique(held, axis=0)
    n, total = len(distinct), distinct.sum(0)
    centred = distinct - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    want = (held - total / n) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.array([r.whitened for r in sorted(found, key=lambda r: (r.id, r.component))]).reshape(-1, 4)
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-9)
    assert {r.id: r.deviation for r in found} == {i: int(((n * v - total) ** 2).sum()) for i, v in enumerate(held)}
    assert {r.n for r in found} == {n} and max(r.identity_error for r in found) < 1e-10
    share = values[::-1][:4] / values.sum()
    assert all(abs(r.explained / share[r.component - 1] - 1) < 1e-9 for r in found)


def test_whitening_without_variance(spark):
    one = spark.createDataFrame([(1, [2.0, 3.0], 0, ""), (1, [2.0, 3.0], 0, "")], SCHEMA)
    found = whitening.whitened_components(one).collect()
    assert [(r.id, r.whitened, r.deviation) for r in found] == [(1, None, 0)] * 4
    assert whitening.whitened_components(one.limit(0)).count() == 0
