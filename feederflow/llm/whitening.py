"""Whitening of embeddings along their leading principal components.

Components come from Jacobi-Davidson iteration. Spark multiplies the centred
vectors with a few columns at a time and adds up the results, so the covariance
matrix is never formed and only vectors of the embeddings' length reach the
session.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feederflow.llm.jacobi_davidson import leading_eigenpairs
from feederflow.llm.storage import stored
from feederflow.llm.vectors import matrix_of, packed_matrices, whole_vectors

_DEVIATION = pa.decimal128(38, 0)
RESULT = "id bigint, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"


def _matrices(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for matrix in batch.column("matrix").to_pylist():
            yield np.frombuffer(matrix, np.int64).reshape(-1, length)


def _summed(blocks: DataFrame, length: int, work: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """The sum of ``work(matrix)``, of the given shape, over all matrices."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for matrix in _matrices(batches, length):
            total += work(matrix)
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size, dtype=np.int32), "value": total.ravel()})

    parts = blocks.mapInArrow(run, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()
    total = np.zeros(shape)
    for part in parts:
        total.flat[part.place] = part.value
    return total


def _exact_sums(blocks: DataFrame, length: int) -> tuple[int, list[int]]:
    """Number of vectors and the sum of each dimension, as whole numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length + 1, object)
        for matrix in _matrices(batches, length):
            # Halves of 32 bits add up without overflow.
            total[1:] += (matrix >> 32).sum(0).astype(object) * 2**32 + (matrix & 0xFFFFFFFF).sum(0)
            total[0] += len(matrix)
        yield pa.RecordBatch.from_arrays([pa.array(range(length + 1), pa.int32()), pa.array(map(Decimal, total), _DEVIATION)], ["place", "value"])

    sums = {r.place: int(r.value) for r in blocks.mapInArrow(run, "place int, value decimal(38,0)").groupBy("place").agg(F.sum("value").alias("value")).collect()}
    return sums.get(0, 0), [sums.get(i + 1, 0) for i in range(length)]


def _weighted(matrix: np.ndarray, weights: list[int]) -> np.ndarray:
    """``matrix @ weights`` as exact Python integers."""
    total = np.zeros(len(matrix), object)
    if not matrix.size:
        return total
    if int(np.abs(matrix).max()) * matrix.shape[1] >= 1 << 39:
        return matrix.astype(object) @ np.array(weights, object)
    for place in range(0, max(w.bit_length() for w in weights) + 1, 24):
        digits = np.array([(abs(w) >> place & 0xFFFFFF) * (-1 if w < 0 else 1) for w in weights], np.int64)
        total += (matrix @ digits).astype(object) << place
    return total


def _deviations(matrix: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """Per row x the sum over dimensions of (n * x - sum)**2, exactly."""
    wide = int(np.abs(matrix).max(initial=0)) >= 1 << 20
    exact = matrix.astype(object) if wide else matrix
    squares = (exact * exact).sum(1).astype(object)
    return n * n * squares - 2 * n * _weighted(matrix, sums) + sum(s * s for s in sums)


def whitened_components(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256, components: int = 4) -> DataFrame:
    """Each vector's leading principal components, scaled to unit variance.

    Components are floored at ``1 / scale`` first, see ``whole_vectors``. Mean
    and covariance are those of the distinct vectors, so copies do not weigh
    more. Returns per row and component ``id``, ``component`` from 1, ``n``
    (distinct vectors), ``deviation`` (sum over dimensions of
    ``(n * x - sum)**2``; null beyond 38 digits), ``whitened``, ``explained``
    (share of the total variance) and ``identity_error``, the largest entry by
    which the covariance of the result misses the identity.

    Rows without a usable vector are left out, null and repeated ids are kept
    row by row, and an empty table gives an empty result. Along a component
    without variance ``whitened`` is null.
    """
    spark = rows.sparkSession
    vectors, length = whole_vectors(rows, vector_col, scale, F.col(id_col).cast("bigint").alias("id"))
    count = min(components, length)
    if not count:
        return spark.createDataFrame([], RESULT)
    blocks = stored(packed_matrices(vectors.select("vector").distinct(), length), "distinct-vectors")
    n, sums = _exact_sums(blocks, length)
    mean = np.array([s / n for s in sums])

    def products(columns: np.ndarray) -> np.ndarray:
        """The covariance times ``columns``."""

        def work(matrix: np.ndarray) -> np.ndarray:
            centred = matrix - mean
            return centred.T @ (centred @ columns)

        return _summed(blocks, length, work, columns.shape) / n

    variance = _summed(blocks, length, lambda matrix: np.square(matrix - mean).sum(keepdims=True), (1, 1)).item() / n
    values, axes = leading_eigenpairs(products, length, count)
    varied = values > 1e-12 * variance
    scaled = np.where(varied, axes / np.sqrt(np.where(varied, values, 1)), np.nan)
    explained = values / variance if variance else np.full(count, np.nan)
    good = scaled[:, varied]
    error = float(np.abs(good.T @ products(good) - np.eye(good.shape[1])).max()) if varied.any() else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = matrix_of(batch, length)
            result = ((matrix - mean) @ scaled).ravel()
            deviation = [Decimal(int(d)) if d < 10**38 else None for d in _deviations(matrix, n, sums)]
            repeat = np.repeat(np.arange(len(batch)), count)
            columns = [
                batch.column("id").take(pa.array(repeat)),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(batch))),
                pa.array(np.full(len(repeat), n)),
                pa.array(deviation, _DEVIATION).take(pa.array(repeat)),
                pa.array(result, from_pandas=True),
                pa.array(np.tile(explained, len(batch)), from_pandas=True),
                pa.array([error] * len(repeat), pa.float64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(run, RESULT)
