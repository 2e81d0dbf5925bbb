"""Vectors as whole numbers, alone or packed into matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MATRIX_BYTES = 4 << 20


def whole_vectors(rows: DataFrame, vector_col: str, scale: int, *columns: Column) -> tuple[DataFrame, int]:
    """``columns`` and ``vector``, and the vectors' common length.

    Each component becomes the 64-bit integer at or below ``scale`` times it;
    beyond 64 bits, the nearest one. Rows whose vector is null or holds a null
    or non-finite component are left out. Vectors shorter than the longest one
    count as ending in zeros.
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    kept = rows.where(vector.isNotNull() & usable)
    length = kept.agg(F.max(F.size(vector))).first()[0] or 0
    whole = F.transform(vector, lambda x: F.floor(x * scale))
    padded = F.concat(whole, F.array_repeat(F.lit(0).cast("bigint"), F.lit(length) - F.size(vector)))
    return kept.select(*columns, F.when(F.size(vector) < length, padded).otherwise(whole).alias("vector")), length


def matrix_of(batch: pa.RecordBatch, length: int) -> np.ndarray:
    """The column ``vector`` of a batch as a matrix of 64-bit integers."""
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(batch), length)


def rows_per_matrix(length: int) -> int:
    return max(1, MATRIX_BYTES // (8 * max(1, length)))


def packed_matrices(vectors: DataFrame, length: int) -> DataFrame:
    """The column ``vector`` as rows of one ``matrix`` each, of bounded size."""
    size = rows_per_matrix(length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            matrix = matrix_of(batch, length)
            for start in range(0, len(matrix), size):
                part = matrix[start : start + size]
                if count + len(part) > size:
                    yield pa.RecordBatch.from_pydict({"matrix": [np.concatenate(held).tobytes()]})
                    held, count = [], 0
                held.append(part)
                count += len(part)
        if count:
            yield pa.RecordBatch.from_pydict({"matrix": [np.concatenate(held).tobytes()]})

    return vectors.select("vector").mapInArrow(run, "matrix binary")
