"""A reproducible shuffle of a table into shards of equal row counts.

Rows get global numbers in the order of a key. A keyed Feistel network, walked
along its cycles until it lands inside the table, permutes the numbers. The
permuted place alone tells shard and slot, and its inverse tells which row lies
in a given slot, so neither needs a shuffled copy of the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feederflow.llm.hashing import mix64
from feederflow.llm.storage import shuffle_width, stored

_ROW_BITS = 33  # monotonically_increasing_id() counts a partition's rows below this bit


@dataclass(frozen=True)
class FeistelPermutation:
    """A permutation of ``range(size)`` fixed by ``seed``."""

    size: int
    seed: int = 0
    rounds: int = 6

    @property
    def _half(self) -> np.uint64:
        return np.uint64(max(1, ((self.size - 1).bit_length() + 1) // 2))

    def _walk(self, places: np.ndarray, order: range, back: bool) -> np.ndarray:
        half = self._half
        mask = (np.uint64(1) << half) - np.uint64(1)
        keys = mix64(np.arange(self.rounds, dtype=np.uint64) + np.uint64(self.seed % 2**63) * np.uint64(self.rounds))
        out, todo = np.array(places, np.uint64), np.arange(len(places))
        while len(todo):
            left, right = out[todo] >> half, out[todo] & mask
            for r in order:
                if back:
                    left, right = right ^ (mix64(left ^ keys[r]) & mask), left
                else:
                    left, right = right, left ^ (mix64(right ^ keys[r]) & mask)
            out[todo] = (left << half) | right
            todo = todo[out[todo] >= np.uint64(self.size)]
        return out.astype(np.int64)

    def place(self, rows: np.ndarray) -> np.ndarray:
        return self._walk(rows, range(self.rounds), False)

    def row(self, places: np.ndarray) -> np.ndarray:
        return self._walk(places, range(self.rounds)[::-1], True)


def with_row_numbers(rows: DataFrame, order_by: list[str], name: str = "row_number") -> DataFrame:
    """``rows`` with gapless numbers from 0 in the order of ``order_by``.

    Rows that tie are numbered by their place in the input and may be spread
    over tasks, nulls come first. Only one row count per partition is joined.
    """
    tie, at = "__tie", "__at"
    tied = rows.withColumn(tie, F.monotonically_increasing_id())
    order = [*order_by, tie]
    ordered = tied.repartitionByRange(shuffle_width(rows.sparkSession), *order).sortWithinPartitions(*order).drop(tie)
    ordered = stored(ordered.withColumn(at, F.monotonically_increasing_id()), "ordered-rows")
    part = F.shiftright(at, _ROW_BITS)
    sizes = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = F.array_agg(F.struct("part", "n")).alias("all")
    earlier = F.aggregate(F.filter("all", lambda x: x.part < F.col("one.part")), F.lit(0).cast("bigint"), lambda s, x: s + x.n)
    # One entry per partition: bounded by the number of shuffle partitions.
    starts = sizes.agg(before).select("all", F.explode("all").alias("one")).select(F.col("one.part").alias("__part"), earlier.alias("__start"))
    numbered = ordered.join(F.broadcast(starts), part == F.col("__part"))
    return numbered.withColumn(name, F.col("__start") + F.col(at).bitwiseAND((1 << _ROW_BITS) - 1)).drop(at, "__part", "__start")


def shuffled_shards(rows: DataFrame, order_by: list[str], shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``row_number``, ``shard`` and ``slot``.

    The result depends only on the rows' order by ``order_by``, their number
    and ``seed``. Shards differ by at most one row, and slots count from 0
    without gaps. Columns of ``rows`` with these names are replaced; null keys
    are ordered first; an empty table stays empty.
    """
    rows = rows.drop("row_number", "shard", "slot")
    numbered = with_row_numbers(rows, order_by)
    permutation = FeistelPermutation(max(1, rows.count()), seed)

    @F.pandas_udf("bigint")
    def place(numbers: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in numbers:
            yield pd.Series(permutation.place(batch.to_numpy()))

    placed = numbered.withColumn("slot", place("row_number"))
    return placed.withColumns({"shard": (F.col("slot") % shards).cast("int"), "slot": F.floor(F.col("slot") / shards)})
