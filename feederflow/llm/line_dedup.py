"""Removal of lines that many documents share, with an index that can take
documents in and give them back.

The index has three parts. ``references`` lists each document's line keys.
Cuckoo filters, one per key shard and insertion, hold two bytes per key and
tell which keys may have been met before; only those enter ``repeated``, the
table whose exact reference counts decide. A line met once thus costs no exact
lookup, and a filter's false alarm ends as a count of one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feederflow.llm.cuckoo import CuckooFilter
from feederflow.llm.hashing import small_batches, utf8_column
from feederflow.llm.storage import joinable, shuffle_width, stored

MIN_CODE_POINTS = 10
KEYS_PER_SHARD = 1_000_000
FILTER_SCHEMA = "shard int, cells binary, spill binary"


def line_key(line: bytes) -> bytes | None:
    """128-bit hash of a line without outer white space and with A-Z lowered;
    None if fewer than ``MIN_CODE_POINTS`` characters are left."""
    line = line.strip().lower()
    if len(line) < MIN_CODE_POINTS or (len(line) < 4 * MIN_CODE_POINTS and len(line.decode()) < MIN_CODE_POINTS):
        return None
    return xxhash.xxh3_128_digest(line)


def _hashes(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64)[::2]


@dataclass(frozen=True)
class LineIndex:
    """References ``(id, key)``, ``repeated`` keys and the filters by shard.

    ``shards`` is fixed when the index is made, so that a key always meets the
    filters of its own shard.
    """

    references: DataFrame
    repeated: DataFrame
    filters: DataFrame
    shards: int


def _line_references(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_col):
            ids, keys = [], []
            for i, text in zip(batch.column(id_col).to_pylist(), utf8_column(batch, text_col), strict=True):
                own = {line_key(line) for line in (text or b"").split(b"\n")} - {None}
                ids += [i] * len(own)
                keys += own
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.binary())], ["id", "key"])

    return docs.select(id_col, text_col).where(F.col(id_col).isNotNull()).mapInArrow(run, "id bigint, key binary")


def _shard(shards: int):
    return F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int")


def _distinct_keys(references: DataFrame) -> DataFrame:
    """Keys of each task, at most twice each, with whether the task met them again."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        told: set[bytes] = set()
        for batch in batches:
            counts = batch.column("key").value_counts()
            keys, met = counts.field("values").to_pylist(), counts.field("counts").to_pylist()
            rows = [(k, n > 1) for k, n in zip(keys, met, strict=True) if k not in told]
            told.update(k for k, again in rows if again)
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in rows], pa.binary()), pa.array([a for _, a in rows], pa.bool_())], ["key", "again"])

    return references.select("key").mapInArrow(run, "key binary, again boolean")


def _by_shard(keys: DataFrame, filters: DataFrame | None, shards: int) -> DataFrame:
    """Keys and stored filters side by side, to be grouped by shard."""
    rows = keys.withColumns({"shard": _shard(shards), "cells": F.lit(None).cast("binary"), "spill": F.lit(None).cast("binary")})
    return rows.unionByName(filters, allowMissingColumns=True) if filters is not None else rows


def _layers(table: pa.Table) -> list[CuckooFilter]:
    held = table.filter(table.column("cells").is_valid())
    return [CuckooFilter.from_bytes(*x) for x in zip(held.column("cells").to_pylist(), held.column("spill").to_pylist(), strict=True)]


def insert(docs: DataFrame, index: LineIndex | None = None, id_col: str = "doc_id", text_col: str = "text") -> LineIndex:
    """An index that also covers ``docs``, whose ids it must not hold yet.

    Rows without an id are not indexed. Rows that repeat an id add to one
    document.
    """
    new = stored(_line_references(docs, id_col, text_col), "line-references")
    total = new.count()
    shards = index.shards if index else max(4 * shuffle_width(docs.sparkSession), total // KEYS_PER_SHARD)
    capacity = int(1.2 * total / shards) + 64

    def fill(table: pa.Table) -> pa.Table:
        layers, again = _layers(table), {}
        keys = table.filter(table.column("key").is_valid())
        for key, more in zip(keys.column("key").to_pylist(), keys.column("again").to_pylist(), strict=True):
            again[key] = more or key in again
        names, fresh = list(again), CuckooFilter.sized(capacity)
        seen = np.fromiter(again.values(), bool, len(names))
        if names:
            hashes = _hashes(names)
            seen |= fresh.add(hashes)
            for layer in layers:
                seen |= layer.holds(hashes)
        cells, spill = fresh.to_bytes()
        out = [k for k, yes in zip(names, seen.tolist(), strict=True) if yes]
        rows = len(out) + 1
        return pa.table({
            "shard": pa.array([table.column("shard")[0].as_py()] * rows, pa.int32()), "key": pa.array([None, *out], pa.binary()),
            "cells": pa.array([cells] + [None] * len(out), pa.binary()), "spill": pa.array([spill] + [None] * len(out), pa.binary()),
        })

    rows = _by_shard(_distinct_keys(new), index and index.filters, shards)
    filled = stored(rows.groupBy("shard").applyInArrow(fill, "shard int, key binary, cells binary, spill binary"), "line-filters")
    filters = filled.where("cells is not null").drop("key")
    repeated = filled.where("key is not null").select("key")
    if index:
        new = index.references.unionByName(new)
        repeated = index.repeated.unionByName(repeated).distinct()
        filters = index.filters.unionByName(filters)
    return LineIndex(new, repeated, filters, shards)


def remove(ids: DataFrame, index: LineIndex) -> LineIndex:
    """The index without the documents listed in the one column of ``ids``.

    A key that only a removed document held leaves its filter. Repeated keys
    stay in ``repeated``, where their counts go down with the references.
    """
    gone = ids.toDF("id").distinct()
    single = index.references.join(gone, "id", "left_semi").join(index.repeated, "key", "left_anti").select("key").distinct()

    def clear(table: pa.Table) -> pa.Table:
        layers = _layers(table)
        keys = table.column("key").drop_null().to_pylist()
        if keys and layers:
            hashes = _hashes(keys)
            held = np.array([layer.holds(hashes) for layer in layers])
            for layer, own in zip(layers, held, strict=True):
                layer.remove(hashes[own & (held.sum(axis=0) == 1)])
        packed = [layer.to_bytes() for layer in layers]
        shard = pa.array([table.column("shard")[0].as_py()] * len(packed), pa.int32())
        return pa.table({"shard": shard, "cells": pa.array([c for c, _ in packed], pa.binary()), "spill": pa.array([s for _, s in packed], pa.binary())})

    filters = _by_shard(single, index.filters, index.shards).groupBy("shard").applyInArrow(clear, FILTER_SCHEMA)
    left = stored(index.references.join(gone, "id", "left_anti"), "line-references")
    return LineIndex(left, index.repeated, stored(filters, "line-filters"), index.shards)


def shared_lines(index: LineIndex) -> DataFrame:
    """Exact counts: ``key``, ``documents`` (two at least), ``first_id``."""
    known = stored(index.repeated.distinct(), "repeated-keys")
    rows = index.references.join(joinable(known, 32 * known.count()), "key", "left_semi")
    return rows.groupBy("key").agg(F.countDistinct("id").alias("documents"), F.min("id").alias("first_id")).where("documents > 1")


def without_shared_lines(docs: DataFrame, index: LineIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The texts without lines that a smaller id of the index also holds.

    Returns per row: the id, ``kept_text`` (lines that stay, joined by a line
    feed), ``n_lines``, ``n_dropped`` and ``row`` (all columns of ``docs`` but
    the text, as a struct, so that no name can clash). Null and empty texts are one empty
    line, which stays. Rows without an id keep every line.
    """
    shared = stored(shared_lines(index), "shared-lines")
    lost = index.references.join(joinable(shared, 48 * shared.count()), "key").where("id <> first_id")
    lost = stored(lost.groupBy("id").agg(F.collect_set("key").alias("lost")).withColumnRenamed("id", id_col), "lost-lines")
    size = lost.agg(F.sum(32 + 24 * F.size("lost"))).first()[0] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_col):
            kept, lines, dropped = [], [], []
            for text, keys in zip(utf8_column(batch, text_col), batch.column("lost").to_pylist(), strict=True):
                parts = (text or b"").split(b"\n")
                stay = parts
                if keys:
                    drop = set(keys)
                    stay = [x for x in parts if line_key(x) not in drop]
                kept.append(b"\n".join(stay))
                lines.append(len(parts))
                dropped.append(len(parts) - len(stay))
            texts = pa.array(kept, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_col), texts, pa.array(lines, pa.int64()), pa.array(dropped, pa.int64()), batch.column("row")],
                [id_col, "kept_text", "n_lines", "n_dropped", "row"])

    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("row")
    texts = docs.select(F.col(id_col).cast("bigint").alias(id_col), F.col(text_col).cast("string").alias(text_col), row)
    schema = T.StructType([T.StructField(id_col, T.LongType()), T.StructField("kept_text", T.StringType()), T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType()), texts.schema["row"]])
    return texts.join(joinable(lost, size), id_col, "left").mapInArrow(run, schema)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``without_shared_lines`` of ``docs`` among themselves."""
    return without_shared_lines(docs, insert(docs, None, id_col, text_col), id_col, text_col)
