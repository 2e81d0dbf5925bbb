"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors are ordered so that similar ones lie together and cut into ranges. A
block keeps its vectors (the forward index) and each component's largest and
smallest value. For a query, the sum of the best values that a block's extremes
allow bounds every score in it. Blocks are scored in falling order of that
bound, until it lies below the query's k-th best score so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feederflow.llm.score_tree import score_type, whole_scores
from feederflow.llm.storage import shuffle_width, stored


@dataclass(frozen=True)
class BlockSettings:
    """A task scores one group of queries against one segment of blocks."""

    block_vectors: int = 128
    segment_vectors: int = 8192
    query_group: int = 2048


def integer_vectors(rows: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id`` and ``vector``: each component times ``scale``, rounded down to a
    64-bit integer; beyond 64 bits, the nearest one.

    Rows whose id or vector is null, or whose vector is empty or holds a null
    or non-finite component, are left out.
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))) & (F.size(vector) > 0)
    whole = F.transform(vector, lambda x: F.floor(x * scale))
    return rows.where(F.col(id_col).isNotNull() & usable).select(F.col(id_col).cast("bigint").alias("id"), whole.alias("vector"))


def _packed(rows: DataFrame, size: int) -> DataFrame:
    """Runs of up to ``size`` rows of a partition as one row: ids and a matrix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors, width = np.empty(0, np.int64), np.empty(0, np.int64), 1
        for batch in [*batches, None]:
            if batch is not None and len(batch):
                width = len(batch.column("vector")[0])
                ids = np.concatenate([ids, batch.column("id").to_numpy()])
                vectors = np.concatenate([vectors, batch.column("vector").flatten().to_numpy()])
            cut = len(ids) if batch is None else len(ids) // size * size
            if cut:
                parts = [(ids[i : min(i + size, cut)], vectors[i * width : min(i + size, cut) * width]) for i in range(0, cut, size)]
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in p], pa.binary()) for p in zip(*parts, strict=True)], ["ids", "matrix"])
                ids, vectors = ids[cut:], vectors[cut * width :]

    return rows.select("id", "vector").mapInArrow(run, "ids binary, matrix binary")


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Top ``k`` of each query among ``vectors``, block by block."""
    starts = np.arange(0, len(ids), size)
    kind = score_type(queries, vectors)
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    high, low = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    top_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    top = np.full((len(queries), k), -np.inf, kind)
    live = np.arange(len(queries))
    for step in range(len(starts)):
        live = live[bounds[live, order[live, step]] >= top[live, -1]]
        if not len(live):
            break
        turn = order[live, step]
        for block in np.unique(turn):
            who = live[turn == block]
            span = slice(starts[block], starts[block] + size)
            scores = queries[who] @ vectors[span].T
            scores[query_ids[who][:, None] == ids[span]] = -np.inf
            all_scores = np.concatenate([top[who], scores], axis=1)
            all_ids = np.concatenate([top_ids[who], np.broadcast_to(ids[span], scores.shape)], axis=1)
            best = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
            top[who], top_ids[who] = np.take_along_axis(all_scores, best, 1), np.take_along_axis(all_ids, best, 1)
    for i, query in enumerate(query_ids.tolist()):
        found = top[i] > -np.inf
        yield query, top_ids[i][found], whole_scores(top[i][found])


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int, settings: BlockSettings = BlockSettings()) -> DataFrame:
    """Each query's ``k`` highest integer inner products over all ``vectors``.

    Both tables have ``id`` and ``vector`` (integers, one length throughout). A
    vector is no match for a query with its own id. Returns ``query_id``,
    ``rank`` from 1, ``id`` and ``score``; ties go to the smaller id, and a
    query with fewer than ``k`` candidates gets all of them. Every vector is
    scored or ruled out by a bound; none is sampled.
    """
    width = shuffle_width(vectors.sparkSession)
    lead = F.array_position(F.transform("vector", F.abs), F.array_max(F.transform("vector", F.abs)))
    alike = vectors.withColumn("lead", lead * F.signum(F.element_at("vector", lead.cast("int")))).repartitionByRange(width, "lead", "id").sortWithinPartitions("lead", "id")
    segments = stored(_packed(alike, settings.segment_vectors), "vector-segments")
    groups = stored(_packed(queries.repartition(max(1, min(width, queries.count() // settings.query_group))), settings.query_group), "query-groups")
    groups = groups.withColumn("group", F.monotonically_increasing_id())
    size = settings.block_vectors

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, ids = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
                asked = np.frombuffer(row["queries"], np.int64).reshape(len(query_ids), -1)
                held = np.frombuffer(row["matrix"], np.int64).reshape(len(ids), -1)
                found = list(_search(query_ids, asked, ids, held, k, size))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]).astype(np.int64)),
                     pa.array(np.concatenate([i for _, i, _ in found])), pa.array(np.concatenate([s for _, _, s in found]))],
                    ["query_id", "id", "score"])

    asked = groups.select("group", F.col("ids").alias("query_ids"), F.col("matrix").alias("queries"))
    # Each segment meets each group of the stated queries once.
    pairs = segments.join(groups.agg(F.collect_list("group").alias("groups"))).withColumn("group", F.explode("groups")).join(asked, "group")
    pairs = pairs.repartition(width, F.xxhash64("ids", "group"))
    found = pairs.select("query_ids", "queries", "ids", "matrix").mapInArrow(run, "query_id bigint, id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
