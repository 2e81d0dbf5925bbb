"""Hard negatives: other-label vectors that score almost as high as a positive.

Vectors are packed into segments by sort-tile-recursive order, and each segment
is a small R-tree. An anchor first searches its own segment; what it finds there
narrows the scores it still looks for, and it is sent only to segments whose box
can hold such a score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feederflow.llm.score_tree import LEAF, ScoreTree, score_bounds, score_type, tiled_order, whole_scores
from feederflow.llm.storage import shuffle_width, stored
from feederflow.llm.vectors import matrix_of, rows_per_matrix, whole_vectors

QUERY_GROUP = 2048
SAMPLE_ROWS = 4096
_LEAST, _MOST = -(1 << 63), (1 << 63) - 1
RESULT = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


def _row_type(length: int) -> np.dtype:
    return np.dtype([("id", "i8"), ("label", "i8"), ("anchor", "?"), ("vector", "i8", (length,))])


def _query_type(length: int, windows: int) -> np.dtype:
    """A query keeps the segment and place of its own row, and its score windows."""
    return np.dtype([("home", "i8"), ("place", "i8"), ("id", "i8"), ("label", "i8"), ("low", "i8", (windows,)), ("high", "i8", (windows,)), ("vector", "i8", (length,))])


def _records(column: pa.Array, kind: np.dtype) -> Iterator[np.ndarray]:
    for value in column:
        yield np.frombuffer(value.as_py(), kind)


def _tiles(vectors: DataFrame, length: int, count: int) -> tuple[list[int], list[np.ndarray]]:
    """Components to cut at, and the cuts of each level, for about ``count`` tiles.

    The cuts are medians of a sample of ``SAMPLE_ROWS`` rows. They decide only
    which rows lie together, not what is found.
    """
    sample = vectors.select("vector").orderBy(F.xxhash64("id", "vector")).limit(SAMPLE_ROWS).toArrow().combine_chunks().to_batches()[0]
    matrix = matrix_of(sample, length)
    levels = min(max(0, count - 1).bit_length(), length)
    axes = np.argsort(-matrix.astype(float).var(0), kind="stable")[:levels].tolist()
    cuts, codes = [], np.zeros(len(matrix), np.int64)
    for level, axis in enumerate(axes):
        values = matrix[:, axis]
        cut = np.array([np.median(values[codes == tile]) if (codes == tile).any() else 0.0 for tile in range(1 << level)])
        cuts.append(cut)
        codes = 2 * codes + (values > cut[codes])
    return axes, cuts


def _segments(vectors: DataFrame, length: int) -> DataFrame:
    """``segment``, its ``rows`` as records in tree order, and its box."""
    width, total = shuffle_width(vectors.sparkSession), vectors.count()
    size = rows_per_matrix(length)
    parts = max(1, -(-total // size), min(width, total // (4 * LEAF)))
    axes, cuts = _tiles(vectors, length, parts)
    kind = _row_type(length)

    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix, codes = matrix_of(batch, length), np.zeros(len(batch), np.int64)
            for axis, cut in zip(axes, cuts, strict=True):
                codes = 2 * codes + (matrix[:, axis] > cut[codes])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes)], [*batch.schema.names, "tile"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, number = np.empty(0, kind), TaskContext.get().partitionId() << 32
        for batch in [*batches, None]:
            if batch is not None:
                new = np.empty(len(batch), kind)
                new["vector"] = matrix_of(batch, length)
                for name in ("id", "label", "anchor"):
                    new[name] = batch.column(name).to_numpy(zero_copy_only=False)
                held = np.concatenate([held, new])
            while len(held) >= size or (batch is None and len(held)):
                rows, held = held[:size], held[size:]
                rows = rows[tiled_order(rows["vector"])]
                box = [rows["vector"].min(0).tobytes(), rows["vector"].max(0).tobytes()]
                yield pa.RecordBatch.from_pydict({"segment": [number], "rows": [rows.tobytes()], "low": [box[0]], "high": [box[1]]})
                number += 1

    tiled = vectors.mapInArrow(tile, "id bigint, label bigint, anchor boolean, vector array<bigint>, tile bigint")
    # The id splits tiles that hold many rows, such as copies of one vector.
    ordered = tiled.repartitionByRange(parts, "tile", "id").sortWithinPartitions("tile", "id")
    return stored(ordered.mapInArrow(pack, "segment bigint, rows binary, low binary, high binary"), "vector-segments")


def _anchors(segments: DataFrame, length: int) -> DataFrame:
    """The anchors of each segment as ``queries`` with one window, all scores."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment, rows in zip(batch.column("segment").to_pylist(), _records(batch.column("rows"), _row_type(length)), strict=True):
                places = np.flatnonzero(rows["anchor"])
                for start in range(0, len(places), QUERY_GROUP):
                    chosen = places[start : start + QUERY_GROUP]
                    queries = np.empty(len(chosen), _query_type(length, 1))
                    queries["home"], queries["place"], queries["low"], queries["high"] = segment, chosen, _LEAST, _MOST
                    for name in ("id", "label", "vector"):
                        queries[name] = rows[name][chosen]
                    yield pa.RecordBatch.from_pydict({"segment": [segment], "queries": [queries.tobytes()]})

    return segments.select("segment", "rows").mapInArrow(run, "segment bigint, queries binary")


def _searched(rows: np.ndarray, segment: int, queries: np.ndarray, k: int, same: bool) -> tuple[np.ndarray, np.ndarray]:
    own = np.where(queries["home"] == segment, queries["place"], -1)
    tree = ScoreTree(rows["id"], rows["label"], rows["vector"])
    return tree.search(queries["vector"], queries["label"], own, queries["low"], queries["high"], k, same)


def _best(queries: DataFrame, segments: DataFrame, length: int, windows: int, k: int, same: bool) -> DataFrame:
    """The ``k`` highest scores of each query in each of its score windows.

    Returns ``home``, ``place`` and ``query_id`` of the query, ``window`` and
    ``rank`` (both from 1), ``id`` and ``score``.
    """
    kind, row_kind = _query_type(length, windows), _row_type(length)
    rows = segments.select("segment", "rows")

    def narrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Raise each window to the k-th score that the query's own segment holds."""
        held = np.empty(0, kind)
        for batch in batches:
            for segment, own_rows, queries in zip(batch.column("segment").to_pylist(), _records(batch.column("rows"), row_kind), _records(batch.column("queries"), kind), strict=True):
                _, scores = _searched(own_rows, segment, queries, k, same)
                queries = queries.copy()
                queries["low"] = np.maximum(queries["low"], whole_scores(scores[:, :, -1]))
                held = np.concatenate([held, queries])
                if len(held) >= QUERY_GROUP:
                    yield pa.RecordBatch.from_pydict({"queries": [held.tobytes()]})
                    held = held[:0]
        if len(held):
            yield pa.RecordBatch.from_pydict({"queries": [held.tobytes()]})

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Boxes of up to as many segments as a matrix has rows, as one row."""
        size, number = rows_per_matrix(length), TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, len(batch), size):
                part = batch.slice(start, size)
                joined = {name: [b"".join(part.column(name).to_pylist())] for name in ("low", "high")}
                yield pa.RecordBatch.from_pydict({"chunk": [number], "segments": [part.column("segment").to_pylist()]} | joined)
                number += 1

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send queries to the segments whose box meets one of their windows."""
        for batch in batches:
            for row in batch.to_pylist():
                queries = np.frombuffer(row["queries"], kind)
                low, high = (np.frombuffer(row[name], np.int64).reshape(-1, length) for name in ("low", "high"))
                exact = score_type(queries["vector"], np.concatenate([low, high]))
                least, most = score_bounds(queries["vector"].astype(exact), low.astype(exact), high.astype(exact))
                meets = np.zeros(least.shape, bool)
                for window in range(windows):
                    meets |= (most >= queries["low"][:, window, None]) & (least <= queries["high"][:, window, None])
                for place in np.flatnonzero(meets.any(0)).tolist():
                    yield pa.RecordBatch.from_pydict({"segment": [row["segments"][place]], "queries": [queries[meets[:, place]].tobytes()]})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment, held, queries in zip(batch.column("segment").to_pylist(), _records(batch.column("rows"), row_kind), _records(batch.column("queries"), kind), strict=True):
                ids, scores = _searched(held, segment, queries, k, same)
                query, window, rank = np.nonzero(scores > -np.inf)
                columns = [*(queries[name][query] for name in ("home", "place", "id")), window.astype(np.int32) + 1, ids[query, window, rank], whole_scores(scores[query, window, rank])]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["home", "place", "query_id", "window", "id", "score"])

    narrowed = stored(queries.join(rows, "segment").select("segment", "rows", "queries").mapInArrow(narrow, "queries binary"), "narrowed-queries")
    boxes = stored(segments.select("segment", "low", "high").coalesce(1 + segments.count() // rows_per_matrix(length)).mapInArrow(gather, "chunk bigint, segments array<bigint>, low binary, high binary"), "segment-boxes")
    chunks = [row.chunk for row in boxes.select("chunk").collect()]
    # The stated queries meet all boxes in blocks: one row per group and block.
    met = narrowed.withColumn("chunk", F.explode(F.array(*map(F.lit, chunks)).cast("array<bigint>"))).join(boxes, "chunk")
    sent = met.select("queries", "segments", "low", "high").mapInArrow(route, "segment bigint, queries binary")
    found = sent.join(rows, "segment").select("segment", "rows", "queries").mapInArrow(search, "home bigint, place bigint, query_id bigint, window int, id bigint, score bigint")
    order = Window.partitionBy("home", "place", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchor: Column, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding", scale: int = 256, positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """Hard negatives for every positive of every anchor.

    Scores are inner products of components floored at ``1 / scale`` and are
    exact. An anchor's positives are the ``positives`` highest-scoring other
    rows of its label. For each one, the ``negatives`` highest-scoring rows of
    other labels are returned whose score lies between ``least_percent`` and
    ``most_percent`` of the positive's, with ``rank`` from 1. Ties go to the
    smaller id; fewer are returned only where fewer exist.

    Labels are integers. Rows without id, label or usable vector take no part.
    Rows that repeat an id count as rows of their own. A positive with a
    negative score has no negatives, as its window is empty.
    """
    spark = rows.sparkSession
    labelled = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    vectors, length = whole_vectors(labelled, vector_col, scale, F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"), F.coalesce(anchor, F.lit(False)).alias("anchor"))
    if not length:
        return spark.createDataFrame([], RESULT)
    segments = _segments(vectors, length)
    anchors = stored(_anchors(segments, length), "anchors")
    pairs = stored(_best(anchors, segments, length, 1, positives, same=True), "positives")
    # A window per positive: scores within the two percentages of its own.
    score = F.col("score").cast("decimal(38,0)")
    low, high = F.ceil(score * least_percent / 100), F.floor(score * most_percent / 100)
    window = F.struct("place", F.col("rank").cast("bigint"), low.cast("bigint"), high.cast("bigint"))
    windows = pairs.where("score >= 0").groupBy(F.col("home").alias("segment")).agg(F.collect_list(window).alias("windows"))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment, old, found in zip(batch.column("segment").to_pylist(), _records(batch.column("queries"), _query_type(length, 1)), batch.column("windows"), strict=True):
                queries = np.empty(len(old), _query_type(length, positives))
                for name in ("home", "place", "id", "label", "vector"):
                    queries[name] = old[name]
                queries["low"], queries["high"] = _MOST, _LEAST  # an empty window
                place, rank, least, most = (found.values.field(i).to_numpy() for i in range(4))
                known = np.isin(place, old["place"])
                at = np.searchsorted(old["place"], place[known]), rank[known] - 1
                queries["low"][at], queries["high"][at] = least[known], most[known]
                yield pa.RecordBatch.from_pydict({"segment": [segment], "queries": [queries.tobytes()]})

    asked = anchors.join(windows, "segment").select("segment", "queries", "windows").mapInArrow(ask, "segment bigint, queries binary")
    found = _best(asked, segments, length, positives, negatives, same=False)
    positive = pairs.select("home", "place", F.col("rank").alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    negative = found.select("home", "place", F.col("query_id").alias("anchor_id"), "window", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return negative.join(positive, ["home", "place", "window"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
