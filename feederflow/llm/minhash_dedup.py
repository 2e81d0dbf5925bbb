"""Near-duplicate documents by circulant MinHash.

Two pseudo-random permutations of the 32-bit integers produce every
coordinate of a signature: the first scatters a document's shingles, the
second is read at circularly shifted positions, one shift per coordinate, and
the smallest value found is the coordinate. Coordinates are banded; documents
that share a band are candidates, and a link counts only after the exact
Jaccard similarity of the full shingle sets.

Groups of thousands of near copies are resolved without listing their pairs.
Equal sets are one class. Every class compares itself with one pivot of its
buckets, then with a few others; what is connected by then needs no further
comparison. A class that shares too few shingles with all remaining candidates
together cannot be linked to any of them and leaves. The others meet the most
typical member of their buckets, the one with the fewest shingles of its own.
Only classes still outside their bucket's main component meet all of the
bucket's other members, and a pair is compared in full only if its sizes, the
shingles that nobody else holds and a bitmap of each set allow the link, so no
link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feederflow.llm.components import connected_components
from feederflow.llm.hashing import SMALL_SLICE_BYTES, mix64, shingle_hashes, text_slices, words_of
from feederflow.llm.storage import joinable, stored


@dataclass(frozen=True)
class MinHashSettings:
    """``bands`` x ``rows`` coordinates. With 30 x 6 a pair at similarity 0.8
    is missed with probability 1e-4, one at 0.9 practically never."""

    shingle_words: int = 5
    threshold_percent: int = 80
    bands: int = 30
    rows: int = 6
    pivot_rounds: int = 3
    pivots: int = 4  # per class, from the second round on


def _scatter(x: np.ndarray, spare: np.ndarray) -> None:
    """A fixed permutation of the 32-bit integers, applied in place."""
    for factor, shift in ((0x7FEB352D, 15), (0x846CA68B, 16)):
        np.right_shift(x, np.uint32(shift), out=spare)
        np.bitwise_xor(x, spare, out=x)
        np.multiply(x, np.uint32(factor), out=x)
    np.right_shift(x, np.uint32(16), out=spare)
    np.bitwise_xor(x, spare, out=x)


def signatures(sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """A row of ``coordinates`` minima per non-empty shingle set."""
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    first = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    spare, shifted = np.empty_like(first), np.empty_like(first)
    _scatter(first, spare)
    out = np.empty((coordinates, len(sets)), np.uint32)
    for k in range(coordinates):
        np.add(first, np.uint32(k + 1), out=shifted)
        _scatter(shifted, spare)
        np.minimum.reduceat(shifted, starts, out=out[k])
    return out.T


def _band_keys(minima: np.ndarray, settings: MinHashSettings) -> np.ndarray:
    keys = np.zeros((len(minima), settings.bands), np.uint64) + np.arange(settings.bands, dtype=np.uint64)
    blocks = minima.reshape(len(minima), settings.bands, settings.rows).astype(np.uint64)
    for r in range(settings.rows):
        keys = mix64(keys ^ blocks[:, :, r])
    return keys.view(np.int64)


def shingle_signatures(docs: DataFrame, settings: MinHashSettings, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, number of distinct shingles, a 128-bit hash of the set, band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, texts in text_slices(batch, text_col, SMALL_SLICE_BYTES):
                words = words_of([t or b"" for t in texts])
                sets = shingle_hashes(words.hashes(), words.bounds, settings.shingle_words)
                sizes = np.array([len(s) for s in sets])
                full = np.flatnonzero(sizes)
                keys = [None] * len(sets)
                if len(full):
                    minima = signatures([sets[i] for i in full], settings.bands * settings.rows)
                    for i, row in zip(full.tolist(), _band_keys(minima, settings), strict=True):
                        keys[i] = row
                marks = [[int(mix64(s ^ np.uint64(seed)).sum(dtype=np.uint64).astype(np.int64)) for s in sets] for seed in (1, 2)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(id_col)[start:stop].cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(marks[0], pa.int64()),
                     pa.array(marks[1], pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                    ["id", "n_shingles", "mark_a", "mark_b", "keys"],
                )

    columns = docs.select(F.col(id_col).cast("bigint").alias(id_col), F.col(text_col).cast("string").alias(text_col))
    return columns.mapInArrow(run, "id bigint, n_shingles bigint, mark_a bigint, mark_b bigint, keys array<bigint>")


def _shingle_sets(docs: DataFrame, settings: MinHashSettings, id_col: str, text_col: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, texts in text_slices(batch, text_col, SMALL_SLICE_BYTES):
                words = words_of([t or b"" for t in texts])
                sets = shingle_hashes(words.hashes(), words.bounds, settings.shingle_words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(id_col)[start:stop], pa.array([s.tobytes() for s in sets], pa.binary())], ["id", "shingles"])

    return docs.select(id_col, text_col).mapInArrow(run, "id bigint, shingles binary")


def _linked(pairs: DataFrame, sets: DataFrame, threshold_percent: int) -> DataFrame:
    """The pairs ``u``, ``v`` whose full sets reach the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("of_u"), batch.column("of_v"), strict=True):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                both = np.concatenate([a, b])
                both.sort(kind="stable")
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * common >= threshold_percent * (len(a) + len(b) - common))
            yield pa.RecordBatch.from_arrays([batch.column("u"), batch.column("v")], ["u", "v"]).filter(pa.array(keep, pa.bool_()))

    u = sets.select(F.col("id").alias("u"), F.col("shingles").alias("of_u"))
    v = sets.select(F.col("id").alias("v"), F.col("shingles").alias("of_v"))
    # The pivots' sets join first: they are few, and the pairs are still narrow.
    return pairs.join(v, "v").join(u, "u").select("u", "v", "of_u", "of_v").mapInArrow(run, "u bigint, v bigint")


def _unsettled(members: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Bucket members with their component, of buckets that hold several."""
    if labels is None:
        return members.withColumn("label", F.col("id"))
    named = (
        members.drop("label")
        .join(labels.withColumnRenamed("node", "id"), "id", "left")
        .select("key", "id", F.coalesce("root", "id").alias("label"))
    )
    mixed = named.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high")
    return named.join(mixed.select("key"), "key", "left_semi")


def near_duplicate_groups(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings(), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group the documents linked, directly or through others, by similar text.

    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (the
    smallest id reachable, itself included) and ``kept`` (it is that id).

    Null or wordless texts have no shingles and stay alone. Rows that repeat an
    id are compared each by its own text and share the id's component. A null
    id is never linked: its component is null and it is kept. Other columns of
    ``docs`` are not read. An empty table gives an empty result.
    """
    signed = stored(shingle_signatures(docs, settings, id_col, text_col), "signatures")
    real = signed.where("n_shingles > 0 and id is not null")
    mark = ["mark_a", "mark_b", "n_shingles"]
    classes = real.groupBy(*mark).agg(F.min("id").alias("first"))
    # A class is compared through the row that holds its smallest id.
    own = real.join(classes, mark).select("id", "first", "keys")
    copies = stored(own.where("id <> first").select(F.col("id").alias("u"), F.col("first").alias("v")).distinct(), "copies")
    banded = own.where("id = first").select("id", F.explode("keys").alias("key"))
    busy = banded.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a <> b")
    members = stored(banded.join(busy.select("key"), "key", "left_semi").distinct(), "buckets")

    ids = stored(members.select("id").distinct(), "candidates")
    texts = docs.select(F.col(id_col).cast("bigint").alias(id_col), F.col(text_col).cast("string").alias(text_col))
    wanted = texts.join(joinable(ids.withColumnRenamed("id", id_col), 16 * ids.count()), id_col, "left_semi")
    sets = stored(_shingle_sets(wanted, settings, id_col, text_col), "shingles")

    labels = shares = None
    for turn in range(settings.pivot_rounds + 2):
        members = _unsettled(members, labels)
        if turn:
            members = stored(members, "unsettled")
        if turn and members.isEmpty():
            break
        if turn == settings.pivot_rounds:
            shares = stored(_own_shares(members, sets), "own-shingles")
            members = stored(_linkable(members, shares, settings.threshold_percent), "linkable")
        if turn < settings.pivot_rounds:
            pairs = _pivot_pairs(members, _hashed_orders(turn, settings.pivots if turn else 1))
        elif turn == settings.pivot_rounds:
            pairs = _pivot_pairs(members.join(shares, "id"), [F.col("own") / F.col("size")])
        else:
            pairs = _remaining_pairs(_with_parities(members, sets).join(shares, "id"), settings.threshold_percent)
        found = stored(_linked(pairs, sets, settings.threshold_percent), "links")
        if labels is None:
            labels = connected_components(found)
        elif not found.isEmpty():
            # Each node's link to its root stands for all links found so far.
            labels = connected_components(found.unionByName(labels.toDF("u", "v")))
    # Copies follow their class, and the class its component.
    named = labels.withColumnRenamed("node", "first")
    firsts = copies.select(F.col("u").alias("id"), F.col("v").alias("first")).join(named, "first", "left").select("id", F.coalesce("root", "first").alias("root"))
    roots = firsts.unionByName(labels.withColumnRenamed("node", "id")).groupBy("id").agg(F.min("root").alias("root"))
    return signed.join(roots, "id", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("root", "id").alias("component_id"), F.col("root").isNull().alias("kept")
    )


def _hashed_orders(turn: int, count: int) -> list[Column]:
    return [F.xxhash64("id", F.lit(turn), F.lit(i)) for i in range(count)]


def _pivot_pairs(members: DataFrame, orders: list[Column]) -> DataFrame:
    """Each member with the first member, in each of ``orders``, of all its buckets."""
    names = [f"pivot{i}" for i in range(len(orders))]
    ranks = [F.struct(order.alias("rank"), F.col("id").alias("v"), F.col("label").alias("v_label")) for order in orders]
    first = members.groupBy("key").agg(*[F.min(r).alias(n) for r, n in zip(ranks, names, strict=True)])
    each = members.join(first, "key").groupBy("id", "label").agg(*[F.min(n).alias(n) for n in names])
    chosen = each.select(F.col("id").alias("u"), "label", F.explode(F.array(*names)).alias("pivot"))
    return chosen.where("label <> pivot.v_label").select("u", "pivot.v").distinct()


def _own_shares(members: DataFrame, sets: DataFrame) -> DataFrame:
    """``size`` of each member's set, and ``own``, its shingles that no other member holds."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, own in zip(batch.column("id").to_pylist(), batch.column("shingles"), strict=True):
                values = np.frombuffer(own.as_buffer(), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), i)), pa.array(values)], ["id", "shingle"])

    held = sets.join(members.select("id").distinct(), "id", "left_semi")
    shingles = held.mapInArrow(spread, "id bigint, shingle bigint")
    single = shingles.groupBy("shingle").agg(F.count("*").alias("n"), F.min("id").alias("id")).where("n = 1").groupBy("id").agg(F.count("*").alias("own"))
    sizes = held.select("id", (F.octet_length("shingles") / 8).cast("bigint").alias("size"))
    return sizes.join(single, "id", "left").select("id", "size", F.coalesce("own", F.lit(0)).alias("own"))


def _linkable(members: DataFrame, shares: DataFrame, threshold_percent: int) -> DataFrame:
    """Members that share enough shingles with the others taken together.

    Two sets at the threshold have at least that share of either in common, so
    a member with more shingles of its own than that has no link here.
    """
    alone = shares.where(100 * (F.col("size") - F.col("own")) < threshold_percent * F.col("size"))
    return members.join(alone.select("id"), "id", "left_anti")


_PARITY_BITS = 1024


def _with_parities(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Members with ``odd``: a bit per range of hashes that tells whether the
    set holds an odd number of shingles in it, and ``keys``, all their buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shift = np.uint64(64 - (_PARITY_BITS.bit_length() - 1))
        for batch in batches:
            values = [np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column("shingles")]
            counts = [np.bincount((v >> shift).astype(np.int64), minlength=_PARITY_BITS) for v in values]
            odd = [np.packbits((c & 1).astype(np.uint8)).view(np.int64) for c in counts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(odd, pa.list_(pa.int64()))], ["id", "odd"])

    # A member has at most one bucket per band.
    buckets = members.groupBy("id").agg(F.collect_list("key").alias("keys"))
    wanted = sets.join(members.select("id").distinct(), "id", "left_semi")
    return members.join(wanted.mapInArrow(run, "id bigint, odd array<bigint>"), "id").join(buckets, "id")


def _remaining_pairs(members: DataFrame, threshold_percent: int) -> DataFrame:
    """Members outside their bucket's largest component with those of other components.

    Shingles that nobody else holds are in one of the two sets only, and so is
    one for every bit in which two parities differ. Pairs with more of them than
    the threshold allows have no link and are left out. A pair that shares
    several buckets is made in the least of them only.
    """
    sizes = members.groupBy("key", "label").agg(F.count("*").alias("n"))
    main = sizes.groupBy("key").agg(F.max(F.struct("n", "label")).alias("main")).select("key", F.col("main.label").alias("main"))
    marked = members.join(main, "key")

    def side(rows: DataFrame, name: str, *more) -> DataFrame:
        return rows.select("key", F.col("id").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in ("label", "size", "own", "odd", "keys")], *more)

    outside = side(marked.where("label <> main"), "u")
    others = side(marked, "v", (F.col("label") != F.col("main")).alias("out"))
    words = range(_PARITY_BITS // 64)
    differing = sum((F.bit_count(F.col("u_odd")[i].bitwiseXOR(F.col("v_odd")[i])) for i in words), F.lit(0))
    allowed = (F.col("u_size") + F.col("v_size")) * (100 - threshold_percent)
    possible = ((F.col("u_own") + F.col("v_own")) * (100 + threshold_percent) <= allowed) & (differing * (100 + threshold_percent) <= allowed)
    once = F.col("key") == F.array_min(F.array_intersect("u_keys", "v_keys"))
    # Two members that are both outside meet once, in the order of their ids.
    return outside.join(others, "key").where("u_label <> v_label and (not out or u > v)").where(possible & once).select("u", "v")
