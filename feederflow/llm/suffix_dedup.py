"""Removal of passages that an earlier document holds, byte by byte.

A passage is a string of ``length`` bytes. Each one is filed under its
minimiser, the gram with the smallest hash inside it; equal passages have equal
minimisers, so neighbouring passages with the same one make up a stretch, and
equal passages meet in the same shard.

First only checksums of stretches travel. A stretch that a smaller document
holds as a whole is settled by them. Text travels where different stretches
share a minimiser, and then from the smallest holder of each stretch alone.

Each shard sorts the suffixes of its stretches: ranks by eight bytes are
refined by doubling, and only groups that are still tied are sorted again.
Common prefixes follow Kasai's rule that the next suffix of a text loses one
byte at most. Suffixes that agree in ``length`` bytes are one passage, and its
smallest document keeps it. A minimiser met all over the corpus is split over
many tasks. Each settles what repeats inside it and lists the passages left,
and the lists are merged by their smallest document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feederflow.llm.hashing import mix64, span_hashes, text_slices
from feederflow.llm.storage import joinable, shuffle_width, stored

GRAM = 20
_MOST_FILTER_BITS = 29
_COMMON_SLICE = 256
_FACTORS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)]


@dataclass(frozen=True)
class PassageSettings:
    """``length`` in bytes. A minimiser whose different stretches fill more than
    ``common_slices`` slices of ``_COMMON_SLICE`` stretches counts as met all
    over the corpus."""

    length: int = 50
    common_slices: int = 200
    shard_bytes: int = 16 << 20


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    size, step, out = len(x) - width + 1, 1, x
    while step * 2 <= width:
        out = np.minimum(out[:-step], out[step:])
        step *= 2
    return np.minimum(out[:size], out[width - step : width - step + size])


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number, in byte order."""
    return np.ndarray((len(data) - 7,), ">u8", np.ascontiguousarray(data), 0, (1,)).astype(np.uint64)


def stretches(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and minimiser of each run of passages that share one."""
    if len(data) < length:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    eights, grams = _eights(data), len(data) - GRAM + 1
    hashes = mix64(eights[:grams] * _FACTORS[0] + eights[6 : 6 + grams] * _FACTORS[1] + eights[12 : 12 + grams] * _FACTORS[2])
    # The hash's upper half, then the place from the right: ties go to the last.
    ranked = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(grams, 0, -1).astype(np.uint64)
    place = grams - (_sliding_min(ranked, length - GRAM + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1])
    ends = np.append(starts[1:], len(place)) + length - 1
    # The smallest hashes crowd near zero; mixed again, they spread over all shards.
    return starts, ends, mix64(hashes[place[starts]])


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Places of ``data`` in the order of the suffixes that start there.

    Larsson-Sadakane refinement: a place's rank is the end of its group, and
    each round orders the tied groups by the rank ``known`` bytes further on.
    """
    size = len(data)
    keys = _eights(np.concatenate([data, np.zeros(7, np.uint8)]))
    order = np.argsort(keys)
    rank = np.empty(size + 1, np.int64)
    rank[size] = -1
    last = np.append(keys[order][1:] != keys[order][:-1], True)
    ends = np.flatnonzero(last)
    rank[order] = np.repeat(ends, np.diff(ends, prepend=-1))
    known = 8
    while True:
        group = rank[order]
        tied = np.flatnonzero(np.bincount(group, minlength=size)[group] > 1)
        if not len(tied):
            return order
        places = order[tied]
        ahead = rank[np.minimum(places + known, size)]
        again = np.argsort(group[tied] * (size + 1) + ahead + 1)
        places, ahead, group = places[again], ahead[again], group[tied]
        order[tied] = places
        last = np.append((group[1:] != group[:-1]) | (ahead[1:] != ahead[:-1]), True)
        ends = np.flatnonzero(last)
        rank[places] = np.repeat(tied[ends], np.diff(ends, prepend=-1))
        known *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, starts: np.ndarray, sizes: np.ndarray, most: int) -> np.ndarray:
    """For each entry of ``order`` the bytes it shares with the entry before,
    up to ``most``. Stretches are walked side by side, each by Kasai's rule."""
    before = np.full(len(data), -1, np.int64)
    before[order[1:]] = order[:-1]
    padded = np.concatenate([data, np.zeros(most + 1, np.uint8)])
    shared, held = np.zeros(len(data), np.int64), np.zeros(len(starts), np.int64)
    for step in range(int(sizes.max())):
        live = np.flatnonzero(sizes > step)
        here = starts[live] + step
        there, h = before[here], np.maximum(held[live] - 1, 0)
        grow = np.flatnonzero(there >= 0)
        h[there < 0] = 0
        while len(grow):
            grow = grow[(h[grow] < most) & (padded[here[grow] + h[grow]] == padded[there[grow] + h[grow]])]
            h[grow] += 1
        held[live] = shared[here] = h
    return shared[order]


def repeated_passages(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, owners: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Stretch number and offset of passages that a smaller owner's stretch holds."""
    order = suffix_array(data)
    shared = common_prefixes(data, order, starts, sizes, length)
    stretch = np.repeat(np.arange(len(starts)), sizes)[order]
    offset = order - starts[stretch]
    whole = offset + length <= sizes[stretch]
    # Suffixes too short for a passage sort among the others; they are taken
    # out, and a group breaks wherever any step between its members was short.
    breaks = np.cumsum(shared < length)[whole]
    if not len(breaks):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    stretch, offset = stretch[whole], offset[whole]
    first = np.concatenate([[0], np.flatnonzero(np.diff(breaks)) + 1])
    least = np.repeat(np.minimum.reduceat(owners[stretch], first), np.diff(np.append(first, len(breaks))))
    later = owners[stretch] > least
    return stretch[later], offset[later]


def _slices(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple]:
    """Per slice: its texts, and each stretch's start, end, minimiser, checksum, id, text."""
    for batch in batches:
        ids = batch.column("id").to_numpy(zero_copy_only=False)
        for first, _, texts in text_slices(batch, "text"):
            parts, at = [], 0
            for i, text in enumerate(texts):
                if text and len(text) >= length:
                    starts, ends, keys = stretches(np.frombuffer(text, np.uint8), length)
                    parts.append((starts, ends, keys, np.full(len(starts), ids[first + i]), np.full(len(starts), i), starts + at))
                at += len(text or b"")
            if parts:
                starts, ends, keys, own, text, begin = (np.concatenate(x) for x in zip(*parts, strict=True))
                data = np.frombuffer(b"".join(t or b"" for t in texts), np.uint8)
                yield texts, starts, ends, keys, span_hashes(data, begin, begin + ends - starts), own, text


# A stretch without its text: bits of the minimiser that follow those naming the
# shard, a checksum of the bytes, and where they are. Both together are 96 bits
# or more, so different stretches do not pass for equal.
MARK = np.dtype([("key", "<u4"), ("body", "<u8"), ("id", "<i8"), ("start", "<u4"), ("size", "<u2")])


def settled(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What the checksums of one shard's stretches decide.

    Returns the marks of stretches that a smaller document holds as a whole,
    those whose text has to be compared with other stretches, and the keys met
    in the latter with their number of different stretches.
    """
    marks = marks[np.lexsort((marks["id"], marks["body"], marks["key"]))]
    new_key = np.append(True, marks["key"][1:] != marks["key"][:-1])
    new_body = new_key | np.append(True, marks["body"][1:] != marks["body"][:-1])
    body, least = np.cumsum(new_body) - 1, marks["id"][new_body]
    first = marks["id"] == least[body]
    heads = np.flatnonzero(new_key[new_body])
    counts = np.diff(np.append(heads, len(least)))
    # Stretches of a single document take nothing from each other.
    mixed = np.minimum.reduceat(least, heads) < np.maximum.reduceat(least, heads)
    return marks[~first], marks[first & np.repeat(mixed, counts)[body]], marks["key"][new_key][mixed], counts[mixed]


def _filter_place(bodies: np.ndarray, ids: np.ndarray, part: int) -> np.ndarray:
    return (mix64(bodies ^ mix64(ids.astype(np.uint64))) & np.uint64(part - 1)).astype(np.int64)


def _settled_stretches(texts: DataFrame, settings: PassageSettings, shards: int, filter_bits: int) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Spans of whole stretches to remove, a filter of the stretches whose text
    is to be compared, and the minimisers met all over, by their leading bits.

    The filter grows with the corpus up to ``_MOST_FILTER_BITS``. Beyond that,
    more stretches travel in vain, and the result is the same.
    """
    bits = int(shards).bit_length() - 1
    part = 1 << (filter_bits - bits)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, starts, ends, keys, bodies, ids, _ in _slices(batches, settings.length):
            shard = (keys >> np.uint64(64 - bits)).astype(np.int64)
            order = np.argsort(shard, kind="stable")
            marks = np.empty(len(order), MARK)
            for c, x in zip(MARK.names, (keys >> np.uint64(32 - bits) & np.uint64(0xFFFFFFFF), bodies, ids, starts, ends - starts), strict=True):
                marks[c] = x[order]
            shard = shard[order]
            cuts = np.flatnonzero(np.diff(shard)) + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard[np.concatenate([[0], cuts])], pa.int64()), pa.array([_packed_rows(x) for x in np.split(marks, cuts)], pa.binary())], ["shard", "marks"])

    def settle(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        gone, wanted, keys, counts = settled(np.concatenate([_unpacked_rows(x.as_buffer(), MARK) for x in table.column("marks")]))
        found = np.zeros(part, bool)
        found[_filter_place(wanted["body"], wanted["id"], part)] = True
        common = keys[counts > settings.common_slices * _COMMON_SLICE].astype(np.uint64) | np.uint64(shard << 32)
        spans = pa.table({"id": gone["id"], "span": gone["start"].astype(np.int64) * _SPAN + gone["size"]})
        filters = pa.table({"shard": [shard], "wanted": pa.array([np.packbits(found).tobytes()], pa.binary()), "common": pa.array([common.tobytes()], pa.binary())})
        return pa.concat_tables([filters, spans], promote_options="default").select(["id", "span", "shard", "wanted", "common"])

    sent = texts.mapInArrow(send, "shard bigint, marks binary")
    rows = stored(sent.groupBy("shard").applyInArrow(settle, "id bigint, span bigint, shard bigint, wanted binary, common binary"), "settled-stretches")
    wanted, common = np.zeros((shards, part // 8), np.uint8), [np.empty(0, np.uint64)]
    for row in rows.where("shard is not null").select("shard", "wanted", "common").toLocalIterator():
        wanted[row.shard] = np.frombuffer(row.wanted, np.uint8)
        common.append(np.frombuffer(row.common, np.uint64))
    return rows.where("id is not null").select("id", "span"), wanted, np.sort(np.concatenate(common))


def _marked(wanted: np.ndarray, keys: np.ndarray, bodies: np.ndarray, ids: np.ndarray) -> np.ndarray:
    shards, size = wanted.shape
    shard = (keys >> np.uint64(65 - shards.bit_length())).astype(np.int64)
    at = _filter_place(bodies, ids, 8 * size)
    return (wanted[shard, at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & np.uint8(1) == 1


def _packed(data: bytes) -> bytes:
    """Text and row lists compressed for the way between tasks, their size first."""
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpacked(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def _packed_rows(rows: np.ndarray) -> bytes:
    """Rows by column and by byte position, where bytes are alike."""
    return _packed(b"".join(np.ascontiguousarray(rows[c]).view(np.uint8).reshape(len(rows), -1).T.tobytes() for c in rows.dtype.names))


def _unpacked_rows(data: bytes, dtype: np.dtype) -> np.ndarray:
    data = np.frombuffer(_unpacked(data), np.uint8)
    rows, at = np.empty(len(data) // dtype.itemsize, dtype), 0
    for c in dtype.names:
        width = dtype[c].itemsize
        rows[c] = np.ascontiguousarray(data[at : at + width * len(rows)].reshape(width, -1).T).view(dtype[c])[:, 0]
        at += width * len(rows)
    return rows


# A span is one number: its start times this, plus its length.
_SPAN = 1 << 10

_ROW = np.dtype([("stretch", "<i4"), ("id", "<i8"), ("place", "<i8")])


def repeated_spans(docs: DataFrame, settings: PassageSettings = PassageSettings()) -> DataFrame:
    """``id`` and ``span`` (start and length in bytes, see ``_SPAN``) of passages
    to remove from ``docs`` (``id``, ``text``). Spans of a document may overlap."""
    spark, length = docs.sparkSession, settings.length
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 << min(20, int(max(4 * shuffle_width(spark), total // settings.shard_bytes)).bit_length())
    bits = shards.bit_length() - 1
    filter_bits = max(bits + 3, min(_MOST_FILTER_BITS, int(total // 8).bit_length()))
    whole, *filters = _settled_stretches(docs, settings, shards, filter_bits)
    wanted, common = (spark.sparkContext.broadcast(x) for x in filters)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, starts, ends, keys, sums, ids, text in _slices(batches, length):
            keep = np.flatnonzero(_marked(wanted.value, keys, sums, ids))
            # A common minimiser's stretches are spread by document over an eighth of the shards.
            part = np.uint64(1) + mix64(ids[keep].astype(np.uint64)) % np.uint64(max(1, shards // 8))
            spread = np.where(np.isin(keys[keep] >> np.uint64(32 - bits), common.value), part, np.uint64(0))
            shard = ((keys[keep] + spread * _FACTORS[0]) >> np.uint64(8)) % np.uint64(shards)
            order = np.argsort(shard * np.uint64(2) + (spread > 0), kind="stable")
            rows = {"shard": [], "common": [], "body": [], "sizes": [], "rows": []}
            group = (shard * np.uint64(2) + (spread > 0))[order]
            for part in np.split(order, np.flatnonzero(np.diff(group)) + 1) if len(order) else []:
                bodies: dict[bytes, int] = {}
                held = np.empty(len(part), _ROW)
                own = keep[part]
                held["id"], held["place"] = ids[own], starts[own]
                held["stretch"] = [bodies.setdefault(texts[t][a:b], len(bodies)) for t, a, b in zip(text[own].tolist(), starts[own].tolist(), ends[own].tolist(), strict=True)]
                rows["shard"].append(int(shard[part[0]]))
                rows["common"].append(bool(spread[part[0]] > 0))
                rows["body"].append(_packed(b"".join(bodies)))
                rows["sizes"].append(np.fromiter(map(len, bodies), np.int32, len(bodies)).tobytes())
                rows["rows"].append(_packed_rows(held))
            yield pa.RecordBatch.from_pydict(rows, pa.schema({"shard": pa.int64(), "common": pa.bool_(), "body": pa.binary(), "sizes": pa.binary(), "rows": pa.binary()}))

    def sort(table: pa.Table) -> pa.Table:
        bodies: dict[bytes, int] = {}
        found = []
        for body, sizes, rows in zip(*(table.column(c).to_pylist() for c in ("body", "sizes", "rows")), strict=True):
            body, held = _unpacked(body), _unpacked_rows(rows, _ROW)
            ends = np.cumsum(np.frombuffer(sizes, np.int32)).tolist()
            number = np.array([bodies.setdefault(body[a:b], len(bodies)) for a, b in zip([0, *ends[:-1]], ends, strict=True)], np.int32)
            held["stretch"] = number[held["stretch"]]
            found.append(held)
        rows = np.concatenate(found)
        sizes = np.fromiter(map(len, bodies), np.int64, len(bodies))
        owners = np.full(len(bodies), np.iinfo(np.int64).max)
        np.minimum.at(owners, rows["stretch"], rows["id"])
        data = np.frombuffer(b"".join(bodies), np.uint8)
        first = owners[rows["stretch"]] == rows["id"]
        # Whatever repeats a whole stretch goes; the first holder is compared inside.
        later = rows[~first]
        spans = [(later["id"], later["place"], later["place"] + sizes[later["stretch"]])]
        stretch, offset = repeated_passages(data, np.cumsum(sizes) - sizes, sizes, owners, length)
        listed = []
        if table.column("common")[0].as_py():
            listed.append(_listed(data, sizes, rows[first], stretch, offset, length))
        if len(stretch):
            order = np.lexsort((offset, stretch))
            stretch, offset = stretch[order], offset[order]
            cut = np.flatnonzero((np.diff(stretch) != 0) | (np.diff(offset) != 1))
            low, high = np.concatenate([[0], cut + 1]), np.append(cut, len(stretch) - 1)
            holders = rows[first]
            holders = holders[np.argsort(holders["stretch"], kind="stable")]
            a, b = (np.searchsorted(holders["stretch"], stretch[low], side=s) for s in ("left", "right"))
            run = np.repeat(np.arange(len(low)), b - a)
            holder = holders[np.repeat(a - np.cumsum(b - a) + (b - a), b - a) + np.arange(len(run))]
            spans.append((holder["id"], holder["place"] + offset[low][run], holder["place"] + offset[high][run] + length))
        ids, starts, stops = (np.concatenate(x).astype(np.int64) for x in zip(*spans, strict=True))
        return pa.concat_tables([pa.table({"id": ids, "span": starts * _SPAN + stops - starts, "passage": pa.nulls(len(ids), pa.binary())}), *listed])

    sent = docs.mapInArrow(send, "shard bigint, common boolean, body binary, sizes binary, rows binary")
    found = stored(sent.groupBy("shard", "common").applyInArrow(sort, "id bigint, span bigint, passage binary"), "repeated-passages")
    return whole.unionByName(found.where("passage is null").select("id", "span")).unionByName(_merged(found.where("passage is not null")))


def _listed(data: np.ndarray, sizes: np.ndarray, rows: np.ndarray, stretch: np.ndarray, offset: np.ndarray, length: int) -> pa.Table:
    """The passages of ``rows``, to be merged with other tasks', without those
    that this task has settled (``stretch``, ``offset``)."""
    starts = np.cumsum(sizes) - sizes
    settled = np.zeros(len(data), bool)
    settled[starts[stretch] + offset] = True
    count = sizes[rows["stretch"]] - length + 1
    row = np.repeat(np.arange(len(rows)), count)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    begin = starts[rows["stretch"]][row] + inside
    open_ = ~settled[begin]
    row, inside, begin = row[open_], inside[open_], begin[open_].tolist()
    body = data.tobytes()
    place = rows["place"][row] + inside
    return pa.table({"id": rows["id"][row], "span": place * _SPAN + length, "passage": pa.array([body[a : a + length] for a in begin], pa.binary())})


def _merged(listed: DataFrame) -> DataFrame:
    """Listed passages that a smaller document lists too.

    Spark merges the sorted lists: a partial minimum per passage, joined back.
    """
    least = listed.groupBy("passage").agg(F.min("id").alias("first"))
    return listed.join(least, "passage").where("id > first").select("id", "span")


def _runs(spans: DataFrame) -> DataFrame:
    """Per id, its spans joined where they overlap or touch: ``starts`` and ``stops``."""
    apart = 1 << 36  # more than the length of any text

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pc.list_value_length(batch.column("spans")).to_numpy(zero_copy_only=False)
            starts, sizes = np.divmod(pc.list_flatten(batch.column("spans")).to_numpy(), _SPAN)
            starts = starts + np.repeat(np.arange(len(counts)), counts) * apart
            order = np.argsort(starts)
            starts, reach = starts[order], np.maximum.accumulate((starts + sizes)[order])
            first = np.flatnonzero(np.append(True, starts[1:] > reach[:-1])[: len(starts)])
            row, low = np.divmod(starts[first], apart)
            high = reach[np.append(first[1:], len(starts)) - 1] - row * apart if len(first) else low
            bounds = pa.array(np.searchsorted(row, np.arange(len(counts) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(bounds, pa.array(x, pa.int64())) for x in (low, high)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *lists], ["id", "starts", "stops"])

    grouped = spans.groupBy("id").agg(F.collect_list("span").alias("spans"))
    return grouped.mapInArrow(join, "id bigint, starts array<bigint>, stops array<bigint>")


def without_repeated_passages(docs: DataFrame, settings: PassageSettings = PassageSettings(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts without the bytes of passages that a document of smaller id holds.

    Returns per row: the id, ``kept`` (the remaining bytes), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (maximal removed runs). Null texts count as
    empty. Passages never reach across texts. Rows that repeat an id are one
    document to others: none of them is a smaller document for the rest, and
    all lose what any of them lost at the same place. Rows without an id keep
    everything and take nothing from others.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    spans = repeated_spans(texts.where("id is not null"), settings)
    lost = stored(_runs(spans), "lost-spans")
    size = lost.agg(F.sum(64 + 16 * F.size("starts"))).first()[0] or 0

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, part in text_slices(batch, "text"):
                kept, removed, runs = [], [], []
                for text, *spans in zip(part, *(batch.column(c)[first:last] for c in ("starts", "stops")), strict=True):
                    n = 0
                    if spans[0].is_valid:
                        # Under a repeated id, a span may reach past a shorter text.
                        at = [np.minimum(x.values.to_numpy(), len(text)) for x in spans]
                        change = np.bincount(at[0], minlength=len(text) + 1) - np.bincount(at[1], minlength=len(text) + 1)
                        stay = np.cumsum(change[:-1]) == 0
                        n = int(np.count_nonzero(np.diff(stay, prepend=True) & ~stay))
                        removed.append(len(text) - int(stay.sum()))
                        text = np.frombuffer(text, np.uint8)[stay].tobytes()
                    else:
                        removed.append(0)
                    kept.append(text)
                    runs.append(n)
                sizes = pa.array([len(t) for t in part], pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column("id")[first:last], pa.array(kept, pa.binary()), sizes, pa.array(removed, pa.int64()), pa.array(runs, pa.int64())], [id_col, "kept", "n_bytes", "n_removed", "n_spans"])

    return texts.join(joinable(lost, size), "id", "left").mapInArrow(cut, f"`{id_col}` bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
