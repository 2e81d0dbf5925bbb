"""Benchmark items in documents, also with other numbers, names and units.

Texts become templates: numbers, names and units turn into typed placeholders,
other words lose case and outer punctuation. Windows of a template, and of the
words as they are, are joined by hash with those of the benchmark. Windows with the item's own values always
count. Those with other values have to be consistent: one value of the item
stands for one value of the document throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feederflow.llm.hashing import SPACE, Words, mix64, span_hashes, text_slices, words_of
from feederflow.llm.storage import stored

UNITS = (
    "mm cm m km in ft yd mi mg g kg t oz lb ml cl l gal s sec min h hr hours minutes seconds days weeks months years "
    "meters metres miles feet inches grams kilograms pounds litres liters dollars euros pounds cents percent mph km/h"
).split()
_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (1, 2, 3))
_FILTER_BITS = 23


@dataclass(frozen=True)
class TemplateSettings:
    """An item is found in a document that covers ``min_cover`` of its words
    with windows of ``window_words``. A window with placeholders needs
    ``min_literals`` other words; one of unchanged words needs none. An
    unbroken run of ``min_run`` of the item's words, with its own values, is
    enough whatever the cover."""

    window_words: int = 5
    min_cover: float = 0.8
    min_literals: int = 3
    min_run: int = 13


def _flags(chars: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(chars)] = True
    return out


_DIGIT, _UPPER = _flags(b"0123456789"), _flags(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
# Scripts written without spaces, and their punctuation.
_UNSPACED = [(0x0E00, 0x109F), (0x1780, 0x17FF), (0x2E80, 0x312F), (0x31A0, 0x9FFF), (0xF900, 0xFAFF), (0xFF00, 0xFFEF), (0x20000, 0x3FFFF)]
_UNSPACED_MARKS = [(0x3000, 0x3004), (0x3008, 0x3020), (0xFF00, 0xFF0F), (0xFF1A, 0xFF20), (0xFF3B, 0xFF40), (0xFF5B, 0xFF65)]
_UNSPACED_LEADS = _flags(bytes([0xE0, 0xE1, *range(0xE2, 0xEA), 0xEF, 0xF0]))
_OUTER, _STOP = _flags(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"), _flags(b".!?:\"")


def _within(codes: np.ndarray, ranges: list[tuple[int, int]]) -> np.ndarray:
    return np.logical_or.reduce([(codes >= low) & (codes <= high) for low, high in ranges])


def _cut_characters(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and bounds of the words, where each character of a script
    without spaces is a word, and which of them are no such script's marks."""
    data = words.data
    lead = np.flatnonzero(_UNSPACED_LEADS[data])
    size = np.where(data[lead] < 0xF0, 3, 4)
    lead, size = lead[lead + size < len(data)], size[lead + size < len(data)]
    codes = data[lead].astype(np.int64) & np.where(size == 3, 15, 7)
    for j in range(1, 4):
        codes = np.where(j < size, codes << 6 | data[np.minimum(lead + j, len(data) - 1)] & 63, codes)
    alone = _within(codes, _UNSPACED)
    if not alone.any():
        return words.starts.copy(), words.ends.copy(), words.bounds, np.ones(len(words.starts), bool)
    begin, end = lead[alone], (lead + size)[alone]
    starts = np.unique(np.concatenate([words.starts, begin, end[~SPACE[data[end]]]]))
    ends = np.unique(np.concatenate([words.ends, end, begin[~SPACE[data[begin - 1]]]]))
    marks = begin[_within(codes[alone], _UNSPACED_MARKS)]
    return starts, ends, np.searchsorted(starts, words.text_starts), ~np.isin(starts, marks)


@dataclass
class _Windows:
    text: np.ndarray
    at: np.ndarray
    key: np.ndarray
    slots: np.ndarray  # window x word: hash of a slot's value, 0 for a literal


def template_windows(texts: list[bytes], settings: TemplateSettings, short: list[int] | None = None) -> tuple[_Windows, np.ndarray]:
    """Windows of every text's template, and the number of words per text.

    A word of punctuation alone is skipped. A capitalised word inside a
    sentence is a name, unless the word before it is capitalised text too
    (headings, shouting). Each window also comes with its words as they are.
    A text shorter than a window is one window as a whole; ``short`` asks for
    all windows of these smaller sizes instead, in which such a text may occur.
    """
    raw = words_of(texts, lower=False)
    data = raw.data
    starts, ends, bounds, kept = _cut_characters(raw)
    last = data[ends - 1]
    for edge, step in ((starts, 1), (ends, -1)):
        todo = np.arange(len(edge))
        while len(todo):
            todo = todo[(starts[todo] < ends[todo]) & _OUTER[data[edge[todo] - (step < 0)]]]
            edge[todo] += step
    kept &= starts < ends
    bounds = np.concatenate([[0], np.cumsum(kept)])[bounds]
    starts, ends, last = starts[kept], ends[kept], last[kept]
    first = np.zeros(len(starts), bool)
    first[1:] = _STOP[last[:-1]]
    first[bounds[:-1][bounds[:-1] < len(first)]] = True
    words = span_hashes(np.frombuffer(data.tobytes().lower(), np.uint8), starts, ends) | np.uint64(8)
    upper = _UPPER[data[starts]]
    shouted = upper & (ends - starts > 1) & _UPPER[data[np.minimum(starts + 1, len(data) - 1)]]
    number = _DIGIT[data[starts]]
    unit = np.zeros(len(starts), bool)
    unit[1:] = number[:-1] & np.isin(words[1:], _unit_hashes())
    name = upper & ~first & ~shouted
    tokens = np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], words)
    slots = np.where(tokens == words, np.uint64(0), words)

    size, sizes = settings.window_words, np.diff(bounds)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    left = bounds[1:][owner] - np.arange(len(tokens))  # words from here to the text's end
    full = np.flatnonzero(left >= size)
    literal = np.concatenate([[0], np.cumsum(slots == 0)])
    literals = literal[full + size] - literal[full]
    changeable = full[(literals >= settings.min_literals) & (literals < size)]
    parts = [(full, _run_keys(words, full, size)), (changeable, _run_keys(tokens, changeable, size))]
    for n in range(1, size) if short is None else short:
        at = np.flatnonzero((left == n) & (sizes[owner] == n) if short is None else left >= n)
        parts.append((at, _run_keys(words, at, n)))
    at, key = (np.concatenate(x) for x in zip(*parts, strict=True))
    values = np.zeros((len(at), size), np.uint64)
    values[len(full) : len(full) + len(changeable)] = slots[changeable[:, None] + np.arange(size)]
    return _Windows(owner[at], at - bounds[owner[at]], key, values), sizes


def _run_keys(tokens: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    key = np.zeros(len(at), np.uint64)
    for j in range(size):
        key = mix64(key ^ tokens[at + j])
    return key


def _unit_hashes() -> np.ndarray:
    words = words_of([" ".join(UNITS).encode()])
    return words.hashes() | np.uint64(8)


def _window_table(texts: DataFrame, id_col: str, text_col: str, settings: TemplateSettings, wanted: np.ndarray | None = None, short: list[int] | None = None) -> DataFrame:
    """Windows as rows ``id``, ``words``, ``at``, ``key``, ``slots``; with
    ``wanted``, a bit per hash range, only those that may match."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(id_col).to_numpy(zero_copy_only=False)
            for start, _, part in text_slices(batch, text_col):
                w, sizes = template_windows([t or b"" for t in part], settings, short)
                keep = slice(None) if wanted is None else wanted[w.key >> np.uint64(64 - _FILTER_BITS)]
                text, slots = w.text[keep], w.slots[keep]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[start + text].astype(np.int64)), pa.array(sizes[text].astype(np.int64)), pa.array(w.at[keep].astype(np.int64)), pa.array(w.key[keep].view(np.int64)),
                     pa.ListArray.from_arrays(np.arange(len(slots) + 1, dtype=np.int32) * slots.shape[1], slots.reshape(-1).view(np.int64))],
                    ["id", "words", "at", "key", "slots"])

    rows = texts.select(F.col(id_col).cast("bigint").alias(id_col), F.col(text_col).cast("string").alias(text_col))
    return rows.where(F.col(id_col).isNotNull()).mapInArrow(run, "id bigint, words bigint, at bigint, key bigint, slots array<bigint>")


def _consistent(changed: str) -> Column:
    """The windows of an array of (at, slot) without an item value that stands
    for several document values in them."""
    pairs = F.array_distinct(F.flatten(F.col(f"{changed}.slot")))
    several = F.filter(pairs, lambda x: F.exists(pairs, lambda y: (x.theirs == y.theirs) & (x.ours != y.ours)))
    return F.filter(changed, lambda w: ~F.arrays_overlap(F.transform(w.slot, lambda x: x.theirs), F.transform(several, lambda x: x.theirs)))


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, settings: TemplateSettings = TemplateSettings(),
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Which documents hold which benchmark items.

    Returns one row per document and item found: the document's id, the item's
    id, ``cover`` (share of the item's words inside matching windows) and
    ``changed_slots`` (slots whose value differs from the item's). Clean
    documents have no row. Rows without an id or text match nothing; rows that
    repeat an id count as one document. Items of fewer than ``window_words``
    words are found where all their words stand in a row. Items of ASCII
    punctuation alone have no words and match nothing.
    """
    items = stored(_window_table(benchmark, item_col, item_text_col, settings), "benchmark-windows")
    # At most 2**23 numbers, however large the benchmark: hash ranges in use.
    ranges = items.select(F.shiftrightunsigned("key", 64 - _FILTER_BITS).alias("range")).distinct().toPandas()["range"]
    wanted = np.zeros(1 << _FILTER_BITS, bool)
    wanted[ranges.to_numpy(np.int64)] = True
    short = [r.words for r in items.where(F.col("words") < settings.window_words).select("words").distinct().collect()]
    found = _window_table(docs, id_col, text_col, settings, wanted, short).select("id", "key", F.col("at").alias("place"), F.col("slots").alias("values"))
    both = found.join(items.withColumnRenamed("id", "item"), "key")
    slots = F.filter(F.arrays_zip(F.col("slots").alias("theirs"), F.col("values").alias("ours")), lambda x: x.theirs != 0)
    both = both.withColumn("slot", slots).withColumn("differs", F.exists("slot", lambda x: x.theirs != x.ours))
    # A document may hold an item in parts: each alignment has its own slots.
    aligned = (
        both.groupBy("id", "item", "words", (F.col("place") - F.col("at")).alias("shift"))
        .agg(F.collect_set(F.when(~F.col("differs"), F.col("at"))).alias("same"), F.collect_set(F.when(F.col("differs"), F.struct("at", "slot"))).alias("changed"))
        .withColumn("changed", _consistent("changed"))
    )
    windows = F.array_union("same", F.col("changed.at"))
    ahead, places = max(0, settings.min_run - settings.window_words), F.array_sort("same")
    long_run = F.exists(F.transform(places, lambda at, i: F.get(places, i + ahead) == at + ahead), lambda x: F.coalesce(x, F.lit(False)))
    spans = F.flatten(F.transform(windows, lambda at: F.sequence(at, at + F.least("words", F.lit(settings.window_words)) - 1)))
    covered = aligned.withColumn("covered", spans).withColumn("quoted", long_run & (F.col("words") >= settings.min_run)).groupBy("id", "item", "words").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("covered")))).alias("n"), F.max("quoted").alias("quoted"),
        F.array_distinct(F.flatten(F.collect_list(F.flatten("changed.slot")))).alias("slot"))
    cover = F.col("n") / F.col("words")
    return covered.where((cover >= settings.min_cover) | F.col("quoted")).select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), cover.alias("cover"),
        F.size(F.filter("slot", lambda x: x.theirs != x.ours)).alias("changed_slots"))
