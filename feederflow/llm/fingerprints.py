"""Document fingerprints from closed syncmers.

A text is read as a sequence of words. Of all runs of ``run_words`` words, those
are anchors whose smallest inner run, by hash, lies at the start or the end.
Whether a run is an anchor depends on its own words alone, so two texts share
every anchor that lies in a passage they share, wherever it stands in each. A
fingerprint holds the smallest anchor hashes. Everything is built from Spark's
own functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feederflow.llm.storage import joinable

#: Scripts written without spaces, in which each character is a word: Thai and
#: Lao, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF"
#: Other runs without spaces are words, cut every 32 characters.
_WORD = r"\S{1,32}"
_FIRST = -(1 << 63)


@dataclass(frozen=True)
class SyncmerSettings:
    """Words per run and per inner run, and hashes kept in a fingerprint."""

    run_words: int = 5
    inner_words: int = 2
    size: int = 128


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _joined(values: Column, shift: int, join: Callable[[Column, Column], Column]) -> Column:
    """Each value joined with the one ``shift`` places later, or with null."""
    return F.zip_with(values, F.slice(values, shift + 1, F.greatest(F.size(values) - shift, F.lit(0))), join)


def anchors(text: Column, settings: SyncmerSettings = SyncmerSettings()) -> Column:
    """Anchors of a text as structs of ``place``, its word number from 0, and ``hash``.

    In a text with fewer words than a run, every word is an anchor; null and
    texts without words have none.
    """
    inner = settings.run_words - settings.inner_words + 1
    spaced = F.regexp_replace(text, f"([{_UNSPACED}])", " $1 ")
    words = F.transform(F.regexp_extract_all(spaced, F.lit(_WORD), F.lit(0)), lambda w: F.xxhash64(w))

    def chosen(runs: Column, least: Column, span: int = 1) -> Column:
        """Anchors, given the least of each ``span`` inner runs in a row."""
        if span < inner:
            step = min(span, inner - span)
            return _with(_joined(least, step, lambda a, b: F.least(a, b)), lambda wider: chosen(runs, wider, span + step))
        edge = lambda low, i: (low == F.get(runs, i)) | (low == F.get(runs, i + (inner - 1)))
        places = F.transform(least, lambda low, i: F.when(edge(low, i), i))
        places = F.filter(places, lambda i: i.isNotNull() & (i <= F.size(runs) - inner))
        return F.transform(places, lambda i: F.struct(i.alias("place"), F.xxhash64(F.slice(runs, i + 1, inner)).alias("hash")))

    def found(hashes: Column) -> Column:
        runs = hashes
        for shift in range(1, settings.inner_words):
            runs = F.zip_with(runs, F.slice(hashes, shift + 1, F.greatest(F.size(hashes) - shift, F.lit(0))), lambda a, b: F.xxhash64(a, b))
        runs = F.slice(runs, 1, F.greatest(F.size(hashes) - (settings.inner_words - 1), F.lit(0)))
        few = F.transform(hashes, lambda h, i: F.struct(i.alias("place"), h.alias("hash")))
        return F.when(F.size(hashes) >= settings.run_words, _with(runs, lambda runs: chosen(runs, runs))).otherwise(few)

    return _with(F.coalesce(words, F.array().cast("array<bigint>")), found)


def fingerprint(text: Column, settings: SyncmerSettings = SyncmerSettings()) -> Column:
    """The smallest anchor hashes of a text, as 16 hexadecimal digits each.

    Equal texts have equal fingerprints; a text without words has an empty one.
    """
    hashes = F.sort_array(F.array_distinct(anchors(text, settings).getField("hash")))
    return F.array_join(F.transform(F.slice(hashes, 1, settings.size), lambda h: F.lpad(F.hex(h.bitwiseXOR(F.lit(_FIRST))), 16, "0")), " ")


def likeness(left: Column, right: Column, settings: SyncmerSettings = SyncmerSettings()) -> Column:
    """Estimated share of anchors that two texts have in common, 0 to 1.

    Exact while both texts together have no more anchors than a fingerprint
    holds. Equal fingerprints, also empty ones, give 1.
    """
    a, b = F.split(left, " "), F.split(right, " ")
    smallest = F.slice(F.sort_array(F.array_union(a, b)), 1, settings.size)
    both = F.size(F.array_intersect(F.array_intersect(smallest, a), b)) / F.size(smallest)
    return F.when(left == right, F.lit(1.0)).when((left == "") | (right == ""), F.lit(0.0)).otherwise(both)


def _range_number(key: Column, cuts: list[int]) -> Column:
    """How many of the sorted ``cuts`` lie at or below ``key``, found in two steps."""
    step = max(1, int(len(cuts) ** 0.5))
    blocks = [cuts[i : i + step] for i in range(0, len(cuts), step)]
    below = lambda values: F.size(F.filter(values, lambda cut: cut <= key))
    longs = lambda values: F.array(*map(F.lit, values)).cast("array<bigint>")
    block = F.greatest(below(longs([b[0] for b in blocks])), F.lit(1))
    return (block - 1) * step + below(F.element_at(F.array(*map(longs, blocks)), block))


def with_next(rows: DataFrame, key: str, columns: dict[str, Column], range_rows: int = 1024, most_ranges: int = 4096) -> DataFrame:
    """``key`` and ``columns``, and ``next_<column>`` from the row that follows by ``key``.

    The last row is followed by the first. Null keys come first; rows that share
    a key are ordered by ``columns``. Rows move once, into ranges of the key; the
    first row of each range is handed to the range before it.
    """
    at, part, names = "__at", "__part", list(columns)
    rows = rows.withColumn(at, F.coalesce(F.col(key).cast("bigint"), F.lit(_FIRST)))
    ranges = min(most_ranges, rows.count() // range_rows + 1)
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    cuts = rows.agg(F.percentile_approx(at, shares, 20 * ranges)).first()[0] or [0]
    number = _range_number(F.col(at), sorted(set(cuts)))
    order = Window.partitionBy(part).orderBy(at, *names)
    made = rows.select(key, at, number.alias(part), *[c.alias(n) for n, c in columns.items()])
    leads = {f"next_{n}": F.lead(n).over(order) for n in names}
    followed = made.withColumns({"__more": F.lead(at).over(order)} | leads)
    # One row per range: bounded by ``most_ranges``.
    firsts = rows.groupBy(number.alias(part)).agg(F.min(at).alias(at)).orderBy(part).collect()
    before = [(row[at], firsts[i - 1][part]) for i, row in enumerate(firsts)]
    starts = joinable(rows.sparkSession.createDataFrame(before, f"{at} bigint, {part} int"), 16 * len(before))
    first_rows = rows.join(starts, at).select(part, F.struct(*[c.alias(n) for n, c in columns.items()]).alias("__row"))
    joined = followed.join(first_rows.groupBy(part).agg(F.min("__row").alias("__first")), part)
    last = F.col("__more").isNull()
    return joined.select(key, *names, *[F.when(last, F.col("__first")[n]).otherwise(F.col(f"next_{n}")).alias(f"next_{n}") for n in names])
