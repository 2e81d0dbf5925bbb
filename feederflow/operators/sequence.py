"""Order-dependent operators over per-device event sequences, skew-safe.

A plain ``Window.partitionBy(device).orderBy(time)`` sends every row of a
device to one task; one busy transformer holding a large share of all rows
would then be sorted by a single task.  These helpers partition the window by
``(device, time segment)`` instead and stitch segment boundaries back with a
small table holding one row per (device, segment):

* ``rank_within`` numbers rows 1, 2, ... per device: the row number inside
  the segment plus the number of the device's rows in earlier segments.
* ``previous_within`` / ``next_within`` return a neighbour row's values: the
  neighbour inside the segment, or the last (first) row of the nearest
  earlier (later) non-empty segment.

Segments are epoch-aligned time buckets of the first ordering column, so a
segment holds at most a bucket's worth of one device's readings however
skewed the device distribution is.  Only the segment window shuffles and sorts
whole rows.  The boundary table (one row per non-empty device segment) comes
from a second read of the input, reduced before its shuffle, and is joined back
on (device, segment), which the window output is already clustered by.
``order`` must be ascending and determine the values that are returned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feederflow.functions.timeutil import MICROS_PER_SECOND

DEFAULT_SEGMENT_SECONDS = 3600
_SEG = "_segment"


def _segment(time_col: str, segment_seconds: int) -> Column:
    width = segment_seconds * MICROS_PER_SECOND
    micros = F.unix_micros(F.col(time_col))
    return micros - F.pmod(micros, F.lit(width))


def rank_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    time_col: str,
    rank_col: str = "rank",
    segment_seconds: int = DEFAULT_SEGMENT_SECONDS,
) -> DataFrame:
    """Add ``rank_col`` = row number per ``keys`` in ``order``.

    ``order`` must start with ``time_col`` ascending.  The rows are sorted
    once, by (keys, segment); segment sizes are a plain count of the input,
    reduced before it is shuffled.
    """
    seg = df.withColumn(_SEG, _segment(time_col, segment_seconds))
    local = seg.withColumn(
        "_local_rank", F.row_number().over(Window.partitionBy(*keys, _SEG).orderBy(*order))
    )
    sizes = seg.groupBy(*keys, _SEG).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*keys).orderBy(_SEG).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *keys, _SEG, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    return (
        local.join(offsets, [*keys, _SEG], "inner")
        .withColumn(rank_col, (F.col("_offset") + F.col("_local_rank")).cast("int"))
        .drop(_SEG, "_local_rank", "_offset")
    )


def _neighbour_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    time_col: str,
    values: Sequence[str],
    out_col: str,
    forward: bool,
    segment_seconds: int,
) -> DataFrame:
    seg = df.withColumn(_SEG, _segment(time_col, segment_seconds))
    payload = F.struct(*[F.col(v) for v in values])
    w = Window.partitionBy(*keys, _SEG).orderBy(*order)
    local = seg.select("*", (F.lead if forward else F.lag)(payload, 1).over(w).alias("_inside"))
    # One row per (device, segment): its first (forward) or last row.
    ordered = F.struct(*[c.alias(f"_{i}") for i, c in enumerate(order)], payload.alias("_self"))
    edges = (
        seg.groupBy(*keys, _SEG)
        .agg((F.min if forward else F.max)(ordered).alias("_row"))
        .select(*keys, _SEG, F.col("_row._self").alias("_edge"))
    )
    seg_w = Window.partitionBy(*keys).orderBy(_SEG)
    boundary = edges.select(
        *keys, _SEG, (F.lead if forward else F.lag)("_edge", 1).over(seg_w).alias("_boundary")
    )
    return (
        local.join(boundary, [*keys, _SEG], "inner")
        .withColumn(out_col, F.coalesce("_inside", "_boundary"))
        .drop(_SEG, "_inside", "_boundary")
    )


def previous_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    time_col: str,
    values: Sequence[str],
    out_col: str,
    segment_seconds: int = DEFAULT_SEGMENT_SECONDS,
) -> DataFrame:
    """Add ``out_col``: struct of ``values`` of the previous row per ``keys``.

    ``order`` must start with ``time_col`` ascending.  Null for a device's
    first row.
    """
    return _neighbour_within(df, keys, order, time_col, values, out_col, False, segment_seconds)


def next_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    time_col: str,
    values: Sequence[str],
    out_col: str,
    segment_seconds: int = DEFAULT_SEGMENT_SECONDS,
) -> DataFrame:
    """Add ``out_col``: struct of ``values`` of the next row per ``keys``."""
    return _neighbour_within(df, keys, order, time_col, values, out_col, True, segment_seconds)
