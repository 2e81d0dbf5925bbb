"""Transformer health: windowed load statistics, offline minutes and uptime.

Offline minutes assume one snapshot per ``cadence_s``; a window is
``window_minutes`` long.  Missing snapshots count as up and repeated offline
snapshots can push uptime below 0, which is what the published table shows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feederflow.functions.rounding import as_decimal, exact_units, units_ratio_half_up
from feederflow.functions.timeutil import MICROS_PER_SECOND, period_start
from feederflow.operators.demand import window_start_col

HEALTH_COLUMNS = [
    "transformer_id", "area_name", "service_band", "window_start", "window_end",
    "avg_load_pct", "peak_load_pct", "avg_load_kw", "peak_load_kw",
    "offline_minutes", "uptime_pct", "snapshot_count",
]


def window_health(
    transformers: DataFrame, window_minutes: int = 15, cadence_s: int = 30
) -> DataFrame:
    """Per (transformer, window) health measures from the silver snapshots."""
    agg = (
        transformers.withColumn("window_start", window_start_col("event_time", window_minutes))
        .groupBy("transformer_id", "window_start")
        .agg(*health_aggregates())
    )
    return finish_window_health(agg, window_minutes, cadence_s)


_SCALE = 6


def health_aggregates() -> list:
    """Per-window aggregates of silver snapshots (exact scaled-integer sums)."""
    return [
        F.sum(exact_units("load_pct", _SCALE)).alias("_pct_sum"),
        F.count("load_pct").alias("_pct_n"),
        F.max("load_pct").alias("_pct_max"),
        F.sum(exact_units("load_kw", _SCALE)).alias("_kw_sum"),
        F.count("load_kw").alias("_kw_n"),
        F.max("load_kw").alias("_kw_max"),
        F.count_if(F.col("is_offline")).alias("_offline_n"),
        F.count(F.lit(1)).alias("snapshot_count"),
    ]


def finish_window_health(agg: DataFrame, window_minutes: int, cadence_s: int) -> DataFrame:
    """Rounded health measures from ``health_aggregates`` per window."""
    width = window_minutes * 60 * MICROS_PER_SECOND
    offline = units_ratio_half_up(F.col("_offline_n") * F.lit(cadence_s), 0, F.lit(60), 0, 1)
    tenths = exact_units("offline_minutes", 1)
    # uptime % = (1 - offline / W) * 100 = (10 W - tenths) * 10 / W
    uptime = units_ratio_half_up(
        (F.lit(10 * window_minutes) - tenths) * F.lit(10), 0, F.lit(window_minutes), 0, 2
    )
    one = F.lit(1)
    return agg.withColumn("offline_minutes", offline).select(
        "transformer_id",
        "window_start",
        F.timestamp_micros(F.unix_micros("window_start") + F.lit(width)).alias("window_end"),
        units_ratio_half_up(F.col("_pct_sum"), _SCALE, F.col("_pct_n"), 0, 2).alias("avg_load_pct"),
        units_ratio_half_up(exact_units("_pct_max", _SCALE), _SCALE, one, 0, 2).alias("peak_load_pct"),
        units_ratio_half_up(F.col("_kw_sum"), _SCALE, F.col("_kw_n"), 0, 2).alias("avg_load_kw"),
        units_ratio_half_up(exact_units("_kw_max", _SCALE), _SCALE, one, 0, 2).alias("peak_load_kw"),
        "offline_minutes",
        uptime.alias("uptime_pct"),
        "snapshot_count",
    )


def transformer_health(
    transformers: DataFrame,
    locations: DataFrame,
    window_minutes: int = 15,
    cadence_s: int = 30,
) -> DataFrame:
    """Gold transformer health per window with area and band."""
    windows = window_health(transformers, window_minutes, cadence_s)
    return windows.join(
        locations.select("transformer_id", "area_name", "service_band"), "transformer_id", "left"
    ).select(*HEALTH_COLUMNS)


def uptime_trend(health: DataFrame, grain: str = "day") -> DataFrame:
    """Mean uptime %, window count and offline minutes per transformer and period."""
    return (
        health.withColumn("period_start", period_start("window_start", grain))
        .groupBy("transformer_id", "period_start")
        .agg(
            F.first("area_name", ignorenulls=True).alias("area_name"),
            F.avg("uptime_pct").alias("avg_uptime_pct"),
            F.count(F.lit(1)).alias("window_count"),
            F.sum(as_decimal("offline_minutes", 4)).cast("double").alias("offline_minutes"),
        )
        .select(
            "transformer_id", "area_name", "period_start", "avg_uptime_pct",
            "window_count", "offline_minutes",
        )
    )
