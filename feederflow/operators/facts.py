"""Silver facts: typed, checked feeds.

Each function is a stateless projection, so the same code types a batch
table or a streaming micro-batch.  Rules are checked on the output columns
and fail the whole update (see ``quality``); nothing is filtered, repaired
or deduplicated here, repeats and late rows included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feederflow.functions.rounding import exact_units, units_ratio_half_up
from feederflow.operators.quality import checked_int, expect_all_or_fail, not_null_rules

METER_RULES = {
    "valid_meter_id": "meter_id",
    "valid_transformer_id": "transformer_id",
    "valid_event_time": "event_time",
}
TRANSFORMER_RULES = {
    "valid_transformer_id": "transformer_id",
    "valid_event_time": "event_time",
}
EVENT_RULES = {
    "valid_event_id": "event_id",
    "valid_transformer_id": "transformer_id",
    "valid_event_time": "event_time",
}

TRIP = "breaker_trip"
RECLOSE = "breaker_reclose"
OFFLINE = "offline"


def fact_meters(readings: DataFrame) -> DataFrame:
    """Silver meter fact: ids as int, measures as double, rules enforced."""
    typed = readings.select(
        checked_int("meter_id").alias("meter_id"),
        checked_int("transformer_id").alias("transformer_id"),
        F.col("voltage_v").cast("double").alias("voltage_v"),
        F.col("current_a").cast("double").alias("current_a"),
        F.col("power_kw").cast("double").alias("power_kw"),
        F.col("power_factor").cast("double").alias("power_factor"),
        F.col("energy_kwh_interval").cast("double").alias("energy_kwh_interval"),
        F.col("event_time").cast("timestamp").alias("event_time"),
        F.col("ingestion_time").cast("timestamp").alias("ingestion_time"),
    )
    return expect_all_or_fail(typed, not_null_rules(METER_RULES))


def is_offline(status_col: str = "status"):
    """True exactly when status is 'offline' (case and spaces count); never null."""
    return F.col(status_col).eqNullSafe(F.lit(OFFLINE))


def fact_transformers(snapshots: DataFrame) -> DataFrame:
    """Silver transformer fact with ``load_pct`` (kW over kVA) and ``is_offline``."""
    # load_kw in 10**-6 units read at scale 4 is load_kw * 100: the percentage
    load_pct = units_ratio_half_up(exact_units("load_kw", 6), 4, F.col("capacity_kva"), 0, 2)
    typed = snapshots.select(
        checked_int("transformer_id").alias("transformer_id"),
        checked_int("capacity_kva").alias("capacity_kva"),
        F.col("load_kw").cast("double").alias("load_kw"),
        load_pct.alias("load_pct"),
        F.col("status").cast("string").alias("status"),
        is_offline().alias("is_offline"),
        F.col("event_time").cast("timestamp").alias("event_time"),
        F.col("ingestion_time").cast("timestamp").alias("ingestion_time"),
    )
    return expect_all_or_fail(typed, not_null_rules(TRANSFORMER_RULES))


def event_direction(event_type_col: str = "event_type"):
    """'outage_start' for a trip, 'outage_end' for a reclose, else 'unknown'."""
    et = F.col(event_type_col)
    return (
        F.when(et.eqNullSafe(F.lit(TRIP)), F.lit("outage_start"))
        .when(et.eqNullSafe(F.lit(RECLOSE)), F.lit("outage_end"))
        .otherwise(F.lit("unknown"))
    )


def fact_grid_events(events: DataFrame) -> DataFrame:
    """Silver event fact: asset renamed to transformer, trips labelled."""
    typed = events.select(
        F.col("event_id").cast("string").alias("event_id"),
        checked_int("asset_id").alias("transformer_id"),
        F.col("asset_type").cast("string").alias("asset_type"),
        F.col("event_type").cast("string").alias("event_type"),
        event_direction().alias("event_direction"),
        F.col("event_type").eqNullSafe(F.lit(TRIP)).alias("is_trip"),
        F.col("event_time").cast("timestamp").alias("event_time"),
        F.col("ingestion_time").cast("timestamp").alias("ingestion_time"),
    )
    return expect_all_or_fail(typed, not_null_rules(EVENT_RULES))
