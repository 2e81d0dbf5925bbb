"""Declared schemas of the landing feeds and dimensions.

Landing data is read with these schemas instead of inferring them, so a
stream started on an empty folder, or a file with a stray type, cannot change
the table definition.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


METER_READINGS = _schema(
    ("meter_id", LongType()),
    ("transformer_id", LongType()),
    ("event_time", TimestampType()),
    ("voltage_v", DoubleType()),
    ("current_a", DoubleType()),
    ("power_kw", DoubleType()),
    ("power_factor", DoubleType()),
    ("energy_kwh_interval", DoubleType()),
    ("ingestion_time", TimestampType()),
)

TRANSFORMER_SNAPSHOTS = _schema(
    ("transformer_id", LongType()),
    ("event_time", TimestampType()),
    ("load_kw", DoubleType()),
    ("capacity_kva", LongType()),
    ("status", StringType()),
    ("ingestion_time", TimestampType()),
)

BREAKER_EVENTS = _schema(
    ("event_id", StringType()),
    ("asset_type", StringType()),
    ("asset_id", LongType()),
    ("event_type", StringType()),
    ("event_time", TimestampType()),
    ("ingestion_time", TimestampType()),
)

FEEDER_LOCATIONS = _schema(
    ("transformer_id", LongType()),
    ("area_name", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("service_band", StringType()),
)

BAND_TARIFFS = _schema(
    ("service_band", StringType()),
    ("tariff_price_per_kwh", DoubleType()),
    ("effective_from", DateType()),
    ("notes", StringType()),
)

LANDING_SCHEMAS: dict[str, StructType] = {
    "meter_readings": METER_READINGS,
    "load_survey": METER_READINGS,
    "transformer_snapshots": TRANSFORMER_SNAPSHOTS,
    "breaker_events": BREAKER_EVENTS,
    "feeder_locations": FEEDER_LOCATIONS,
    "band_tariffs": BAND_TARIFFS,
}


def landing_schema(name: str) -> StructType:
    """Schema of a landing feed or dimension by table name."""
    try:
        return LANDING_SCHEMAS[name]
    except KeyError:
        raise ValueError(f"unknown landing table {name!r}") from None
