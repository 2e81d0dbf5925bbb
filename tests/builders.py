"""Small landing-shaped DataFrames for tests.

All rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from feederflow.sources.schemas import (
    BAND_TARIFFS,
    BREAKER_EVENTS,
    FEEDER_LOCATIONS,
    METER_READINGS,
    TRANSFORMER_SNAPSHOTS,
)

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def readings(spark, rows):
    """rows: (meter_id, transformer_id, t_seconds, V, A, kW, pf, kWh[, ingest_seconds])."""
    out = []
    for r in rows:
        m, t, s, v, a, kw, pf, kwh = r[:8]
        ing = r[8] if len(r) > 8 else s + 10
        out.append((m, t, at(s), v, a, kw, pf, kwh, at(ing)))
    return spark.createDataFrame(out, METER_READINGS)


def snapshots(spark, rows):
    """rows: (transformer_id, t_seconds, load_kw, capacity, status[, ingest_seconds])."""
    out = []
    for r in rows:
        t, s, kw, cap, status = r[:5]
        ing = r[5] if len(r) > 5 else s + 10
        out.append((t, at(s), kw, cap, status, at(ing)))
    return spark.createDataFrame(out, TRANSFORMER_SNAPSHOTS)


def events(spark, rows):
    """rows: (event_id, transformer_id, event_type, t_seconds)."""
    out = [(eid, "transformer", t, et, at(s), at(s)) for eid, t, et, s in rows]
    return spark.createDataFrame(out, BREAKER_EVENTS)


def locations(spark, rows=None):
    rows = rows or [(1, "Harbour Flats", 6.5, 3.3, "A"), (2, "Old Mill", 6.4, 3.4, "B")]
    return spark.createDataFrame(rows, FEEDER_LOCATIONS)


def tariffs(spark, rows):
    """rows: (band, price, 'YYYY-MM-DD', notes)."""
    out = [(b, p, dt.date.fromisoformat(d), n) for b, p, d, n in rows]
    return spark.createDataFrame(out, BAND_TARIFFS)
