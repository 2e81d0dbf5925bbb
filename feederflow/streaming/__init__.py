"""Structured Streaming jobs: incremental landing -> bronze -> silver ingest,
watermarked window aggregates, and stateful per-transformer tables (outage
log, breaker events) that correct themselves when late events arrive."""

from feederflow.streaming.ingest import (
    FACT_BUILDERS,
    run_bronze,
    run_silver,
    run_silver_ingest,
)
from feederflow.streaming.stateful import run_breaker_event_stream, run_outage_log_stream
from feederflow.streaming.status import grid_status, run_grid_status_stream
from feederflow.streaming.windows import (
    read_area_demand_table,
    run_area_demand_stream,
    run_capacity_stream,
    run_health_stream,
)

__all__ = [
    "grid_status",
    "run_grid_status_stream",
    "FACT_BUILDERS",
    "run_bronze",
    "run_silver",
    "run_silver_ingest",
    "run_breaker_event_stream",
    "run_outage_log_stream",
    "read_area_demand_table",
    "run_area_demand_stream",
    "run_capacity_stream",
    "run_health_stream",
]
