"""Whole-pipeline jobs: full refresh of the thirteen tables, their row
counts, incremental by-date refresh of billing and health, and SQL views."""

from feederflow.plans.refresh import (
    TABLES,
    grid_refresh,
    pipeline_frames,
    table_counts,
)
from feederflow.plans.incremental import (
    read_billing_table,
    read_demand_table,
    read_health_table,
    refresh_billing_dates,
    refresh_dates,
    refresh_demand_dates,
    refresh_health_dates,
    write_billing_table,
    write_demand_table,
    write_health_table,
)

from feederflow.plans.named import named_table, publish_named_tables, stream_named_tables
from feederflow.plans.views import register_pipeline_views, register_stored_views, register_views

__all__ = [
    "named_table",
    "publish_named_tables",
    "stream_named_tables",
    "register_pipeline_views",
    "register_stored_views",
    "register_views",
    "TABLES",
    "grid_refresh",
    "pipeline_frames",
    "table_counts",
    "read_billing_table",
    "read_demand_table",
    "read_health_table",
    "refresh_billing_dates",
    "refresh_dates",
    "refresh_demand_dates",
    "refresh_health_dates",
    "write_billing_table",
    "write_demand_table",
    "write_health_table",
]
