"""feederflow: power-distribution telemetry analytics on Spark.

Smart-meter readings, transformer status snapshots and breaker events land as
raw feeds.  The package types and checks them (silver facts), joins them with
two small dimensions (transformer locations, band tariffs) and computes the
gold tables and reports built on them: windowed demand and headroom,
transformer health and uptime, the outage log, tariff-based billing and the
dashboards and audits that read those tables.

Every operator is a plain ``DataFrame -> DataFrame`` function, so the same
code serves batch refreshes and Structured Streaming micro-batches.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
