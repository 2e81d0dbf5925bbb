"""Incremental refresh: rebuild only the dates new rows touch.

Billing (per meter-day) and transformer health (15-minute windows) are
stored partitioned by ``date``.  When readings land,
the UTC dates of their event times are the only dates whose billing can
change; those dates are rebuilt from *all* readings of the date (so late
rows on old dates are merged correctly) and written with dynamic partition
overwrite, which replaces exactly those date folders and leaves every other
date's files untouched.  The result equals a full rebuild.  Area demand also
depends on each transformer's largest rating over the whole history, so its
refresh adds the days of transformers whose rating changed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feederflow.functions.timeutil import utc_date
from feederflow.operators.billing import BILLING_COLUMNS, billing_summary
from feederflow.operators.demand import AREA_DEMAND_COLUMNS, area_demand, transformer_capacity
from feederflow.operators.facts import fact_meters, fact_transformers
from feederflow.operators.health import HEALTH_COLUMNS, transformer_health
from feederflow.sources.tables import overwrite_table


def write_billing_table(
    readings: DataFrame, locations: DataFrame, tariffs: DataFrame, path: str
) -> None:
    """Full build of the date-partitioned billing table from landing readings."""
    billing = billing_summary(fact_meters(readings), locations, tariffs)
    overwrite_table(billing, path, partition_by=["date"])


def refresh_dates(
    new_rows: DataFrame,
    all_rows: DataFrame,
    build: Callable[[DataFrame], DataFrame],
    path: str,
) -> DataFrame:
    """Rebuild the ``date`` partitions of the table at ``path`` touched by ``new_rows``.

    ``build`` turns feed rows into table rows carrying a ``date`` column
    (the UTC day of the rows' event time); a day's output must depend only on
    that day's rows.  ``all_rows`` must already contain ``new_rows``.  When it
    carries an ``event_date`` column (a silver fact stored partitioned by
    day), the date filter is a join on that partition column, so Spark's
    dynamic partition pruning reads only the touched days.  Returns the
    touched dates.
    """
    touched = new_rows.select(utc_date("event_time").alias("_date")).distinct()
    day = F.col("event_date") if "event_date" in all_rows.columns else utc_date("event_time")
    rows = all_rows.join(touched, day == F.col("_date"), "left_semi").select(
        *[c for c in all_rows.columns if c != "event_date"]
    )
    overwrite_table(build(rows), path, partition_by=["date"], dynamic_partitions=True)
    return touched.withColumnRenamed("_date", "date")


def refresh_billing_dates(
    new_readings: DataFrame,
    all_readings: DataFrame,
    locations: DataFrame,
    tariffs: DataFrame,
    path: str,
) -> DataFrame:
    """Rebuild the billing dates touched by ``new_readings``; return those dates."""
    return refresh_dates(
        new_readings,
        all_readings,
        lambda rows: billing_summary(fact_meters(rows), locations, tariffs),
        path,
    )


def _health_by_day(snapshots: DataFrame, locations: DataFrame) -> DataFrame:
    health = transformer_health(fact_transformers(snapshots), locations)
    return health.withColumn("date", utc_date("window_start"))


def write_health_table(snapshots: DataFrame, locations: DataFrame, path: str) -> None:
    """Full build of the transformer-health table, partitioned by window day."""
    overwrite_table(_health_by_day(snapshots, locations), path, partition_by=["date"])


def refresh_health_dates(
    new_snapshots: DataFrame, all_snapshots: DataFrame, locations: DataFrame, path: str
) -> DataFrame:
    """Rebuild the health days touched by ``new_snapshots`` (15-minute windows
    never cross a UTC day, so a day's windows need only that day's rows)."""
    return refresh_dates(
        new_snapshots, all_snapshots, lambda rows: _health_by_day(rows, locations), path
    )


def read_health_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored transformer-health table with its columns in published order."""
    return spark.read.option("basePath", path).parquet(path).select(*HEALTH_COLUMNS)


def read_billing_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored billing table with its columns in published order."""
    df = spark.read.option("basePath", path).parquet(path)
    return df.withColumn("date", F.col("date").cast("date")).select(*BILLING_COLUMNS)


def write_demand_table(
    readings: DataFrame, snapshots: DataFrame, locations: DataFrame, path: str
) -> None:
    """Full build of the area-demand table, partitioned by window day."""
    demand = area_demand(fact_meters(readings), fact_transformers(snapshots), locations)
    overwrite_table(demand.withColumn("date", utc_date("window_start")), path, partition_by=["date"])


def refresh_demand_dates(
    new_readings: DataFrame,
    all_readings: DataFrame,
    all_snapshots: DataFrame,
    locations: DataFrame,
    path: str,
) -> list:
    """Rebuild the area-demand days that new data can change; return them.

    A day changes when new readings fall on it, or when it holds a window of
    a transformer whose largest rating over all snapshots is no longer the
    one stored (an upgrade, or a late snapshot).  The day list (one entry per
    day) is computed first, then those days are rebuilt from the readings of
    those days only and written with dynamic partition overwrite.
    """
    spark = new_readings.sparkSession
    capacity = transformer_capacity(fact_transformers(all_snapshots))
    stored = spark.read.option("basePath", path).parquet(path).select(
        "transformer_id", "capacity_kva", F.col("date").cast("date").alias("date")
    )
    stale = (
        stored.join(capacity.withColumnRenamed("capacity_kva", "_now"), "transformer_id", "left")
        .filter(~F.col("capacity_kva").eqNullSafe(F.col("_now")))
        .select("date")
    )
    touched = new_readings.select(utc_date("event_time").alias("date"))
    days = sorted(r["date"] for r in touched.union(stale).distinct().collect())
    if not days:
        return []
    day = F.col("event_date") if "event_date" in all_readings.columns else utc_date("event_time")
    rows = all_readings.filter(day.isin(days)).select(
        *[c for c in all_readings.columns if c != "event_date"]
    )
    demand = area_demand(fact_meters(rows), fact_transformers(all_snapshots), locations)
    overwrite_table(
        demand.withColumn("date", utc_date("window_start")), path,
        partition_by=["date"], dynamic_partitions=True,
    )
    return days


def read_demand_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored area-demand table with its columns in published order."""
    return spark.read.option("basePath", path).parquet(path).select(*AREA_DEMAND_COLUMNS)
