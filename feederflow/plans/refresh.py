"""Full refresh of the thirteen pipeline tables, in dependency order.

bronze (landing copies) -> silver facts and dimensions -> gold tables.  Each
layer is written before the next is computed and the next layer reads the
written tables back, so every gold job starts from stored silver data with a
short lineage (a lost executor recomputes from storage, not from landing).
A broken rule in a silver fact fails its write, which stops the refresh
before any gold table is replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feederflow.functions.timeutil import utc_date
from feederflow.operators.billing import billing_by_area, billing_summary
from feederflow.operators.demand import area_demand
from feederflow.operators.dimensions import dim_locations, dim_tariffs
from feederflow.operators.facts import fact_grid_events, fact_meters, fact_transformers
from feederflow.operators.health import transformer_health
from feederflow.operators.outages import outage_log
from feederflow.sources.catalog import Counted
from feederflow.sources.readers import read_landing, read_table
from feederflow.sources.tables import LandingPaths, overwrite_table

# (layer, table) in dependency order.
TABLES: list[tuple[str, str]] = [
    ("bronze", "bronze_meters"),
    ("bronze", "bronze_transformers"),
    ("bronze", "bronze_grid_events"),
    ("silver", "fact_meters"),
    ("silver", "fact_transformers"),
    ("silver", "fact_grid_events"),
    ("silver", "dim_locations"),
    ("silver", "dim_tariffs"),
    ("gold", "area_demand"),
    ("gold", "transformer_health"),
    ("gold", "outage_log"),
    ("gold", "billing_summary"),
    ("gold", "billing_by_area"),
]

# Silver facts are stored partitioned by the UTC day of event_time, so jobs
# that read a date range (incremental billing, day reports) prune files.
FACT_PARTITION = "event_date"
_FACTS = {"fact_meters", "fact_transformers", "fact_grid_events"}

_BRONZE_SOURCES = {
    "bronze_meters": "meter_readings",
    "bronze_transformers": "transformer_snapshots",
    "bronze_grid_events": "breaker_events",
}


def build_table(name: str, t: dict[str, DataFrame]) -> DataFrame:
    """Table ``name`` from the already available tables ``t``."""
    builders = {
        "fact_meters": lambda: fact_meters(t["bronze_meters"]),
        "fact_transformers": lambda: fact_transformers(t["bronze_transformers"]),
        "fact_grid_events": lambda: fact_grid_events(t["bronze_grid_events"]),
        "dim_locations": lambda: dim_locations(t["feeder_locations"]),
        "dim_tariffs": lambda: dim_tariffs(t["band_tariffs"]),
        "area_demand": lambda: area_demand(
            t["fact_meters"], t["fact_transformers"], t["dim_locations"]
        ),
        "transformer_health": lambda: transformer_health(
            t["fact_transformers"], t["dim_locations"]
        ),
        "outage_log": lambda: outage_log(t["fact_grid_events"], t["dim_locations"]),
        "billing_summary": lambda: billing_summary(
            t["fact_meters"], t["dim_locations"], t["dim_tariffs"]
        ),
        "billing_by_area": lambda: billing_by_area(t["billing_summary"]),
    }
    return builders[name]()


def landing_frames(spark: SparkSession, paths: LandingPaths) -> dict[str, DataFrame]:
    """The three feeds under their bronze names, and the two dimension inputs."""
    t = {
        bronze: read_landing(spark, source, getattr(paths, source))
        for bronze, source in _BRONZE_SOURCES.items()
    }
    t["feeder_locations"] = read_landing(spark, "feeder_locations", paths.feeder_locations)
    t["band_tariffs"] = read_landing(spark, "band_tariffs", paths.band_tariffs)
    return t


def pipeline_frames(spark: SparkSession, paths: LandingPaths) -> dict[str, DataFrame]:
    """The thirteen tables as lazily evaluated DataFrames (nothing written)."""
    t = landing_frames(spark, paths)
    for _, name in TABLES:
        if name not in t:
            t[name] = build_table(name, t)
    return {name: t[name] for _, name in TABLES}


def _counts(frames: dict[str, DataFrame]) -> DataFrame:
    parts = [
        frames[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count"
        )
        for layer, name in TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_counts(spark: SparkSession, paths: LandingPaths) -> DataFrame:
    """Row count of each of the thirteen tables as built from ``paths``.

    One Spark job with thirteen branches; the silver rules are checked while
    counting, so a broken rule fails the count as it would fail the build.
    """
    return _counts(pipeline_frames(spark, paths)).select("table_name", "row_count")


def _stream_bronze(spark: SparkSession, paths: LandingPaths, out_dir: str) -> None:
    """Append newly landed files of each feed to its bronze table, once each."""
    from feederflow.streaming.ingest import run_bronze

    for bronze, source in _BRONZE_SOURCES.items():
        run_bronze(
            spark, source, getattr(paths, source), f"{out_dir}/bronze/{bronze}",
            f"{out_dir}/_checkpoints/{bronze}",
        ).awaitTermination()


def grid_refresh(
    spark: SparkSession, paths: LandingPaths, out_dir: str, stream_bronze: bool = False
) -> DataFrame:
    """Build and write all thirteen tables under ``out_dir``; return row counts.

    Rows are counted by the jobs that write them; only bronze tables that a
    stream appends to are counted from their files.

    Bronze tables are either complete copies of the landing inputs or, with
    ``stream_bronze`` (landing folders), checkpointed incremental appends of
    the files that arrived since the last run.  Either way a second run on
    the same inputs writes identical tables.  Silver and gold are rebuilt
    from the stored bronze tables.
    """
    out_dir = out_dir.rstrip("/")
    t = landing_frames(spark, paths)
    if stream_bronze:
        _stream_bronze(spark, paths, out_dir)
    stored: dict[str, DataFrame] = {}
    rows = []
    for layer, name in TABLES:
        path = f"{out_dir}/{layer}/{name}"
        if stream_bronze and name in _BRONZE_SOURCES:
            stored[name] = read_table(spark, path).select(*t[name].columns)
            rows.append((layer, name, stored[name].count()))
            continue
        df = t[name] if name in _BRONZE_SOURCES else build_table(name, {**t, **stored})
        written = Counted(df)
        if name in _FACTS:
            overwrite_table(written.df.withColumn(FACT_PARTITION, utc_date("event_time")), path, partition_by=[FACT_PARTITION])
        else:
            overwrite_table(written.df, path)
        rows.append((layer, name, written.counts().rows))
        stored[name] = read_table(spark, path).select(*df.columns)
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")
