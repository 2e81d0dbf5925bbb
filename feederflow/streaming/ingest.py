"""Incremental ingest: landing folders -> bronze tables -> silver facts.

Bronze streams copy every landed file once, unchanged (repeats and late rows
included), into a Parquet table through Spark's file sink, whose commit log
plus the query checkpoint give exactly-once output across stops, restarts
and task retries.  Silver streams read the bronze tables incrementally and
apply the same stateless fact functions as the batch refresh and write them
partitioned by the UTC day of the event (``event_date``); a broken rule
raises inside the micro-batch, so the stream stops naming the rule and the
batch is not committed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feederflow.functions.timeutil import utc_date
from feederflow.operators.facts import fact_grid_events, fact_meters, fact_transformers
from feederflow.sources.readers import stream_landing
from feederflow.sources.schemas import landing_schema

FEEDS = {
    "meter_readings": ("bronze_meters", "fact_meters"),
    "transformer_snapshots": ("bronze_transformers", "fact_transformers"),
    "breaker_events": ("bronze_grid_events", "fact_grid_events"),
}

# Silver tables are partitioned by the UTC day of event_time.
FACT_PARTITION = "event_date"

FACT_BUILDERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "meter_readings": fact_meters,
    "transformer_snapshots": fact_transformers,
    "breaker_events": fact_grid_events,
}


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval
    )


def run_bronze(
    spark: SparkSession,
    feed: str,
    landing_folder: str,
    bronze_path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "30 seconds",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the append-only bronze copy of one landing feed."""
    stream = stream_landing(spark, feed, landing_folder, max_files_per_trigger=max_files_per_trigger)
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .queryName(f"bronze_{feed}")
    )
    return _trigger(writer, available_now, interval).start(bronze_path)


def run_silver(
    spark: SparkSession,
    feed: str,
    bronze_path: str,
    silver_path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "30 seconds",
) -> StreamingQuery:
    """Start the silver fact stream of one feed over its bronze table."""
    bronze = spark.readStream.schema(landing_schema(feed)).parquet(bronze_path)
    facts = FACT_BUILDERS[feed](bronze)
    writer = (
        facts.withColumn(FACT_PARTITION, utc_date("event_time"))
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy(FACT_PARTITION)
        .option("checkpointLocation", checkpoint)
        .queryName(f"silver_{feed}")
    )
    return _trigger(writer, available_now, interval).start(silver_path)


def run_silver_ingest(
    spark: SparkSession,
    landing: dict[str, str],
    out_dir: str,
    available_now: bool = True,
    interval: str = "30 seconds",
) -> dict[str, str]:
    """Run the three feeds landing -> bronze -> silver; return table paths.

    ``landing`` maps feed name to its landing folder.  With
    ``available_now`` every file present is processed and the call returns
    once all six streams have committed (bronze first, then silver); a later
    call with the same ``out_dir`` resumes from the checkpoints and processes
    only files that arrived since.  Otherwise the six streams keep running
    on ``interval`` and the call returns at once.
    """
    out_dir = out_dir.rstrip("/")
    paths: dict[str, str] = {}
    bronze_queries = []
    for feed, (bronze_name, fact_name) in FEEDS.items():
        bronze_path = f"{out_dir}/bronze/{bronze_name}"
        paths[bronze_name] = bronze_path
        paths[fact_name] = f"{out_dir}/silver/{fact_name}"
        bronze_queries.append(
            run_bronze(
                spark, feed, landing[feed], bronze_path,
                f"{out_dir}/_checkpoints/{bronze_name}", available_now, interval,
            )
        )
    if available_now:
        for q in bronze_queries:
            q.awaitTermination()
    silver_queries = [
        run_silver(
            spark, feed, paths[bronze_name], paths[fact_name],
            f"{out_dir}/_checkpoints/{fact_name}", available_now, interval,
        )
        for feed, (bronze_name, fact_name) in FEEDS.items()
    ]
    if available_now:
        for q in silver_queries:
            q.awaitTermination()
    return paths
