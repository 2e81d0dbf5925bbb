"""Watermarked 15-minute window streams for area demand and transformer health.

Each window is emitted once, when the event-time watermark (newest event time
minus the allowed lateness) passes its end, and rows arriving behind the
watermark no longer reach it.  The area-demand stream notes the windows of such
rows and builds only those again from the stored readings, so that its table
ends up equal to the batch one; transformer health leaves late rows out.

Area demand is summed in two chained aggregates, per meter and then per
transformer.  Their state has one row of sums per meter and open window, so it
is spread over the cluster however many meters a transformer feeds.

Area demand needs each transformer's capacity over its *whole* snapshot
history, which a window cannot hold, so a second stream keeps the running
maximum per transformer in Spark's state store and publishes it as a small
versioned table; every demand micro-batch joins its closed windows with the
newest version (``foreachBatch``) and writes ``<output>/batch_id=<n>`` with
overwrite, so a replayed batch replaces its own output instead of
duplicating it.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feederflow.functions.timeutil import utc_date
from feederflow.operators.demand import (
    AREA_DEMAND_COLUMNS,
    finish_window_demand,
    meter_sums,
    transformer_sums,
    window_demand,
    window_start_col,
    with_headroom,
)
from feederflow.operators.health import HEALTH_COLUMNS, finish_window_health, health_aggregates
from feederflow.streaming.ingest import FACT_PARTITION


def _windowed(stream: DataFrame, window_minutes: int, lateness: str) -> DataFrame:
    return stream.withWatermark("event_time", lateness).groupBy(
        "transformer_id", F.window("event_time", f"{window_minutes} minutes").alias("w")
    )


def demand_window_stream(
    meters: DataFrame, window_minutes: int = 15, lateness: str = "15 minutes"
) -> DataFrame:
    """Streaming per-window load of the silver meter stream.

    The same sums and rounding as the batch table, first per meter and then per
    transformer.
    """
    width = f"{window_minutes} minutes"
    per_meter = (
        meters.withWatermark("event_time", lateness)
        .groupBy("transformer_id", "meter_id", F.window("event_time", width).alias("w"))
        .agg(*meter_sums())
    )
    windows = per_meter.groupBy("transformer_id", F.window(F.window_time("w"), width).alias("w")).agg(
        *transformer_sums(F.sum("power_sum"))
    )
    return finish_window_demand(windows.select("*", F.col("w.start").alias("window_start")).drop("w"), window_minutes)


def run_capacity_stream(
    spark: SparkSession,
    transformers: DataFrame,
    capacity_dir: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Largest rating per transformer over the whole snapshot stream.

    Spark's state store keeps one maximum per transformer; each micro-batch
    publishes the complete (transformer-sized) result as a new version folder
    ``<capacity_dir>/batch_id=<n>``, so readers never see a half-written table.
    """
    capacity = transformers.groupBy("transformer_id").agg(F.max("capacity_kva").alias("capacity_kva"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{capacity_dir}/batch_id={batch_id}")

    writer = (
        capacity.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval
    )
    return writer.start()


def latest_capacity(spark: SparkSession, capacity_dir: str) -> DataFrame | None:
    """The newest complete capacity version, or None before the first one."""
    try:
        versions = spark.read.parquet(capacity_dir)
    except AnalysisException:
        return None
    ids = {int(m.group(1)) for f in versions.inputFiles() if (m := re.search(r"batch_id=(\d+)/", f))}
    if not ids:
        return None
    return spark.read.parquet(f"{capacity_dir}/batch_id={max(ids)}")


def _touched_windows(meters: DataFrame, window_minutes: int) -> DataFrame:
    """The window of every reading, whether late or not, and the reading's time."""
    return meters.select(
        "transformer_id",
        window_start_col("event_time", window_minutes).alias("window_start"),
        F.unix_micros("event_time").alias("seen_at"),
    )


def _late_windows(touched: DataFrame, seen_path: str, batch_id: int, window_minutes: int, lateness_minutes: int) -> DataFrame:
    """Windows of ``touched`` that earlier micro-batches had already closed.

    Each micro-batch leaves its newest event time at ``seen_path``; the
    watermark follows from those of the batches before, also after a restart.
    """
    spark = touched.sparkSession
    newest = touched.agg(F.max("seen_at").alias("newest"))
    newest.write.mode("overwrite").parquet(f"{seen_path}/batch_id={batch_id}")
    seen = spark.read.schema("newest bigint, batch_id bigint").parquet(seen_path)
    before = seen.where(F.col("batch_id") < batch_id).agg(F.max("newest")).first()[0]
    closed = F.lit(None if before is None else before - 60_000_000 * (window_minutes + lateness_minutes)).cast("long")
    return touched.where(F.unix_micros("window_start") <= closed).select("transformer_id", "window_start").distinct()


def run_area_demand_stream(
    spark: SparkSession,
    meters: DataFrame,
    readings_path: str,
    capacity_dir: str,
    locations: DataFrame,
    output_path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
    window_minutes: int = 15,
    lateness_minutes: int = 15,
) -> StreamingQuery:
    """Start the area-demand stream over a streaming silver meter DataFrame.

    ``meters`` streams the silver table at ``readings_path``, which is stored by
    day. Closed windows are priced against the newest capacity version published
    by ``run_capacity_stream`` (one row per transformer), read per batch. A
    reading whose window is closed puts that window on the late list
    ``<output_path>_late``, and the window is built again from all its stored
    readings. Read the result with ``read_area_demand_table``.
    """
    windows = demand_window_stream(meters, window_minutes, f"{lateness_minutes} minutes")
    loc = locations.select("transformer_id", "area_name", "service_band", "latitude", "longitude")
    empty = "transformer_id int, capacity_kva int"

    def rebuilt(session: SparkSession, late: DataFrame) -> DataFrame:
        # The days are few, and as literals they select the folders to read.
        days = [r[0] for r in late.select(utc_date("window_start")).distinct().collect()]
        readings = session.read.parquet(readings_path).where(F.col(FACT_PARTITION).isin(days))
        start = window_start_col("event_time", window_minutes)
        keyed = readings.withColumn("window_start", start)
        return window_demand(keyed.join(late, ["transformer_id", "window_start"], "left_semi"), window_minutes)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.persist()
        late_path = f"{output_path}_late/batch_id={batch_id}"
        touched = batch.where("seen_at IS NOT NULL")
        _late_windows(touched, f"{output_path}_seen", batch_id, window_minutes, lateness_minutes).write.mode("overwrite").parquet(late_path)
        late = session.read.schema("transformer_id int, window_start timestamp").parquet(late_path)
        done = batch.where("seen_at IS NULL").drop("seen_at")
        if not late.isEmpty():
            on_time = done.join(late, ["transformer_id", "window_start"], "left_anti")
            done = on_time.unionByName(rebuilt(session, late))
        capacity = latest_capacity(session, capacity_dir)
        if capacity is None:
            capacity = session.createDataFrame([], empty)
        out = with_headroom(
            done.join(capacity, "transformer_id", "left").join(loc, "transformer_id", "left")
        ).select(*AREA_DEMAND_COLUMNS)
        out.write.mode("overwrite").parquet(f"{output_path}/batch_id={batch_id}")
        batch.unpersist()

    writer = (
        windows.unionByName(_touched_windows(meters, window_minutes), allowMissingColumns=True)
        .writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval
    )
    return writer.start()


def read_area_demand_table(spark: SparkSession, output_path: str) -> DataFrame:
    """The streamed area-demand table: of each window, what was built last."""
    rows = spark.read.parquet(output_path)
    row = F.struct(*AREA_DEMAND_COLUMNS)
    newest = rows.groupBy("transformer_id", "window_start").agg(F.max_by(row, "batch_id").alias("row"))
    return newest.select("row.*")


def health_window_stream(
    transformers: DataFrame,
    locations: DataFrame,
    window_minutes: int = 15,
    cadence_s: int = 30,
    lateness: str = "15 minutes",
) -> DataFrame:
    """Streaming transformer health over the silver snapshot stream."""
    agg = _windowed(transformers, window_minutes, lateness).agg(*health_aggregates())
    flat = agg.select("*", F.col("w.start").alias("window_start")).drop("w")
    health = finish_window_health(flat, window_minutes, cadence_s)
    loc = locations.select("transformer_id", "area_name", "service_band")
    return health.join(loc, "transformer_id", "left").select(*HEALTH_COLUMNS)


def run_health_stream(
    spark: SparkSession,
    transformers: DataFrame,
    locations: DataFrame,
    output_path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Start the transformer-health stream; closed windows go to a file sink."""
    writer = (
        health_window_stream(transformers, locations)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval
    )
    return writer.start(output_path)
