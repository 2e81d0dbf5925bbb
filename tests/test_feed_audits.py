"""Latency summaries, empty feeds, event ids and repeatable forecasts."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from feederflow import jobs
from feederflow.operators import demand, telemetry
from feederflow.sources.readers import read_table
from tests.builders import snapshots


def _check_ranks(history, feeds):
    """Every percentile occurs, with a rank within 1% of the exact one."""
    landed = {name: [(r.d, r.lat) for r in df.select(F.to_date("ingestion_time").alias("d"), (F.unix_micros("ingestion_time") - F.unix_micros("event_time")).alias("lat")).collect()] for name, df in feeds.items()}
    assert {(r.source, r.date) for r in history} == {(name, d) for name, rows in landed.items() for d, _ in rows}
    for r in history:
        lats = [lat for d, lat in landed[r.source] if r.date - dt.timedelta(days=6) <= d <= r.date]
        n = len(lats)
        assert r.row_count == n
        for q, v in ((0.5, r.p50_s), (0.9, r.p90_s), (0.99, r.p99_s)):
            value = round(v * 1e6)
            assert value in lats
            assert sum(x < value for x in lats) <= (q + 0.01) * n and sum(x <= value for x in lats) >= (q - 0.01) * n


def test_latency_history_grows_by_date(spark, data_dir):
    feeds = jobs.Inputs(spark, f"{data_dir}/sf0.001").feeds
    path = tempfile.mkdtemp(prefix="latency-") + "/summaries"
    cut = F.lit("2026-03-09 10:00:00").cast("timestamp")
    telemetry.store_latency_summaries({n: df.filter(F.col("ingestion_time") < cut) for n, df in feeds.items()}, path)
    old = {f for f in read_table(spark, path).inputFiles() if "date=2026-03-09" not in f}
    telemetry.store_latency_summaries(feeds, path)
    assert old and old <= set(read_table(spark, path).inputFiles())  # earlier dates are left as they were
    _check_ranks(telemetry.latency_history(read_table(spark, path)).collect(), feeds)


def test_a_feed_without_rows_has_a_latency_row(spark, data_dir):
    feeds = jobs.Inputs(spark, f"{data_dir}/sf0.001").feeds
    feeds["breaker_events"] = feeds["breaker_events"].limit(0)
    row = next(r for r in telemetry.ingestion_latency(feeds).collect() if r.source == "breaker_events")
    assert (row.row_count, row.min_latency_s, row.avg_latency_s, row.over_bound_count, row.negative_count) == (0, None, None, 0, 0)


def test_event_ids_never_repeat(spark):
    """Invented snapshots that flip a thousand times within a millisecond."""
    flips = [(1, 60, 1.0, 500, "offline" if n % 2 == 0 else "online", 61 + n) for n in range(2000)]
    found = telemetry.breaker_events_from_snapshots(snapshots(spark, flips)).collect()
    assert len({r.event_id for r in found}) == len(found) == 2000
    with pytest.raises(Exception, match="more than 1000 breaker events"):
        telemetry.breaker_events_from_snapshots(snapshots(spark, [*flips, (1, 60, 1.0, 500, "offline", 4000)])).collect()


def test_forecasts_do_not_depend_on_the_order_of_rows(spark, data_dir):
    hourly = demand.hourly_load(jobs.Inputs(spark, f"{data_dir}/sf0.001").survey()).cache()
    first = hourly.agg(F.date_trunc("week", F.min("hour_start")).alias("m")).first().m
    start = (first + dt.timedelta(days=28)).date().isoformat()
    runs = [{tuple(r) for r in demand.load_forecast(hourly.repartition(n, "load_kw"), start).collect()} for n in (1, 7)]
    assert runs[0] and runs[0] == runs[1]


def test_tasks_grow_in_number_with_the_readings(spark):
    """Six times the rows that a task groups, over ten meters per interval."""
    readings = spark.range(6 * telemetry.TASK_ROWS).selectExpr(
        "id % 10 AS meter_id", "id % 2 AS transformer_id", "timestamp_seconds(id div 10 * 30) AS event_time", "1.5D AS power_kw")
    for found in (telemetry.transformer_load(readings), telemetry.meter_window_coverage(readings)):
        assert found.rdd.getNumPartitions() == 6
