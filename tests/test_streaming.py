"""Streams fed in increments with a restart equal the batch operators.

All rows are made up for the tests.  Each increment is a new file in a
landing folder; every run starts from the checkpoint, processes what has
landed and stops.
"""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from pyspark.sql import functions as F

from feederflow.operators import demand, dimensions, facts, outages, telemetry
from feederflow.sources.readers import stream_landing
from feederflow.streaming.stateful import (
    read_breaker_event_table,
    read_outage_log_table,
    run_breaker_event_stream,
    run_outage_log_stream,
)
from feederflow.streaming.status import grid_status, run_grid_status_stream
from feederflow.streaming.ingest import run_bronze, run_silver
from feederflow.streaming.windows import demand_window_stream, read_area_demand_table, run_area_demand_stream
from tests.builders import at, events, locations, readings, snapshots
from tests.compare import assert_same_rows

DAY = 86_400


def _land(df, folder):
    df.write.mode("append").parquet(folder)


def test_breaker_event_stream_corrects_late_snapshots(spark):
    root = tempfile.mkdtemp(prefix="stream-breaker-")
    landing = f"{root}/landing"
    first = [
        (1, 0 * DAY + 36_000, 1.0, 500, "online"),
        (1, 1 * DAY + 36_000, 0.0, 500, "offline"),
        (1, 1 * DAY + 36_060, 1.0, 500, "online"),
        (1, 4 * DAY, 1.0, 500, "online"),
        (2, 0 * DAY + 100, 0.0, 500, "offline"),
        (3, 0 * DAY + 100, 1.0, 500, "online"),
    ]
    late = [
        (1, 0 * DAY + 43_200, 0.0, 500, "offline", 5 * DAY),  # moves the trip from day 1 to day 0
        (2, 2 * DAY + 100, 1.0, 500, "online", 5 * DAY),  # reclose after a day without snapshots
        (3, 3 * DAY, 0.0, 500, "OFFLINE", 5 * DAY),
        (3, 3 * DAY + 30, 0.0, 500, "offline", 5 * DAY),
    ]
    for rows in (first, late):
        _land(snapshots(spark, rows), landing)
        stream = stream_landing(spark, "transformer_snapshots", landing)
        run_breaker_event_stream(spark, stream, f"{root}/out", buckets=4).awaitTermination()
    everything = snapshots(spark, first).unionByName(snapshots(spark, late))
    want = telemetry.breaker_events_from_snapshots(everything).collect()
    got = read_breaker_event_table(spark, f"{root}/out").collect()
    assert_same_rows(got, want)
    assert {(r.transformer_id, r.event_type, r.event_time.date()) for r in got} == {
        (1, "breaker_trip", dt.date(2026, 3, 2)), (1, "breaker_reclose", dt.date(2026, 3, 3)),
        (2, "breaker_trip", dt.date(2026, 3, 2)), (2, "breaker_reclose", dt.date(2026, 3, 4)),
        (3, "breaker_trip", dt.date(2026, 3, 5)),
    }


def test_outage_log_stream_reranks_after_late_events(spark):
    root = tempfile.mkdtemp(prefix="stream-outage-")
    landing = f"{root}/landing"
    loc = dimensions.dim_locations(locations(spark))
    first = [("t1", 1, "breaker_trip", 36_000), ("r1", 1, "breaker_reclose", 36_120),
             ("t2", 1, "breaker_trip", DAY), ("t3", 2, "breaker_trip", 0)]
    late = [("r0", 1, "breaker_reclose", 30_000), ("r3", 2, "breaker_reclose", 600),
            ("t1", 1, "breaker_trip", 36_000)]
    for rows in (first, late):
        _land(events(spark, rows), landing)
        stream = stream_landing(spark, "breaker_events", landing)
        run_outage_log_stream(spark, stream, loc, f"{root}/out", buckets=4).awaitTermination()
    everything = events(spark, first + late)
    want = outages.outage_log(facts.fact_grid_events(everything), loc).collect()
    assert_same_rows(read_outage_log_table(spark, f"{root}/out").collect(), want)


def test_outage_log_stream_matches_batch_after_every_increment(spark):
    import random

    rnd = random.Random(21)
    rows = []
    for i in range(160):
        t = rnd.choice([1, 1, 2, 3, 4])
        kind = rnd.choices(["breaker_trip", "breaker_reclose", "inspection"], [5, 4, 1])[0]
        rows.append((f"e{i:03d}", t, kind, rnd.randint(0, 7 * DAY)))
    rows += rows[:6]  # repeats delivered again
    # mostly in time order, with some rows landing in a later increment (late)
    rows.sort(key=lambda r: r[3] + (rnd.random() < 0.25) * rnd.randint(0, 4 * DAY))
    parts = [rows[i * len(rows) // 5:(i + 1) * len(rows) // 5] for i in range(5)]
    root = tempfile.mkdtemp(prefix="stream-outage-rand-")
    landing = f"{root}/landing"
    loc = dimensions.dim_locations(locations(spark))
    seen = []
    for part in parts:
        seen += part
        _land(events(spark, part), landing)
        stream = stream_landing(spark, "breaker_events", landing)
        run_outage_log_stream(spark, stream, loc, f"{root}/out", buckets=2).awaitTermination()
        want = outages.outage_log(facts.fact_grid_events(events(spark, seen)), loc).collect()
        assert_same_rows(read_outage_log_table(spark, f"{root}/out").collect(), want)


def test_breaker_event_stream_matches_batch_after_every_increment(spark):
    import random

    rnd = random.Random(5)
    rows = []
    for i in range(200):
        t = rnd.choice([1, 1, 2, 3])
        s = rnd.randint(0, 6 * DAY)
        status = rnd.choices(["online", "offline", "OFFLINE", None], [6, 3, 1, 1])[0]
        rows.append((t, s, 1.0, 500, status, s + rnd.choice([10, 10, 10, 2 * DAY])))
    rows.sort(key=lambda r: r[5])
    root = tempfile.mkdtemp(prefix="stream-breaker-rand-")
    landing = f"{root}/landing"
    seen = []
    for i in range(4):
        part = rows[i * 50:(i + 1) * 50]
        seen += part
        _land(snapshots(spark, part), landing)
        stream = stream_landing(spark, "transformer_snapshots", landing)
        run_breaker_event_stream(spark, stream, f"{root}/out", buckets=2).awaitTermination()
        want = telemetry.breaker_events_from_snapshots(snapshots(spark, seen)).collect()
        assert_same_rows(read_breaker_event_table(spark, f"{root}/out").collect(), want)


def test_silver_stream_stops_on_a_broken_rule(spark):
    import pytest

    root = tempfile.mkdtemp(prefix="stream-rule-")
    # a made-up breaker event whose event time is missing
    bad = events(spark, [("e1", 1, "breaker_trip", 0)]).withColumn("event_time", F.lit(None).cast("timestamp"))
    _land(bad, f"{root}/landing")
    run_bronze(spark, "breaker_events", f"{root}/landing", f"{root}/bronze", f"{root}/cp_bronze").awaitTermination()
    query = run_silver(spark, "breaker_events", f"{root}/bronze", f"{root}/silver", f"{root}/cp_silver")
    with pytest.raises(Exception, match="valid_event_time"):
        query.awaitTermination()


def test_append_skips_empty_batches(spark):
    from feederflow.sources.tables import append_table

    path = f"{tempfile.mkdtemp(prefix='append-')}/events"
    assert append_table(events(spark, [("e1", 1, "breaker_trip", 0)]), path)
    assert not append_table(events(spark, [("e2", 1, "breaker_trip", 0)]).limit(0), path)
    assert spark.read.parquet(path).count() == 1


def test_outage_log_stream_with_a_batch_of_other_events(spark):
    root = tempfile.mkdtemp(prefix="stream-outage-other-")
    landing = f"{root}/landing"
    loc = dimensions.dim_locations(locations(spark))
    increments = [
        [("i1", 1, "inspection", 0)],
        [("t1", 1, "breaker_trip", 60), ("r1", 1, "breaker_reclose", 120)],
        [("i2", 2, None, 180)],
    ]
    seen = []
    for rows in increments:
        seen += rows
        _land(events(spark, rows), landing)
        stream = stream_landing(spark, "breaker_events", landing)
        run_outage_log_stream(spark, stream, loc, f"{root}/out", buckets=2).awaitTermination()
    want = outages.outage_log(facts.fact_grid_events(events(spark, seen)), loc).collect()
    assert_same_rows(read_outage_log_table(spark, f"{root}/out").collect(), want)


def test_status_board_is_the_same_whatever_the_order_of_arrival(spark):
    """Random increments with restarts end in the board of a batch query."""
    pick = random.Random(11)
    status = [(pick.randint(1, 6), DAY + 30 * pick.randint(0, 9), pick.choice([None, 1.25, 80.0, 312.5]), pick.choice([None, 0, 100]), pick.choice(["online", "offline", None])) for _ in range(80)]
    operations = [(f"EVT_{n % 4}", pick.randint(4, 8), pick.choice(["breaker_trip", "breaker_reclose", "inspection", None]), DAY + 30 * pick.randint(0, 3)) for n in range(40)]
    root = tempfile.mkdtemp(prefix="stream-status-")
    want = grid_status(snapshots(spark, status), events(spark, operations)).collect()
    for part in range(3):
        _land(snapshots(spark, status[part::3]), f"{root}/snapshots")
        _land(events(spark, operations[part::3] + operations[:2]), f"{root}/events")  # some arrive again
        feeds = stream_landing(spark, "transformer_snapshots", f"{root}/snapshots"), stream_landing(spark, "breaker_events", f"{root}/events")
        run_grid_status_stream(*feeds, f"{root}/checkpoint", table="test_grid_status").awaitTermination()
    assert_same_rows(spark.table("`03_gold`.test_grid_status").collect(), want)


def test_area_demand_stream_corrects_windows_of_late_readings(spark):
    """After every restart, all closed windows equal those of the batch table."""
    pick = random.Random(4)
    # (meter, transformer, second); later increments bring readings of closed windows
    early = [(m, 1 + m % 2, 30 * pick.randint(0, 400)) for m in range(8) for _ in range(20)]
    late = [(9, 1, 60), (1, 2, 65), (9, 3, 5 * 900), (2, 1, DAY)]
    increments = [early, late, [(3, 2, 2 * DAY), (9, 1, 90), (2, 1, DAY + 30)], [(3, 2, 2 * DAY + 7200)]]
    root = tempfile.mkdtemp(prefix="stream-demand-")
    loc, silver = dimensions.dim_locations(locations(spark)), f"{root}/silver"
    seen = []
    for part in increments:
        rows = [(m, t, s, 230.0 + m, 4.0, 0.25 * m, 0.9, 0.01 * m) for m, t, s in part]
        seen += rows
        _land(readings(spark, rows), f"{root}/landing")
        run_bronze(spark, "meter_readings", f"{root}/landing", f"{root}/bronze", f"{root}/cp_bronze").awaitTermination()
        run_silver(spark, "meter_readings", f"{root}/bronze", silver, f"{root}/cp_silver").awaitTermination()
        stream = spark.readStream.schema(spark.read.parquet(silver).schema).parquet(silver)
        run_area_demand_stream(spark, stream, silver, f"{root}/capacity", loc, f"{root}/out", f"{root}/cp").awaitTermination()
        want = demand.area_demand(facts.fact_meters(readings(spark, seen)), facts.fact_transformers(snapshots(spark, [])), loc)
        closed = max(r[2] for r in seen) - 900
        assert_same_rows(read_area_demand_table(spark, f"{root}/out").collect(), want.where(F.col("window_end") <= F.lit(at(closed))).collect())
    corrected = {r.transformer_id for r in spark.read.parquet(f"{root}/out_late").collect()}
    assert corrected == {1, 2, 3}


def test_demand_state_has_no_set_of_meters(spark):
    folder = tempfile.mkdtemp(prefix="stream-plan-")
    plan = demand_window_stream(facts.fact_meters(stream_landing(spark, "meter_readings", folder)))._jdf.queryExecution().analyzed().toString()
    assert plan.count("Aggregate") == 2 and "collect_set" not in plan
