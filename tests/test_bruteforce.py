"""Distributed operators checked against plain Python over small random input.

The random rows are made up for the tests; they include repeats, ties and
gaps so that segment boundaries, equal keys and empty segments all occur.
"""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import Window
from pyspark.sql import functions as F

from feederflow.operators import outages, sequence, telemetry
from tests.builders import at, readings, snapshots


def _random_events(spark, seed=7, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = rnd.choice([1, 1, 1, 2, 3])  # key 1 is hot
        t = rnd.choice([rnd.randint(0, 20_000), rnd.randint(0, 200)])  # clustered times tie often
        rows.append((key, at(t), f"e{rnd.randint(0, 50):03d}"))
    rows += rows[:20]  # exact repeats
    return spark.createDataFrame(rows, "k long, ts timestamp, id string")


def test_rank_within_matches_row_number(spark):
    df = _random_events(spark)
    order = [F.col("ts"), F.col("id")]
    got = sequence.rank_within(df, ["k"], order, "ts", "rank", segment_seconds=600)
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("k").orderBy(*order)))
    g = sorted((r.k, r.rank, r.ts, r.id) for r in got.collect())
    w = sorted((r.k, r.rank, r.ts, r.id) for r in want.collect())
    assert g == w


def test_previous_and_next_within_match_lag_and_lead(spark):
    df = _random_events(spark, seed=11).dropDuplicates()
    order = [F.col("ts"), F.col("id")]
    w = Window.partitionBy("k").orderBy(*order)
    prev = sequence.previous_within(df, ["k"], order, "ts", ["id", "ts"], "p", segment_seconds=600)
    nxt = sequence.next_within(df, ["k"], order, "ts", ["id", "ts"], "n", segment_seconds=600)
    want_p = df.withColumn("p", F.lag(F.struct("id", "ts")).over(w))
    want_n = df.withColumn("n", F.lead(F.struct("id", "ts")).over(w))
    assert _rows_with(prev, "p") == _rows_with(want_p, "p")
    assert _rows_with(nxt, "n") == _rows_with(want_n, "n")


def _rows_with(df, col):
    return sorted((r.k, r.ts, r.id, tuple(r[col]) if r[col] else None) for r in df.collect())


def test_late_readings_against_definition(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(300):
        ing = rnd.choice([30 * rnd.randint(0, 400), 30 * rnd.randint(0, 400) + 7])
        ev = ing - rnd.choice([5, 10, 15, 20, 1200, 5000, -60])
        rows.append((i % 7, 1, ev, 230.0, 10.0, 2.3, 0.95, 0.01917, ing))
    rows += rows[:10]
    df = readings(spark, rows)
    got = sorted((r.meter_id, r.event_time, r.ingestion_time, round(r.lateness_s, 6))
                 for r in telemetry.late_readings(df, bucket_seconds=1800).collect())
    want = []
    for m, _, ev, *_, ing in rows:
        before = [e for (_, _, e, *_x, i) in rows if i < ing]
        if before and ev < max(before) - 900:
            want.append((m, at(ev), at(ing), round(float(max(before) - ev), 6)))
    assert got == sorted(want)


def test_apply_outages_against_definition(spark):
    rnd = random.Random(5)
    log = spark.createDataFrame(
        [(1, at(100), at(400)), (1, at(300), at(900)), (1, at(5000), None), (2, at(50), at(10)),
         (2, at(7000), at(7300)), (3, at(0), None)],
        "transformer_id int, outage_start timestamp, outage_end timestamp",
    )
    rows = [(i, rnd.choice([1, 2, 3, 4]), rnd.randint(0, 9000), 230.0, None if i % 13 == 0 else 10.0,
             2.3, 0.95, 0.01917) for i in range(300)]
    df = readings(spark, rows)
    got = sorted((r.meter_id, r.in_outage, r.voltage_v, r.current_a, r.power_factor)
                 for r in telemetry.apply_outages(df, log, bucket_seconds=600).collect())
    spans = [(1, 100, 400), (1, 300, 900), (1, 5000, None), (2, 50, 10), (2, 7000, 7300), (3, 0, None)]
    want = []
    for m, t, s, v, a, kw, pf, kwh in rows:
        inside = any(tt == t and st <= s and (en is None or s < en) and (en is None or en > st)
                     for tt, st, en in spans)
        want.append((m, inside, 0.0 if inside else v, 0.0 if inside else a, pf))
    assert got == sorted(want)


def test_percentiles_within_rank_rule(spark):
    rnd = random.Random(9)
    rows = [(1, 1, s, 230.0, 10.0, 2.3, 0.95, 0.01917, s + rnd.choice([1, 2, 3, 5, 8, 13, 21, 600]))
            for s in range(0, 80_000, 37)]
    feeds = {"meter_readings": readings(spark, rows),
             "transformer_snapshots": snapshots(spark, [(1, 0, 1.0, 500, "online")]),
             "breaker_events": spark.createDataFrame([], "event_id string, asset_type string, asset_id long, "
                                                     "event_type string, event_time timestamp, ingestion_time timestamp")}
    lat = defaultdict(list)
    for r in rows:
        lat[at(r[2]).date()].append(float(r[8] - r[2]))
    for r in telemetry.approx_latency_percentiles(feeds).filter("source = 'meter_readings'").collect():
        xs = lat[r.date]
        n = len(xs)
        assert r.row_count == n
        for q, v in ((0.5, r.p50_s), (0.9, r.p90_s), (0.99, r.p99_s)):
            assert sum(x < v for x in xs) <= q * n + 0.01 * n
            assert sum(x <= v for x in xs) >= q * n - 0.01 * n


def test_unmatched_recloses_and_open_outages(spark):
    from tests.builders import events

    raw = events(spark, [("r1", 1, "breaker_reclose", 0), ("t1", 1, "breaker_trip", 60),
                         ("r2", 1, "breaker_reclose", 120), ("r3", 1, "breaker_reclose", 180),
                         ("t9", 2, "breaker_trip", 0)])
    got = sorted((r.reclose_event_id, r.reclose_rank) for r in outages.unmatched_recloses(raw).collect())
    assert got == [("r2", 2), ("r3", 3)]
    from feederflow.operators import dimensions, facts
    from tests.builders import locations

    log = outages.outage_log(facts.fact_grid_events(raw), dimensions.dim_locations(locations(spark)))
    (o,) = outages.open_outages(log, "2026-03-02 01:00:00").collect()
    assert (o.trip_event_id, o.open_minutes) == ("t9", 60.0)
