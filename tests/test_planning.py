"""Planning reports: losses, reliability, anomalies, upgrades and forecasts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feederflow import jobs
from feederflow.operators import billing, demand, facts, outages, telemetry
from tests.builders import at, events, locations, readings, snapshots


def test_losses_compare_only_intervals_with_both_sides(spark):
    snaps = [(1, 0, 120.0, 500, "online"), (1, 0, 120.0, 500, "online"), (1, 30, 240.0, 500, "online")]
    rows = [(1, 1, 5, 230.0, 10.0, 2.3, 0.95, 0.9), (1, 1, 5, 230.0, 10.0, 2.3, 0.95, 0.9), (1, 1, 90, 230.0, 10.0, 2.3, 0.95, 5.0)]
    (r,) = telemetry.feeder_loss_estimate(snapshots(spark, snaps), readings(spark, rows)).collect()
    assert (r.matched_intervals, r.reported_kwh, r.metered_kwh, r.loss_kwh, r.loss_pct) == (1, 1.0, 0.9, 0.1, 10.0)


def test_meter_moved_within_an_area_is_one_customer(spark):
    places = locations(spark, [(1, "Old Mill", 6.5, 3.3, "A"), (2, "Old Mill", 6.4, 3.4, "B")])
    rows = facts.fact_meters(readings(spark, [(7, t, 0, 230.0, 10.0, 2.3, 0.95, 0.02) for t in (1, 2)]))
    ev = facts.fact_grid_events(events(spark, [
        ("r0", 1, "breaker_reclose", 0), ("t1", 1, "breaker_trip", 300), ("r1", 1, "breaker_reclose", 420)]))
    (r,) = outages.area_reliability(outages.outage_log_next_reclose(ev, places), rows, places).collect()
    assert (r.customers, r.outage_count, r.customer_interruptions, r.customer_minutes) == (1, 1, 1, 2.0)


def test_anomaly_thresholds_are_exact_and_per_reading(spark):
    days = [(1, dt.date(2026, 3, d), 0.3, 1) for d in (1, 2, 3)] + [(1, dt.date(2026, 3, 4), 0.1, 1)]
    days += [(2, dt.date(2026, 3, d), 3.0, 10) for d in (1, 2, 3)] + [(2, dt.date(2026, 3, 4), 0.3, 1)]
    rows = spark.createDataFrame(days, "meter_id int, date date, total_kwh double, reading_count long")
    (r,) = billing.meter_energy_anomalies(rows).collect()
    assert (r.meter_id, r.date, r.direction) == (1, dt.date(2026, 3, 4), "low")


def test_assignment_periods_within_a_day_and_back(spark):
    rows = [(1, t, s, 230.0, 10.0, 2.3, 0.95, 0.02) for t, s in ((1, 0), (1, 0), (2, 60), (2, 90), (1, 200_000), (1, 300_000))]
    got = sorted((r.valid_from, r.transformer_id, r.valid_to, r.reading_count, r.is_current)
                 for r in telemetry.meter_assignment_history(readings(spark, rows)).collect())
    assert got == [(at(0), 1, at(60), 2, False), (at(60), 2, at(200_000), 2, False), (at(200_000), 1, None, 2, True)]


@pytest.mark.parametrize("pattern, longest", [("HHHH", 4), ("HHH.HHHHH", 5), ("HHH.HHH", None)])
def test_upgrade_needs_weeks_in_unbroken_succession(spark, pattern, longest):
    rows = [(1, "a", "A", 100, at(7 * 86_400 * w + 18 * 3600), 90.0 if c == "H" else 50.0) for w, c in enumerate(pattern)]
    # Saturday evenings and early windows do not count
    rows += [(1, "a", "A", 100, at(7 * 86_400 * 3 + x), 99.0) for x in (5 * 86_400 + 19 * 3600, 17 * 3600)]
    windows = spark.createDataFrame(rows, "transformer_id int, area_name string, service_band string, capacity_kva int, window_start timestamp, load_pct double")
    got = [(r.longest_run_weeks, r.peak_load_pct) for r in demand.capacity_upgrade_candidates(windows).collect()]
    assert got == ([(longest, 90.0)] if longest else [])


def test_forecast_beats_last_week_and_ignores_later_load(spark, data_dir):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    hourly = demand.hourly_load(jobs.Inputs(spark, f"{data_dir}/sf0.01").survey()).cache()
    rows = demand.load_forecast(hourly, "2026-02-02").collect()
    assert len({(r.transformer_id, r.hour_start) for r in rows}) == len(rows)
    assert all(r.forecast_kw is not None for r in rows)
    known = [r for r in rows if r.actual_kw is not None and r.week_earlier_kw is not None]
    missed = sum(abs(r.forecast_kw - r.actual_kw) for r in known) / sum(abs(r.week_earlier_kw - r.actual_kw) for r in known)
    assert missed <= 0.95
    cut = dt.datetime(2026, 2, 16)
    before = {(r.transformer_id, r.hour_start): r.forecast_kw for r in rows if r.hour_start < cut + dt.timedelta(days=7)}
    again = demand.load_forecast(hourly.where(F.col("hour_start") < F.lit("2026-02-16").cast("timestamp")), "2026-02-02", 3).collect()
    assert {(r.transformer_id, r.hour_start): r.forecast_kw for r in again} == pytest.approx(before)
