"""Hand-computed cases for the formulas and the documented traps."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feederflow.operators import billing, demand, dimensions, facts, health, outages, telemetry
from tests.builders import at, events, locations, readings, snapshots, tariffs


def _demand(spark, meter_rows, snap_rows):
    return demand.area_demand(
        facts.fact_meters(readings(spark, meter_rows)),
        facts.fact_transformers(snapshots(spark, snap_rows)),
        dimensions.dim_locations(locations(spark)),
    )


def test_full_window_sums_every_sample(spark):
    rows = [(m, 1, 30 * i, 230.0, 15.65, 3.6, 0.96, 0.03) for m in range(10) for i in range(30)]
    (r,) = _demand(spark, rows, [(1, 0, 10.0, 500, "online")]).collect()
    assert (r.total_load_kw, r.apparent_load_kva, r.load_pct) == (1080.0, 1125.0, 225.0)
    assert (r.headroom_kva, r.headroom_kw, r.total_energy_kwh) == (-625.0, -600.0, 9.0)
    assert r.active_meter_count == 10 and r.capacity_kva == 500
    assert r.area_name == "Harbour Flats"


def test_zero_power_factor_divides_by_one(spark):
    (r,) = _demand(spark, [(1, 1, 0, 230.0, 43.48, 10.0, 0.0, 0.08)], [(1, 0, 1.0, 500, "online")]).collect()
    assert (r.apparent_load_kva, r.load_pct, r.headroom_kva, r.headroom_kw) == (10.0, 2.0, 490.0, -10.0)


def test_no_snapshots_and_zero_capacity_give_null_load(spark):
    rows = [(1, 1, 0, 230.0, 10.0, 2.3, 0.95, 0.01917), (2, 2, 0, 230.0, 10.0, 2.3, 0.95, 0.01917)]
    out = {r.transformer_id: r for r in _demand(spark, rows, [(2, 0, 1.0, 0, "online")]).collect()}
    assert out[1].capacity_kva is None and out[1].load_pct is None
    assert out[1].headroom_kva is None and out[1].headroom_kw is None
    assert out[2].capacity_kva == 0 and out[2].load_pct is None


def test_window_edge_is_end_exclusive(spark):
    rows = [(1, 1, 899.999999, 230.0, 10.0, 2.3, 0.95, 0.01917), (1, 1, 900, 230.0, 10.0, 2.3, 0.95, 0.01917)]
    out = sorted(r.window_start for r in _demand(spark, rows, []).collect())
    assert out == [at(0), at(900)]


def test_mean_rounds_half_up_on_exact_decimal(spark):
    # 230.01 and 230.00 average to exactly 230.005, which rounds up.
    rows = [(1, 1, 0, 230.01, 10.0, 2.3, 0.95, 0.01917), (2, 1, 30, 230.00, 10.0, 2.3, 0.95, 0.01917)]
    (r,) = _demand(spark, rows, []).collect()
    assert r.avg_voltage_v == 230.01


def test_uptime_full_and_sparse_windows(spark):
    snaps = [(1, 30 * i, 100.0, 500, "offline" if i < 3 else "online") for i in range(30)]
    snaps.append((2, 0, 0.0, 500, "offline"))
    out = {
        r.transformer_id: r
        for r in health.transformer_health(
            facts.fact_transformers(snapshots(spark, snaps)), dimensions.dim_locations(locations(spark))
        ).collect()
    }
    assert (out[1].offline_minutes, out[1].uptime_pct, out[1].snapshot_count) == (1.5, 90.0, 30)
    assert (out[2].offline_minutes, out[2].uptime_pct) == (0.5, 96.67)


def test_is_offline_is_exact_and_load_pct_guarded(spark):
    snaps = [(1, 0, 50.0, 500, "OFFLINE"), (1, 30, 50.0, 500, "offline "), (1, 60, 50.0, 0, None),
             (1, 90, 1.15, 100, "offline")]
    rows = facts.fact_transformers(snapshots(spark, snaps)).orderBy("event_time").collect()
    assert [r.is_offline for r in rows] == [False, False, False, True]
    assert [r.load_pct for r in rows] == [10.0, 10.0, None, 1.15]


def _log(spark, rows):
    return outages.outage_log(facts.fact_grid_events(events(spark, rows)), dimensions.dim_locations(locations(spark)))


def test_duration_uses_whole_seconds(spark):
    (r,) = _log(spark, [("a", 1, "breaker_trip", 0.9), ("b", 1, "breaker_reclose", 61.1)]).collect()
    assert r.duration_minutes == 1.02


def test_lost_reclose_shifts_pairs_and_counts_open_outage(spark):
    log = _log(spark, [("t1", 1, "breaker_trip", 0), ("t2", 1, "breaker_trip", 600),
                       ("r1", 1, "breaker_reclose", 660)])
    got = sorted((r.trip_event_id, r.reclose_event_id, r.duration_minutes) for r in log.collect())
    assert got == [("t1", "r1", 11.0), ("t2", None, None)]
    (f,) = outages.outage_frequency(log).collect()
    assert (f.outage_count, f.avg_duration_minutes, f.total_downtime_minutes) == (2, 11.0, 11.0)


def test_leading_reclose_gives_negative_duration(spark):
    log = _log(spark, [("r0", 1, "breaker_reclose", 0), ("t1", 1, "breaker_trip", 300),
                       ("r1", 1, "breaker_reclose", 360)])
    assert [(r.reclose_event_id, r.duration_minutes) for r in log.collect()] == [("r0", -5.0)]


def test_next_reclose_pairing_is_not_shifted(spark):
    ev = facts.fact_grid_events(events(spark, [
        ("t1", 1, "breaker_trip", 0), ("t2", 1, "breaker_trip", 600), ("r1", 1, "breaker_reclose", 660),
        ("r0", 2, "breaker_reclose", 0), ("t3", 2, "breaker_trip", 300), ("r3", 2, "breaker_reclose", 360),
    ]))
    got = sorted((r.trip_event_id, r.reclose_event_id, r.duration_minutes)
                 for r in outages.outage_log_next_reclose(ev, locations(spark)).collect())
    assert got == [("t1", None, None), ("t2", "r1", 1.0), ("t3", "r3", 1.0)]


def test_unknown_events_are_labelled_and_ignored(spark):
    ev = facts.fact_grid_events(events(spark, [
        ("x1", 1, None, 0), ("x2", 1, "inspection", 30), ("x3", 1, "Breaker_Trip", 60), ("t", 1, "breaker_trip", 90),
    ]))
    rows = {r.event_id: r for r in ev.collect()}
    assert [rows[k].event_direction for k in ("x1", "x2", "x3", "t")] == ["unknown"] * 3 + ["outage_start"]
    assert [rows[k].is_trip for k in ("x1", "x2", "x3", "t")] == [False, False, False, True]
    assert [r.trip_event_id for r in outages.outage_log(ev, locations(spark)).collect()] == ["t"]


def test_null_transformer_fails_naming_the_rule(spark):
    from feederflow.sources.schemas import BREAKER_EVENTS

    bad = spark.createDataFrame([("e1", "transformer", None, "breaker_trip", at(0), at(0))], BREAKER_EVENTS)
    with pytest.raises(Exception, match="valid_transformer_id"):
        facts.fact_grid_events(bad).collect()


def test_id_outside_int_range_fails(spark):
    bad = readings(spark, [(2**31, 1, 0, 230.0, 10.0, 2.3, 0.95, 0.01917)])
    with pytest.raises(Exception, match="int range"):
        facts.fact_meters(bad).collect()


def _billing(spark, tariff_rows, transformer=1, asof=False):
    rows = readings(spark, [(1, transformer, 0, 230.0, 10.0, 2.3, 0.95, 2.0)])
    # move the reading to 2024-01-05, before the second tariff starts
    rows = rows.withColumn("event_time", F.col("event_time") - F.expr("INTERVAL 787 DAYS"))
    fn = billing.billing_asof_tariff if asof else billing.billing_summary
    return fn(facts.fact_meters(rows), dimensions.dim_locations(locations(spark)),
              dimensions.dim_tariffs(tariffs(spark, tariff_rows))).collect()


def test_latest_tariff_prices_every_day_and_asof_option(spark):
    history = [("A", 100.0, "2024-01-01", None), ("A", 209.5, "2025-07-01", "n")]
    (r,) = _billing(spark, history)
    assert r.date == dt.date(2024, 1, 5)
    assert (r.tariff_price_per_kwh, r.estimated_cost_naira) == (209.5, 419.0)
    (a,) = _billing(spark, history, asof=True)
    assert (a.tariff_price_per_kwh, a.estimated_cost_naira) == (100.0, 200.0)


def test_unmapped_transformer_costs_zero(spark):
    (r,) = _billing(spark, [("A", 100.0, "2024-01-01", None)], transformer=9)
    assert (r.area_name, r.service_band, r.tariff_price_per_kwh, r.estimated_cost_naira) == (None, None, None, 0.0)


def test_latest_tariff_tie_takes_highest_non_null_price(spark):
    t = dimensions.dim_tariffs(tariffs(spark, [
        ("C", 51.2, "2026-09-01", None), ("C", 49.95, "2026-09-01", None), ("C", None, "2026-09-01", None),
        ("b", 66.6, "2026-01-01", None), ("E", None, "2026-01-01", None),
    ]))
    out = {r.service_band: r for r in dimensions.latest_tariffs(t).collect()}
    assert (out["C"].tariff_price_per_kwh, out["C"].price_count) == (51.2, 3)
    assert out["E"].tariff_price_per_kwh is None and "b" in out
    (c,) = dimensions.tariff_conflicts(t).collect()
    assert (c.service_band, c.price_count, c.min_price, c.max_price, c.is_latest) == ("C", 3, 49.95, 51.2, True)


def test_derive_power_rounds_exact_product(spark):
    (r,) = telemetry.derive_power(readings(spark, [(1, 1, 0, 230.0, 15.65, 3.6, 0.95, 0.03)])).collect()
    assert (r.derived_power_kw, r.derived_energy_kwh) == (3.6, 0.03)


def test_breaker_events_from_status_changes(spark):
    snaps = [(1, 0, 1.0, 500, "online"), (1, 30, 0.0, 500, "offline"), (1, 60, 0.0, 500, "offline"),
             (1, 90, 1.0, 500, "OFFLINE"), (1, 120, 1.0, 500, None), (1, 150, 0.0, 500, "offline"),
             (2, 0, 0.0, 500, "offline")]
    got = sorted((r.transformer_id, r.event_type, r.event_time)
                 for r in telemetry.breaker_events_from_snapshots(snapshots(spark, snaps)).collect())
    assert got == [(1, "breaker_reclose", at(90)), (1, "breaker_trip", at(30)), (1, "breaker_trip", at(150)),
                   (2, "breaker_trip", at(0))]
    ids = [r.event_id for r in telemetry.breaker_events_from_snapshots(snapshots(spark, snaps)).collect()]
    assert len(set(ids)) == len(ids) and all(i.startswith("EVT_") and len(i.split("_")[3]) == 4 for i in ids)


def test_event_id_parsing(spark):
    ms = 1772409900479
    ev = events(spark, [(f"EVT_1_{ms}_1234", 1, "breaker_trip", 0), (f"EVT_2_{ms}_12", 1, "breaker_trip", 0),
                        ("EVT_x_1_1234", 1, "breaker_trip", 0), (f"EVT_3_{ms}_0001", 1, "breaker_trip", 0)])
    out = {r.event_id: r for r in telemetry.event_id_consistency(ev).collect()}
    ok = out[f"EVT_1_{ms}_1234"]
    assert ok.id_transformer_id == 1 and ok.id_matches_asset is True
    assert ok.id_time == dt.datetime(2026, 3, 2, 0, 5, 0, 479000)
    assert out[f"EVT_2_{ms}_12"].id_time is None and out["EVT_x_1_1234"].id_transformer_id is None
    assert out[f"EVT_3_{ms}_0001"].id_matches_asset is False


def test_meter_range_rules_sorted(spark):
    rows = readings(spark, [(1, 1, 0, 9999.0, None, 300.0, 1.2, 2.5), (2, 1, 0, 0.0, 0.0, 0.0, 0.95, 0.0),
                            (3, 1, 0, 230.0, 1.0, 0.23, 0.95, 0.0019)])
    passing, failing = telemetry.meter_range_check(rows)
    got = {r.meter_id: r.broken_rules for r in failing.collect()}
    assert got == {1: ["missing_measure", "power_factor_range", "voltage_range"], 3: ["current_range"]}
    assert [r.meter_id for r in passing.collect()] == [2]


def test_most_outages_ties_by_id_and_area_prefix(spark):
    ev = facts.fact_grid_events(events(spark, [
        ("a", 2, "breaker_trip", 0), ("b", 1, "breaker_trip", 60), ("c", 3, "breaker_trip", 0),
        ("d", 3, "breaker_trip", 90),
    ]))
    top = [(r.rank, r.transformer_id, r.outage_count)
           for r in outages.most_outages_from_trips(ev, locations(spark), "2026-03-04", 2).collect()]
    assert top == [(1, 3, 2), (2, 1, 1)]


def test_area_month_cost_prefix(spark):
    rows = spark.createDataFrame(
        [(dt.date(2026, 3, 1), "  harbour flats ", "A", 1.0, 10.0, 1),
         (dt.date(2026, 3, 31), "Harbour Flats", "A", 2.0, 20.0, 1),
         (dt.date(2026, 4, 1), "Harbour Flats", "A", 4.0, 40.0, 1),
         (dt.date(2026, 3, 5), None, "A", 8.0, 80.0, 1)],
        "date date, area_name string, service_band string, total_kwh double, total_cost_naira double, active_meters long",
    )
    (r,) = billing.area_month_cost(rows, "Harbour", "2026-03-10").collect()
    assert (r.month_start, r.total_cost_naira, r.total_kwh, r.matched_areas) == (dt.date(2026, 3, 1), 30.0, 3.0, 2)
    (e,) = billing.area_month_cost(rows, "Nowhere", "2026-03-10").collect()
    assert (e.total_cost_naira, e.matched_areas) == (None, 0)


def test_range_checked_tables_partition_all_readings(spark, tmp_path):
    rows = readings(spark, [(1, 1, 0, 9999.0, None, 300.0, 1.2, 2.5), (2, 1, 0, 0.0, 0.0, 0.0, 0.95, 0.0),
                            (3, 1, 0, 230.0, 1.0, 0.23, 0.95, 0.0019), (2, 1, 0, 0.0, 0.0, 0.0, 0.95, 0.0)])
    checked, quarantine = str(tmp_path / "checked"), str(tmp_path / "quarantine")
    telemetry.write_range_checked(rows, checked, quarantine)
    good = spark.read.parquet(checked)
    bad = spark.read.parquet(quarantine)
    assert good.count() + bad.count() == 4
    assert sorted(r.meter_id for r in good.collect()) == [2, 2]
    assert set(good.columns) == set(rows.columns)
