"""Values at the edge of what a job accepts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feederflow.functions.rounding import exact_units, units_ratio_half_up
from feederflow.operators.billing import area_month_cost, estimated_cost
from feederflow.operators.telemetry import event_id_consistency, offline_pieces
from tests.builders import T0


def test_prices_count_with_all_their_places(spark):
    bill = spark.createDataFrame([(100.0, 0.12345), (100.0, 0.1234567)], "total_kwh double, tariff_price_per_kwh double")
    assert [r.cost for r in bill.select(estimated_cost().alias("cost")).collect()] == [12.35, 12.35]


def test_finer_values_are_refused_instead_of_rounded(spark):
    power = spark.createDataFrame([(1.0000001,)], "kw double")
    with pytest.raises(Exception, match="more than 6 decimal places"):
        power.select(exact_units("kw", 6)).collect()


def test_no_negative_zero(spark):
    row = spark.range(1).select(units_ratio_half_up(F.lit(-1), 4, F.lit(1), 0, 2).alias("x")).first()
    assert str(row.x) == "0.0"


def test_event_ids_of_another_form_are_not_parsed(spark):
    ids = ["EVT_7_1772409600000_1234", "EVT_7_1772409600000_1234\n", "EVT_7_9999999999999999_1234"]
    rows = event_id_consistency(spark.createDataFrame([(i, 7, T0) for i in ids], "event_id string, asset_id bigint, event_time timestamp")).collect()
    assert [r.id_transformer_id for r in sorted(rows, key=lambda r: ids.index(r.event_id))] == [7, None, None]


def test_area_prefix_ignores_any_white_space(spark):
    billed = spark.createDataFrame([(dt.date(2026, 3, 3), "\tHarbour Flats", 2.5, 1.0)], "date date, area_name string, total_cost_naira double, total_kwh double")
    assert area_month_cost(billed).first().total_cost_naira == 2.5


def test_lost_recloses_do_not_multiply_offline_pieces(spark):
    # Made-up log: each of 60 outages ends 40 days late, as after lost recloses.
    log = spark.range(60).selectExpr(
        "1 as transformer_id",
        "timestamp_seconds(id * 86400 + 60) as outage_start",
        "timestamp_seconds((id + 40) * 86400 + 60) as outage_end",
    )
    pieces = offline_pieces(log).selectExpr("_from", "_to").orderBy("_from").collect()
    assert len(pieces) <= 99 * 24 + 1 + 60
    assert (pieces[0]._from, pieces[-1]._to) == (60_000_000, (99 * 86_400 + 60) * 1_000_000)
    assert all(a._to == b._from for a, b in zip(pieces, pieces[1:]))
