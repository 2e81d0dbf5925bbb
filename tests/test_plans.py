"""Whole-pipeline plans on the sample tables: full refresh, counts and the
incremental billing refresh."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from feederflow import jobs
from feederflow.plans.incremental import read_billing_table, refresh_billing_dates, write_billing_table
from feederflow.sources.readers import read_landing
from feederflow.sources.tables import LandingPaths
from tests.compare import assert_same_rows


@pytest.fixture
def sample(data_dir):
    return f"{data_dir}/sf0.001"


def test_refresh_writes_thirteen_tables_and_reruns_identically(spark, sample):
    out = tempfile.mkdtemp(prefix="refresh-")
    first = {r.table_name: r.row_count for r in jobs.grid_refresh(spark, sample, out).collect()}
    assert len(first) == 13
    counts = {r.table_name: r.row_count for r in jobs.table_counts(spark, sample).collect()}
    assert counts == first
    raw = {n: read_landing(spark, n, f"{sample}/{n}.parquet").count()
           for n in ("meter_readings", "transformer_snapshots", "breaker_events")}
    assert first["bronze_meters"] == first["fact_meters"] == raw["meter_readings"]
    assert first["outage_log"] == read_landing(spark, "breaker_events", f"{sample}/breaker_events.parquet").filter(
        F.col("event_type") == "breaker_trip").count()
    gold = spark.read.parquet(f"{out}/gold/billing_summary").collect()
    second = {r.table_name: r.row_count for r in jobs.grid_refresh(spark, sample, out).collect()}
    assert second == first
    assert_same_rows(spark.read.parquet(f"{out}/gold/billing_summary").collect(), gold)


def test_rule_violation_stops_before_gold(spark, sample):
    bad_dir = tempfile.mkdtemp(prefix="bad-landing-")
    paths = LandingPaths.in_folder(sample)
    # copy the landing tables, with one meter reading whose meter id is missing
    meters = read_landing(spark, "meter_readings", paths.meter_readings)
    broken = meters.limit(1).withColumn("meter_id", F.lit(None).cast("long"))
    meters.unionByName(broken).write.parquet(f"{bad_dir}/meter_readings.parquet")
    for name in ("transformer_snapshots", "breaker_events", "feeder_locations", "band_tariffs"):
        read_landing(spark, name, getattr(paths, name)).write.parquet(f"{bad_dir}/{name}.parquet")
    out = tempfile.mkdtemp(prefix="refresh-bad-")
    with pytest.raises(Exception, match="valid_meter_id"):
        jobs.grid_refresh(spark, bad_dir, out)
    assert not os.path.exists(f"{out}/gold")


def test_incremental_billing_equals_full_rebuild(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    i = jobs.Inputs(spark, folder)
    readings, loc, tar = i.raw("meter_readings"), i.locations(), i.tariffs()
    cut = F.lit("2026-03-12 00:00:00").cast("timestamp")
    path = f"{tempfile.mkdtemp(prefix='billing-')}/billing"
    write_billing_table(readings.filter(F.col("ingestion_time") < cut), loc, tar, path)
    before = {d: sorted(os.listdir(f"{path}/{d}")) for d in os.listdir(path) if d.startswith("date=")}
    touched = {str(r.date) for r in refresh_billing_dates(
        readings.filter(F.col("ingestion_time") >= cut), readings, loc, tar, path).collect()}
    after = {d: sorted(os.listdir(f"{path}/{d}")) for d in os.listdir(path) if d.startswith("date=")}
    untouched = [d for d in before if d[len("date="):] not in touched]
    assert untouched and all(before[d] == after[d] for d in untouched)
    assert_same_rows(read_billing_table(spark, path).collect(), jobs.billing_summary(spark, folder).collect())


def test_views_answer_questions_in_sql(spark, sample):
    from feederflow.plans.views import register_pipeline_views

    assert len(register_pipeline_views(spark, LandingPaths.in_folder(sample))) == 13
    longest = spark.sql("select service_band, max(duration_minutes) as longest from outage_log group by 1").collect()
    want = jobs.outage_log(spark, sample).groupBy("service_band").agg(F.max("duration_minutes").alias("longest")).collect()
    assert_same_rows(longest, want)


def test_stored_views_have_the_columns_of_the_facts(spark, sample):
    from feederflow.plans.views import register_stored_views

    out = tempfile.mkdtemp(prefix="refresh-views-")
    jobs.grid_refresh(spark, sample, out).collect()
    assert len(register_stored_views(spark, out)) == 13
    assert sorted(spark.table("fact_meters").columns) == sorted(jobs.fact_meters(spark, sample).columns)


def test_failed_rewrite_leaves_the_old_table(spark):
    from feederflow.sources.tables import overwrite_table

    path = f"{tempfile.mkdtemp(prefix='rewrite-')}/t"
    overwrite_table(spark.range(5), path)
    with pytest.raises(Exception, match="bad row"):
        overwrite_table(spark.range(5).select(F.when(F.col("id") == 3, F.raise_error(F.lit("bad row")).cast("long")).otherwise(F.col("id")).alias("id")), path)
    assert spark.read.parquet(path).count() == 5
    overwrite_table(spark.read.parquet(path).where("id > 1"), path)
    assert spark.read.parquet(path).count() == 3


def test_literal_dimension(spark):
    from feederflow.operators.dimensions import dim_locations, literal_dimension

    loc = dim_locations(literal_dimension(spark, "feeder_locations", [(1, "Harbour Flats", 6.5, 3.3, "A")]))
    assert [tuple(r) for r in loc.collect()] == [(1, "Harbour Flats", 6.5, 3.3, "A")]


def test_incremental_billing_prunes_date_partitioned_facts(spark, data_dir):
    from feederflow.functions.timeutil import utc_date
    from feederflow.operators.facts import fact_meters

    folder = f"{data_dir}/sf0.01"
    i = jobs.Inputs(spark, folder)
    readings, loc, tar = i.raw("meter_readings"), i.locations(), i.tariffs()
    facts_path = f"{tempfile.mkdtemp(prefix='facts-')}/fact_meters"
    fact_meters(readings).withColumn("event_date", utc_date("event_time")).write.partitionBy(
        "event_date").parquet(facts_path)
    stored = spark.read.parquet(facts_path)
    cut = F.lit("2026-03-12 00:00:00").cast("timestamp")
    path = f"{tempfile.mkdtemp(prefix='billing-dpp-')}/billing"
    write_billing_table(readings.filter(F.col("ingestion_time") < cut), loc, tar, path)
    new = readings.filter(F.col("ingestion_time") >= cut)
    touched = new.select(utc_date("event_time").alias("_date")).distinct()
    probe = stored.join(touched, F.col("event_date") == F.col("_date"), "left_semi")
    assert "dynamicpruning" in probe._jdf.queryExecution().executedPlan().toString().lower()
    refresh_billing_dates(new, stored, loc, tar, path)
    assert_same_rows(read_billing_table(spark, path).collect(), jobs.billing_summary(spark, folder).collect())


def test_incremental_health_equals_full_rebuild(spark, data_dir):
    from feederflow.plans.incremental import read_health_table, refresh_health_dates, write_health_table

    folder = f"{data_dir}/sf0.01"
    i = jobs.Inputs(spark, folder)
    snaps, loc = i.raw("transformer_snapshots"), i.locations()
    cut = F.lit("2026-03-12 00:00:00").cast("timestamp")
    path = f"{tempfile.mkdtemp(prefix='health-')}/health"
    write_health_table(snaps.filter(F.col("ingestion_time") < cut), loc, path)
    refresh_health_dates(snaps.filter(F.col("ingestion_time") >= cut), snaps, loc, path)
    assert_same_rows(read_health_table(spark, path).collect(), jobs.transformer_health(spark, folder).collect())


def test_command_line_writes_a_job_result(spark, sample):
    from feederflow.__main__ import available_jobs, main

    assert "area_demand" in available_jobs() and "publish" not in available_jobs()
    out = f"{tempfile.mkdtemp(prefix='cli-')}/outage_frequency"
    main(["outage_frequency", sample, "--out", out])
    assert_same_rows(spark.read.parquet(out).collect(), jobs.outage_frequency(spark, sample).collect())


def test_refresh_with_streamed_bronze_from_landing_folders(spark, sample):
    from feederflow.plans.refresh import grid_refresh

    landing = tempfile.mkdtemp(prefix="landing-")
    paths = LandingPaths.in_folder(sample)
    folders = {}
    for name in ("meter_readings", "transformer_snapshots", "breaker_events", "feeder_locations", "band_tariffs"):
        read_landing(spark, name, getattr(paths, name)).write.parquet(f"{landing}/{name}")
        folders[name] = f"{landing}/{name}"
    out = tempfile.mkdtemp(prefix="refresh-stream-")
    first = {r.table_name: r.row_count for r in grid_refresh(spark, LandingPaths(**folders), out, stream_bronze=True).collect()}
    again = {r.table_name: r.row_count for r in grid_refresh(spark, LandingPaths(**folders), out, stream_bronze=True).collect()}
    assert first == again == {r.table_name: r.row_count for r in jobs.table_counts(spark, sample).collect()}


def test_incremental_demand_equals_full_rebuild(spark, data_dir):
    from feederflow.plans.incremental import read_demand_table, refresh_demand_dates, write_demand_table

    folder = f"{data_dir}/sf0.01"
    i = jobs.Inputs(spark, folder)
    readings, snaps, loc = i.raw("meter_readings"), i.raw("transformer_snapshots"), i.locations()
    cut = F.lit("2026-03-12 00:00:00").cast("timestamp")
    path = f"{tempfile.mkdtemp(prefix='demand-')}/demand"
    old = F.col("ingestion_time") < cut
    write_demand_table(readings.filter(old), snaps.filter(old), loc, path)
    days = refresh_demand_dates(readings.filter(~old), readings, snaps, loc, path)
    assert days
    assert_same_rows(read_demand_table(spark, path).collect(), jobs.area_demand(spark, folder).collect())
