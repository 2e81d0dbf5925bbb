"""Tables by name: publishing, failed runs, streams between named tables."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from feederflow import jobs
from feederflow.plans import TABLES, named_table, publish_named_tables, stream_named_tables
from feederflow.plans.named import DESCRIPTIONS, place_of
from feederflow.sources.catalog import Counted, quoted, read_counts
from feederflow.sources.readers import read_landing
from feederflow.sources.tables import LandingPaths
from feederflow.streaming.ingest import FEEDS
from tests.compare import assert_same_rows


@pytest.fixture
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def _copy(spark, folder: str, change: dict) -> LandingPaths:
    """The input tables in a new folder, some of them changed."""
    root = tempfile.mkdtemp(prefix="named-")
    for name in ("meter_readings", "transformer_snapshots", "breaker_events", "feeder_locations", "band_tariffs"):
        table = read_landing(spark, name, f"{folder}/{name}.parquet")
        change.get(name, lambda df: df)(table).write.parquet(f"{root}/{name}.parquet")
    return LandingPaths.in_folder(root)


def test_published_tables_are_described_and_survive_a_failed_run(spark, folder):
    first = jobs.publish_named_tables(spark, folder).collect()
    tables = {(r.schema_name, r.table_name) for r in first}
    assert tables == {place_of(name) for _, name in TABLES} and ("03_gold", "gold_area_demand") in tables
    for _, name in TABLES:
        table, rows = named_table(spark, name), [r for r in first if r.table_name == place_of(name)[1]]
        assert [(r.position, r.column_name) for r in rows] == list(enumerate(table.columns, 1))
        counts = read_counts(table)
        assert {r.row_count for r in rows} == {counts.rows} and {r.column_name: r.null_count for r in rows} == counts.nulls
        assert spark.catalog.getTable(quoted(*place_of(name))).description == DESCRIPTIONS[name]
    assert_same_rows(jobs.publish_named_tables(spark, folder).collect(), first)

    before = {name: named_table(spark, name).count() for _, name in TABLES}
    # An invented event without an asset breaks a rule of the last silver fact.
    lost = lambda df: df.unionByName(df.limit(1).withColumn("asset_id", F.lit(None).cast("bigint")))
    with pytest.raises(Exception, match="valid_transformer_id"):
        publish_named_tables(spark, _copy(spark, folder, {"breaker_events": lost}))
    assert {name: named_table(spark, name).count() for _, name in TABLES} == before
    gold = spark.sql("SELECT area_name, sum(total_kwh) FROM `03_gold`.gold_billing_by_area GROUP BY area_name").collect()
    assert gold

    fewer = publish_named_tables(spark, _copy(spark, folder, {"breaker_events": lambda df: df.limit(0)})).collect()
    assert {r.row_count for r in fewer if r.table_name == "gold_outage_log"} == {0} == {named_table(spark, "outage_log").count()}


def test_streams_between_named_tables_resume(spark, folder):
    root = tempfile.mkdtemp(prefix="named-streams-")
    landing = {feed: f"{root}/landing/{feed}" for feed in FEEDS}
    for part in range(2):
        for feed, path in landing.items():
            table = read_landing(spark, feed, f"{folder}/{feed}.parquet")
            table.where(F.pmod(F.xxhash64("event_time"), F.lit(2)) == part).write.mode("append").parquet(path)
        stream_named_tables(spark, landing, f"{root}/checkpoints")
    assert_same_rows(named_table(spark, "fact_meters").collect(), jobs.fact_meters(spark, folder).collect())
    assert_same_rows(named_table(spark, "bronze_grid_events").collect(), read_landing(spark, "breaker_events", f"{folder}/breaker_events.parquet").collect())
    publish_named_tables(spark, LandingPaths.in_folder(folder), streamed=True)
    assert_same_rows(named_table(spark, "area_demand").collect(), jobs.area_demand(spark, folder).collect())


def test_counts_are_taken_while_writing(spark):
    counted = Counted(spark.createDataFrame([(1, None), (2, "b"), (None, None)], "a int, `b.c` string"))
    counted.df.write.parquet(tempfile.mkdtemp(prefix="counted-") + "/t")
    assert counted.counts().rows == 3 and counted.counts().nulls == {"a": 1, "b.c": 2}
