"""Each job equals its reference SQL (DuckDB) on the sample tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from feederflow import jobs
from feederflow.sql import oracle_queries
from tests.compare import assert_same_rows

TABLES = ["meter_readings", "transformer_snapshots", "breaker_events", "feeder_locations", "band_tariffs", "load_survey"]
FOLDERS = ["sf0.01", "odd"]


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_matches_reference_sql(spark, data_dir, name, folder):
    path = f"{data_dir}/{folder}"
    if not os.path.exists(f"{path}/meter_readings.parquet"):
        pytest.skip(f"no tables in {path}")
    expected = _duck(path).execute(oracle_queries()[name]).fetchall()
    actual = getattr(jobs, name)(spark, path).collect()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name, column", [("demand_map", "avg_total_load_kw"), ("outage_frequency", "outage_count"), ("outage_duration", "avg_duration_minutes"), ("energy_by_area", "total_cost_naira")])
def test_dashboards_start_with_the_largest_value(spark, data_dir, name, column):
    found = [r[column] for r in getattr(jobs, name)(spark, f"{data_dir}/sf0.01").collect()]
    assert len(found) > 2 and found == sorted(found, key=lambda x: (x is None, -(x or 0)))
