"""Runnable jobs: each takes a Spark session and the folder holding the five
input tables (``meter_readings``, ``transformer_snapshots``,
``breaker_events``, ``feeder_locations``, ``band_tariffs`` as
``<name>.parquet``) and returns the result DataFrame.  Jobs for the pipeline
tables (silver facts, dimensions, gold tables) write their table to a fresh
folder under the shared work root (``spark.checkpoint.dir``) and return the
stored table; report and audit jobs return their result lazily.

The jobs pin the session time zone to UTC so that timestamps the caller
collects read as UTC; all window, day and period arithmetic inside the
operators is time-zone independent anyway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feederflow.functions.timeutil import utc_date
from feederflow.operators import billing, demand, dimensions, facts, health, outages, telemetry
from feederflow.plans import named, refresh
from feederflow.sources.readers import read_landing, read_table
from feederflow.sources.tables import LandingPaths, overwrite_table, run_folder
from feederflow.streaming import status


class Inputs:
    """Lazily read inputs and silver facts of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.paths = LandingPaths.in_folder(folder)

    def raw(self, name: str) -> DataFrame:
        return read_landing(self.spark, name, getattr(self.paths, name))

    def survey(self) -> DataFrame:
        """Readings of the temporary load survey, ``load_survey.parquet`` beside the feeds."""
        return read_landing(self.spark, "load_survey", f"{self.folder}/load_survey.parquet")

    @property
    def feeds(self) -> dict[str, DataFrame]:
        return {name: self.raw(name) for name in telemetry.FEEDS}

    def meters(self) -> DataFrame:
        return facts.fact_meters(self.raw("meter_readings"))

    def transformers(self) -> DataFrame:
        return facts.fact_transformers(self.raw("transformer_snapshots"))

    def events(self) -> DataFrame:
        return facts.fact_grid_events(self.raw("breaker_events"))

    def locations(self) -> DataFrame:
        return dimensions.dim_locations(self.raw("feeder_locations"))

    def tariffs(self) -> DataFrame:
        return dimensions.dim_tariffs(self.raw("band_tariffs"))

    def area_demand(self, load: str = "samples") -> DataFrame:
        return demand.area_demand(self.meters(), self.transformers(), self.locations(), load=load)

    def health(self, window_minutes: int = 15, cadence_s: int = 30) -> DataFrame:
        return health.transformer_health(
            self.transformers(), self.locations(), window_minutes, cadence_s
        )

    def outage_log(self) -> DataFrame:
        return outages.outage_log(self.events(), self.locations())

    def billing(self) -> DataFrame:
        return billing.billing_summary(self.meters(), self.locations(), self.tariffs())

    def billing_by_area(self) -> DataFrame:
        return billing.billing_by_area(self.billing())


# ------------------------------------------------------- pipeline tables ---

def publish(spark: SparkSession, name: str, df: DataFrame, by_event_day: bool = False) -> DataFrame:
    """Write ``df`` as table ``name`` in a fresh folder under the shared work
    root and return the stored table (facts partitioned by event day)."""
    path = f"{run_folder(spark, name)}/{name}"
    if by_event_day:
        columns = df.columns
        overwrite_table(df.withColumn("event_date", utc_date("event_time")), path, ["event_date"])
        return read_table(spark, path).select(*columns)
    overwrite_table(df, path)
    return read_table(spark, path)


def fact_meters(spark, folder):
    """Silver meter fact."""
    return publish(spark, "fact_meters", Inputs(spark, folder).meters(), by_event_day=True)


def fact_transformers(spark, folder):
    """Silver transformer fact."""
    return publish(spark, "fact_transformers", Inputs(spark, folder).transformers(), by_event_day=True)


def fact_grid_events(spark, folder):
    """Silver breaker event fact."""
    return publish(spark, "fact_grid_events", Inputs(spark, folder).events(), by_event_day=True)


def dim_locations(spark, folder):
    """Location dimension."""
    return publish(spark, "dim_locations", Inputs(spark, folder).locations())


def dim_tariffs(spark, folder):
    """Tariff dimension."""
    return publish(spark, "dim_tariffs", Inputs(spark, folder).tariffs())


def area_demand(spark, folder):
    """Gold 15-minute area demand."""
    return publish(spark, "area_demand", Inputs(spark, folder).area_demand())


def area_demand_meter_means(spark, folder):
    """Area demand with load as the sum of per-meter mean power."""
    return Inputs(spark, folder).area_demand(load="meter_means")


def transformer_health(spark, folder):
    """Gold 15-minute transformer health."""
    return publish(spark, "transformer_health", Inputs(spark, folder).health())


def transformer_health_cadence(spark, folder, window_minutes: int = 60, cadence_s: int = 30):
    """Transformer health with window length and snapshot cadence as parameters."""
    return Inputs(spark, folder).health(window_minutes, cadence_s)


def outage_log(spark, folder):
    """Gold outage log, trips paired with recloses by rank."""
    return publish(spark, "outage_log", Inputs(spark, folder).outage_log())


def outage_log_next_reclose(spark, folder):
    """Outage log pairing each trip with the following event when it is a reclose."""
    i = Inputs(spark, folder)
    return outages.outage_log_next_reclose(i.events(), i.locations())


def billing_summary(spark, folder):
    """Gold daily billing per meter at the latest tariff."""
    return publish(spark, "billing_summary", Inputs(spark, folder).billing())


def billing_asof_tariff(spark, folder):
    """Daily billing at the tariff in force on each day."""
    i = Inputs(spark, folder)
    return billing.billing_asof_tariff(i.meters(), i.locations(), i.tariffs())


def billing_by_area(spark, folder):
    """Gold billing per date, area and band."""
    return publish(spark, "billing_by_area", Inputs(spark, folder).billing_by_area())


def table_counts(spark, folder):
    """Row counts of the thirteen pipeline tables."""
    i = Inputs(spark, folder)
    return refresh.table_counts(spark, i.paths)


def grid_refresh(spark, folder, out_dir: str | None = None):
    """Write all thirteen tables (under the shared work folder) and count them."""
    i = Inputs(spark, folder)
    return refresh.grid_refresh(spark, i.paths, out_dir or run_folder(spark, "grid_refresh"))


def publish_named_tables(spark, folder):
    """Publish all thirteen tables by name and list what every column holds."""
    return named.publish_named_tables(spark, Inputs(spark, folder).paths)


# ------------------------------------------------------------ dashboards ---

def grid_status(spark, folder):
    """Newest load and state of each transformer and its last breaker operation."""
    i = Inputs(spark, folder)
    return status.grid_status(i.raw("transformer_snapshots"), i.raw("breaker_events"))


def demand_map(spark, folder):
    """Mean load and load % per transformer, highest load first."""
    return demand.demand_map(Inputs(spark, folder).area_demand())


def current_load_map(spark, folder):
    """Each transformer's latest window."""
    return demand.current_load_map(Inputs(spark, folder).area_demand())


def overload_windows(spark, folder, threshold_pct: float = 100.0):
    """Windows above the load threshold, ranked per transformer."""
    return demand.overload_windows(Inputs(spark, folder).area_demand(), threshold_pct)


def daily_peak_load(spark, folder):
    """Daily peak window load per transformer."""
    return demand.daily_peak_load(Inputs(spark, folder).area_demand())


def hourly_load_profile(spark, folder):
    """Mean and peak load per transformer and UTC hour of day."""
    return demand.hourly_load_profile(Inputs(spark, folder).area_demand(load="meter_means"))


def weekday_demand_profile(spark, folder):
    """Hourly load profile per transformer for weekdays and weekends."""
    return demand.weekday_demand_profile(Inputs(spark, folder).area_demand(load="meter_means"))


def area_reliability(spark, folder):
    """Customer interruptions and minutes per area (SAIFI / SAIDI style)."""
    i = Inputs(spark, folder)
    log = outages.outage_log_next_reclose(i.events(), i.locations())
    return outages.area_reliability(log, i.meters(), i.locations())


def unserved_energy(spark, folder):
    """Energy and revenue each transformer's outages cost."""
    i = Inputs(spark, folder)
    log = outages.outage_log_next_reclose(i.events(), i.locations())
    return outages.unserved_energy(log, i.raw("transformer_snapshots"), dimensions.latest_tariffs(i.tariffs()))


def capacity_upgrade_candidates(spark, folder, threshold_pct: float = 80.0, min_weeks: int = 4):
    """Transformers to upgrade first, from the load survey's weekday evenings."""
    i = Inputs(spark, folder)
    surveyed = demand.area_demand(facts.fact_meters(i.survey()), i.transformers(), i.locations(), load="meter_means")
    return demand.capacity_upgrade_candidates(surveyed, threshold_pct, min_weeks)


def load_forecast(spark, folder, first_week: str = "2026-02-02", weeks: int = 5):
    """Hourly load forecasts per transformer from the load survey, with the loads they missed."""
    return demand.load_forecast(demand.hourly_load(Inputs(spark, folder).survey()), first_week, weeks)


def meter_energy_anomalies(spark, folder):
    """Meter-days far above or below the meter's recent median energy."""
    return billing.meter_energy_anomalies(Inputs(spark, folder).billing())


def feeder_loss_estimate(spark, folder):
    """Energy reported by transformer load vs energy metered, per day."""
    i = Inputs(spark, folder)
    return telemetry.feeder_loss_estimate(i.raw("transformer_snapshots"), i.raw("meter_readings"))


def outage_frequency(spark, folder):
    """Outage count, mean duration and downtime per area and band."""
    return outages.outage_frequency(Inputs(spark, folder).outage_log())


def outage_duration(spark, folder):
    """Mean and longest outage per area and band."""
    return outages.outage_duration(Inputs(spark, folder).outage_log())


def outage_trend(spark, folder, grain: str = "day"):
    """Outages per area and period."""
    return outages.outage_trend(Inputs(spark, folder).outage_log(), grain)


def transformer_reliability(spark, folder):
    """Whole-history outage record per transformer."""
    return outages.transformer_reliability(Inputs(spark, folder).outage_log())


def open_outages(spark, folder, as_of: str = "2026-03-16 00:00:00"):
    """Outages still open at ``as_of``."""
    return outages.open_outages(Inputs(spark, folder).outage_log(), as_of)


def most_outages(spark, folder, as_of: str = "2026-03-11", k: int = 5):
    """Top transformers by outages in the week of ``as_of``.

    The outage log has one row per trip, starting at the trip, so the count
    is of trips in that week; the week and event-type filters reach the
    Parquet scan and no pairing is needed.
    """
    i = Inputs(spark, folder)
    return outages.most_outages_from_trips(i.events(), i.locations(), as_of, k)


def unmatched_recloses(spark, folder):
    """Recloses the rank pairing leaves without a trip."""
    return outages.unmatched_recloses(Inputs(spark, folder).raw("breaker_events"))


def offline_minutes_reconcile(spark, folder):
    """Snapshot offline minutes vs outage-log minutes per transformer and day."""
    i = Inputs(spark, folder)
    return outages.offline_minutes_reconcile(i.raw("transformer_snapshots"), i.outage_log())


def uptime_trend(spark, folder, grain: str = "day"):
    """Mean uptime per transformer and period."""
    return health.uptime_trend(Inputs(spark, folder).health(), grain)


def total_energy(spark, folder):
    """Total billed kWh."""
    return billing.total_energy(Inputs(spark, folder).billing_by_area())


def energy_by_area(spark, folder):
    """Energy and cost per area, highest cost first."""
    return billing.energy_by_area(Inputs(spark, folder).billing_by_area())


def daily_cost(spark, folder):
    """Daily cost per area and band."""
    return billing.daily_cost(Inputs(spark, folder).billing_by_area())


def daily_energy_by_band(spark, folder):
    """Daily energy, cost and meters per band."""
    return billing.daily_energy_by_band(Inputs(spark, folder).billing())


def area_month_cost(spark, folder, area: str = "Harbour", as_of: str = "2026-03-10"):
    """Cost of the areas named by a prefix in the month of ``as_of``.

    Billing days are UTC days of event time, so only readings whose event
    time falls in that month are read: the range filter reaches the Parquet
    scan and skips row groups outside it.
    """
    i = Inputs(spark, folder)
    start, end = billing.month_bounds(as_of)
    readings = i.raw("meter_readings").filter(
        (F.col("event_time") >= outages.utc_timestamp(start)) & (F.col("event_time") < outages.utc_timestamp(end))
    )
    by_area = billing.billing_by_area(
        billing.billing_summary(facts.fact_meters(readings), i.locations(), i.tariffs())
    )
    return billing.area_month_cost(by_area, area, as_of)


# ------------------------------------------------------------ dimensions ---

def latest_tariffs(spark, folder):
    """Current price per band."""
    return dimensions.latest_tariffs(Inputs(spark, folder).tariffs())


def tariff_conflicts(spark, folder):
    """Bands with several prices on one start date."""
    return dimensions.tariff_conflicts(Inputs(spark, folder).tariffs())


def transformer_capacity(spark, folder):
    """Capacity profile per transformer."""
    return demand.capacity_profile(Inputs(spark, folder).raw("transformer_snapshots"))


# ---------------------------------------------------------------- audits ---

def assign_transformer(spark, folder, n: int = 5):
    """Round-robin transformer of each meter vs what it reports."""
    return telemetry.assign_transformer(Inputs(spark, folder).raw("meter_readings"), n)


def derive_power(spark, folder, interval_s: int = 30):
    """Power and energy recomputed from volts and amps."""
    return telemetry.derive_power(Inputs(spark, folder).raw("meter_readings"), interval_s)


def apply_outages(spark, folder):
    """Readings with measures zeroed during logged outages."""
    i = Inputs(spark, folder)
    return telemetry.apply_outages(i.raw("meter_readings"), i.outage_log())


def transformer_load(spark, folder, interval_s: int = 30):
    """Summed meter power per transformer and interval."""
    return telemetry.transformer_load(Inputs(spark, folder).raw("meter_readings"), interval_s)


def snapshot_load_reconcile(spark, folder):
    """Reported transformer load vs summed meter power."""
    i = Inputs(spark, folder)
    return telemetry.snapshot_load_reconcile(i.raw("transformer_snapshots"), i.raw("meter_readings"))


def breaker_events_from_snapshots(spark, folder):
    """Breaker events derived from status changes."""
    return telemetry.breaker_events_from_snapshots(Inputs(spark, folder).raw("transformer_snapshots"))


def unknown_grid_events(spark, folder):
    """Events that are neither trips nor recloses."""
    return telemetry.unknown_grid_events(Inputs(spark, folder).raw("breaker_events"))


def event_id_consistency(spark, folder):
    """Event ids parsed and compared with their rows."""
    return telemetry.event_id_consistency(Inputs(spark, folder).raw("breaker_events"))


def ingestion_latency(spark, folder):
    """Landing delay per feed."""
    return telemetry.ingestion_latency(Inputs(spark, folder).feeds)


def latency_history(spark, folder, path: str | None = None):
    """Latency percentiles of the last seven days, from stored daily summaries."""
    path = path or f"{run_folder(spark, 'latency')}/summaries"
    telemetry.store_latency_summaries(Inputs(spark, folder).feeds, path)
    return telemetry.latency_history(read_table(spark, path))


def approx_latency_percentiles(spark, folder):
    """Approximate landing-delay percentiles per feed and day."""
    return telemetry.approx_latency_percentiles(Inputs(spark, folder).feeds)


def repeated_landing_rows(spark, folder):
    """Whole-row repeats per feed."""
    return telemetry.repeated_landing_rows(Inputs(spark, folder).feeds)


def late_readings(spark, folder):
    """Readings a 15-minute watermark would drop."""
    return telemetry.late_readings(Inputs(spark, folder).raw("meter_readings"))


def meter_window_coverage(spark, folder):
    """Completeness of each meter's 15-minute windows."""
    return telemetry.meter_window_coverage(Inputs(spark, folder).raw("meter_readings"))


def meter_assignment_history(spark, folder):
    """Which transformer fed each meter, from when to when."""
    return telemetry.meter_assignment_history(Inputs(spark, folder).raw("meter_readings"))


def unmapped_transformers(spark, folder):
    """Reporting transformers without a location."""
    i = Inputs(spark, folder)
    return telemetry.unmapped_transformers(i.feeds, i.raw("feeder_locations"))


def meter_range_check(spark, folder):
    """Write checked and quarantined readings; return the quarantine with its rules."""
    root = run_folder(spark, "meter_range_check")
    telemetry.write_range_checked(
        Inputs(spark, folder).raw("meter_readings"), f"{root}/checked", f"{root}/quarantine"
    )
    return read_table(spark, f"{root}/quarantine").select(
        "meter_id", "transformer_id", "event_time", "ingestion_time", "broken_rules"
    )
