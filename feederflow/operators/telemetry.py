"""Feed audits and re-derivations on the raw telemetry.

These operators check the feeds against the rules the devices follow
(round-robin meter wiring, power = volts x amps, breaker events mirroring
status changes, 0-20 s landing delay) and measure where the data departs
from them: repeats, late rows, partial windows, unmapped transformers,
malformed event ids, out-of-range readings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feederflow.functions.rounding import exact_units, ratio_half_up, units_ratio_half_up
from feederflow.functions.timeutil import (
    MICROS_PER_SECOND,
    seconds_between,
    time_bucket_start,
    utc_date,
    utc_day_start,
)
from feederflow.operators.facts import OFFLINE, RECLOSE, TRIP
from feederflow.operators.sequence import previous_within
from feederflow.sources.tables import overwrite_table, table_exists

# Entries of a latency sketch; ranks are then exact to about a third of a percent.
SKETCH_SIZE = 1024

# Readings one task groups at a time, so that its memory does not follow the table.
TASK_ROWS = 500_000

READING_COLUMNS = [
    "meter_id", "transformer_id", "event_time", "voltage_v", "current_a", "power_kw",
    "power_factor", "energy_kwh_interval", "ingestion_time",
]


# ---------------------------------------------------------------- wiring ---

def assign_transformer(readings: DataFrame, n: int = 5) -> DataFrame:
    """Round-robin transformer of each meter vs the transformers it reports.

    ``assigned = ((meter_id - 1) mod n) + 1`` with a non-negative modulus.
    Pre-aggregated per (meter, transformer) so each meter's final group has
    one row per distinct transformer, not per reading.
    """
    assigned = F.pmod(F.col("meter_id") - F.lit(1), F.lit(n)) + F.lit(1)
    per_pair = readings.groupBy("meter_id", "transformer_id").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_pair.withColumn("assigned_transformer_id", assigned.cast("long"))
        .groupBy("meter_id", "assigned_transformer_id")
        .agg(
            F.count("transformer_id").alias("reported_transformer_count"),
            F.bool_and(F.col("transformer_id") == F.col("assigned_transformer_id")).alias("matches"),
        )
    )


def derive_power(readings: DataFrame, interval_s: int = 30) -> DataFrame:
    """Power and interval energy recomputed from volts and amps, exactly."""
    # volts and amps in 10**-4 units: the product has scale 8, and /1000 makes 11
    product = exact_units("voltage_v", 4) * exact_units("current_a", 4)
    kw = units_ratio_half_up(product, 11, F.lit(1), 0, 3)
    return readings.withColumn("derived_power_kw", kw).select(
        "meter_id",
        "transformer_id",
        "event_time",
        F.col("power_kw").alias("reported_power_kw"),
        "derived_power_kw",
        F.col("energy_kwh_interval").alias("reported_energy_kwh"),
        units_ratio_half_up(
            exact_units("derived_power_kw", 3) * F.lit(interval_s), 3, F.lit(3600), 0, 5
        ).alias("derived_energy_kwh"),
    )


def _dealt_out(readings: DataFrame, rows: DataFrame, *keys: str) -> DataFrame:
    """``rows``, one per reading, dealt out by ``keys`` to tasks of about ``TASK_ROWS``."""
    tasks = max(readings.sparkSession.sparkContext.defaultParallelism, -(-readings.count() // TASK_ROWS))
    return rows.repartition(tasks, *keys)


def transformer_load(readings: DataFrame, interval_s: int = 30) -> DataFrame:
    """Summed meter power per transformer and epoch-aligned interval.

    Rows are dealt out by the final keys, which serves both aggregates: an
    interval has about one row per meter, so there is little to reduce before.
    """
    rows = readings.select("transformer_id", time_bucket_start("event_time", interval_s).alias("interval_start"), "meter_id", "power_kw")
    per_meter = (
        _dealt_out(readings, rows, "transformer_id", "interval_start")
        .groupBy("transformer_id", "interval_start", "meter_id")
        .agg(F.sum(exact_units("power_kw", 6)).alias("_kw"), F.count(F.lit(1)).alias("_rows"))
    )
    return per_meter.groupBy("transformer_id", "interval_start").agg(
        units_ratio_half_up(F.sum("_kw"), 6, F.lit(1), 0, 2).alias("load_kw"),
        F.sum("_rows").alias("reading_count"),
        F.count("meter_id").alias("meter_count"),
    )


def snapshot_load_reconcile(
    snapshots: DataFrame, readings: DataFrame, interval_s: int = 30
) -> DataFrame:
    """Reported transformer load vs summed meter power per 30 s interval."""
    snap = (
        snapshots.withColumn("interval_start", time_bucket_start("event_time", interval_s))
        .groupBy("transformer_id", "interval_start")
        .agg(F.sum(exact_units("load_kw", 6)).alias("_s"), F.count("load_kw").alias("_n"))
        .select(
            "transformer_id",
            "interval_start",
            units_ratio_half_up(F.col("_s"), 6, F.col("_n"), 0, 2).alias("snapshot_load_kw"),
        )
    )
    meters = readings.groupBy("transformer_id", time_bucket_start("event_time", interval_s).alias("interval_start")).agg(
        units_ratio_half_up(F.sum(exact_units("power_kw", 6)), 6, F.lit(1), 0, 2).alias("meter_load_kw")
    )
    return snap.join(meters, ["transformer_id", "interval_start"], "left").withColumn(
        "difference_kw",
        units_ratio_half_up(
            exact_units("snapshot_load_kw", 2) - exact_units("meter_load_kw", 2), 2, F.lit(1), 0, 2
        ),
    )


# ------------------------------------------------------------- outages ---

def snapshot_states(snapshots: DataFrame) -> DataFrame:
    """Snapshots reduced to what the event derivation needs: id, times, offline."""
    return snapshots.select(
        F.col("transformer_id").cast("long").alias("transformer_id"),
        "event_time",
        "ingestion_time",
        F.col("status").eqNullSafe(F.lit(OFFLINE)).alias("_off"),
    )


STATE_ORDER = ("event_time", "ingestion_time", "_off")


def breaker_events_from_snapshots(
    snapshots: DataFrame, initial: DataFrame | None = None, with_ingestion: bool = False
) -> DataFrame:
    """Trips at online -> offline changes, recloses at the first online snapshot.

    Per transformer, snapshots are ordered by event time, ingestion time and
    online before offline; the state before the first snapshot is online, or
    the ``_off`` value ``initial`` gives per ``transformer_id`` (used when only
    a suffix of a transformer's history is recomputed).  The previous
    snapshot comes from ``sequence.previous_within`` (segmented, skew-safe).
    Event ids follow ``EVT_<transformer>_<epoch ms>_<suffix>`` with a
    deterministic suffix: 1 for a trip, 2 for a reclose, then the event's
    position among same-millisecond events of that kind.
    """
    state = snapshot_states(snapshots)
    order = [F.col(c) for c in STATE_ORDER]
    with_prev = previous_within(state, ["transformer_id"], order, "event_time", ["_off"], "_prev")
    prev = F.col("_prev._off")
    if initial is not None:
        with_prev = with_prev.join(
            initial.select("transformer_id", F.col("_off").alias("_initial_off")),
            "transformer_id",
            "left",
        )
        prev = F.coalesce(prev, F.col("_initial_off"))
    prev_off = F.coalesce(prev, F.lit(False))
    events = with_prev.select(
        "transformer_id",
        "event_time",
        "ingestion_time",
        F.when(F.col("_off") & ~prev_off, F.lit(TRIP))
        .when(~F.col("_off") & prev_off, F.lit(RECLOSE))
        .alias("event_type"),
    ).filter(F.col("event_type").isNotNull())
    return with_event_ids(events)


def with_event_ids(events: DataFrame) -> DataFrame:
    """Attach ``EVT_<transformer>_<epoch ms>_<4 digits>`` ids to derived events.

    The digits tell up to 1,000 events of a kind apart that one transformer has
    in one millisecond; more stop the job, as their ids would repeat.
    """
    millis = F.unix_millis("event_time")
    same_ms = Window.partitionBy("transformer_id", millis, "event_type").orderBy(
        "event_time", "ingestion_time"
    )
    kind = F.when(F.col("event_type") == TRIP, F.lit(1)).otherwise(F.lit(2))
    nth = F.row_number().over(same_ms) - F.lit(1)
    too_many = F.raise_error(F.lit("more than 1000 breaker events of one kind in a millisecond")).cast("int")
    seq = F.when(nth < 1000, nth).otherwise(too_many)
    suffix = F.lpad((kind * F.lit(1000) + seq).cast("string"), 4, "0")
    return events.select(
        F.concat(
            F.lit("EVT_"), F.col("transformer_id").cast("string"), F.lit("_"),
            millis.cast("string"), F.lit("_"), suffix,
        ).alias("event_id"),
        "transformer_id",
        "event_type",
        "event_time",
    )


def offline_pieces(log: DataFrame, bucket_seconds: int = 3600, segment_days: int = 30) -> DataFrame:
    """Closed outages as disjoint intervals ``[_from, _to)`` in microseconds, cut
    at buckets: ``_tid``, ``_bucket``, ``_from``, ``_to``.

    Each outage keeps the part after the latest end of those that started before
    it, so overlapping outages do not multiply.  That latest end is taken within
    segments of ``segment_days`` days and carried over from earlier segments,
    which spreads a long history over tasks.
    """
    width, segment = bucket_seconds * MICROS_PER_SECOND, segment_days * 86_400 * MICROS_PER_SECOND
    spans = (
        log.select(
            F.col("transformer_id").cast("long").alias("_tid"),
            F.unix_micros("outage_start").alias("_start"),
            F.unix_micros("outage_end").alias("_to"),
        )
        .filter(F.col("_tid").isNotNull() & (F.col("_to") > F.col("_start")))
        .withColumn("_segment", F.col("_start") - F.pmod("_start", F.lit(segment)))
    )

    def latest_before(keys: list[str], order: list[str]) -> Column:
        earlier = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return F.max("_to").over(earlier)

    carried = spans.groupBy("_tid", "_segment").agg(F.max("_to").alias("_to")).select(
        "_tid", "_segment", latest_before(["_tid"], ["_segment"]).alias("_carried")
    )
    intervals = (
        spans.withColumn("_reach", latest_before(["_tid", "_segment"], ["_start", "_to"]))
        .join(carried, ["_tid", "_segment"])
        .select("_tid", F.greatest("_start", "_reach", "_carried").alias("_from"), "_to")
        .filter(F.col("_from") < F.col("_to"))
    )
    first = F.col("_from") - F.pmod("_from", F.lit(width))
    buckets = F.explode(F.sequence(first, F.col("_to") - F.lit(1), F.lit(width)))
    return intervals.select("*", buckets.alias("_bucket")).select(
        "_tid",
        "_bucket",
        F.greatest("_from", "_bucket").alias("_from"),
        F.least("_to", F.col("_bucket") + F.lit(width)).alias("_to"),
    )


def apply_outages(
    readings: DataFrame, log: DataFrame, bucket_seconds: int = 3600
) -> DataFrame:
    """Zero volts, amps, power and energy of readings taken during an outage.

    An outage covers ``[outage_start, outage_end)``; an open one covers
    everything from its start on; pairs ending before they start cover nothing.
    Closed outages become disjoint intervals (``offline_pieces``) cut at
    epoch-aligned buckets, so the range join is an equi-join on (transformer,
    bucket) with a time test, and a reading matches at most once: one pass over
    the readings keeps every row, exact repeats included.  Open outages come
    down to the time of the first one per transformer.
    """
    width = bucket_seconds * MICROS_PER_SECOND
    t_us = F.unix_micros("event_time")
    rows = readings.withColumn("_bucket", t_us - F.pmod(t_us, F.lit(width)))
    open_since = (
        log.filter(F.col("outage_end").isNull())
        .groupBy(F.col("transformer_id").cast("long").alias("_tid"))
        .agg(F.min("outage_start").alias("_since"))
    )
    r, m, o = rows.alias("r"), offline_pieces(log, bucket_seconds).alias("m"), open_since.alias("o")
    cond = (
        (F.col("r.transformer_id") == F.col("m._tid"))
        & (F.col("r._bucket") == F.col("m._bucket"))
        & (F.col("m._from") <= F.unix_micros(F.col("r.event_time")))
        & (F.unix_micros(F.col("r.event_time")) < F.col("m._to"))
    )
    joined = r.join(m, cond, "left").join(o, F.col("r.transformer_id") == F.col("o._tid"), "left")
    still_open = F.coalesce(F.col("r.event_time") >= F.col("o._since"), F.lit(False))
    inside = F.col("m._from").isNotNull() | still_open
    zero = F.lit(0.0)
    return joined.select(
        F.col("r.meter_id").alias("meter_id"),
        F.col("r.transformer_id").alias("transformer_id"),
        F.col("r.event_time").alias("event_time"),
        F.when(inside, zero).otherwise(F.col("r.voltage_v")).alias("voltage_v"),
        F.when(inside, zero).otherwise(F.col("r.current_a")).alias("current_a"),
        F.when(inside, zero).otherwise(F.col("r.power_kw")).alias("power_kw"),
        F.col("r.power_factor").alias("power_factor"),
        F.when(inside, zero).otherwise(F.col("r.energy_kwh_interval")).alias("energy_kwh_interval"),
        F.col("r.ingestion_time").alias("ingestion_time"),
        inside.alias("in_outage"),
    )


def unknown_grid_events(events: DataFrame) -> DataFrame:
    """Events that are neither exactly a trip nor exactly a reclose."""
    known = F.coalesce(F.col("event_type").isin(TRIP, RECLOSE), F.lit(False))
    return events.filter(~known).select(
        "event_id", F.col("asset_id").alias("transformer_id"), "asset_type", "event_type",
        "event_time", "ingestion_time",
    )


_EVENT_ID_PATTERN = r"^EVT_([0-9]+)_([0-9]+)_[0-9]{4}\z"
# The last millisecond of the year 9999; later times have no timestamp.
_LAST_MILLISECOND = 253_402_300_799_999


def event_id_consistency(events: DataFrame) -> DataFrame:
    """Parse ``EVT_<transformer>_<epoch ms>_<4 digits>`` and compare with the row."""
    well_formed = F.coalesce(F.col("event_id").rlike(_EVENT_ID_PATTERN), F.lit(False))
    tid = F.when(well_formed, F.regexp_extract("event_id", _EVENT_ID_PATTERN, 1).try_cast("long"))
    ms = F.when(well_formed, F.regexp_extract("event_id", _EVENT_ID_PATTERN, 2).try_cast("long"))
    parsed = events.select(
        "event_id", "asset_id", "event_time", tid.alias("_tid"), ms.alias("_ms")
    )
    ok = F.col("_tid").isNotNull() & F.coalesce(F.col("_ms") <= _LAST_MILLISECOND, F.lit(False))
    bounded = F.least("_ms", F.lit(_LAST_MILLISECOND))
    id_time = F.when(ok, F.timestamp_millis(bounded))
    gap_us = bounded * F.lit(1000) - F.unix_micros("event_time")
    return parsed.select(
        "event_id",
        "asset_id",
        "event_time",
        F.when(ok, F.col("_tid")).alias("id_transformer_id"),
        id_time.alias("id_time"),
        F.when(ok, F.col("_tid") == F.col("asset_id")).alias("id_matches_asset"),
        F.when(ok, gap_us.cast("double") / F.lit(float(MICROS_PER_SECOND))).alias("id_time_gap_s"),
    )


# -------------------------------------------------------------- landing ---

FEEDS = ("meter_readings", "transformer_snapshots", "breaker_events")


def _latency(df: DataFrame, source: str, *more: Column) -> DataFrame:
    return df.select(
        F.lit(source).alias("source"),
        *more,
        "event_time",
        (F.unix_micros("ingestion_time") - F.unix_micros("event_time")).alias("_lat_us"),
    )


def _all_latencies(feeds: dict[str, DataFrame]) -> DataFrame:
    parts = [_latency(feeds[name], name) for name in FEEDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingestion_latency(feeds: dict[str, DataFrame], bound_s: float = 20.0) -> DataFrame:
    """Landing delay per feed: min, max, mean, and rows beyond the bound or negative.

    A feed without rows has a row with counts of 0.
    """
    us = F.col("_lat_us")
    bound = F.lit(int(bound_s * MICROS_PER_SECOND))
    parts = [
        _latency(feeds[name], name).agg(
            F.lit(name).alias("source"),
            F.count(F.lit(1)).alias("row_count"),
            (F.min(us).cast("double") / F.lit(1e6)).alias("min_latency_s"),
            (F.max(us).cast("double") / F.lit(1e6)).alias("max_latency_s"),
            (F.sum(us).cast("double") / F.nullif(F.count(F.lit(1)) * F.lit(1e6), F.lit(0.0))).alias("avg_latency_s"),
            F.count_if(us > bound).alias("over_bound_count"),
            F.count_if(us < F.lit(0)).alias("negative_count"),
        )
        for name in FEEDS
    ]
    return reduce(DataFrame.unionByName, parts)


def approx_latency_percentiles(
    feeds: dict[str, DataFrame], accuracy: int = 10_000
) -> DataFrame:
    """Approximate p50/p90/p99 landing delay per feed and UTC day.

    Uses Spark's mergeable quantile sketch: each task summarises its rows and
    only the sketches are shuffled, so memory per group stays bounded
    whatever the group size.  Rank error is at most ``1/accuracy`` of the rows.
    """
    lat = _all_latencies(feeds).withColumn("date", utc_date("event_time"))
    q = F.percentile_approx(F.col("_lat_us"), [0.5, 0.9, 0.99], accuracy)
    return (
        lat.groupBy("source", "date")
        .agg(F.count(F.lit(1)).alias("row_count"), q.alias("_q"))
        .select(
            "source",
            "date",
            "row_count",
            (F.col("_q")[0].cast("double") / F.lit(1e6)).alias("p50_s"),
            (F.col("_q")[1].cast("double") / F.lit(1e6)).alias("p90_s"),
            (F.col("_q")[2].cast("double") / F.lit(1e6)).alias("p99_s"),
        )
    )


def store_latency_summaries(feeds: dict[str, DataFrame], path: str) -> None:
    """Keep a summary of landing delays per feed and landing date in ``path``.

    A summary is a row count and a mergeable quantile sketch of a few kilobytes.
    A date is complete once a later one has landed, so another call reads the
    feeds from the newest stored date on and replaces only the dates it reads.
    """
    spark = next(iter(feeds.values())).sparkSession
    newest = spark.read.parquet(path).agg(F.max("date")).first()[0] if table_exists(spark, path) else None
    parts = []
    for name in FEEDS:
        landed = feeds[name] if newest is None else feeds[name].filter(F.col("ingestion_time") >= utc_day_start(F.lit(newest)))
        day = utc_date("ingestion_time").alias("date")
        sketch = F.kll_sketch_agg_bigint("_lat_us", SKETCH_SIZE).alias("sketch")
        parts.append(_latency(landed, name, day).groupBy("source", "date").agg(F.count(F.lit(1)).alias("row_count"), sketch))
    overwrite_table(reduce(DataFrame.unionByName, parts), path, ["date"], dynamic_partitions=True)


def latency_history(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Latency percentiles of the ``days`` days up to each landing date.

    Reads only what ``store_latency_summaries`` keeps. A percentile is a delay
    that occurred, with a rank within half a percent of the exact one.
    """
    covered = F.explode(F.sequence("date", F.date_add("date", days - 1)))
    merged = (
        summaries.select("source", covered.alias("date"), "row_count", "sketch", F.col("date").alias("landed"))
        .groupBy("source", "date")
        .agg(F.sum("row_count").alias("row_count"), F.kll_merge_agg_bigint("sketch").alias("_all"), F.max("landed").alias("_last"))
        .filter(F.col("_last") == F.col("date"))  # something landed on the date itself
    )
    at = lambda q: F.kll_sketch_get_quantile_bigint("_all", F.lit(q)).cast("double") / F.lit(1e6)
    return merged.select("source", "date", "row_count", at(0.5).alias("p50_s"), at(0.9).alias("p90_s"), at(0.99).alias("p99_s"))


def repeated_landing_rows(feeds: dict[str, DataFrame]) -> DataFrame:
    """Whole-row repeats per feed (nulls equal nulls)."""
    parts = []
    for name in FEEDS:
        df = feeds[name]
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            groups.agg(
                F.sum("_n").alias("row_count"),
                F.count(F.lit(1)).alias("distinct_rows"),
                F.count_if(F.col("_n") > 1).alias("repeated_groups"),
            ).select(
                F.lit(name).alias("source"),
                F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
                "distinct_rows",
                (F.coalesce(F.col("row_count"), F.lit(0)) - F.col("distinct_rows"))
                .cast("long")
                .alias("repeated_rows"),
                "repeated_groups",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_readings(readings: DataFrame, lateness_minutes: int = 15, bucket_seconds: int = 3600) -> DataFrame:
    """Readings more than ``lateness_minutes`` behind the newest event time
    already landed (rows with a strictly smaller ingestion time).

    The running maximum is built without a global sort: event times are
    reduced to one maximum per distinct ingestion time, each landing hour
    gets the maximum of all earlier hours (a table of one row per hour), and
    inside an hour a window over that hour's ingestion times adds the
    earlier ticks of the same hour.  Rows then look up their ingestion time.
    """
    width = bucket_seconds * MICROS_PER_SECOND
    ticks = readings.groupBy("ingestion_time").agg(F.max("event_time").alias("_tick_max"))
    ing_us = F.unix_micros("ingestion_time")
    ticks = ticks.withColumn("_hour", ing_us - F.pmod(ing_us, F.lit(width)))
    hours = ticks.groupBy("_hour").agg(F.max("_tick_max").alias("_hour_max"))
    # One row per landing hour of the history: small enough for one partition.
    earlier_hours = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("_hour", F.max("_hour_max").over(earlier_hours).alias("_before_hour"))
    in_hour = Window.partitionBy("_hour").orderBy("ingestion_time").rowsBetween(
        Window.unboundedPreceding, -1
    )
    newest = (
        ticks.withColumn("_before_tick", F.max("_tick_max").over(in_hour))
        .join(hours, "_hour", "inner")
        .select(
            "ingestion_time",
            F.greatest("_before_tick", "_before_hour").alias("_newest_before"),
        )
    )
    limit_us = lateness_minutes * 60 * MICROS_PER_SECOND
    return (
        readings.join(newest, "ingestion_time", "inner")
        .filter(
            F.col("_newest_before").isNotNull()
            & (
                F.unix_micros("event_time")
                < F.unix_micros("_newest_before") - F.lit(limit_us)
            )
        )
        .select(
            "meter_id",
            "transformer_id",
            "event_time",
            "ingestion_time",
            seconds_between("_newest_before", "event_time").alias("lateness_s"),
        )
    )


def meter_window_coverage(
    readings: DataFrame, window_minutes: int = 15, cadence_s: int = 30
) -> DataFrame:
    """Per meter, transformer and window: readings, distinct times and coverage %.

    Rows are dealt out once, by the final keys; both aggregates use that.
    """
    expected = window_minutes * 60 // cadence_s
    window_start = time_bucket_start("event_time", window_minutes * 60).alias("window_start")
    rows = readings.select("meter_id", "transformer_id", window_start, "event_time", "power_kw")
    per_time = (
        _dealt_out(readings, rows, "meter_id", "transformer_id", "window_start")
        .groupBy("meter_id", "transformer_id", "window_start", "event_time")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count_if(F.col("power_kw").isNull()).alias("_null_power"),
        )
    )
    return per_time.groupBy("meter_id", "transformer_id", "window_start").agg(
        F.sum("_rows").alias("reading_count"),
        F.count(F.lit(1)).alias("distinct_times"),
        ratio_half_up(F.count(F.lit(1)) * F.lit(100), F.lit(expected), 2).alias("coverage_pct"),
        F.sum("_null_power").alias("null_power_count"),
    )


def unmapped_transformers(feeds: dict[str, DataFrame], locations: DataFrame) -> DataFrame:
    """Transformers seen in any feed that have no location row, with row counts."""
    def counts(df: DataFrame, id_col: str, label: str) -> DataFrame:
        c = df.groupBy(F.col(id_col).cast("long").alias("transformer_id")).agg(
            F.count(F.lit(1)).alias("_n")
        )
        return c.select(
            "transformer_id",
            *[
                (F.col("_n") if lbl == label else F.lit(0).cast("long")).alias(lbl)
                for lbl in ("meter_rows", "snapshot_rows", "event_rows")
            ],
        )

    parts = (
        counts(feeds["meter_readings"], "transformer_id", "meter_rows")
        .unionByName(counts(feeds["transformer_snapshots"], "transformer_id", "snapshot_rows"))
        .unionByName(counts(feeds["breaker_events"], "asset_id", "event_rows"))
    )
    seen = parts.groupBy("transformer_id").agg(
        F.sum("meter_rows").alias("meter_rows"),
        F.sum("snapshot_rows").alias("snapshot_rows"),
        F.sum("event_rows").alias("event_rows"),
    )
    mapped = locations.select(F.col("transformer_id").cast("long").alias("transformer_id"))
    return seen.join(mapped, "transformer_id", "left_anti")


# --------------------------------------------------------- range checks ---

def _between(col: str, lo: float, hi: float) -> Column:
    c = F.col(col)
    return (c >= F.lit(lo)) & (c <= F.lit(hi))


def meter_range_rules() -> dict[str, Column]:
    """Documented value ranges of a meter reading, as named violation tests.

    Zero volts and amps mean the transformer was offline and pass.
    """
    return {
        "missing_measure": F.col("voltage_v").isNull()
        | F.col("current_a").isNull()
        | F.col("power_kw").isNull()
        | F.col("power_factor").isNull()
        | F.col("energy_kwh_interval").isNull(),
        "voltage_range": F.col("voltage_v").isNotNull()
        & (F.col("voltage_v") != 0)
        & ~_between("voltage_v", 220, 240),
        "current_range": F.col("current_a").isNotNull()
        & (F.col("current_a") != 0)
        & ~_between("current_a", 2, 30),
        "power_factor_range": F.col("power_factor").isNotNull()
        & ~_between("power_factor", 0.92, 0.99),
    }


def with_broken_rules(readings: DataFrame) -> DataFrame:
    """Add ``broken_rules``: sorted names of the range rules a reading breaks."""
    names = [F.when(cond, F.lit(name)) for name, cond in meter_range_rules().items()]
    return readings.withColumn("broken_rules", F.array_sort(F.array_compact(F.array(*names))))


def meter_range_check(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split readings into (passing rows, quarantined rows with their rules)."""
    checked = with_broken_rules(readings)
    passing = checked.filter(F.size("broken_rules") == 0).drop("broken_rules")
    failing = checked.filter(F.size("broken_rules") > 0)
    return passing, failing


def write_range_checked(readings: DataFrame, checked_path: str, quarantine_path: str) -> None:
    """Write passing readings to ``checked_path`` and failing ones, with their
    rules, to ``quarantine_path``; together they hold every reading once.

    The rule array is computed once per row and both tables are written from
    one stored copy, so a reading cannot land in both or neither even if the
    input changes between the two writes.
    """
    from feederflow.sources.tables import overwrite_table

    staged = with_broken_rules(readings)
    stage_path = f"{quarantine_path.rstrip('/')}_staged"
    overwrite_table(staged, stage_path)
    stored = staged.sparkSession.read.parquet(stage_path)
    overwrite_table(stored.filter(F.size("broken_rules") == 0).drop("broken_rules"), checked_path)
    overwrite_table(stored.filter(F.size("broken_rules") > 0), quarantine_path)


def feeder_loss_estimate(
    snapshots: DataFrame, readings: DataFrame, cadence_s: int = 30
) -> DataFrame:
    """Per transformer and UTC day: energy its load reports vs energy metered on it.

    Snapshots and readings cover different sessions, so only the intervals of
    ``cadence_s`` seconds that have both are compared; ``matched_intervals``
    counts them.  In an interval the latest snapshot stands for the
    transformer and the latest reading for each meter, so rows delivered twice
    count once.  ``reported_kwh`` integrates the load over the intervals,
    ``metered_kwh`` sums the meters' energy; both rounded to 4 places half up.
    ``loss_kwh`` is their difference and ``loss_pct`` its share of the reported
    energy (technical losses, unmetered or bypassed load).
    """
    interval = [F.col("transformer_id").cast("long").alias("transformer_id"),
                time_bucket_start("event_time", cadence_s).alias("interval_start")]
    keys = ["transformer_id", "interval_start"]
    load, energy = exact_units("load_kw", 6), exact_units("energy_kwh_interval", 8)
    reported = snapshots.filter("load_kw is not null").groupBy(*interval).agg(
        F.max(F.struct("event_time", load.alias("units"))).alias("_load")
    )
    metered = (
        readings.filter("energy_kwh_interval is not null")
        .groupBy(*interval, "meter_id")
        .agg(F.max(F.struct("event_time", energy.alias("units"))).alias("_energy"))
        .groupBy(*keys)
        .agg(F.sum("_energy.units").alias("_energy"))
    )
    days = reported.join(metered, keys).groupBy("transformer_id", utc_date("interval_start").alias("date")).agg(
        F.count(F.lit(1)).alias("matched_intervals"),
        units_ratio_half_up(F.sum("_load.units") * F.lit(cadence_s), 6, F.lit(3600), 0, 4).alias("reported_kwh"),
        units_ratio_half_up(F.sum("_energy"), 8, F.lit(1), 0, 4).alias("metered_kwh"),
    )
    loss = exact_units("reported_kwh", 4) - exact_units("metered_kwh", 4)
    return days.select(
        "transformer_id",
        "date",
        "matched_intervals",
        "reported_kwh",
        "metered_kwh",
        (loss.cast("double") / F.lit(1e4)).alias("loss_kwh"),
        F.when(F.col("reported_kwh") > 0, units_ratio_half_up(loss * F.lit(100), 4, exact_units("reported_kwh", 4), 4, 2)).alias("loss_pct"),
    )


def meter_assignment_history(readings: DataFrame) -> DataFrame:
    """Which transformer fed each meter, from when to when.

    A meter's readings are taken in the order of event time, then transformer;
    a period is an unbroken succession on one transformer, whatever the gaps.
    ``valid_to`` is the start of the meter's next period.

    A meter-day spent on one transformer is reduced to one row before anything
    is ordered.  Only days with several transformers keep a row per time.
    """
    keys = ["meter_id", "transformer_id"]
    spans = [F.min("event_time").alias("_from"), F.max("event_time").alias("_to"), F.count(F.lit(1)).alias("_rows")]
    dated = readings.select(*keys, "event_time", utc_date("event_time").alias("_day"))
    days = dated.groupBy(*keys, "_day").agg(*spans)
    mixed = days.groupBy("meter_id", "_day").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("meter_id", "_day")
    times = dated.join(mixed, ["meter_id", "_day"], "left_semi").groupBy(*keys, "event_time").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    steps = days.join(mixed, ["meter_id", "_day"], "left_anti").drop("_day").unionByName(
        times.select(*keys, F.col("event_time").alias("_from"), F.col("event_time").alias("_to"), "_rows")
    )
    order = Window.partitionBy("meter_id").orderBy("_from", "transformer_id")
    moved = ~F.col("transformer_id").eqNullSafe(F.lag("transformer_id").over(order))
    periods = (
        steps.withColumn("_moved", moved.cast("int"))
        .withColumn("_period", F.sum("_moved").over(order))
        .groupBy(*keys, "_period")
        .agg(F.min("_from").alias("valid_from"), F.max("_to").alias("last_reading_time"), F.sum("_rows").alias("reading_count"))
    )
    following = F.lead("valid_from").over(Window.partitionBy("meter_id").orderBy("_period"))
    return periods.withColumn("valid_to", following).select(
        *keys, "valid_from", "valid_to", "last_reading_time", "reading_count", F.col("valid_to").isNull().alias("is_current")
    )
