"""Outage log and the reports built on it.

An outage is a breaker trip followed by a reclose of the same transformer.
The published log pairs them *by rank*: per transformer the n-th trip (by
event time, then event id) pairs with the n-th reclose.  A lost reclose
therefore shifts every later pair, a leading reclose can give a negative
duration and surplus recloses vanish.  ``outage_log_next_reclose`` is the
alternative that pairs a trip with the event right after it.

Ranks and neighbours come from ``sequence`` (segment windows stitched with a
small offset table), so a transformer with a huge event history is spread
over many tasks; the rank pairing is then an aggregate by
(transformer, rank), which distributes evenly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feederflow.functions.rounding import as_decimal, exact_units, ratio_half_up
from feederflow.functions.timeutil import period_start, utc_date, whole_seconds
from feederflow.operators.facts import OFFLINE, RECLOSE, TRIP
from feederflow.operators.sequence import next_within, rank_within

OUTAGE_COLUMNS = [
    "trip_event_id", "reclose_event_id", "transformer_id", "area_name", "service_band",
    "outage_start", "outage_end", "duration_minutes", "latitude", "longitude",
]


def duration_minutes(start: Column, end: Column) -> Column:
    """Minutes between whole seconds of ``start`` and ``end``, rounded to 2 places."""
    return ratio_half_up(whole_seconds(end) - whole_seconds(start), F.lit(60), 2)


def ranked_trips_and_recloses(events: DataFrame) -> DataFrame:
    """Trips and recloses numbered 1, 2, ... per transformer and kind.

    Both kinds are ranked together (keyed by transformer and kind), ordered by
    event time then event id.
    """
    typed = events.filter(F.col("event_type").isin(TRIP, RECLOSE)).select(
        "transformer_id",
        "event_id",
        "event_time",
        (F.col("event_type") == F.lit(TRIP)).alias("_is_trip"),
    )
    return rank_within(
        typed, ["transformer_id", "_is_trip"], [F.col("event_time"), F.col("event_id")],
        "event_time", "rn",
    )


def _with_location(pairs: DataFrame, locations: DataFrame) -> DataFrame:
    loc = locations.select("transformer_id", "area_name", "service_band", "latitude", "longitude")
    return pairs.join(loc, "transformer_id", "left").select(*OUTAGE_COLUMNS)


def outage_log(events: DataFrame, locations: DataFrame) -> DataFrame:
    """Gold outage log: one row per trip, paired with the same-rank reclose."""
    trip = F.col("_is_trip")
    # A transformer has at most one trip and one reclose of each rank.
    pairs = (
        ranked_trips_and_recloses(events)
        .groupBy("transformer_id", "rn")
        .agg(
            F.max(F.when(trip, F.col("event_id"))).alias("trip_event_id"),
            F.max(F.when(trip, F.col("event_time"))).alias("outage_start"),
            F.max(F.when(~trip, F.col("event_id"))).alias("reclose_event_id"),
            F.max(F.when(~trip, F.col("event_time"))).alias("outage_end"),
        )
        .filter(F.col("outage_start").isNotNull())
        .withColumn("duration_minutes", duration_minutes(F.col("outage_start"), F.col("outage_end")))
    )
    return _with_location(pairs, locations)


def outage_log_next_reclose(events: DataFrame, locations: DataFrame) -> DataFrame:
    """Outage log pairing each trip with the immediately following event.

    Per transformer, trips and recloses are ordered by time, event id and
    trips first; a trip ends at the next event when that is a reclose and is
    open otherwise.
    """
    seq = events.filter(F.col("event_type").isin(TRIP, RECLOSE)).select(
        "transformer_id",
        "event_id",
        "event_type",
        "event_time",
        F.when(F.col("event_type") == TRIP, 0).otherwise(1).alias("_type_order"),
    )
    order = [F.col("event_time"), F.col("event_id"), F.col("_type_order")]
    with_next = next_within(
        seq, ["transformer_id"], order, "event_time",
        ["event_id", "event_type", "event_time"], "_next",
    )
    ends = F.col("_next.event_type") == F.lit(RECLOSE)
    pairs = with_next.filter(F.col("event_type") == TRIP).select(
        "transformer_id",
        F.col("event_id").alias("trip_event_id"),
        F.when(ends, F.col("_next.event_id")).alias("reclose_event_id"),
        F.col("event_time").alias("outage_start"),
        F.when(ends, F.col("_next.event_time")).alias("outage_end"),
    )
    pairs = pairs.withColumn(
        "duration_minutes", duration_minutes(F.col("outage_start"), F.col("outage_end"))
    )
    return _with_location(pairs, locations)


def unmatched_recloses(events: DataFrame) -> DataFrame:
    """Recloses whose rank exceeds the transformer's number of trips.

    Works on the raw feed (``asset_id`` is the transformer).
    """
    recl = events.filter(F.col("event_type") == F.lit(RECLOSE)).select(
        F.col("asset_id").alias("transformer_id"),
        F.col("event_id").alias("reclose_event_id"),
        "event_time",
    )
    ranked = rank_within(
        recl, ["transformer_id"], [F.col("event_time"), F.col("reclose_event_id")],
        "event_time", "reclose_rank",
    )
    trips = (
        events.filter(F.col("event_type") == F.lit(TRIP))
        .groupBy(F.col("asset_id").alias("transformer_id"))
        .agg(F.count(F.lit(1)).alias("_trips"))
    )
    return (
        ranked.join(trips, "transformer_id", "left")
        .filter(F.col("reclose_rank") > F.coalesce(F.col("_trips"), F.lit(0)))
        .select("reclose_event_id", "transformer_id", "event_time", "reclose_rank")
    )


def open_outages(log: DataFrame, as_of: str = "2026-03-16 00:00:00") -> DataFrame:
    """Outages with no end that started by ``as_of`` (UTC) and how long they last."""
    as_of_us = F.lit(_utc_micros(as_of))
    as_of_ts = F.timestamp_micros(as_of_us)
    return log.filter(F.col("outage_end").isNull() & (F.col("outage_start") <= as_of_ts)).select(
        "trip_event_id",
        "transformer_id",
        "area_name",
        "service_band",
        "outage_start",
        ratio_half_up(as_of_us - F.unix_micros("outage_start"), F.lit(60_000_000), 2).alias(
            "open_minutes"
        ),
    )


def _utc_micros(ts: str) -> int:
    from datetime import datetime, timezone

    parsed = datetime.fromisoformat(ts)
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=timezone.utc)
    delta = parsed - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def utc_timestamp(ts: str) -> Column:
    """A UTC timestamp literal independent of the session time zone."""
    return F.timestamp_micros(F.lit(_utc_micros(ts)))


def _duration_stats(prefix_avg: str = "avg_duration_minutes") -> list[Column]:
    d = F.col("duration_minutes")
    return [
        F.count(F.lit(1)).alias("outage_count"),
        F.avg(d).alias(prefix_avg),
        F.sum(as_decimal(d, 4)).cast("double").alias("total_downtime_minutes"),
        F.max(d).alias("max_duration_minutes"),
    ]


def outage_frequency(log: DataFrame) -> DataFrame:
    """Outage count, mean duration and downtime per area and band, most first."""
    return (
        log.groupBy("area_name", "service_band")
        .agg(*_duration_stats())
        .select("area_name", "service_band", "outage_count", "avg_duration_minutes",
                "total_downtime_minutes")
        .orderBy(F.desc("outage_count"))
    )


def outage_duration(log: DataFrame) -> DataFrame:
    """Mean and longest duration and count per area and band, longest mean first."""
    return (
        log.groupBy("area_name", "service_band")
        .agg(*_duration_stats())
        .select("area_name", "service_band", "avg_duration_minutes", "max_duration_minutes",
                "outage_count")
        .orderBy(F.desc_nulls_last("avg_duration_minutes"))
    )


def outage_trend(log: DataFrame, grain: str = "day") -> DataFrame:
    """Outage count, mean duration and downtime per area and period of start."""
    return (
        log.withColumn("period_start", period_start("outage_start", grain))
        .groupBy("area_name", "period_start")
        .agg(*_duration_stats())
        .select("area_name", "period_start", "outage_count", "avg_duration_minutes",
                "total_downtime_minutes")
    )


def transformer_reliability(log: DataFrame) -> DataFrame:
    """Whole-history outage record per transformer."""
    return log.groupBy("transformer_id").agg(
        F.first("area_name", ignorenulls=True).alias("area_name"),
        F.first("service_band", ignorenulls=True).alias("service_band"),
        F.count(F.lit(1)).alias("outage_count"),
        F.count_if(F.col("outage_end").isNull()).alias("open_count"),
        F.sum(as_decimal("duration_minutes", 4)).cast("double").alias("total_downtime_minutes"),
        F.avg("duration_minutes").alias("avg_duration_minutes"),
        F.min("outage_start").alias("first_outage_start"),
        F.max("outage_start").alias("last_outage_start"),
    )


def week_bounds(as_of: str) -> tuple[str, str]:
    """Monday 00:00 UTC of the week holding ``as_of`` and of the next week."""
    import datetime as dt

    day = dt.date.fromisoformat(as_of[:10])
    monday = day - dt.timedelta(days=day.weekday())
    return f"{monday} 00:00:00", f"{monday + dt.timedelta(days=7)} 00:00:00"


def most_outages_from_trips(
    events: DataFrame, locations: DataFrame, as_of: str = "2026-03-11", k: int = 5
) -> DataFrame:
    """Top ``k`` transformers by outages starting in the Monday week of ``as_of``.

    Ties go to the smaller transformer id.  Each outage-log row is one trip and starts at it, so counting the
    transformer's trips in the week gives the same counts without ranking or
    pairing, and the time and type filters are pushed into the scan.
    """
    start, end = week_bounds(as_of)
    trips = events.filter(
        (F.col("event_type") == F.lit(TRIP))
        & (F.col("event_time") >= utc_timestamp(start))
        & (F.col("event_time") < utc_timestamp(end))
    )
    counts = trips.groupBy("transformer_id").agg(F.count(F.lit(1)).alias("outage_count")).join(
        locations.select("transformer_id", "area_name"), "transformer_id", "left"
    )
    top = counts.orderBy(F.desc("outage_count"), F.asc("transformer_id")).limit(k)
    w = Window.orderBy(F.desc("outage_count"), F.asc("transformer_id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "transformer_id", "area_name", "outage_count"
    )


def offline_minutes_reconcile(snapshots: DataFrame, log: DataFrame) -> DataFrame:
    """Per transformer and UTC day: snapshot offline minutes vs logged outage minutes."""
    snap = snapshots.groupBy(
        F.col("transformer_id").cast("long").alias("transformer_id"),
        utc_date("event_time").alias("date"),
    ).agg(
        F.count_if(F.col("status").eqNullSafe(F.lit("offline"))).alias("_offline_n"),
    )
    outages = log.groupBy(
        F.col("transformer_id").cast("long").alias("transformer_id"),
        utc_date("outage_start").alias("date"),
    ).agg(
        F.count(F.lit(1)).alias("outage_count"),
        F.sum(as_decimal("duration_minutes", 4)).alias("_log_minutes"),
    )
    both = snap.join(outages, ["transformer_id", "date"], "full_outer")
    snap_min = F.coalesce(F.col("_offline_n"), F.lit(0)).cast("decimal(20,1)") * F.lit(0.5).cast(
        "decimal(2,1)"
    )
    log_min = F.coalesce(F.col("_log_minutes"), F.lit(0).cast("decimal(24,4)"))
    return both.select(
        "transformer_id",
        "date",
        snap_min.cast("double").alias("snapshot_offline_minutes"),
        F.coalesce(F.col("outage_count"), F.lit(0)).cast("long").alias("outage_count"),
        log_min.cast("double").alias("log_outage_minutes"),
        (snap_min - log_min).cast("double").alias("difference_minutes"),
    )


def area_reliability(log: DataFrame, meters: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer-weighted reliability per area (SAIFI / SAIDI style).

    An area's customers are the distinct meters that reported on any of its
    transformers (transformers without a location form the null area).  Every
    row of ``log`` interrupts the distinct meters of its transformer; customer
    minutes weight each known duration by them (open outages add interruptions
    but no minutes).  ``saifi`` is interruptions per customer and ``saidi``
    customer minutes per customer.  Pass a log without negative durations, as
    ``outage_log_next_reclose`` gives.
    """
    served = meters.groupBy("transformer_id", "meter_id").agg(F.count(F.lit(1)).alias("_n"))
    per_transformer = served.groupBy("transformer_id").agg(F.count("meter_id").alias("_meters"))
    area_meters = (
        served.join(locations.select("transformer_id", "area_name"), "transformer_id", "left")
        .groupBy("area_name", "meter_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    zero = F.lit(0).cast("long")
    customers = area_meters.select(
        "area_name", F.lit(1).cast("long").alias("customers"), zero.alias("outage_count"),
        zero.alias("customer_interruptions"), F.lit(None).cast("long").alias("_minute_units"),
    )
    affected = F.coalesce(F.col("_meters"), zero)
    interruptions = log.join(per_transformer, "transformer_id", "left").select(
        "area_name", zero.alias("customers"), F.lit(1).cast("long").alias("outage_count"),
        affected.alias("customer_interruptions"),
        (exact_units("duration_minutes", 2) * affected).alias("_minute_units"),
    )
    minutes = F.col("_minute_units").cast("double") / F.lit(100.0)
    return (
        customers.unionByName(interruptions)
        .groupBy("area_name")
        .agg(*[F.sum(c).alias(c) for c in customers.columns[1:]])
        .select(
            "area_name",
            "customers",
            "outage_count",
            "customer_interruptions",
            minutes.alias("customer_minutes"),
            F.when(F.col("customers") > 0, F.col("customer_interruptions") / F.col("customers")).alias("saifi"),
            F.when(F.col("customers") > 0, minutes / F.col("customers")).alias("saidi"),
        )
    )


def unserved_energy(
    log: DataFrame, snapshots: DataFrame, prices: DataFrame
) -> DataFrame:
    """Energy and revenue lost to outages, per transformer with at least one.

    A transformer's normal load is its mean reported load while not offline.
    Each closed outage of ``log`` loses that load for its duration; open ones
    are counted and add no time.  ``prices`` holds one
    ``tariff_price_per_kwh`` per ``service_band``; a missing price counts as 0.
    A transformer that never reported a load has null energy and revenue.
    """
    online = ~F.col("status").eqNullSafe(F.lit(OFFLINE))
    normal = (
        snapshots.filter(online)
        .groupBy(F.col("transformer_id").cast("int").alias("transformer_id"))
        .agg(F.sum(exact_units("load_kw", 6)).alias("_load"), F.count("load_kw").alias("_n"))
        .select("transformer_id", F.when(F.col("_n") > 0, F.col("_load") / F.col("_n") / F.lit(1e6)).alias("normal_load_kw"))
    )
    per_transformer = log.groupBy("transformer_id", "area_name", "service_band").agg(
        F.count(F.lit(1)).alias("outage_count"),
        F.count_if(F.col("outage_end").isNull()).alias("open_count"),
        (F.coalesce(F.sum(exact_units("duration_minutes", 2)), F.lit(0)) / F.lit(100.0)).alias("downtime_minutes"),
    )
    price = F.coalesce("tariff_price_per_kwh", F.lit(0.0))
    return (
        per_transformer.join(normal, "transformer_id", "left")
        .join(prices.select("service_band", "tariff_price_per_kwh"), "service_band", "left")
        .withColumn("unserved_kwh", F.col("normal_load_kw") * F.col("downtime_minutes") / F.lit(60.0))
        .select(
            "transformer_id", "area_name", "service_band", "outage_count", "open_count",
            "downtime_minutes", "normal_load_kw", "unserved_kwh",
            (F.col("unserved_kwh") * price).alias("lost_revenue_naira"),
        )
    )
