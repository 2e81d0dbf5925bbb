"""Area demand: windowed transformer load, apparent load, load % and headroom.

Load is aggregated in two levels: first per (transformer, window, meter), then
per (transformer, window).  The first level is a partial aggregate that
shrinks readings ~30x before the second shuffle and yields the distinct meter
count without Spark's Expand-based distinct aggregation; it also gives each
meter's mean power for the per-meter-mean load variant.

Sums and means are exact decimals rounded half up (see
``functions.rounding``); rounded values feed the later formulas, as the
published tables do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from feederflow.functions.rounding import exact_units, ratio_half_up, units_ratio_half_up
from feederflow.functions.timeutil import MICROS_PER_SECOND, floor_div, time_bucket_start, utc_date

WINDOW_MINUTES = 15
_MEAN_SCALE = DecimalType(38, 18)
# Decimal places kept exactly when measures are summed as scaled integers.
POWER_SCALE = 6
ENERGY_SCALE = 8
VOLTAGE_SCALE = 6
PF_SCALE = 6


def window_start_col(ts_col: str, window_minutes: int):
    """Start of the epoch-aligned window of ``window_minutes`` holding ``ts_col``."""
    width = window_minutes * 60 * MICROS_PER_SECOND
    micros = F.unix_micros(F.col(ts_col))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def transformer_capacity(transformers: DataFrame) -> DataFrame:
    """Largest non-null rated capacity per transformer over all snapshots."""
    return transformers.groupBy("transformer_id").agg(
        F.max("capacity_kva").alias("capacity_kva")
    )


def capacity_profile(snapshots: DataFrame) -> DataFrame:
    """Capacity audit per transformer: max, min and number of distinct ratings.

    Distinct values are counted from a (transformer, capacity) pre-aggregate,
    so a transformer with millions of snapshots contributes only its few
    distinct ratings to the final aggregate.
    """
    per_value = snapshots.groupBy("transformer_id", "capacity_kva").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    return per_value.groupBy("transformer_id").agg(
        F.max("capacity_kva").alias("capacity_kva"),
        F.min("capacity_kva").alias("min_capacity_kva"),
        F.count("capacity_kva").alias("capacity_values"),
        F.sum("_rows").alias("snapshot_count"),
    )


def meter_sums() -> list[Column]:
    """A meter's sums over a window as exact scaled integers, and its counts."""
    return [
        F.sum(exact_units("power_kw", POWER_SCALE)).alias("power_sum"),
        F.count("power_kw").alias("power_n"),
        F.sum(exact_units("energy_kwh_interval", ENERGY_SCALE)).alias("energy_sum"),
        F.sum(exact_units("voltage_v", VOLTAGE_SCALE)).alias("voltage_sum"),
        F.count("voltage_v").alias("voltage_n"),
        F.sum(exact_units("power_factor", PF_SCALE)).alias("pf_sum"),
        F.count("power_factor").alias("pf_n"),
    ]


def transformer_sums(load: Column) -> list[Column]:
    """A transformer's sums over a window from those of its meters."""
    return [
        load.alias("_load"),
        F.sum("energy_sum").alias("_energy"),
        F.count("meter_id").alias("active_meter_count"),
        F.sum("voltage_sum").alias("_v_sum"),
        F.sum("voltage_n").alias("_v_n"),
        F.sum("pf_sum").alias("_pf_sum"),
        F.sum("pf_n").alias("_pf_n"),
    ]


def meter_window_sums(meters: DataFrame, window_minutes: int = WINDOW_MINUTES) -> DataFrame:
    """``meter_sums`` per (transformer, window, meter)."""
    windowed = meters.withColumn("window_start", window_start_col("event_time", window_minutes))
    return windowed.groupBy("transformer_id", "window_start", "meter_id").agg(*meter_sums())


def window_demand(
    meters: DataFrame,
    window_minutes: int = WINDOW_MINUTES,
    load: str = "samples",
) -> DataFrame:
    """Per (transformer, window): rounded load, energy, meters, voltage, pf.

    ``load='samples'`` sums every reading's power; ``load='meter_means'`` sums
    each meter's mean power in the window instead.
    """
    per_meter = meter_window_sums(meters, window_minutes)
    if load == "samples":
        load_expr = F.sum("power_sum")
        load_kw = units_ratio_half_up(F.col("_load"), POWER_SCALE, F.lit(1), 0, 2)
    elif load == "meter_means":
        # Each meter's mean power in units, kept to 18 decimal places.
        mean = F.when(
            F.col("power_n") > 0,
            F.col("power_sum").cast(_MEAN_SCALE) / F.col("power_n").cast(DecimalType(20, 0)),
        )
        load_expr = F.sum(mean.cast(_MEAN_SCALE))
        load_kw = ratio_half_up(F.col("_load"), F.lit(10**POWER_SCALE), 2)
    else:
        raise ValueError("load must be 'samples' or 'meter_means'")
    windows = per_meter.groupBy("transformer_id", "window_start").agg(*transformer_sums(load_expr))
    return finish_window_demand(windows, window_minutes, load_kw)


def finish_window_demand(windows: DataFrame, window_minutes: int, load_kw=None) -> DataFrame:
    """Rounded window measures from the summed units of ``window_demand``."""
    if load_kw is None:
        load_kw = units_ratio_half_up(F.col("_load"), POWER_SCALE, F.lit(1), 0, 2)
    width = window_minutes * 60 * MICROS_PER_SECOND
    return windows.select(
        "transformer_id",
        "window_start",
        F.timestamp_micros(F.unix_micros("window_start") + F.lit(width)).alias("window_end"),
        load_kw.alias("total_load_kw"),
        units_ratio_half_up(F.col("_energy"), ENERGY_SCALE, F.lit(1), 0, 4).alias(
            "total_energy_kwh"
        ),
        "active_meter_count",
        units_ratio_half_up(F.col("_v_sum"), VOLTAGE_SCALE, F.col("_v_n"), 0, 2).alias(
            "avg_voltage_v"
        ),
        units_ratio_half_up(F.col("_pf_sum"), PF_SCALE, F.col("_pf_n"), 0, 3).alias(
            "avg_power_factor"
        ),
    )


AREA_DEMAND_COLUMNS = [
    "transformer_id", "area_name", "service_band", "latitude", "longitude",
    "window_start", "window_end", "total_load_kw", "apparent_load_kva",
    "total_energy_kwh", "load_pct", "headroom_kva", "headroom_kw",
    "capacity_kva", "active_meter_count", "avg_voltage_v", "avg_power_factor",
]


def with_headroom(windows: DataFrame) -> DataFrame:
    """Derive apparent load, load % and headroom from rounded window values.

    Needs total_load_kw, avg_power_factor and capacity_kva.  Apparent load
    divides by the power factor when it is positive, else by 1; load % is
    null without a positive capacity; headroom in kW uses the raw power
    factor (null stays null).
    """
    pf = F.col("avg_power_factor")
    pf_units = exact_units(pf, 3)
    divisor = F.when(pf > 0, pf_units).otherwise(F.lit(1000))
    total = exact_units("total_load_kw", 2)
    cap = F.col("capacity_kva").cast("long")
    out = windows.withColumn("apparent_load_kva", units_ratio_half_up(total, 2, divisor, 3, 2))
    apparent = exact_units("apparent_load_kva", 2)
    return out.withColumns(
        {
            # apparent in hundredths over capacity gives percent directly
            "load_pct": units_ratio_half_up(apparent, 0, cap, 0, 2),
            "headroom_kva": units_ratio_half_up(cap * F.lit(100) - apparent, 2, F.lit(1), 0, 2),
            "headroom_kw": units_ratio_half_up(
                cap * pf_units - total * F.lit(10), 3, F.lit(1), 0, 2
            ),
        }
    )


def area_demand(
    meters: DataFrame,
    transformers: DataFrame,
    locations: DataFrame,
    window_minutes: int = WINDOW_MINUTES,
    load: str = "samples",
) -> DataFrame:
    """Gold area demand per transformer and window, with capacity and location.

    ``meters`` and ``transformers`` are the silver facts; ``locations`` the
    location dimension.  Capacity is the largest rating over the whole
    snapshot history.  Aggregates are computed before the joins, so the joins
    see one row per window; both right sides have one row per transformer.
    """
    windows = window_demand(meters, window_minutes, load)
    joined = windows.join(transformer_capacity(transformers), "transformer_id", "left").join(
        locations.select("transformer_id", "area_name", "service_band", "latitude", "longitude"),
        "transformer_id",
        "left",
    )
    return with_headroom(joined).select(*AREA_DEMAND_COLUMNS)


def overload_windows(demand: DataFrame, threshold_pct: float = 100.0) -> DataFrame:
    """Windows whose load % exceeds ``threshold_pct``, ranked per transformer.

    One row per window, so a transformer's partition holds at most its window
    count (96 a day), not its readings.
    """
    over = demand.filter(F.col("load_pct") > F.lit(threshold_pct))
    w = Window.partitionBy("transformer_id").orderBy(F.desc("load_pct"), F.asc("window_start"))
    return over.select(
        "transformer_id", "area_name", "window_start", "load_pct", "headroom_kva",
        "headroom_kw", F.row_number().over(w).alias("overload_rank"),
    )


def daily_peak_load(demand: DataFrame) -> DataFrame:
    """Per transformer and UTC day: peak window load, when, and the day's mean."""
    peak_key = F.when(
        F.col("total_load_kw").isNotNull(),
        F.struct(
            F.col("total_load_kw").alias("kw"),
            (-F.unix_micros("window_start")).alias("neg_start"),
            F.col("window_start").alias("start"),
            F.col("load_pct").alias("pct"),
        ),
    )
    return (
        demand.withColumn("date", utc_date("window_start"))
        .groupBy("transformer_id", "date")
        .agg(
            F.max(peak_key).alias("_peak"),
            F.avg("total_load_kw").alias("avg_load_kw"),
            F.count(F.lit(1)).alias("window_count"),
        )
        .select(
            "transformer_id",
            "date",
            F.col("_peak.kw").alias("peak_load_kw"),
            F.col("_peak.start").alias("peak_window_start"),
            F.col("_peak.pct").alias("peak_load_pct"),
            "avg_load_kw",
            "window_count",
        )
    )


def current_load_map(demand: DataFrame) -> DataFrame:
    """Each transformer's most recent window: load %, headroom, coordinates."""
    latest = demand.groupBy("transformer_id").agg(
        F.max_by(
            F.struct(
                "area_name", "latitude", "longitude", "window_start", "window_end",
                "total_load_kw", "load_pct", "headroom_kva",
            ),
            F.col("window_start"),
        ).alias("w")
    )
    return latest.select("transformer_id", "w.*")


def demand_map(demand: DataFrame) -> DataFrame:
    """Mean windowed load and load % per transformer, highest load first."""
    return (
        demand.groupBy("transformer_id", "area_name", "latitude", "longitude")
        .agg(
            F.avg("total_load_kw").alias("avg_total_load_kw"),
            F.avg("load_pct").alias("avg_load_pct"),
        )
        .orderBy(F.desc_nulls_last("avg_total_load_kw"))
    )


def capacity_upgrade_candidates(
    demand: DataFrame, threshold_pct: float = 80.0, min_weeks: int = 4
) -> DataFrame:
    """Transformers whose weekday evenings stay above a share of the rating.

    Reads area demand with per-meter mean load.  Evening windows start Monday
    to Friday from 18:00 to before 22:00 UTC.  A Monday-based week is high when
    its largest evening load % exceeds ``threshold_pct``.  Transformers with
    ``min_weeks`` high calendar weeks in unbroken succession are ranked by
    their longest succession, then by peak load %, then by id.
    """
    # 1970-01-05 was a Monday, so days count from the Monday before the epoch.
    day = F.unix_date(utc_date("window_start")) + F.lit(3)
    hour = _hour_of_day()
    week = F.floor(day / 7).cast("int")
    evening = (F.pmod(day, F.lit(7)) < 5) & (hour >= 18) & (hour < 22)
    place = ["transformer_id", "area_name", "service_band", "capacity_kva"]
    weeks = demand.filter(evening).groupBy(*place, week.alias("_week")).agg(F.max("load_pct").alias("_peak"))
    # From here on a transformer has one row per week.
    high = weeks.filter(F.col("_peak") > F.lit(threshold_pct))
    nth = F.row_number().over(Window.partitionBy("transformer_id").orderBy("_week"))
    runs = high.withColumn("_run", F.col("_week") - nth).groupBy(*place, "_run").agg(
        F.count(F.lit(1)).alias("_weeks"), F.max("_peak").alias("_peak")
    )
    picked = runs.groupBy(*place).agg(
        F.max("_weeks").alias("longest_run_weeks"),
        F.sum("_weeks").alias("high_weeks"),
        F.max("_peak").alias("peak_load_pct"),
    ).filter(F.col("longest_run_weeks") >= min_weeks)
    # The final ranking sees one row per transformer to upgrade.
    order = Window.orderBy(F.desc("longest_run_weeks"), F.desc("peak_load_pct"), F.asc("transformer_id"))
    return picked.select(
        F.row_number().over(order).cast("int").alias("upgrade_rank"), *place,
        "longest_run_weeks", "high_weeks", "peak_load_pct",
    )


def hourly_load(readings: DataFrame) -> DataFrame:
    """Per transformer and UTC hour: the sum of its meters' mean power in kW."""
    per_meter = (
        readings.filter("power_kw is not null")
        .groupBy("transformer_id", time_bucket_start("event_time", 3600).alias("hour_start"), "meter_id")
        .agg(F.sum(exact_units("power_kw", POWER_SCALE)).alias("_kw"), F.count(F.lit(1)).alias("_n"))
    )
    mean = F.col("_kw").cast(_MEAN_SCALE) / F.col("_n").cast(DecimalType(20, 0))
    return per_meter.groupBy("transformer_id", "hour_start").agg(
        (F.sum(mean.cast(_MEAN_SCALE)).cast("double") / F.lit(10.0**POWER_SCALE)).alias("load_kw")
    )


def load_forecast(hourly: DataFrame, first_week: str, weeks: int = 5, history_weeks: int = 4) -> DataFrame:
    """Hourly load forecasts for ``weeks`` weeks from Monday ``first_week`` on.

    ``hourly`` holds ``transformer_id``, ``hour_start`` and ``load_kw``.  A
    week's forecast uses only hours before it: the mean load at the same hour
    of the week over the last ``history_weeks`` weeks, else the transformer's
    mean at that hour of the day, else its mean over everything known.  Each
    row also has the hour's own load and that of a week earlier, null where
    unknown, to judge the forecast by.  Transformers without any load before a
    week have no rows in it.
    """
    start = F.unix_date(F.lit(first_week).cast("date")).cast("long") * F.lit(24)
    hour = floor_div(F.unix_micros("hour_start"), 3600 * MICROS_PER_SECOND)
    # Sums of decimals do not depend on the order in which rows arrive.
    exact = F.col("load_kw").cast(DecimalType(24, 12)).alias("_kw")
    known = hourly.select("transformer_id", (hour - start).alias("_hour"), "load_kw", exact)
    mean = lambda total, count: total.cast("double") / F.nullif(count, F.lit(0))
    # Each known hour serves the weeks that start after it.
    first_served = F.greatest(floor_div(F.col("_hour"), 168) + F.lit(1), F.lit(0))
    served = known.filter(F.col("_hour") < (weeks - 1) * 168).withColumn(
        "_week", F.explode(F.sequence(first_served, F.lit(weeks - 1).cast("long")))
    )
    recent = F.when(F.col("_hour") >= (F.col("_week") - history_weeks) * 168, F.col("_kw"))
    by_slot = served.groupBy("transformer_id", "_week", F.pmod("_hour", F.lit(168)).alias("_slot")).agg(
        mean(F.sum(recent), F.count(recent)).alias("_recent"),
        F.sum("_kw").alias("_sum"),
        F.count("_kw").alias("_n"),
    )
    slots = by_slot.groupBy("transformer_id", "_week").agg(F.min("_slot").alias("_any")).select(
        "transformer_id", "_week", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(167).cast("long"))).alias("_slot")
    )
    in_day = Window.partitionBy("transformer_id", "_week", F.pmod("_slot", F.lit(24)))
    in_week = Window.partitionBy("transformer_id", "_week")
    forecast = slots.join(by_slot, ["transformer_id", "_week", "_slot"], "left").select(
        "transformer_id",
        (F.col("_week") * F.lit(168) + F.col("_slot")).alias("_hour"),
        F.coalesce(
            "_recent",
            mean(F.sum("_sum").over(in_day), F.sum("_n").over(in_day)),
            mean(F.sum("_sum").over(in_week), F.sum("_n").over(in_week)),
        ).alias("forecast_kw"),
    )
    actual = known.select("transformer_id", "_hour", F.col("load_kw").alias("actual_kw"))
    earlier = known.select("transformer_id", (F.col("_hour") + F.lit(168)).alias("_hour"), F.col("load_kw").alias("week_earlier_kw"))
    return (
        forecast.join(actual, ["transformer_id", "_hour"], "left")
        .join(earlier, ["transformer_id", "_hour"], "left")
        .select(
            "transformer_id", F.timestamp_seconds((F.col("_hour") + start) * F.lit(3600)).alias("hour_start"),
            "forecast_kw", "actual_kw", "week_earlier_kw",
        )
    )


def _hour_of_day():
    return F.call_function(
        "div", F.pmod(F.unix_micros("window_start"), F.lit(86_400_000_000)), F.lit(3_600_000_000)
    ).cast("int")


def weekday_demand_profile(demand: DataFrame) -> DataFrame:
    """Hourly load profile per transformer split into weekdays and weekends (UTC).

    Evening peaks differ between working days and weekends; sizing a
    transformer on the mixed profile hides the larger of the two.
    """
    days_since_epoch = F.call_function(
        "div", F.unix_micros("window_start"), F.lit(86_400_000_000)
    )
    # 1970-01-01 was a Thursday: day index 2 and 3 (mod 7) are Saturday and Sunday
    weekend = F.pmod(days_since_epoch, F.lit(7)).isin(2, 3)
    return (
        demand.withColumn("day_type", F.when(weekend, F.lit("weekend")).otherwise(F.lit("weekday")))
        .withColumn("hour_of_day", _hour_of_day())
        .groupBy("transformer_id", "day_type", "hour_of_day")
        .agg(
            F.first("area_name", ignorenulls=True).alias("area_name"),
            F.avg("total_load_kw").alias("avg_load_kw"),
            F.max("total_load_kw").alias("peak_load_kw"),
            F.avg("load_pct").alias("avg_load_pct"),
            F.count(F.lit(1)).alias("window_count"),
        )
        .select("transformer_id", "area_name", "day_type", "hour_of_day", "avg_load_kw",
                "peak_load_kw", "avg_load_pct", "window_count")
    )


def hourly_load_profile(demand: DataFrame) -> DataFrame:
    """Typical load per transformer and UTC hour of day, from the 15-minute windows.

    Mean and peak window load, mean load % and the number of windows that
    start in each hour of the day over the whole history: the daily shape a
    planner compares with the rating (evening peaks, night troughs).
    """
    return (
        demand.withColumn("hour_of_day", _hour_of_day())
        .groupBy("transformer_id", "hour_of_day")
        .agg(
            F.first("area_name", ignorenulls=True).alias("area_name"),
            F.avg("total_load_kw").alias("avg_load_kw"),
            F.max("total_load_kw").alias("peak_load_kw"),
            F.avg("load_pct").alias("avg_load_pct"),
            F.count(F.lit(1)).alias("window_count"),
        )
        .select("transformer_id", "area_name", "hour_of_day", "avg_load_kw", "peak_load_kw",
                "avg_load_pct", "window_count")
    )
