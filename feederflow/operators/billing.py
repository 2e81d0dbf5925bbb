"""Billing: daily energy and cost per meter, and its roll-ups.

The daily aggregate runs before any join, so the joins see one row per
meter, transformer and day.  The price comes from the tariff history reduced
to one row per band (latest price) or to validity periods (price in force on
the day); the history is a few dozen rows that do not grow with telemetry, so
it is broadcast.  Locations grow with the number of transformers and are
joined without a hint; the planner broadcasts them only below its size
threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feederflow.functions.rounding import exact_units, units_ratio_half_up
from feederflow.functions.timeutil import utc_date
from feederflow.operators.dimensions import latest_tariffs, tariff_periods

BILLING_COLUMNS = [
    "meter_id", "transformer_id", "area_name", "service_band", "date", "total_kwh",
    "avg_power_kw", "avg_power_factor", "tariff_price_per_kwh", "estimated_cost_naira",
    "reading_count",
]


def daily_usage(meters: DataFrame) -> DataFrame:
    """Per meter, transformer and UTC day: energy, mean power, pf, readings."""
    return (
        meters.withColumn("date", utc_date("event_time"))
        .groupBy("meter_id", "transformer_id", "date")
        .agg(
            F.sum(exact_units("energy_kwh_interval", 8)).alias("_kwh"),
            F.sum(exact_units("power_kw", 6)).alias("_kw_sum"),
            F.count("power_kw").alias("_kw_n"),
            F.sum(exact_units("power_factor", 6)).alias("_pf_sum"),
            F.count("power_factor").alias("_pf_n"),
            F.count(F.lit(1)).alias("reading_count"),
        )
        .select(
            "meter_id",
            "transformer_id",
            "date",
            units_ratio_half_up(F.col("_kwh"), 8, F.lit(1), 0, 4).alias("total_kwh"),
            units_ratio_half_up(F.col("_kw_sum"), 6, F.col("_kw_n"), 0, 2).alias("avg_power_kw"),
            units_ratio_half_up(F.col("_pf_sum"), 6, F.col("_pf_n"), 0, 3).alias("avg_power_factor"),
            "reading_count",
        )
    )


def estimated_cost(kwh_col: str = "total_kwh", price_col: str = "tariff_price_per_kwh"):
    """round(kWh * price, 2) half up; a missing price costs 0.

    Prices of up to eight decimal places count in full; finer ones are refused.
    """
    price = F.coalesce(exact_units(price_col, 8), F.lit(0).cast("long"))
    return units_ratio_half_up(exact_units(kwh_col, 4) * price, 12, F.lit(1), 0, 2)


def _located(usage: DataFrame, locations: DataFrame) -> DataFrame:
    return usage.join(
        locations.select("transformer_id", "area_name", "service_band"), "transformer_id", "left"
    )


def billing_summary(meters: DataFrame, locations: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Gold billing summary priced at each band's latest tariff (for every day)."""
    prices = latest_tariffs(tariffs).select("service_band", "tariff_price_per_kwh")
    priced = _located(daily_usage(meters), locations).join(
        F.broadcast(prices), "service_band", "left"
    )
    return priced.withColumn("estimated_cost_naira", estimated_cost()).select(*BILLING_COLUMNS)


def billing_asof_tariff(meters: DataFrame, locations: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Billing priced at the tariff in force on each day.

    A broadcast equi-join on band with the period condition
    ``effective_from <= date < valid_until``; periods do not overlap, so each
    day matches at most one price.
    """
    periods = tariff_periods(tariffs).alias("p")
    usage = _located(daily_usage(meters), locations).alias("u")
    cond = (
        (F.col("u.service_band") == F.col("p.service_band"))
        & (F.col("p.effective_from") <= F.col("u.date"))
        & (F.col("p.valid_until").isNull() | (F.col("u.date") < F.col("p.valid_until")))
    )
    priced = usage.join(F.broadcast(periods), cond, "left").select(
        "u.*", F.col("p.tariff_price_per_kwh").alias("tariff_price_per_kwh")
    )
    return priced.withColumn("estimated_cost_naira", estimated_cost()).select(*BILLING_COLUMNS)


def _rollup(billing: DataFrame, keys: list[str]) -> DataFrame:
    """Sum rounded billing values per ``keys`` and count distinct meters.

    Distinct meters come from a (keys, meter) pre-aggregate, which also
    shrinks the rows shuffled to the final aggregate.
    """
    per_meter = billing.groupBy(*keys, "meter_id").agg(
        F.sum(exact_units("total_kwh", KWH_PLACES)).alias("_kwh"),
        F.sum(exact_units("estimated_cost_naira", COST_PLACES)).alias("_cost"),
    )
    return per_meter.groupBy(*keys).agg(
        units_ratio_half_up(F.sum("_kwh"), KWH_PLACES, F.lit(1), 0, 4).alias("total_kwh"),
        units_ratio_half_up(F.sum("_cost"), COST_PLACES, F.lit(1), 0, 2).alias("total_cost_naira"),
        F.count("meter_id").alias("active_meters"),
    )


# Decimal places of the rounded billing values; sums at exactly these scales
# keep whole-history totals far inside the 64-bit range.
KWH_PLACES = 4
COST_PLACES = 2


def units_total(col: str, scale: int):
    """Exact sum of a column rounded to ``scale`` places, as the nearest double."""
    return F.sum(exact_units(col, scale)).cast("double") / F.lit(float(10**scale))


def billing_by_area(billing: DataFrame) -> DataFrame:
    """Gold roll-up per date, area and band as stored (nulls form groups)."""
    return _rollup(billing, ["date", "area_name", "service_band"]).select(
        "date", "area_name", "service_band", "total_kwh", "total_cost_naira", "active_meters"
    )


def daily_energy_by_band(billing: DataFrame) -> DataFrame:
    """Daily energy, cost and active meters per service band."""
    return _rollup(billing, ["date", "service_band"]).select(
        "date", "service_band", "total_kwh", "total_cost_naira", "active_meters"
    )


def total_energy(by_area: DataFrame) -> DataFrame:
    """One row: total kWh over everything billed (null when nothing is)."""
    return by_area.agg(units_total("total_kwh", KWH_PLACES).alias("total_kwh_consumed"))


def energy_by_area(by_area: DataFrame) -> DataFrame:
    """Total energy and cost per area over all days, highest cost first."""
    return (
        by_area.groupBy("area_name")
        .agg(
            units_total("total_kwh", KWH_PLACES).alias("total_kwh"),
            units_total("total_cost_naira", COST_PLACES).alias("total_cost_naira"),
        )
        .orderBy(F.desc("total_cost_naira"))
    )


def daily_cost(by_area: DataFrame) -> DataFrame:
    """Daily cost and energy per area and band, ordered by date, area, band."""
    return by_area.select(
        "date", "area_name", "service_band", "total_cost_naira", "total_kwh"
    ).orderBy(
        F.asc_nulls_first("date"), F.asc_nulls_first("area_name"),
        F.asc_nulls_first("service_band"),
    )


def month_bounds(as_of: str) -> tuple[str, str]:
    """First instants (UTC) of the month holding ``as_of`` and of the next month."""
    import datetime as dt

    day = dt.date.fromisoformat(as_of[:10])
    start = day.replace(day=1)
    end = (start.replace(year=start.year + 1, month=1) if start.month == 12
           else start.replace(month=start.month + 1))
    return f"{start} 00:00:00", f"{end} 00:00:00"


def area_month_cost(by_area: DataFrame, area: str = "Harbour", as_of: str = "2026-03-10") -> DataFrame:
    """Total cost and energy of the areas named by a prefix, in ``as_of``'s month.

    The prefix match ignores case and leading white space; one row always.
    """
    month_start = F.trunc(F.to_date(F.lit(as_of)), "month")
    in_month = (F.col("date") >= month_start) & (F.col("date") < F.add_months(month_start, 1))
    prefix = area.lstrip().lower()
    matches = F.lower(F.regexp_replace("area_name", r"^\s+", "")).startswith(F.lit(prefix))
    picked = by_area.filter(in_month & F.coalesce(matches, F.lit(False)))
    return picked.agg(
        units_total("total_cost_naira", COST_PLACES).alias("total_cost_naira"),
        units_total("total_kwh", KWH_PLACES).alias("total_kwh"),
        F.count_distinct("area_name").alias("matched_areas"),
    ).select(
        F.lit(area).alias("area_prefix"),
        month_start.alias("month_start"),
        "total_cost_naira",
        "total_kwh",
        "matched_areas",
    )


def meter_energy_anomalies(
    billing: DataFrame, lookback_days: int = 7, min_days: int = 3, factor: float = 3.0
) -> DataFrame:
    """Meter-days whose energy departs from the meter's own recent median.

    Meters report for a different part of each day, so days are compared by
    their energy per reading (summed over transformers), in Wh to 5 places.
    The baseline is the median over the previous ``lookback_days`` calendar
    days (at least ``min_days`` of them with energy).  Days at or above
    ``factor`` times the median are 'high', at or below median / ``factor``
    'low' (theft, bypass or a stuck register); both tests are exact.  The
    window is per meter over one row per day, so its partitions hold a meter's
    days, not its readings.
    """
    daily = billing.filter("total_kwh is not null").groupBy("meter_id", "date").agg(
        F.sum(exact_units("total_kwh", KWH_PLACES)).alias("_kwh"), F.sum("reading_count").alias("reading_count")
    )
    # Hundred-thousandths of a Wh, so that thresholds compare whole numbers.
    per_reading = units_ratio_half_up(F.col("_kwh") * F.lit(1000), KWH_PLACES, F.col("reading_count"), 0, 5)
    day = F.unix_date("date")
    prior = Window.partitionBy("meter_id").orderBy(day).rangeBetween(-lookback_days, -1)
    # at most ``lookback_days`` values per row: one per earlier day
    earlier = F.array_sort(F.collect_list("_units").over(prior))
    n = F.size("_earlier")
    lower = F.get("_earlier", F.floor((n - F.lit(1)) / 2).cast("int"))
    upper = F.get("_earlier", F.floor(n / 2).cast("int"))
    scored = (
        daily.withColumn("_units", exact_units(per_reading, 5))
        .withColumn("_earlier", earlier)
        .filter(n >= max(1, min_days))
        .withColumn("_twice_median", lower + upper)
        .filter("_twice_median > 0")
    )
    twice = F.col("_units") * F.lit(2)
    direction = F.when(twice >= F.col("_twice_median") * F.lit(factor), F.lit("high")).when(
        twice * F.lit(factor) <= F.col("_twice_median"), F.lit("low")
    )
    return scored.withColumn("direction", direction).filter("direction is not null").select(
        "meter_id",
        "date",
        (F.col("_kwh") / F.lit(float(10**KWH_PLACES))).alias("total_kwh"),
        "reading_count",
        (F.col("_units") / F.lit(1e5)).alias("wh_per_reading"),
        (F.col("_twice_median") / F.lit(2e5)).alias("baseline_wh_per_reading"),
        n.cast("long").alias("baseline_days"),
        (twice / F.col("_twice_median")).alias("ratio"),
        "direction",
    )
