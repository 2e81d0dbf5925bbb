"""Dimensions: transformer locations and the band tariff history.

Both are published unchanged apart from typing; names are never trimmed or
case-folded, so later joins and groupings use the values exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feederflow.operators.quality import checked_int


def literal_dimension(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """A dimension given as literal rows in its landing schema.

    For small, hand-maintained dimensions (a handful of transformers or
    bands); larger ones are read from their tables.
    """
    from feederflow.sources.schemas import landing_schema

    return spark.createDataFrame(rows, landing_schema(name))


def dim_locations(feeder_locations: DataFrame) -> DataFrame:
    """Location dimension: one row per transformer, id as int."""
    return feeder_locations.select(
        checked_int("transformer_id").alias("transformer_id"),
        F.col("area_name").cast("string"),
        F.col("latitude").cast("double"),
        F.col("longitude").cast("double"),
        F.col("service_band").cast("string"),
    )


def dim_tariffs(band_tariffs: DataFrame) -> DataFrame:
    """Tariff dimension: the whole price history, unchanged."""
    return band_tariffs.select(
        F.col("service_band").cast("string"),
        F.col("tariff_price_per_kwh").cast("double"),
        F.to_date("effective_from").alias("effective_from"),
        F.col("notes").cast("string"),
    )


def _prices_per_start(tariffs: DataFrame) -> DataFrame:
    """One row per band and start date: highest non-null price and row count."""
    return tariffs.groupBy("service_band", "effective_from").agg(
        F.max("tariff_price_per_kwh").alias("tariff_price_per_kwh"),
        F.count(F.lit(1)).alias("price_count"),
    )


def latest_tariffs(tariffs: DataFrame) -> DataFrame:
    """Current price per band: the greatest start date, highest price on a tie.

    Future start dates count.  Bands are compared exactly (``'b'`` is not
    ``'B'``).
    """
    per_start = _prices_per_start(tariffs)
    latest = per_start.groupBy("service_band").agg(
        F.max(F.struct("effective_from", "tariff_price_per_kwh", "price_count")).alias("m")
    )
    return latest.select(
        "service_band",
        F.col("m.effective_from").alias("effective_from"),
        F.col("m.tariff_price_per_kwh").alias("tariff_price_per_kwh"),
        F.col("m.price_count").alias("price_count"),
    )


def tariff_periods(tariffs: DataFrame) -> DataFrame:
    """Validity periods ``[effective_from, valid_until)`` of each band's price.

    The tariff history is a few dozen rows per band set, so the window here
    runs over a table whose size does not grow with the telemetry.
    """
    per_start = _prices_per_start(tariffs)
    w = Window.partitionBy("service_band").orderBy("effective_from")
    return per_start.select(
        "service_band",
        "effective_from",
        F.lead("effective_from").over(w).alias("valid_until"),
        "tariff_price_per_kwh",
    )


def tariff_conflicts(tariffs: DataFrame) -> DataFrame:
    """Band and start dates that carry more than one price row."""
    grouped = tariffs.groupBy("service_band", "effective_from").agg(
        F.count(F.lit(1)).alias("price_count"),
        F.min("tariff_price_per_kwh").alias("min_price"),
        F.max("tariff_price_per_kwh").alias("max_price"),
    )
    last_start = tariffs.groupBy("service_band").agg(F.max("effective_from").alias("_last"))
    return (
        grouped.filter(F.col("price_count") > 1)
        .join(last_start, "service_band", "left")
        .select(
            "service_band",
            "effective_from",
            "price_count",
            "min_price",
            "max_price",
            (F.col("effective_from") == F.col("_last")).alias("is_latest"),
        )
    )
