"""Batch and streaming readers for landing feeds and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feederflow.sources.schemas import landing_schema


def read_landing(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Batch read of a landing feed or dimension with its declared schema.

    Columns are selected by name, so files whose writer ordered the columns
    differently still line up.
    """
    schema = landing_schema(name)
    df = spark.read.format(fmt).schema(schema).load(path)
    return df.select(*schema.fieldNames())


def stream_landing(
    spark: SparkSession,
    name: str,
    folder: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Incremental (streaming) read of a landing folder with the declared schema.

    Each file that appears in ``folder`` is read exactly once per checkpoint;
    ``max_files_per_trigger`` bounds the size of one micro-batch.
    """
    schema = landing_schema(name)
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).select(*schema.fieldNames())


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Batch read of a table written by this package."""
    return spark.read.format(fmt).load(path)
