"""Intermediate tables on the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feederflow.sources.tables import run_folder


BATCH_BYTES = 4 << 20


def limit_batches(spark: SparkSession) -> None:
    """Have Spark hand rows to Python in batches of up to ``BATCH_BYTES``.

    By default a batch has 10,000 rows whatever their size, and a task holds
    several copies of it, which for texts is hundreds of megabytes.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once under the shared work folder and read it back.

    Later stages then start from the files, so a lost executor costs no more
    than the stage it was running.
    """
    limit_batches(df.sparkSession)
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def joinable(small: DataFrame, size_bytes: int, limit_bytes: int = 64 << 20) -> DataFrame:
    """``small`` marked for broadcast if its measured size fits ``limit_bytes``.

    Beyond the limit it is returned as it is and the join shuffles both sides.
    """
    return F.broadcast(small) if size_bytes <= limit_bytes else small


def shuffle_width(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
