"""Table sinks and the shared work folder.

Tables are Parquet directories.  Jobs that must write intermediate or result
tables put them under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never on a machine-local path, so they survive the
loss of an executor and are visible to every node.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class LandingPaths:
    """Where the five inputs of the pipeline live (files or folders)."""

    meter_readings: str
    transformer_snapshots: str
    breaker_events: str
    feeder_locations: str
    band_tariffs: str

    @classmethod
    def in_folder(cls, folder: str, suffix: str = ".parquet") -> "LandingPaths":
        """The five inputs stored as ``<folder>/<name><suffix>``."""
        folder = folder.rstrip("/")
        return cls(
            meter_readings=f"{folder}/meter_readings{suffix}",
            transformer_snapshots=f"{folder}/transformer_snapshots{suffix}",
            breaker_events=f"{folder}/breaker_events{suffix}",
            feeder_locations=f"{folder}/feeder_locations{suffix}",
            band_tariffs=f"{folder}/band_tariffs{suffix}",
        )


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: writing tables to a node-local
    temporary folder would not survive on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; tables and stream "
            "checkpoints are written below it"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the shared work root for one run."""
    return f"{work_root(spark)}/feederflow/{label}-{uuid.uuid4().hex[:12]}"


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``."""
    context = spark.sparkContext
    place = context._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(context._jsc.hadoopConfiguration()).exists(place)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling run has written itself."""
    context = spark.sparkContext
    place = context._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(context._jsc.hadoopConfiguration()).delete(place, True)


def overwrite_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    dynamic_partitions: bool = False,
    fmt: str = "parquet",
) -> None:
    """Write ``df`` as the table at ``path``, replacing its previous content.

    Where a table exists, the new rows are first written to the shared work
    folder, so that a row that breaks a rule leaves the old table as it was.
    With ``dynamic_partitions`` only the partitions present in ``df`` are
    replaced; the others keep their files.
    """
    if not dynamic_partitions and table_exists(df.sparkSession, path):
        staged = run_folder(df.sparkSession, "staged")
        df.write.format(fmt).save(staged)
        df = df.sparkSession.read.format(fmt).schema(df.schema).load(staged)
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(path)


def append_table(df: DataFrame, path: str, fmt: str = "parquet", skip_empty: bool = True) -> bool:
    """Append ``df`` to the table at ``path``; return whether anything was written.

    With ``skip_empty`` an empty batch (for example a landing tick without
    breaker events) adds no empty files to the table.
    """
    if skip_empty and df.isEmpty():
        return False
    df.write.format(fmt).mode("append").save(path)
    return True
