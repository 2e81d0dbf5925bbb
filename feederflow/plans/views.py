"""SQL access to the pipeline tables by name.

``register_views`` exposes the thirteen tables (stored or lazily computed) as
temporary views, so dashboard SQL and ad-hoc questions can read
``area_demand``, ``outage_log``, ``billing_by_area`` and the rest by bare name
through ``spark.sql``; Catalyst optimises such SQL exactly like the
DataFrame jobs (pruned scans, partial aggregation).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feederflow.plans.refresh import TABLES, pipeline_frames
from feederflow.sources.readers import read_table
from feederflow.sources.tables import LandingPaths


def register_views(frames: dict[str, DataFrame]) -> list[str]:
    """Register each DataFrame as a temporary view named by its key."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return sorted(frames)


def register_pipeline_views(spark: SparkSession, paths: LandingPaths) -> list[str]:
    """Views of the thirteen tables computed from landing inputs."""
    return register_views(pipeline_frames(spark, paths))


def register_stored_views(spark: SparkSession, out_dir: str) -> list[str]:
    """Views of the thirteen tables written by ``grid_refresh`` under ``out_dir``.

    The day that stored facts are partitioned by is no column of the view.
    """
    out_dir = out_dir.rstrip("/")
    return register_views(
        {name: read_table(spark, f"{out_dir}/{layer}/{name}").drop("event_date") for layer, name in TABLES}
    )

