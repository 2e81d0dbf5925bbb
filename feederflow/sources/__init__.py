"""Sources and sinks: declared landing schemas, batch and streaming readers,
table writers and the shared work folder."""

from feederflow.sources.schemas import LANDING_SCHEMAS, landing_schema
from feederflow.sources.readers import read_landing, read_table, stream_landing
from feederflow.sources.tables import (
    LandingPaths,
    overwrite_table,
    run_folder,
    work_root,
)

__all__ = [
    "LANDING_SCHEMAS",
    "landing_schema",
    "read_landing",
    "read_table",
    "stream_landing",
    "LandingPaths",
    "overwrite_table",
    "run_folder",
    "work_root",
]
