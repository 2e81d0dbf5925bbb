"""Tables by name: data in folders, switched in the session's catalog.

A build writes its rows to a new folder first. Only then is the name pointed at
that folder, which changes the catalog entry and moves no data, so readers see
either the whole old table or the whole new one. Folders of earlier builds stay
until the cluster's own clean-up removes them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feederflow.sources.tables import work_root


def quoted(*parts: str) -> str:
    """A qualified name for SQL, ``quoted("03_gold", "gold_area_demand")``."""
    return ".".join(f"`{part}`" for part in parts)


def ensure_schema(spark: SparkSession, schema: str) -> None:
    """Create ``schema``, kept under the shared work folder, if it is missing."""
    if not spark.catalog.databaseExists(quoted(schema)):
        location = f"{work_root(spark)}/feederflow/schemas/{schema}"
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)} LOCATION '{location}'")


def switch_table(spark: SparkSession, schema: str, table: str, path: str, description: str) -> None:
    """Make ``schema.table`` read the Parquet data at ``path``, with a description."""
    name = quoted(schema, table)
    columns = spark.read.parquet(path).schema
    if spark.catalog.tableExists(name):
        if spark.table(name).schema.simpleString() == columns.simpleString():
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")  # an external table: its data stays
    spark.catalog.createTable(name, path=path, source="parquet", schema=columns, description=description)


@dataclass(frozen=True)
class TableCounts:
    """Rows of a table and, per column, how many of them are null."""

    rows: int
    nulls: dict[str, int]


class Counted:
    """``df`` with its rows and nulls counted by the job that writes it.

    Write ``self.df`` once, then call ``counts``; nothing is read again.
    """

    def __init__(self, df: DataFrame):
        self._columns = df.columns
        self._seen = Observation()
        self.df = df.observe(self._seen, *self._measures())

    def _measures(self) -> list:
        nulls = [F.count_if(F.col(quoted(c)).isNull()).alias(f"null_{i}") for i, c in enumerate(self._columns)]
        return [F.count(F.lit(1)).alias("rows"), *nulls]

    def counts(self) -> TableCounts:
        seen = self._seen.get
        return TableCounts(seen["rows"], {c: seen[f"null_{i}"] for i, c in enumerate(self._columns)})


def read_counts(df: DataFrame) -> TableCounts:
    """The same counts of a table that another job wrote, read in one pass."""
    row = df.agg(*Counted(df)._measures()).first()
    return TableCounts(row["rows"], {c: row[f"null_{i}"] for i, c in enumerate(df.columns)})
