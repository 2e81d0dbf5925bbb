"""The control room's status board, kept from the snapshot and breaker feeds.

Both feeds run through one aggregate in Spark's state store, which holds one row
per transformer: the newest snapshot and the newest breaker operation. Both are
maxima, so neither the order of arrival nor repeats nor a restart change them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feederflow.functions.rounding import exact_units, units_ratio_half_up
from feederflow.operators.facts import RECLOSE, TRIP
from feederflow.sources.catalog import ensure_schema, switch_table
from feederflow.sources.tables import delete_folder, work_root

SCHEMA, TABLE = "03_gold", "gold_grid_status"
DESCRIPTION = "Newest load and state of each transformer and its last breaker operation"


def _newest(column: str) -> Column:
    """The largest value of ``column`` at the greatest snapshot time."""
    return F.max(F.struct("snapshot_time", column))[column].alias(column)


def grid_status(snapshots: DataFrame, events: DataFrame) -> DataFrame:
    """One row per transformer found in either feed, as batch or stream.

    Where several snapshots share the greatest time, each column takes its
    largest value among them. Only trips and recloses count as operations; at
    the same time the greatest event id wins, then the reclose.
    """
    status = snapshots.select("transformer_id", F.col("event_time").alias("snapshot_time"), "load_kw", "capacity_kva", "status")
    is_operation = F.col("event_type").isin(TRIP, RECLOSE)
    operation = F.struct("event_time", "event_id", (F.col("event_type") == RECLOSE).alias("closed"))
    operated = events.select(F.col("asset_id").alias("transformer_id"), F.when(is_operation, operation).alias("operation"))
    newest = (
        status.unionByName(operated, allowMissingColumns=True)
        .groupBy("transformer_id")
        .agg(F.max("snapshot_time").alias("at"), _newest("load_kw"), _newest("capacity_kva"), _newest("status"), F.max("operation").alias("last"))
    )
    # load in 10**-6 kW read at scale 4 is the load times 100: the percentage
    load_pct = units_ratio_half_up(exact_units("load_kw", 6), 4, F.col("capacity_kva"), 0, 2)
    return newest.select(
        "transformer_id",
        F.col("at").alias("snapshot_time"),
        "load_kw",
        "capacity_kva",
        load_pct.alias("load_pct"),
        "status",
        F.when(F.col("last").isNotNull(), F.when(F.col("last.closed"), RECLOSE).otherwise(TRIP)).alias("last_operation"),
        F.col("last.event_time").alias("last_operation_time"),
    )


def run_grid_status_stream(
    snapshots: DataFrame,
    events: DataFrame,
    checkpoint: str,
    schema: str = SCHEMA,
    table: str = TABLE,
    available_now: bool = True,
    interval: str = "30 seconds",
) -> StreamingQuery:
    """Keep the board as table ``schema.table``, renewed after every increment.

    ``snapshots`` and ``events`` are streams of the two landing feeds. The board
    has one row per transformer and is written whole to a new folder, to which
    the table is then switched; readers never see half a board. Other sessions
    that have read the table call ``spark.catalog.refreshTable`` to see the new
    one. Of the boards that this run wrote, the last two are kept.
    """
    spark = snapshots.sparkSession
    ensure_schema(spark, schema)
    root = f"{work_root(spark)}/feederflow/{table}-{uuid.uuid4().hex[:12]}"
    written: list[str] = []

    def publish(board: DataFrame, batch: int) -> None:
        path = f"{root}/{batch}-{len(written)}"
        board.write.parquet(path)
        # The caller's session keeps its own record of where a table lies.
        switch_table(spark, schema, table, path, DESCRIPTION)
        written.append(path)
        if len(written) > 2:
            delete_folder(spark, written[-3])

    writer = grid_status(snapshots, events).writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
