"""The thirteen pipeline tables by name, for dashboards and analysts.

Each layer is a schema, and each table carries a description, so that
``SELECT ... FROM `03_gold`.gold_area_demand`` works in any session of the
catalog. Bronze tables and silver facts can also be fed by streams that read and
write tables by name; the gold tables then come from those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feederflow.plans.refresh import TABLES, build_table, landing_frames
from feederflow.sources.catalog import Counted, TableCounts, ensure_schema, quoted, read_counts, switch_table
from feederflow.sources.readers import read_table, stream_landing
from feederflow.sources.tables import LandingPaths, run_folder
from feederflow.streaming.ingest import FACT_BUILDERS, FEEDS

# Schema and table prefix of each layer.
LAYERS = {"bronze": ("01_bronze", ""), "silver": ("02_silver", "silver_"), "gold": ("03_gold", "gold_")}

DESCRIPTIONS = {
    "bronze_meters": "Smart-meter readings as they landed, one row per reading, repeats and late rows included",
    "bronze_transformers": "Transformer status reports as they landed, repeats and late rows included",
    "bronze_grid_events": "Breaker operations as they landed, repeats and late rows included",
    "fact_meters": "Typed meter readings; every row has a meter, a transformer and an event time",
    "fact_transformers": "Typed transformer status reports with load percent (kW over kVA) and an offline flag",
    "fact_grid_events": "Typed breaker operations, labelled as outage start, outage end or unknown",
    "dim_locations": "Area, coordinates and service band of each mapped transformer",
    "dim_tariffs": "Price per kWh of each service band by start date",
    "area_demand": "Load, apparent load, load percent and headroom per transformer and 15-minute window",
    "transformer_health": "Mean and peak load, offline minutes and uptime per transformer and 15-minute window",
    "outage_log": "One row per breaker trip with the reclose that ended the outage, if any",
    "billing_summary": "Daily energy and estimated cost per meter, at the latest price of its band",
    "billing_by_area": "Daily energy, cost and active meters per area and service band",
}

COLUMNS = "schema_name string, table_name string, position int, column_name string, data_type string, row_count bigint, null_count bigint"
_LAYER_OF = {name: layer for layer, name in TABLES}
_STREAMED = {name for names in FEEDS.values() for name in names}


def place_of(table: str) -> tuple[str, str]:
    """Schema and name under which a pipeline table is published."""
    schema, prefix = LAYERS[_LAYER_OF[table]]
    return schema, prefix + table


def named_table(spark: SparkSession, table: str) -> DataFrame:
    """A published pipeline table, ``named_table(spark, "area_demand")``."""
    return spark.table(quoted(*place_of(table)))


def publish_named_tables(spark: SparkSession, paths: LandingPaths, streamed: bool = False) -> DataFrame:
    """Build the pipeline tables, publish them by name and describe their columns.

    All tables are written to a new folder before the first name is switched to
    it, so a run that fails, for example on a broken rule, leaves every earlier
    table as it was. With ``streamed``, bronze tables and silver facts are those
    that ``stream_named_tables`` keeps, and only the others are built.

    Returns one row per table and column with its type and counts of rows and
    nulls, which are taken while the tables are written.
    """
    root = run_folder(spark, "named-tables")
    tables = landing_frames(spark, paths)
    counts: dict[str, TableCounts] = {}
    for _, name in TABLES:
        if streamed and name in _STREAMED:
            tables[name] = named_table(spark, name)
            counts[name] = read_counts(tables[name])
            continue
        built = Counted(tables[name] if name in tables else build_table(name, tables))
        built.df.write.parquet(f"{root}/{name}")
        counts[name] = built.counts()
        tables[name] = read_table(spark, f"{root}/{name}")
    rows = []
    for _, name in TABLES:
        schema, table = place_of(name)
        if not (streamed and name in _STREAMED):
            ensure_schema(spark, schema)
            switch_table(spark, schema, table, f"{root}/{name}", DESCRIPTIONS[name])
        for position, field in enumerate(tables[name].schema, 1):
            rows.append((schema, table, position, field.name, field.dataType.simpleString(), counts[name].rows, counts[name].nulls[field.name]))
    return spark.createDataFrame(rows, COLUMNS)


def _into_table(stream: DataFrame, table: str, checkpoints: str, available_now: bool, interval: str) -> StreamingQuery:
    """Append ``stream`` to a published table, which is created with its description."""
    spark, (schema, name) = stream.sparkSession, place_of(table)
    ensure_schema(spark, schema)
    path = f"{checkpoints}/tables/{name}"
    spark.createDataFrame([], stream.schema).write.mode("ignore").parquet(path)
    switch_table(spark, schema, name, path, DESCRIPTIONS[table])
    writer = stream.writeStream.outputMode("append").option("checkpointLocation", f"{checkpoints}/{name}")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.toTable(quoted(schema, name))


def stream_named_tables(
    spark: SparkSession,
    landing: dict[str, str],
    checkpoints: str,
    available_now: bool = True,
    interval: str = "30 seconds",
) -> list[StreamingQuery]:
    """Feed the bronze tables and silver facts, read and written by name.

    ``landing`` maps each feed to its landing folder. With ``available_now`` the
    call returns once everything that has landed is in the tables; a later call
    with the same ``checkpoints`` folder goes on from there, each row once.
    Otherwise the streams keep running.
    """
    bronze = [_into_table(stream_landing(spark, feed, landing[feed]), names[0], checkpoints, available_now, interval) for feed, names in FEEDS.items()]
    if available_now:
        for query in bronze:
            query.awaitTermination()
    silver = []
    for feed, (source, fact) in FEEDS.items():
        facts = FACT_BUILDERS[feed](spark.readStream.table(quoted(*place_of(source))))
        silver.append(_into_table(facts, fact, checkpoints, available_now, interval))
    if available_now:
        for query in silver:
            query.awaitTermination()
    return bronze + silver
