"""Stateful per-transformer streams that correct earlier output.

The outage log pairs a transformer's n-th trip with its n-th reclose, and
breaker events mirror a transformer's status changes; one late row can change
later pairs or events of its transformer.  Both streams run in
``foreachBatch`` and keep their state as Parquet tables on shared storage,
partitioned by transformer hash bucket and UTC day:

* each micro-batch is first stored in its own history folder
  (``batch_id=<n>``), so a replayed batch rewrites rather than duplicates it;
* per touched bucket, the batch's earliest day is the cut: nothing before it
  can change, so only the days from the cut on are re-read (partition
  pruning) and recomputed, starting from a small per-(transformer, day)
  summary of everything before the cut;
* results are written with dynamic partition overwrite (breaker events) or
  appended to a changelog read through a latest-version view (outage log).

With the query checkpoint on the same storage, a stop and restart or a lost
executor resumes after the last committed batch, and the tables after any
sequence of increments equal the batch operators over all rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feederflow.functions.timeutil import utc_date
from feederflow.operators.facts import RECLOSE, TRIP, fact_grid_events
from feederflow.operators.outages import OUTAGE_COLUMNS, duration_minutes
from feederflow.operators.sequence import rank_within
from feederflow.operators.telemetry import (
    STATE_ORDER,
    breaker_events_from_snapshots,
    snapshot_states,
)

OUTAGE_SCHEMA = (
    "trip_event_id string, reclose_event_id string, transformer_id int, area_name string, "
    "service_band string, outage_start timestamp, outage_end timestamp, "
    "duration_minutes double, latitude double, longitude double"
)
DEFAULT_BUCKETS = 64
_BUCKET = "_bucket"
_DAY = "_day"


def transformer_bucket(col: str, buckets: int):
    """Stable hash bucket of a transformer id."""
    return F.pmod(F.xxhash64(F.col(col).cast("long")), F.lit(buckets)).cast("int")


def _start(
    stream: DataFrame, sink, checkpoint: str, available_now: bool, interval: str
) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval
    )
    return writer.start()


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions)


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.option("basePath", path).parquet(path)
    except AnalysisException:
        return None  # nothing stored yet


class IncrementalOutageLog:
    """``foreachBatch`` function maintaining the rank-paired outage log.

    State, all partitioned by transformer hash bucket and UTC day:

    * ``events``: the trips and recloses received, one folder per batch;
    * ``ranked``: the same events with their per-transformer rank by kind;
    * ``day_counts``: trips and recloses per transformer and day.

    A batch whose earliest event in bucket ``b`` falls on day ``D`` cannot
    change the ranks of events before ``D``.  With ``a`` trips and ``r``
    recloses before ``D``, rows of trips ranked up to ``m = min(a, r)`` keep
    both ends; every other row is rebuilt from the events of days ``>= D``
    (re-ranked on top of ``a`` and ``r``) and the unmatched events just
    before ``D``, which are the last ``|a - r|`` events of the longer kind and
    are read from ``ranked`` starting at the day the ``(m + 1)``-th of them
    falls on.  Rebuilt rows are appended to a changelog keyed by
    (transformer, trip rank); the table is the latest version of each key.
    Work per batch follows the days the batch touches and the unmatched
    events, not the history.
    """

    def __init__(self, out_dir: str, locations: DataFrame, buckets: int = DEFAULT_BUCKETS):
        out_dir = out_dir.rstrip("/")
        self.events = f"{out_dir}/_state/events"
        self.ranked = f"{out_dir}/_state/ranked"
        self.counts = f"{out_dir}/_state/day_counts"
        self.changes = f"{out_dir}/outage_changes"
        self.locations = locations
        self.buckets = buckets

    @staticmethod
    def _write_days(df: DataFrame, path: str) -> None:
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(_BUCKET, _DAY)
            .parquet(path)
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        kinds = (
            fact_grid_events(batch)
            .filter(F.col("event_type").isin(TRIP, RECLOSE))
            .select(
                "transformer_id",
                "event_id",
                "event_time",
                F.when(F.col("event_type") == TRIP, F.lit("T")).otherwise(F.lit("R")).alias("kind"),
                transformer_bucket("transformer_id", self.buckets).alias(_BUCKET),
                utc_date("event_time").alias(_DAY),
            )
        )
        batch_dir = f"{self.events}/batch_id={batch_id}"
        kinds.write.mode("overwrite").partitionBy(_BUCKET, _DAY).parquet(batch_dir)
        written = _read_or_none(spark, batch_dir)
        if written is None:
            return  # no trips or recloses in this batch
        # One row per touched bucket (at most ``buckets``): its earliest touched day.
        touched = written.groupBy(_BUCKET).agg(F.min(_DAY).alias("d"))
        cuts = {r[_BUCKET]: r["d"] for r in touched.collect()}
        if not cuts:
            return
        from_cut = _any([(F.col(_BUCKET) == b) & (F.col(_DAY) >= F.lit(d)) for b, d in cuts.items()])
        before_cut = _any([(F.col(_BUCKET) == b) & (F.col(_DAY) < F.lit(d)) for b, d in cuts.items()])

        offsets = self._offsets(spark, before_cut)
        recent = (
            spark.read.option("basePath", self.events).parquet(self.events)
            .filter(from_cut)
            .drop("batch_id")
        )
        local = rank_within(
            recent, ["transformer_id", "kind"], [F.col("event_time"), F.col("event_id")],
            "event_time", "_local",
        )
        base = F.when(F.col("kind") == "T", F.col("_a")).otherwise(F.col("_r"))
        ranked_recent = (
            local.join(offsets.select("transformer_id", "_a", "_r"), "transformer_id", "left")
            .withColumn("rank", (F.col("_local") + F.coalesce(base, F.lit(0))).cast("long"))
            .select("transformer_id", "kind", "event_id", "event_time", "rank", _BUCKET, _DAY)
        )
        self._emit(ranked_recent, self._tail(spark, offsets, cuts), batch_id)
        self._write_days(ranked_recent, self.ranked)
        counts = recent.groupBy("transformer_id", _BUCKET, _DAY).agg(
            F.count_if(F.col("kind") == "T").alias("trips"),
            F.count_if(F.col("kind") == "R").alias("recloses"),
        )
        self._write_days(counts, self.counts)

    def _offsets(self, spark: SparkSession, before_cut: Column) -> DataFrame:
        """Per transformer before the cut: trips ``_a``, recloses ``_r``,
        ``_m = min``, and the first day holding an event ranked above ``_m``."""
        stored = _read_or_none(spark, self.counts)
        if stored is None:
            schema = "transformer_id int, _bucket int, _a long, _r long, _m long, _tail_day date"
            return spark.createDataFrame([], schema)
        whole = Window.partitionBy("transformer_id")
        running = whole.orderBy(_DAY).rowsBetween(Window.unboundedPreceding, 0)
        c = stored.filter(before_cut).select(
            "transformer_id", _BUCKET, _DAY,
            F.sum("trips").over(whole).alias("_a"),
            F.sum("recloses").over(whole).alias("_r"),
            F.sum("trips").over(running).alias("_cum_t"),
            F.sum("recloses").over(running).alias("_cum_r"),
        ).withColumn("_m", F.least("_a", "_r"))
        past_m = (F.col("_cum_t") > F.col("_m")) | (F.col("_cum_r") > F.col("_m"))
        return c.groupBy("transformer_id", _BUCKET).agg(
            F.first("_a").alias("_a"),
            F.first("_r").alias("_r"),
            F.first("_m").alias("_m"),
            F.min(F.when(past_m, F.col(_DAY))).alias("_tail_day"),
        )

    def _tail(self, spark: SparkSession, offsets: DataFrame, cuts: dict) -> DataFrame | None:
        """Ranked events before the cut that lie above ``_m`` (unmatched at the cut)."""
        starts = (
            offsets.filter(F.col("_tail_day").isNotNull())
            .groupBy(_BUCKET).agg(F.min("_tail_day").alias("s"))
            .collect()
        )
        stored = _read_or_none(spark, self.ranked)
        if not starts or stored is None:
            return None
        days = _any([
            (F.col(_BUCKET) == r[_BUCKET]) & (F.col(_DAY) >= F.lit(r["s"]))
            & (F.col(_DAY) < F.lit(cuts[r[_BUCKET]]))
            for r in starts
        ])
        return (
            stored.filter(days)
            .join(offsets.select("transformer_id", "_m"), "transformer_id", "inner")
            .filter(F.col("rank") > F.col("_m"))
            .select("transformer_id", "kind", "event_id", "event_time", "rank", _BUCKET, _DAY)
        )

    def _emit(self, ranked_recent: DataFrame, tail: DataFrame | None, batch_id: int) -> None:
        events = ranked_recent if tail is None else ranked_recent.unionByName(tail)
        trips = events.filter(F.col("kind") == "T").select(
            "transformer_id", "rank", F.col("event_id").alias("trip_event_id"),
            F.col("event_time").alias("outage_start"),
        )
        recloses = events.filter(F.col("kind") == "R").select(
            "transformer_id", "rank", F.col("event_id").alias("reclose_event_id"),
            F.col("event_time").alias("outage_end"),
        )
        rows = trips.join(recloses, ["transformer_id", "rank"], "left").withColumn(
            "duration_minutes", duration_minutes(F.col("outage_start"), F.col("outage_end"))
        )
        loc = self.locations.select("transformer_id", "area_name", "service_band", "latitude", "longitude")
        out = rows.join(loc, "transformer_id", "left").select(
            *OUTAGE_COLUMNS, F.col("rank").alias("trip_rank")
        )
        out.write.mode("overwrite").parquet(f"{self.changes}/batch_id={batch_id}")


def run_outage_log_stream(
    spark: SparkSession,
    events: DataFrame,
    locations: DataFrame,
    out_dir: str,
    available_now: bool = True,
    interval: str = "1 minute",
    buckets: int = DEFAULT_BUCKETS,
) -> StreamingQuery:
    """Maintain the outage log under ``out_dir`` from a stream of raw breaker events."""
    out_dir = out_dir.rstrip("/")
    sink = IncrementalOutageLog(out_dir, locations, buckets)
    return _start(events, sink, f"{out_dir}/_checkpoints/outage_log", available_now, interval)


def read_outage_log_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The streamed outage log: the latest version of each (transformer, trip rank)."""
    changes = _read_or_none(spark, f"{out_dir.rstrip('/')}/outage_changes")
    if changes is None:
        return spark.createDataFrame([], OUTAGE_SCHEMA)
    values = [c for c in OUTAGE_COLUMNS if c != "transformer_id"]
    latest = changes.groupBy("transformer_id", "trip_rank").agg(
        F.max_by(F.struct(*values), "batch_id").alias("row")
    )
    return latest.select("transformer_id", "row.*").select(*OUTAGE_COLUMNS)


class IncrementalBreakerEvents:
    """``foreachBatch`` function deriving breaker events from snapshots by day.

    Status changes depend only on the previous snapshot, so a micro-batch can
    only change events from the earliest day it touches onwards.  Per
    transformer hash bucket, the batch's earliest UTC day is the cut; the
    bucket's snapshots from that day on are re-read (partition pruning on
    ``(_bucket, _day)``), the state at the cut comes from a table holding each
    transformer's last status per day, and the events and day states of
    those ``(bucket, day)`` partitions are rewritten.  Work per batch is
    proportional to the days it touches, not to the history.  Every rewritten
    partition also gets one marker row with null event columns, so a day whose
    events disappear (a late snapshot moving a trip to an earlier day) is
    emptied rather than left stale; readers drop marker rows.
    """

    def __init__(self, out_dir: str, buckets: int = DEFAULT_BUCKETS):
        out_dir = out_dir.rstrip("/")
        self.history = f"{out_dir}/_state/snapshots"
        self.day_last = f"{out_dir}/_state/day_last_status"
        self.output = f"{out_dir}/breaker_events"
        self.buckets = buckets

    def _partitioned(self, df: DataFrame, key: str, time_col: str) -> DataFrame:
        return df.withColumn(_BUCKET, transformer_bucket(key, self.buckets)).withColumn(
            _DAY, utc_date(time_col)
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch_dir = f"{self.history}/batch_id={batch_id}"
        self._partitioned(batch, "transformer_id", "event_time").write.mode("overwrite").partitionBy(
            _BUCKET, _DAY
        ).parquet(batch_dir)
        written = _read_or_none(spark, batch_dir)
        if written is None:
            return  # an empty batch
        # One row per touched bucket (at most ``buckets``): the earliest day it touches.
        cuts = written.groupBy(_BUCKET).agg(F.min(_DAY).alias("d")).collect()
        if not cuts:
            return
        from_cut = _any([(F.col(_BUCKET) == r[_BUCKET]) & (F.col(_DAY) >= F.lit(r["d"])) for r in cuts])
        before_cut = _any([(F.col(_BUCKET) == r[_BUCKET]) & (F.col(_DAY) < F.lit(r["d"])) for r in cuts])
        recent = (
            spark.read.option("basePath", self.history).parquet(self.history)
            .filter(from_cut)
            .drop("batch_id")
        )
        stored = _read_or_none(spark, self.day_last)
        initial = None
        if stored is not None:
            initial = stored.filter(before_cut).groupBy("transformer_id").agg(
                F.max_by("_off", _DAY).alias("_off")
            )
        events = self._partitioned(
            breaker_events_from_snapshots(recent, initial), "transformer_id", "event_time"
        )
        markers = recent.select(_BUCKET, _DAY).distinct().select(
            F.lit(None).cast("string").alias("event_id"),
            F.lit(None).cast("long").alias("transformer_id"),
            F.lit(None).cast("string").alias("event_type"),
            F.lit(None).cast("timestamp").alias("event_time"),
            _BUCKET,
            _DAY,
        )
        (
            events.unionByName(markers).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(_BUCKET, _DAY)
            .parquet(self.output)
        )
        order = F.struct(*STATE_ORDER)
        day_last = (
            snapshot_states(recent.drop(_BUCKET, _DAY))
            .withColumn(_DAY, utc_date("event_time"))
            .groupBy("transformer_id", _DAY)
            .agg(F.max_by("_off", order).alias("_off"))
            .withColumn(_BUCKET, transformer_bucket("transformer_id", self.buckets))
        )
        (
            day_last.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(_BUCKET, _DAY)
            .parquet(self.day_last)
        )


def run_breaker_event_stream(
    spark: SparkSession,
    snapshots: DataFrame,
    out_dir: str,
    available_now: bool = True,
    interval: str = "1 minute",
    buckets: int = DEFAULT_BUCKETS,
) -> StreamingQuery:
    """Maintain ``<out_dir>/breaker_events`` from a stream of raw snapshots."""
    out_dir = out_dir.rstrip("/")
    sink = IncrementalBreakerEvents(out_dir, buckets)
    return _start(snapshots, sink, f"{out_dir}/_checkpoints/breaker_events", available_now, interval)


def read_breaker_event_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The streamed breaker events with their published columns."""
    stored = _read_or_none(spark, f"{out_dir.rstrip('/')}/breaker_events")
    if stored is None:
        return spark.createDataFrame(
            [], "event_id string, transformer_id bigint, event_type string, event_time timestamp"
        )
    return (
        stored
        .filter(F.col("event_id").isNotNull())
        .select("event_id", "transformer_id", "event_type", "event_time")
    )
