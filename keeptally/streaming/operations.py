"""Streaming jobs over the fleet's operational data: logs, audit, alarms, record counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keeptally.functions.periods import period_micros, period_start
from keeptally.plans.logs import parse_lines
from keeptally.plans.monitoring import DEFAULT_DURATION_THRESHOLD_MS, alarm_rows
from keeptally.plans.snapshots import audit_frame
from keeptally.sources.tables import SCHEMAS
from keeptally.streaming.tables import upsert_version, write_partition
from keeptally.streaming.triggers import keep_state_on_disk, trigger

ALARM_SCHEMA = ("app STRING, alarm STRING, period_start TIMESTAMP, observed BIGINT, "
                "threshold BIGINT, state STRING")
RECORD_COUNT_SCHEMA = "app STRING, period_start TIMESTAMP, sent DOUBLE, received DOUBLE, matches BOOLEAN"


def file_stream(spark: SparkSession, table: str, landing_dir: str,
                max_files_per_trigger: int = 1) -> DataFrame:
    """A landed table read as a stream of files, with its declared schema."""
    return (spark.readStream.schema(SCHEMAS[table])
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir))


# --- logs -------------------------------------------------------------------------------

def start_log_parse_stream(spark: SparkSession, landing_dir: str, sink_dir: str,
                           checkpoint_dir: str, max_files_per_trigger: int = 1,
                           every: str | None = None) -> StreamingQuery:
    """Parse log lines as they are received; the file sink commits each batch exactly once.

    Parsing is per line and keeps no state, so late lines are never dropped.
    """
    parsed = parse_lines(file_stream(spark, "app_logs", landing_dir, max_files_per_trigger))
    return (parsed.writeStream.queryName("log_parse").format("parquet")
            .option("path", sink_dir).option("checkpointLocation", checkpoint_dir)
            .outputMode("append").trigger(**trigger(every)).start())


# --- audit ------------------------------------------------------------------------------

class AuditBatch:
    """Audit each micro-batch of requests against the status and operations as they stand."""

    def __init__(self, status: DataFrame, ops: DataFrame, sink_dir: str):
        self.status = status
        self.ops = ops
        self.sink_dir = sink_dir

    def __call__(self, requests: DataFrame, batch_id: int) -> None:
        write_partition(audit_frame(requests, self.status, self.ops), self.sink_dir,
                        "batch_id", batch_id)


def start_audit_stream(spark: SparkSession, landing_dir: str, status: DataFrame, ops: DataFrame,
                       sink_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int = 1,
                       every: str | None = None) -> StreamingQuery:
    """Write the snapshot audit trail as requests arrive, each batch exactly once."""
    return (file_stream(spark, "snapshot_requests", landing_dir, max_files_per_trigger)
            .writeStream.queryName("snapshot_audit").foreachBatch(AuditBatch(status, ops, sink_dir))
            .option("checkpointLocation", checkpoint_dir).trigger(**trigger(every)).start())


# --- alarms -----------------------------------------------------------------------------

class AlarmBatch:
    """Turn updated per-period operation aggregates into alarm rows and upsert them."""

    def __init__(self, apps: DataFrame, table_dir: str,
                 checkpoint_ms: int = DEFAULT_DURATION_THRESHOLD_MS):
        self.apps = apps.select("app", F.col("snapshot_alarm_ms").alias("_snap_ms"))
        self.table_dir = table_dir
        self.checkpoint_ms = checkpoint_ms
        self.written: set[int] = set()

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        joined = updates.join(self.apps, "app", "left")
        timed = joined.where(F.col("longest").isNotNull())
        snap = alarm_rows(timed.where(F.col("kind") == "snapshot"), "snapshot_duration",
                          F.col("longest"),
                          F.coalesce("_snap_ms", F.lit(DEFAULT_DURATION_THRESHOLD_MS)))
        ckpt = alarm_rows(timed.where(F.col("kind") == "checkpoint"), "checkpoint_duration",
                          F.col("longest"), F.lit(self.checkpoint_ms))
        failed = alarm_rows(joined.where(F.col("kind") == "checkpoint"), "failed_checkpoints",
                            F.col("failed"), F.lit(0))
        rows = snap.unionByName(ckpt).unionByName(failed)
        upsert_version(rows, ["app", "alarm", "period_start"], self.table_dir, batch_id,
                       ALARM_SCHEMA, self.written)


def start_alarm_stream(spark: SparkSession, landing_dir: str, apps: DataFrame, table_dir: str,
                       checkpoint_dir: str, period: str = "1 hour",
                       max_files_per_trigger: int = 1,
                       every: str | None = None) -> StreamingQuery:
    """Evaluate duration and failed-checkpoint alarms as attempts arrive.

    A streaming aggregation keeps each (app, kind, period)'s longest duration
    and failure count in checkpointed state, with no watermark, so a late
    attempt revises its period instead of being dropped. Update mode emits the
    revised periods, which are upserted into the alarm table.
    """
    keep_state_on_disk(spark)
    ops = file_stream(spark, "state_operations", landing_dir, max_files_per_trigger)
    per_period = ops.groupBy("app", "kind", period_start(F.col("started_ts"), period)
                             .alias("period_start")).agg(
        F.max("duration_ms").alias("longest"),
        F.count_if(F.col("outcome") == "FAILED").alias("failed"))
    return (per_period.writeStream.queryName("alarms").outputMode("update")
            .foreachBatch(AlarmBatch(apps, table_dir))
            .option("checkpointLocation", checkpoint_dir).trigger(**trigger(every)).start())


# --- record counts ----------------------------------------------------------------------

def counts_of_points(periods: DataFrame) -> DataFrame:
    """Record counts from ``(app, period_us, points)``; of a repeated point the largest value counts."""
    points = (periods.select("app", "period_us", F.explode("points").alias("p"))
              .groupBy("app", "period_us", "p.metric", "p.ts_us").agg(F.max("p.value").alias("value")))
    total = lambda metric: F.sum(F.when(F.col("metric") == metric, F.col("value")))
    return (points.groupBy("app", "period_us")
            .agg(total("records_in").alias("sent"), total("records_out").alias("received"))
            .select("app", F.timestamp_micros("period_us").alias("period_start"), "sent", "received",
                    F.coalesce(F.col("sent") == F.col("received"), F.lit(False)).alias("matches")))


class RecordCountBatch:
    """Count the periods that received points anew and upsert them."""

    def __init__(self, table_dir: str):
        self.table_dir = table_dir
        self.written: set[int] = set()

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        upsert_version(counts_of_points(updates), ["app", "period_start"], self.table_dir, batch_id,
                       RECORD_COUNT_SCHEMA, self.written)


def start_record_count_stream(spark: SparkSession, landing_dir: str, table_dir: str,
                              checkpoint_dir: str, period: str = "1 hour",
                              max_files_per_trigger: int = 1,
                              every: str | None = None) -> StreamingQuery:
    """Keep hourly sent and received counts current as metric points stream in, late ones too.

    A streaming aggregation keeps the different points of each (app, period) in checkpointed state, so
    a point repeated in a later batch counts once.
    """
    keep_state_on_disk(spark)
    size = period_micros(period)
    points = (file_stream(spark, "metric_points", landing_dir, max_files_per_trigger)
              .where(F.col("metric").isin("records_in", "records_out"))
              .select("app", "metric", F.unix_micros("ts").alias("ts_us"),
                      F.when(~F.isnan("value"), F.col("value")).alias("value"))
              .withColumn("period_us", F.col("ts_us") - F.pmod(F.col("ts_us"), F.lit(size))))
    counted = points.groupBy("app", "period_us").agg(
        F.collect_set(F.struct("metric", "ts_us", "value")).alias("points"))
    return (counted.writeStream.queryName("record_counts").outputMode("update")
            .foreachBatch(RecordCountBatch(table_dir))
            .option("checkpointLocation", checkpoint_dir).trigger(**trigger(every)).start())
