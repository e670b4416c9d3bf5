"""Stored outputs of the scheduled jobs: alarm table, outbox, metrics table, snapshot cycle.

Every writer is idempotent: rerunning it over the same input leaves the stored
tables as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keeptally.streaming.tables import (append_new, latest_version, next_version, path_exists,
                                        upsert_version)

ALARM_SCHEMA = ("app STRING, alarm STRING, period_start TIMESTAMP, observed BIGINT, "
                "threshold BIGINT, state STRING")
METRIC_SCHEMA = ("app STRING, metric STRING, ts TIMESTAMP, value DOUBLE, copies BIGINT, "
                 "first_received_ts TIMESTAMP, last_received_ts TIMESTAMP")
AUDIT_SCHEMA = ("request_id BIGINT, app STRING, requested_ts TIMESTAMP, cause STRING, "
                "snapshot_name STRING, outcome STRING")


def append_outbox(messages: DataFrame, path: str) -> None:
    """Queue messages that were not queued before.

    An alarm is one message however its observed value changes later; a snapshot request is one
    for each outcome, and its detail names the request.
    """
    subject = F.when(F.col("topic").startswith("alarm:"), "").otherwise(F.col("detail"))
    append_new(messages.withColumn("subject", subject), path, ["app", "ts", "topic", "subject"])


def store_alarm_evaluation(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Evaluate all alarms, merge changed rows into the alarm table, queue new notifications.

    Rows equal to the stored ones are left alone; a new version is written only
    when some period changed, so a rerun over the same data changes nothing.
    """
    from keeptally.plans.monitoring import all_alarms, notifications_frame
    from keeptally.plans.snapshots import snapshot_audit

    table = f"{out_dir}/alarms"
    alarms = all_alarms(spark, base_dir)
    stored = latest_version(spark, table, ALARM_SCHEMA)
    changed = alarms.exceptAll(stored.select(*alarms.columns))
    if changed.limit(1).count() > 0:
        upsert_version(changed, ["app", "alarm", "period_start"], table,
                       next_version(spark, table), ALARM_SCHEMA)
    append_outbox(notifications_frame(alarms, snapshot_audit(spark, base_dir)),
                  f"{out_dir}/outbox")
    return latest_version(spark, table, ALARM_SCHEMA)


class MetricsTable:
    """Metric values keyed by (app, metric, ts), merged from load batches by key.

    A batch that was merged already is skipped, so copies are never counted twice.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def merge(self, spark: SparkSession, points: DataFrame, batch_id: int) -> None:
        if path_exists(spark, f"{self.root}/table/version={batch_id}/_SUCCESS"):
            return
        from keeptally.plans.monitoring import metric_values

        incoming = metric_values(points)
        prev = latest_version(spark, f"{self.root}/table", METRIC_SCHEMA)
        keys = ["app", "metric", "ts"]
        merged = (prev.unionByName(incoming).groupBy(*keys)
                  .agg(F.max("value").alias("value"), F.sum("copies").alias("copies"),
                       F.min("first_received_ts").alias("first_received_ts"),
                       F.max("last_received_ts").alias("last_received_ts")))
        upsert_version(merged, keys, f"{self.root}/table", batch_id, METRIC_SCHEMA)

    def current(self, spark: SparkSession) -> DataFrame:
        return latest_version(spark, f"{self.root}/table", METRIC_SCHEMA)


def store_snapshot_cycle(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Run the snapshot job: merge audit rows, store new snapshots' state, mark expiry, notify.

    The state of a snapshot is written once and never rewritten; the catalog is
    rewritten with each snapshot's retained flag.
    """
    from keeptally.plans.monitoring import all_alarms, notifications_frame
    from keeptally.plans.snapshots import (catalog_frame, retention_frame, snapshot_audit,
                                           snapshot_cycle_frame, snapshot_state_frame)
    from keeptally.plans.users import valid_records
    from keeptally.session import materialize
    from keeptally.sources.tables import read_table

    audit = snapshot_audit(spark, base_dir)
    catalog = materialize(catalog_frame(audit, read_table(spark, base_dir, "state_operations")))
    state = snapshot_state_frame(catalog, valid_records(read_table(spark, base_dir,
                                                                   "user_records")))
    retention = retention_frame(catalog, read_table(spark, base_dir, "applications"))
    stored = latest_version(spark, f"{out_dir}/audit", AUDIT_SCHEMA)
    changed = audit.exceptAll(stored.select(*audit.columns))
    if changed.limit(1).count() > 0:
        upsert_version(changed, ["request_id"], f"{out_dir}/audit",
                       next_version(spark, f"{out_dir}/audit"), AUDIT_SCHEMA)
    # Each snapshot's state is its own partition, written once.
    append_new(state, f"{out_dir}/snapshot_state", ["snapshot_name"],
               partition_by=["snapshot_name"])
    (catalog.join(retention.select("snapshot_name", "retained"), "snapshot_name")
     .write.mode("overwrite").parquet(f"{out_dir}/catalog"))
    append_outbox(notifications_frame(all_alarms(spark, base_dir), audit), f"{out_dir}/outbox")
    return snapshot_cycle_frame(audit, catalog, state, retention)


def store_user_service(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Run the counters: quarantine rejected rows, write the counts and each app's final state.

    The result table is partitioned by app; the state table holds the final
    amount per (app, age), the per-age counter's state after the input. Both are
    overwritten on a rerun.
    """
    from keeptally.plans.records import quarantine_rows
    from keeptally.plans.users import user_service_frame
    from keeptally.session import materialize
    from keeptally.sources.tables import read_table

    rows = read_table(spark, base_dir, "user_records")
    quarantine_rows(rows).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    counted = materialize(user_service_frame(rows))
    counted.write.mode("overwrite").partitionBy("app").parquet(f"{out_dir}/user_counts")
    state = counted.groupBy("app", "age").agg(F.max("amount").alias("amount"))
    state.write.mode("overwrite").parquet(f"{out_dir}/age_state")
    return counted
