"""Metrics, dashboards and alarms for a fleet of counting applications.

Periods are half-open, UTC and epoch-aligned. Alarm rows share one shape,
``(app, alarm, period_start, observed, threshold, state)`` with ``state`` OK or
ALARM; a period without data has no row and leaves the alarm's state as it was.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keeptally.functions.periods import DAY_US, period_start, utc_date
from keeptally.operators.asof import asof_lookup
from keeptally.operators.intervals import up_down_per_period
from keeptally.operators.lookback import lookback_stats
from keeptally.operators.runs import label_runs
from keeptally.session import materialize
from keeptally.sources.tables import read_table

ALARM_COLUMNS = ["app", "alarm", "period_start", "observed", "threshold", "state"]
DEFAULT_DURATION_THRESHOLD_MS = 30000


def alarm_rows(df: DataFrame, alarm: str, observed, threshold) -> DataFrame:
    """Shape rows with ``app`` and ``period_start`` into alarm rows."""
    return df.select(
        "app", F.lit(alarm).alias("alarm"), "period_start",
        observed.cast("bigint").alias("observed"), threshold.cast("bigint").alias("threshold"),
        F.when(observed > threshold, "ALARM").otherwise("OK").alias("state"))


# --- operations -----------------------------------------------------------------------

def operation_stats_frame(ops: DataFrame, period: str = "1 day") -> DataFrame:
    """Attempts, outcomes and durations per (app, kind, period)."""
    return (ops.groupBy("app", "kind", period_start(F.col("started_ts"), period)
                        .alias("period_start"))
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count_if(F.col("outcome") == "COMPLETED").alias("completed"),
                 F.count_if(F.col("outcome") == "FAILED").alias("failed"),
                 F.count_if(F.col("outcome") == "IN_PROGRESS").alias("in_progress"),
                 F.avg("duration_ms").alias("avg_ms"),
                 F.max("duration_ms").alias("max_ms")))


def operation_stats(spark: SparkSession, base_dir: str, period: str = "1 day") -> DataFrame:
    """Completion and duration of snapshots and checkpoints per app, kind and period."""
    return operation_stats_frame(read_table(spark, base_dir, "state_operations"), period)


def duration_alarms_frame(ops: DataFrame, apps: DataFrame, period: str = "1 hour",
                          checkpoint_ms: int = DEFAULT_DURATION_THRESHOLD_MS) -> DataFrame:
    """Longest snapshot and checkpoint per period against their thresholds."""
    longest = (ops.where(F.col("duration_ms").isNotNull())
               .groupBy("app", "kind", period_start(F.col("started_ts"), period)
                        .alias("period_start"))
               .agg(F.max("duration_ms").alias("observed")))
    limits = apps.select("app", F.col("snapshot_alarm_ms").alias("_snap_ms"))
    joined = longest.join(limits, "app", "left")
    snap = joined.where(F.col("kind") == "snapshot")
    ckpt = joined.where(F.col("kind") == "checkpoint")
    return alarm_rows(
        snap, "snapshot_duration", F.col("observed"),
        F.coalesce(F.col("_snap_ms"), F.lit(DEFAULT_DURATION_THRESHOLD_MS))).unionByName(
        alarm_rows(ckpt, "checkpoint_duration", F.col("observed"), F.lit(checkpoint_ms)))


def duration_alarms(spark: SparkSession, base_dir: str, period: str = "1 hour",
                    checkpoint_ms: int = DEFAULT_DURATION_THRESHOLD_MS) -> DataFrame:
    """Alarm when a snapshot or checkpoint took longer than its threshold within a period."""
    return duration_alarms_frame(read_table(spark, base_dir, "state_operations"),
                                 read_table(spark, base_dir, "applications"), period,
                                 checkpoint_ms)


def failed_checkpoint_alarm_frame(ops: DataFrame, period: str = "1 hour") -> DataFrame:
    """Failed checkpoints per (app, period) with any checkpoint attempt; one is enough."""
    counts = (ops.where(F.col("kind") == "checkpoint")
              .groupBy("app", period_start(F.col("started_ts"), period).alias("period_start"))
              .agg(F.count_if(F.col("outcome") == "FAILED").alias("failed")))
    return alarm_rows(counts, "failed_checkpoints", F.col("failed"), F.lit(0))


def failed_checkpoint_alarm(spark: SparkSession, base_dir: str,
                            period: str = "1 hour") -> DataFrame:
    """Alarm when any checkpoint of an application failed within a period."""
    return failed_checkpoint_alarm_frame(read_table(spark, base_dir, "state_operations"), period)


# --- status ---------------------------------------------------------------------------

def uptime_downtime(spark: SparkSession, base_dir: str, period: str = "1 day") -> DataFrame:
    """Microseconds up and down per app and period, from status samples."""
    return up_down_per_period(read_table(spark, base_dir, "app_status"), period)


def downtime_alarm_frame(samples: DataFrame, threshold_s: int = 0,
                         period: str = "1 hour") -> DataFrame:
    """Alarm rows: whole seconds down per period against a threshold."""
    per = up_down_per_period(samples, period)
    return alarm_rows(per, "downtime", F.floor(F.col("down_us") / F.lit(1_000_000)),
                      F.lit(threshold_s))


def downtime_alarm(spark: SparkSession, base_dir: str, threshold_s: int = 0) -> DataFrame:
    """Alarm when an application was down for longer than a threshold within an hour."""
    return downtime_alarm_frame(read_table(spark, base_dir, "app_status"), threshold_s)


def status_changes(spark: SparkSession, base_dir: str, bucket: str = "1 day") -> DataFrame:
    """The samples at which an application's normalised status changed.

    Each sample's predecessor in (ts, sample_id) order is found by a bucketed
    as-of lookup, so one application's history is not one task.
    """
    samples = (read_table(spark, base_dir, "app_status").where(F.col("status").isNotNull())
               .select("sample_id", "app", "ts", F.upper(F.trim(F.col("status"))).alias("to_status")))
    prev = asof_lookup(
        samples, samples, ["app"], F.col("ts"), F.col("ts"), {"status": F.col("to_status")},
        "_prev", direction="backward", strict=True, bucket=bucket,
        then_by=([F.col("sample_id")], [F.col("sample_id")]))
    changed = F.col("_prev").isNull() | (F.col("_prev.status") != F.col("to_status"))
    return prev.where(changed).select("sample_id", "app", "ts",
                                      F.col("_prev.status").alias("from_status"), "to_status")


# --- metrics --------------------------------------------------------------------------

def metric_values(points: DataFrame) -> DataFrame:
    """One value per (app, metric, ts): the largest non-null value of its repeated points."""
    return (points.groupBy("app", "metric", "ts")
            .agg(F.max("value").alias("value"), F.count(F.lit(1)).alias("copies"),
                 F.min("received_ts").alias("first_received_ts"),
                 F.max("received_ts").alias("last_received_ts")))


def metrics_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metric datapoints merged into one row per (app, metric, ts)."""
    return metric_values(read_table(spark, base_dir, "metric_points"))


def record_counts_frame(points: DataFrame, period: str = "1 day") -> DataFrame:
    """Records sent and received per (app, period), and whether they agree."""
    vals = metric_values(points.where(F.col("metric").isin("records_in", "records_out")))
    per = (vals.groupBy("app", period_start(F.col("ts"), period).alias("period_start"))
           .agg(F.sum(F.when(F.col("metric") == "records_in", F.col("value"))).alias("sent"),
                F.sum(F.when(F.col("metric") == "records_out", F.col("value")))
                .alias("received")))
    return per.withColumn("matches", F.coalesce(F.col("sent") == F.col("received"),
                                                F.lit(False)))


def record_counts(spark: SparkSession, base_dir: str, period: str = "1 day") -> DataFrame:
    """Records sent and received per app and period from its metrics."""
    return record_counts_frame(read_table(spark, base_dir, "metric_points"), period)


def metric_downtime_alarm_frame(points: DataFrame, threshold_ms: int = 0,
                                period: str = "1 hour") -> DataFrame:
    """Alarm rows from the downtime metric: largest value per period against a threshold."""
    vals = metric_values(points.where(F.col("metric") == "downtime_ms")).where(
        F.col("value").isNotNull())
    per = (vals.groupBy("app", period_start(F.col("ts"), period).alias("period_start"))
           .agg(F.max("value").alias("m")))
    return alarm_rows(per, "downtime_metric", F.floor(F.col("m")), F.lit(threshold_ms))


def metric_downtime_alarm(spark: SparkSession, base_dir: str, threshold_ms: int = 0) -> DataFrame:
    """Alarm on application downtime as reported by the downtime metric."""
    return metric_downtime_alarm_frame(read_table(spark, base_dir, "metric_points"), threshold_ms)


def sent_received_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records reported sent per hour against the valid records actually counted."""
    from keeptally.plans.users import valid_records

    points = read_table(spark, base_dir, "metric_points").where(F.col("metric") == "records_in")
    reported = (metric_values(points)
                .groupBy("app", period_start(F.col("ts"), "1 hour").alias("period_start"))
                .agg(F.sum("value").alias("reported")))
    counted = (valid_records(read_table(spark, base_dir, "user_records"))
               .groupBy("app", period_start(F.col("ingest_ts"), "1 hour").alias("period_start"))
               .agg(F.count(F.lit(1)).alias("counted")))
    both = reported.join(counted, ["app", "period_start"], "full_outer")
    return both.select("app", "period_start", "reported",
                       F.coalesce("counted", F.lit(0)).cast("bigint").alias("counted"),
                       (F.col("reported") - F.coalesce("counted", F.lit(0))).alias("difference"))


# --- alarms over time -----------------------------------------------------------------

def all_alarms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duration, failed-checkpoint and downtime alarm rows with default parameters."""
    ops = read_table(spark, base_dir, "state_operations")
    return materialize(reduce(DataFrame.unionByName, [
        duration_alarms_frame(ops, read_table(spark, base_dir, "applications")),
        failed_checkpoint_alarm_frame(ops),
        downtime_alarm_frame(read_table(spark, base_dir, "app_status")),
    ]))


def alarm_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every alarm for every application and period (see ``store_alarm_evaluation`` to store them)."""
    return all_alarms(spark, base_dir)


def alarm_entries(alarms: DataFrame) -> DataFrame:
    """Alarm rows entering ALARM: the previous row of the same (app, alarm) is OK or absent."""
    w = Window.partitionBy("app", "alarm").orderBy("period_start")
    prev = F.lag("state").over(w)
    return (alarms.withColumn("_prev", prev)
            .where((F.col("state") == "ALARM") & (F.col("_prev").isNull() | (F.col("_prev") == "OK")))
            .drop("_prev"))


def notifications_frame(alarms: DataFrame, audit: DataFrame) -> DataFrame:
    """Outbox rows: one per entry into ALARM, one per audit row other than a force stop."""
    entered = alarm_entries(alarms).select(
        "app", F.col("period_start").alias("ts"),
        F.concat(F.lit("alarm:"), F.col("alarm")).alias("topic"),
        F.format_string("%s observed %d over threshold %d", F.col("alarm"), F.col("observed"),
                        F.col("threshold")).alias("detail"))
    snaps = audit.where(F.col("outcome") != "FORCE_STOPPED").select(
        "app", F.col("requested_ts").alias("ts"),
        F.concat(F.lit("snapshot:"), F.lower(F.col("outcome"))).alias("topic"),
        F.format_string("request %d snapshot %s (%s)", F.col("request_id"),
                        F.coalesce(F.col("snapshot_name"), F.lit("-")), F.col("cause"))
        .alias("detail"))
    return entered.unionByName(snaps)


def notifications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outbox of alarms entering ALARM, created snapshots and snapshots not taken."""
    from keeptally.plans.snapshots import snapshot_audit

    return notifications_frame(all_alarms(spark, base_dir), snapshot_audit(spark, base_dir))


def alarm_state_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stretches of consecutive periods an alarm spent in the same state."""
    runs = label_runs(all_alarms(spark, base_dir), ["app", "alarm"], [F.col("period_start")],
                      F.col("state"))
    return (runs.groupBy("app", "alarm", "run_id", "state")
            .agg(F.min("period_start").alias("first_period"),
                 F.max("period_start").alias("last_period"),
                 F.count(F.lit(1)).alias("periods"))
            .select("app", "alarm", "state", "first_period", "last_period", "periods"))


# --- dashboards -------------------------------------------------------------------------

def monitoring_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly dashboard figures per application: uptime, snapshots, checkpoints, records."""
    hour = "1 hour"
    status = up_down_per_period(read_table(spark, base_dir, "app_status"), hour).select(
        "app", "period_start", (F.col("up_us") / 1e6).alias("up_s"),
        (F.col("down_us") / 1e6).alias("down_s"))
    ops = read_table(spark, base_dir, "state_operations")

    def count_of(kind: str, outcome: str):
        return F.count_if((F.col("kind") == kind) & (F.col("outcome") == outcome))

    op_figures = (ops.groupBy("app", period_start(F.col("started_ts"), hour).alias("period_start"))
                  .agg(count_of("snapshot", "COMPLETED").alias("snapshots_completed"),
                       count_of("snapshot", "FAILED").alias("snapshots_failed"),
                       count_of("checkpoint", "COMPLETED").alias("checkpoints_completed"),
                       count_of("checkpoint", "FAILED").alias("checkpoints_failed"),
                       F.max(F.when(F.col("kind") == "snapshot", F.col("duration_ms")))
                       .alias("max_snapshot_ms"),
                       F.max(F.when(F.col("kind") == "checkpoint", F.col("duration_ms")))
                       .alias("max_checkpoint_ms")))
    records = record_counts_frame(read_table(spark, base_dir, "metric_points"), hour).select(
        "app", "period_start", F.col("sent").alias("records_in"),
        F.col("received").alias("records_out"))
    keys = ["app", "period_start"]
    joined = status.join(op_figures, keys, "full_outer").join(records, keys, "full_outer")
    zero = ["snapshots_completed", "snapshots_failed", "checkpoints_completed",
            "checkpoints_failed"]
    return joined.select(
        "app", "period_start", "up_s", "down_s",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in zero],
        "max_snapshot_ms", "max_checkpoint_ms", "records_in", "records_out")


def write_dashboard(dashboard: DataFrame, path: str) -> None:
    """Write the hourly dashboard table partitioned by day; a rerun overwrites it."""
    (dashboard.withColumn("day", utc_date(F.col("period_start")))
     .write.mode("overwrite").partitionBy("day").parquet(path))


def fleet_daily_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily per-application summary: records, snapshots, failures, uptime and alarms."""
    from keeptally.plans.snapshots import snapshot_audit
    from keeptally.plans.users import valid_records

    keys = ["app", "day"]
    records = (valid_records(read_table(spark, base_dir, "user_records"))
               .groupBy("app", utc_date(F.col("ingest_ts")).alias("day"))
               .agg(F.count(F.lit(1)).alias("valid_records")))
    audit = snapshot_audit(spark, base_dir)
    snaps = (audit.groupBy("app", utc_date(F.col("requested_ts")).alias("day"))
             .agg(F.count_if(F.col("outcome") == "CREATED").alias("snapshots_created"),
                  F.count_if(F.col("outcome") != "CREATED").alias("snapshots_missed")))
    fails = (read_table(spark, base_dir, "state_operations")
             .where((F.col("kind") == "checkpoint") & (F.col("outcome") == "FAILED"))
             .groupBy("app", utc_date(F.col("started_ts")).alias("day"))
             .agg(F.count(F.lit(1)).alias("failed_checkpoints")))
    status = (up_down_per_period(read_table(spark, base_dir, "app_status"), DAY_US)
              .select("app", utc_date(F.col("period_start")).alias("day"),
                      (F.col("up_us") / 1e6).alias("up_s"), (F.col("down_us") / 1e6).alias("down_s")))
    alarms = (notifications_frame(all_alarms(spark, base_dir), audit)
              .where(F.col("topic").startswith("alarm:"))
              .groupBy("app", utc_date(F.col("ts")).alias("day"))
              .agg(F.count(F.lit(1)).alias("alarms_raised")))
    joined = reduce(lambda a, b: a.join(b, keys, "full_outer"),
                    [records, snaps, fails, status, alarms])
    owners = read_table(spark, base_dir, "applications").select("app", "owner")
    counts = ["valid_records", "snapshots_created", "snapshots_missed", "failed_checkpoints"]
    return joined.join(owners, "app", "left").select(
        "app", "day", "owner",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        F.coalesce("up_s", F.lit(0.0)).alias("up_s"), F.coalesce("down_s", F.lit(0.0)).alias("down_s"),
        F.coalesce("alarms_raised", F.lit(0)).cast("bigint").alias("alarms_raised"))


# --- operation trends -------------------------------------------------------------------

def checkpoint_failure_streaks(spark: SparkSession, base_dir: str,
                               bucket: str = "1 day") -> DataFrame:
    """Runs of two or more consecutive failed checkpoints per application.

    A failed attempt belongs to the streak that follows the app's latest
    attempt that did not fail, found by a bucketed as-of lookup in (started_ts,
    op_id) order; grouping failures by that attempt gives the streaks without
    putting an application's whole history in one task.
    """
    ckpt = (read_table(spark, base_dir, "state_operations").where(F.col("kind") == "checkpoint")
            .select("op_id", "app", "started_ts", "outcome"))
    failed = ckpt.where(F.col("outcome") == "FAILED")
    others = ckpt.where(F.col("outcome") != "FAILED")
    after = asof_lookup(
        failed, others, ["app"], F.col("started_ts"), F.col("started_ts"),
        {"op_id": F.col("op_id")}, "_last_ok", direction="backward", strict=True, bucket=bucket,
        then_by=([F.col("op_id")], [F.col("op_id")]))
    streaks = (after.groupBy("app", F.col("_last_ok.op_id").alias("_after"))
               .agg(F.min(F.struct("started_ts", "op_id")).alias("first"),
                    F.max("started_ts").alias("last_ts"), F.count(F.lit(1)).alias("failures")))
    return (streaks.where(F.col("failures") >= 2)
            .select("app", F.col("first.op_id").alias("first_op_id"),
                    F.col("first.started_ts").alias("first_ts"), "last_ts", "failures"))


def duration_percentiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 durations per app, kind and day.

    ``percentile_approx`` keeps a mergeable sketch per group with rank error
    about ``1 / accuracy``, so no group's durations are ever collected in full.
    """
    ops = read_table(spark, base_dir, "state_operations").where(F.col("duration_ms").isNotNull())
    q = F.percentile_approx("duration_ms", [0.5, 0.95, 0.99], accuracy)
    per = (ops.groupBy("app", "kind", utc_date(F.col("started_ts")).alias("day"))
           .agg(F.count(F.lit(1)).alias("n"), q.alias("q")))
    return per.select("app", "kind", "day", "n", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))


def duration_anomalies(spark: SparkSession, base_dir: str, min_baseline: int = 30,
                       sigmas: float = 3.0) -> DataFrame:
    """Attempts far slower than the same app's and kind's attempts of the previous week.

    The week before each attempt is a bounded lookback, computed per (app,
    kind, week) with the previous week's attempts copied in, so a busy
    application's history is spread over one task per week.
    """
    ops = (read_table(spark, base_dir, "state_operations").where(F.col("duration_ms").isNotNull())
           .select("op_id", "app", "kind", "started_ts", "duration_ms"))
    base = lookback_stats(ops, ["app", "kind"], "started_ts", "duration_ms", "7 days")
    return base.where((F.col("baseline_n") >= min_baseline) &
                      (F.col("duration_ms") > F.col("baseline_mean") + sigmas * F.col("baseline_sd")))


def snapshot_duration_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares growth of durations over time per application and kind."""
    ops = (read_table(spark, base_dir, "state_operations")
           .where((F.col("outcome") == "COMPLETED") & F.col("duration_ms").isNotNull()))
    origin = ops.groupBy("app", "kind").agg(F.min("started_ts").alias("_t0"))
    pts = ops.join(origin, ["app", "kind"]).select(
        "app", "kind",
        ((F.unix_micros("started_ts") - F.unix_micros("_t0")) / F.lit(float(DAY_US))).alias("x"),
        F.col("duration_ms").cast("double").alias("y"))
    fit = pts.groupBy("app", "kind").agg(
        F.count(F.lit(1)).alias("n"), F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"),
        F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("icpt"),
        F.regr_r2("y", "x").alias("r2"))
    defined = (F.col("n") >= 2) & (F.col("vx") > 0)
    return fit.select(
        "app", "kind", "n",
        F.when(defined, F.col("slope")).alias("slope_ms_per_day"),
        F.when(defined, F.col("icpt")).alias("intercept_ms"),
        F.when(defined & (F.col("vy") > 0), F.col("r2")).alias("r2"))


def snapshot_size_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily state size from completed checkpoints and its day-over-day growth."""
    ops = (read_table(spark, base_dir, "state_operations")
           .where((F.col("kind") == "checkpoint") & (F.col("outcome") == "COMPLETED")
                  & F.col("state_bytes").isNotNull()))
    daily = (ops.groupBy("app", utc_date(F.col("started_ts")).alias("day"))
             .agg(F.count(F.lit(1)).alias("completed"), F.max("state_bytes").alias("max_bytes"),
                  F.max(F.struct("started_ts", "op_id", "state_bytes")).alias("_last")))
    w = Window.partitionBy("app").orderBy("day")
    last = F.col("_last.state_bytes")
    return daily.select("app", "day", "completed", "max_bytes", last.alias("last_bytes"),
                        F.try_divide(last, F.lag(last).over(w)).alias("growth"))


# DuckDB statements stating what the monitoring jobs return.
def _bucket_sql(col: str, micros: int) -> str:
    return f"make_timestamp((epoch_us({col}) // {micros}) * {micros})"


_H = 3_600_000_000
_D = 86_400_000_000

OPERATION_STATS_SQL = f"""
SELECT app, kind, {_bucket_sql('started_ts', _D)} AS period_start, count(*) AS attempts,
       count(*) FILTER (WHERE outcome = 'COMPLETED') AS completed,
       count(*) FILTER (WHERE outcome = 'FAILED') AS failed,
       count(*) FILTER (WHERE outcome = 'IN_PROGRESS') AS in_progress,
       avg(duration_ms) AS avg_ms, max(duration_ms) AS max_ms
FROM state_operations GROUP BY 1, 2, 3"""


def _up_down_sql(period: int) -> str:
    return f"""
pts AS (SELECT app, ts, bool_or(upper(trim(status)) = 'RUNNING') AS up
        FROM app_status WHERE status IS NOT NULL GROUP BY app, ts),
iv AS (SELECT app, epoch_us(ts) AS s, epoch_us(lead(ts) OVER (PARTITION BY app ORDER BY ts)) AS e, up
       FROM pts),
pieces AS (SELECT app, up, s, e, unnest(range(s // {period}, (e - 1) // {period} + 1)) AS p
           FROM iv WHERE e IS NOT NULL AND e > s),
up_down AS (
  SELECT app, make_timestamp(p * {period}) AS period_start,
         sum(CASE WHEN up THEN least(e, (p + 1) * {period}) - greatest(s, p * {period}) ELSE 0 END)
           AS up_us,
         sum(CASE WHEN up THEN 0 ELSE least(e, (p + 1) * {period}) - greatest(s, p * {period}) END)
           AS down_us
  FROM pieces GROUP BY app, p)"""


UPTIME_DOWNTIME_SQL = f"WITH {_up_down_sql(_D)} SELECT app, period_start, up_us, down_us FROM up_down"

_METRIC_VALUES_SQL = """
metric_values AS (SELECT app, metric, ts, max(value) AS value, count(*) AS copies,
                         min(received_ts) AS first_received_ts, max(received_ts) AS last_received_ts
                  FROM metric_points GROUP BY app, metric, ts)"""

METRICS_INGEST_SQL = f"WITH {_METRIC_VALUES_SQL} SELECT * FROM metric_values"


def _record_counts_sql(period: int) -> str:
    return f"""
record_counts AS (
  SELECT app, {_bucket_sql('ts', period)} AS period_start,
         sum(value) FILTER (WHERE metric = 'records_in') AS sent,
         sum(value) FILTER (WHERE metric = 'records_out') AS received
  FROM metric_values WHERE metric IN ('records_in', 'records_out') GROUP BY 1, 2)"""


RECORD_COUNTS_SQL = f"""
WITH {_METRIC_VALUES_SQL}, {_record_counts_sql(_D)}
SELECT *, coalesce(sent = received, false) AS matches FROM record_counts"""

_DURATION_ALARMS_SQL = f"""
longest AS (SELECT app, kind, {_bucket_sql('started_ts', _H)} AS period_start,
                   max(duration_ms) AS observed
            FROM state_operations WHERE duration_ms IS NOT NULL GROUP BY 1, 2, 3),
duration_alarms AS (
  SELECT l.app, CASE WHEN kind = 'snapshot' THEN 'snapshot_duration' ELSE 'checkpoint_duration' END
           AS alarm, period_start, observed,
         CAST(CASE WHEN kind = 'snapshot' THEN coalesce(a.snapshot_alarm_ms, 30000) ELSE 30000 END
              AS BIGINT) AS threshold
  FROM longest l LEFT JOIN applications a ON a.app = l.app
  WHERE kind IN ('snapshot', 'checkpoint'))"""

DURATION_ALARMS_SQL = f"""
WITH {_DURATION_ALARMS_SQL}
SELECT *, CASE WHEN observed > threshold THEN 'ALARM' ELSE 'OK' END AS state FROM duration_alarms"""

_FAILED_CHECKPOINT_SQL = f"""
failed_checkpoints AS (
  SELECT app, 'failed_checkpoints' AS alarm, {_bucket_sql('started_ts', _H)} AS period_start,
         count(*) FILTER (WHERE outcome = 'FAILED') AS observed, CAST(0 AS BIGINT) AS threshold
  FROM state_operations WHERE kind = 'checkpoint' GROUP BY 1, 2, 3)"""

FAILED_CHECKPOINT_ALARM_SQL = f"""
WITH {_FAILED_CHECKPOINT_SQL}
SELECT *, CASE WHEN observed > threshold THEN 'ALARM' ELSE 'OK' END AS state
FROM failed_checkpoints"""

_DOWNTIME_SQL = f"""
{_up_down_sql(_H)},
downtime AS (SELECT app, 'downtime' AS alarm, period_start, down_us // 1000000 AS observed,
                    CAST(0 AS BIGINT) AS threshold FROM up_down)"""

DOWNTIME_ALARM_SQL = f"""
WITH {_DOWNTIME_SQL}
SELECT *, CASE WHEN observed > threshold THEN 'ALARM' ELSE 'OK' END AS state FROM downtime"""

METRIC_DOWNTIME_ALARM_SQL = f"""
WITH {_METRIC_VALUES_SQL},
m AS (SELECT app, {_bucket_sql('ts', _H)} AS period_start, max(value) AS v
      FROM metric_values WHERE metric = 'downtime_ms' AND value IS NOT NULL GROUP BY 1, 2)
SELECT app, 'downtime_metric' AS alarm, period_start, CAST(floor(v) AS BIGINT) AS observed,
       CAST(0 AS BIGINT) AS threshold,
       CASE WHEN floor(v) > 0 THEN 'ALARM' ELSE 'OK' END AS state
FROM m"""

ALL_ALARMS_SQL = f"""
{_DURATION_ALARMS_SQL}, {_FAILED_CHECKPOINT_SQL}, {_DOWNTIME_SQL},
all_alarms AS (
  SELECT *, CASE WHEN observed > threshold THEN 'ALARM' ELSE 'OK' END AS state FROM (
    SELECT * FROM duration_alarms UNION ALL SELECT * FROM failed_checkpoints
    UNION ALL SELECT * FROM downtime))"""

ALARM_EVALUATION_SQL = f"WITH {ALL_ALARMS_SQL} SELECT * FROM all_alarms"

ALARM_STATE_HISTORY_SQL = f"""
WITH {ALL_ALARMS_SQL},
marked AS (SELECT *, CASE WHEN lag(state) OVER w IS DISTINCT FROM state THEN 1 ELSE 0 END AS st
           FROM all_alarms WINDOW w AS (PARTITION BY app, alarm ORDER BY period_start)),
runs AS (SELECT *, sum(st) OVER (PARTITION BY app, alarm ORDER BY period_start) AS run_id FROM marked)
SELECT app, alarm, state, min(period_start) AS first_period, max(period_start) AS last_period,
       count(*) AS periods
FROM runs GROUP BY app, alarm, run_id, state"""

STATUS_CHANGES_SQL = """
WITH s AS (SELECT sample_id, app, ts, upper(trim(status)) AS to_status,
                  lag(upper(trim(status))) OVER (PARTITION BY app ORDER BY ts, sample_id) AS from_status,
                  row_number() OVER (PARTITION BY app ORDER BY ts, sample_id) AS r
           FROM app_status WHERE status IS NOT NULL)
SELECT sample_id, app, ts, from_status, to_status FROM s
WHERE r = 1 OR from_status <> to_status"""

MONITORING_DASHBOARD_SQL = f"""
WITH {_up_down_sql(_H)}, {_METRIC_VALUES_SQL}, {_record_counts_sql(_H)},
ops AS (
  SELECT app, {_bucket_sql('started_ts', _H)} AS period_start,
         count(*) FILTER (WHERE kind = 'snapshot' AND outcome = 'COMPLETED') AS snapshots_completed,
         count(*) FILTER (WHERE kind = 'snapshot' AND outcome = 'FAILED') AS snapshots_failed,
         count(*) FILTER (WHERE kind = 'checkpoint' AND outcome = 'COMPLETED')
           AS checkpoints_completed,
         count(*) FILTER (WHERE kind = 'checkpoint' AND outcome = 'FAILED') AS checkpoints_failed,
         max(duration_ms) FILTER (WHERE kind = 'snapshot') AS max_snapshot_ms,
         max(duration_ms) FILTER (WHERE kind = 'checkpoint') AS max_checkpoint_ms
  FROM state_operations GROUP BY 1, 2),
keys AS (SELECT app, period_start FROM up_down UNION SELECT app, period_start FROM ops
         UNION SELECT app, period_start FROM record_counts)
SELECT k.app, k.period_start, u.up_us / 1e6 AS up_s, u.down_us / 1e6 AS down_s,
       coalesce(o.snapshots_completed, 0) AS snapshots_completed,
       coalesce(o.snapshots_failed, 0) AS snapshots_failed,
       coalesce(o.checkpoints_completed, 0) AS checkpoints_completed,
       coalesce(o.checkpoints_failed, 0) AS checkpoints_failed,
       o.max_snapshot_ms, o.max_checkpoint_ms, r.sent AS records_in, r.received AS records_out
FROM keys k LEFT JOIN up_down u USING (app, period_start) LEFT JOIN ops o USING (app, period_start)
LEFT JOIN record_counts r USING (app, period_start)"""

CHECKPOINT_FAILURE_STREAKS_SQL = """
WITH c AS (SELECT *, outcome = 'FAILED' AS f FROM state_operations WHERE kind = 'checkpoint'),
m AS (SELECT *, CASE WHEN lag(f) OVER w IS DISTINCT FROM f THEN 1 ELSE 0 END AS st
      FROM c WINDOW w AS (PARTITION BY app ORDER BY started_ts, op_id)),
r AS (SELECT *, sum(st) OVER (PARTITION BY app ORDER BY started_ts, op_id) AS run_id FROM m)
SELECT app, arg_min(op_id, (started_ts, op_id)) AS first_op_id, min(started_ts) AS first_ts,
       max(started_ts) AS last_ts, count(*) AS failures
FROM r WHERE f GROUP BY app, run_id HAVING count(*) >= 2"""

DURATION_ANOMALIES_SQL = """
WITH o AS (SELECT * FROM state_operations WHERE duration_ms IS NOT NULL),
b AS (
  SELECT op_id, app, kind, started_ts, duration_ms,
         count(*) OVER w AS baseline_n, avg(duration_ms) OVER w AS baseline_mean,
         stddev_pop(duration_ms) OVER w AS baseline_sd
  FROM o WINDOW w AS (PARTITION BY app, kind ORDER BY epoch_us(started_ts)
                      RANGE BETWEEN 604800000000 PRECEDING AND 1 PRECEDING))
SELECT * FROM b WHERE baseline_n >= 30 AND duration_ms > baseline_mean + 3 * baseline_sd"""

SNAPSHOT_SIZE_TREND_SQL = """
WITH c AS (SELECT * FROM state_operations
           WHERE kind = 'checkpoint' AND outcome = 'COMPLETED' AND state_bytes IS NOT NULL),
d AS (SELECT app, CAST(timezone('UTC', started_ts) AS DATE) AS day, count(*) AS completed,
             max(state_bytes) AS max_bytes, arg_max(state_bytes, (started_ts, op_id)) AS last_bytes
      FROM c GROUP BY 1, 2)
SELECT *, last_bytes / lag(last_bytes) OVER (PARTITION BY app ORDER BY day) AS growth FROM d"""

SNAPSHOT_DURATION_TREND_SQL = """
WITH c AS (SELECT app, kind, started_ts, CAST(duration_ms AS DOUBLE) AS y FROM state_operations
           WHERE outcome = 'COMPLETED' AND duration_ms IS NOT NULL),
x AS (SELECT app, kind, y,
             (epoch_us(started_ts) - min(epoch_us(started_ts)) OVER (PARTITION BY app, kind))
               / 86400000000.0 AS x FROM c),
f AS (SELECT app, kind, count(*) AS n, var_pop(x) AS vx, var_pop(y) AS vy,
             regr_slope(y, x) AS slope, regr_intercept(y, x) AS icpt, regr_r2(y, x) AS r2
      FROM x GROUP BY 1, 2)
SELECT app, kind, n,
       CASE WHEN n >= 2 AND vx > 0 THEN slope END AS slope_ms_per_day,
       CASE WHEN n >= 2 AND vx > 0 THEN icpt END AS intercept_ms,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN r2 END AS r2
FROM f"""


def _audit_sql() -> str:
    from keeptally.plans.snapshots import AUDIT_SQL

    return AUDIT_SQL


_NOTIFICATIONS_CTE = f"""
entries AS (
  SELECT * FROM (SELECT *, lag(state) OVER (PARTITION BY app, alarm ORDER BY period_start) AS prev
                 FROM all_alarms)
  WHERE state = 'ALARM' AND (prev IS NULL OR prev = 'OK')),
notifications AS (
  SELECT app, period_start AS ts, 'alarm:' || alarm AS topic,
         printf('%s observed %d over threshold %d', alarm, observed, threshold) AS detail
  FROM entries
  UNION ALL
  SELECT app, timezone('UTC', requested_ts), 'snapshot:' || lower(outcome),
         printf('request %d snapshot %s (%s)', request_id, coalesce(snapshot_name, '-'), cause)
  FROM audit WHERE outcome <> 'FORCE_STOPPED')"""

NOTIFICATIONS_SQL = f"""
WITH {ALL_ALARMS_SQL}, {_audit_sql()}, {_NOTIFICATIONS_CTE}
SELECT * FROM notifications"""


def _fleet_sql() -> str:
    from keeptally.plans.users import FIRST_DELIVERIES_SQL

    return f"""
WITH {FIRST_DELIVERIES_SQL}, {ALL_ALARMS_SQL}, {_audit_sql()}, {_NOTIFICATIONS_CTE},
{_up_down_sql(_D)[len(chr(10)):].replace('pts AS', 'day_pts AS').replace('FROM pts', 'FROM day_pts')
 .replace('iv AS', 'day_iv AS').replace('FROM iv', 'FROM day_iv')
 .replace('pieces AS', 'day_pieces AS').replace('FROM pieces', 'FROM day_pieces')
 .replace('up_down AS', 'day_up_down AS')},
recs AS (SELECT app, CAST(timezone('UTC', ingest_ts) AS DATE) AS day, count(*) AS valid_records
         FROM valid_records GROUP BY 1, 2),
snaps AS (SELECT app, CAST(timezone('UTC', requested_ts) AS DATE) AS day,
                 count(*) FILTER (WHERE outcome = 'CREATED') AS snapshots_created,
                 count(*) FILTER (WHERE outcome <> 'CREATED') AS snapshots_missed
          FROM audit GROUP BY 1, 2),
fails AS (SELECT app, CAST(timezone('UTC', started_ts) AS DATE) AS day, count(*) AS failed_checkpoints
          FROM state_operations WHERE kind = 'checkpoint' AND outcome = 'FAILED' GROUP BY 1, 2),
status AS (SELECT app, CAST(period_start AS DATE) AS day, up_us / 1e6 AS up_s, down_us / 1e6 AS down_s
           FROM day_up_down),
alarms AS (SELECT app, CAST(ts AS DATE) AS day, count(*) AS alarms_raised FROM notifications
           WHERE starts_with(topic, 'alarm:') GROUP BY 1, 2),
keys AS (SELECT app, day FROM recs UNION SELECT app, day FROM snaps UNION SELECT app, day FROM fails
         UNION SELECT app, day FROM status UNION SELECT app, day FROM alarms)
SELECT k.app, k.day, a.owner, coalesce(valid_records, 0) AS valid_records,
       coalesce(snapshots_created, 0) AS snapshots_created,
       coalesce(snapshots_missed, 0) AS snapshots_missed,
       coalesce(failed_checkpoints, 0) AS failed_checkpoints,
       coalesce(up_s, 0.0) AS up_s, coalesce(down_s, 0.0) AS down_s,
       coalesce(alarms_raised, 0) AS alarms_raised
FROM keys k LEFT JOIN recs USING (app, day) LEFT JOIN snaps USING (app, day)
LEFT JOIN fails USING (app, day) LEFT JOIN status USING (app, day) LEFT JOIN alarms USING (app, day)
LEFT JOIN applications a ON a.app = k.app"""


FLEET_DAILY_REPORT_SQL = _fleet_sql()


def _reconciliation_sql() -> str:
    from keeptally.plans.users import FIRST_DELIVERIES_SQL

    return f"""
WITH {FIRST_DELIVERIES_SQL}, {_METRIC_VALUES_SQL},
rep AS (SELECT app, {_bucket_sql('ts', _H)} AS period_start, sum(value) AS reported
        FROM metric_values WHERE metric = 'records_in' GROUP BY 1, 2),
cnt AS (SELECT app, {_bucket_sql('ingest_ts', _H)} AS period_start, count(*) AS counted
        FROM valid_records GROUP BY 1, 2)
SELECT coalesce(r.app, c.app) AS app, coalesce(r.period_start, c.period_start) AS period_start,
       r.reported, coalesce(c.counted, 0) AS counted, r.reported - coalesce(c.counted, 0) AS difference
FROM rep r FULL OUTER JOIN cnt c ON r.app = c.app AND r.period_start = c.period_start"""


SENT_RECEIVED_RECONCILIATION_SQL = _reconciliation_sql()
