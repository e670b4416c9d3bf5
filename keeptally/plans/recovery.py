"""Can the applications come back? Checks of snapshots, checkpoints and what a failure costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keeptally.functions.periods import seconds_between
from keeptally.operators.asof import asof_lookup
from keeptally.plans.lifecycle import AGES, counts_at
from keeptally.plans.logs import lines_of_kinds
from keeptally.plans.runs import RECORD_BUCKET
from keeptally.plans.snapshots import (audit_frame, retention_frame, snapshot_audit, snapshot_catalog,
                                       snapshot_state_frame)
from keeptally.plans.users import valid_records
from keeptally.session import materialize, new_work_dir
from keeptally.sources.tables import read_table


# --- restore drill ----------------------------------------------------------------------

def restore_drill_frame(retention: DataFrame, state: DataFrame, records: DataFrame) -> DataFrame:
    """Resume from every retained snapshot and compare with the counts of an unbroken run.

    ``state`` is the stored state, as ``snapshot_state`` returns it; ``records`` holds the valid
    records. Counting on from a snapshot shifts all later counts of an age by the same number: what
    is stored for it less what had arrived by the cut. So one pass over the records, which counts
    them at the cuts and at the end, settles all snapshots together.

    Stored rows are taken as they are. Counts for ages that don't exist, several or missing counts
    of an age, and totals that contradict each other make a snapshot unusable.
    """
    kept = retention.where("retained").select("snapshot_name", "app", "cut_ts")
    arrived = counts_at(kept.select(F.col("snapshot_name").alias("id"), "app", F.col("cut_ts").alias("ts")),
                        records)
    ages = F.posexplode("counts").alias("at", "arrived")
    by_age = arrived.select(F.col("id").alias("snapshot_name"), "app", ages).select(
        "snapshot_name", "app", (F.col("at") + 1).alias("age"), "arrived")
    final = records.groupBy("app", "age").agg(F.count("*").alias("final"))
    stored = state.groupBy("snapshot_name", "age").agg(
        F.sum("amount").alias("amount"), F.count_if(F.col("amount").isNull()).alias("unknown"))
    compared = by_age.join(final, ["app", "age"], "left").join(stored, ["snapshot_name", "age"], "left")
    left = F.coalesce("final", F.lit(0)) - F.col("arrived")
    off = F.coalesce("amount", F.lit(0)) - F.col("arrived")
    checked = compared.groupBy("snapshot_name").agg(
        F.sum(left).alias("replayed"), F.sum("arrived").alias("arrived"),
        F.sum(F.when(off != 0, left).otherwise(0)).alias("in_wrong_ages"),
        F.count_if((off != 0) | (F.col("unknown") > 0)).alias("wrong_ages"))
    totals = state.groupBy("snapshot_name").agg(
        F.max("total_users").alias("restored_total"),
        (F.count_if(F.col("total_users").isNull() | F.col("age").isNull() | ~F.col("age").isin(*AGES))
         + F.count_distinct("total_users") - 1).alias("odd_rows"))
    joined = kept.join(checked, "snapshot_name").join(totals, "snapshot_name", "left")
    restored = F.coalesce("restored_total", F.lit(0))
    wrong_total = restored != F.col("arrived")
    differing = F.when(wrong_total, F.col("replayed")).otherwise(F.col("in_wrong_ages"))
    usable = ~wrong_total & (F.col("wrong_ages") == 0) & (F.coalesce("odd_rows", F.lit(0)) == 0)
    return joined.select(
        "snapshot_name", "app", "cut_ts", restored.alias("restored_total"), "replayed",
        (restored + F.col("replayed")).alias("final_total"), differing.alias("differing"),
        usable.alias("usable"))


def snapshot_restore_drill(spark: SparkSession, base_dir: str, state_path: str | None = None) -> DataFrame:
    """Whether every retained snapshot can be resumed from, and what comes out if it is.

    ``state_path`` names the table of stored states. Without it, the states are worked out and
    stored first, and the stored ones are checked.
    """
    records = valid_records(read_table(spark, base_dir, "user_records"))
    catalog = snapshot_catalog(spark, base_dir)
    if state_path is None:
        state_path = new_work_dir(spark, "snapshot-state")
        snapshot_state_frame(catalog, records).write.parquet(state_path)
    retention = retention_frame(catalog, read_table(spark, base_dir, "applications"))
    return restore_drill_frame(retention, spark.read.parquet(state_path), records)


# --- failures ---------------------------------------------------------------------------

def failure_recovery_frame(runs: DataFrame, ops: DataFrame, records: DataFrame) -> DataFrame:
    """For each failed run: its recovery checkpoint, the records to count again, and the time down.

    Checkpoints may overlap, so the last one to end need not be the last one that started. The
    recovery checkpoint is the latest started of all that had ended when the run failed.
    """
    failed = runs.where((F.col("stop_kind") == "failure") & F.col("stopped_ts").isNotNull()).select(
        "run_id", "app", "started_ts", F.col("stopped_ts").alias("failed_ts"))
    done = ops.where((F.col("kind") == "checkpoint") & (F.col("outcome") == "COMPLETED")
                     & F.col("duration_ms").isNotNull())
    ended = F.timestamp_micros(F.unix_micros("started_ts") + F.col("duration_ms") * 1000)
    found = asof_lookup(failed, done, ["app"], F.col("failed_ts"), ended,
                        {"started_ts": F.col("started_ts"), "op_id": F.col("op_id")}, "_last",
                        first_by=[F.col("started_ts"), F.col("op_id")])
    own = F.col("_last.started_ts") >= F.col("started_ts")
    found = found.select("run_id", "app", "started_ts", "failed_ts",
                         F.when(own, F.col("_last.op_id")).alias("checkpoint_id"),
                         F.when(own, F.col("_last.started_ts")).alias("held_ts"))

    before = lambda ts: F.timestamp_micros(F.unix_micros(ts) - 1)
    held = F.coalesce("held_ts", before("started_ts"))
    name = lambda kind: F.concat_ws(":", F.lit(kind), "run_id")
    found = materialize(found)
    moments = found.select("app", F.explode(F.array(
        F.struct(name("held").alias("id"), held.alias("ts")),
        F.struct(name("failed").alias("id"), F.greatest(before("failed_ts"), held).alias("ts"))))
        .alias("m")).select("m.id", "app", "m.ts")
    total = F.aggregate("counts", F.lit(0).cast("bigint"), lambda s, n: s + n)
    sign = F.when(F.col("id").startswith("failed:"), 1).otherwise(-1)
    recount = (counts_at(moments, records)
               .groupBy(F.substring_index("id", ":", -1).cast("bigint").alias("run_id"))
               .agg(F.sum(sign * total).alias("recount")))

    # The next start is another run's; a run that stopped as it started would find itself.
    starts = runs.groupBy("app", "started_ts").agg(F.count("*").alias("n"))
    later = found
    for column, strict in (("_next", False), ("_after", True)):
        later = asof_lookup(later, starts, ["app"], F.col("failed_ts"), F.col("started_ts"),
                            {"n": F.col("n")}, column, direction="forward", strict=strict)
    itself = (F.col("_next.ts") == F.col("started_ts")) & (F.col("_next.n") == 1)
    resumed = F.when(itself, F.col("_after.ts")).otherwise(F.col("_next.ts"))
    return later.join(recount, "run_id").select(
        "run_id", "app", "failed_ts", "checkpoint_id",
        seconds_between(F.col("failed_ts"), F.col("held_ts")).alias("checkpoint_age_s"), "recount",
        seconds_between(resumed, F.col("failed_ts")).alias("down_s"))


def failure_recovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each failure cost: checkpoint age, records counted again and seconds down."""
    return failure_recovery_frame(read_table(spark, base_dir, "app_runs"),
                                  read_table(spark, base_dir, "state_operations"),
                                  valid_records(read_table(spark, base_dir, "user_records")))


# --- snapshots against the logs -----------------------------------------------------------

def snapshot_log_frame(audit: DataFrame, savepoints: DataFrame, within_s: int = 60) -> DataFrame:
    """Match audited snapshot requests with the savepoints that the applications logged.

    A savepoint line belongs to every request of its application made at most ``within_s`` seconds
    before it. Returned are all requests with their earliest line, and the lines without request.
    """
    near = lambda later, earlier: F.unix_micros(later) - F.unix_micros(earlier) <= within_s * 1_000_000
    asked = asof_lookup(audit, savepoints, ["app"], F.col("requested_ts"), F.col("ts"),
                        {"line_id": F.col("line_id")}, "_line", direction="forward",
                        tiebreak=[F.col("line_id")])
    line = F.when(near(F.col("_line.ts"), F.col("requested_ts")), F.col("_line.line_id"))
    created, logged = F.col("outcome") == "CREATED", F.col("log_line_id").isNotNull()
    requests = asked.withColumn("log_line_id", line).select(
        "request_id", "app", "snapshot_name", "outcome", "log_line_id",
        F.when(created == logged, "agrees").when(created, "not_logged").otherwise("not_created")
        .alias("finding"))
    told = asof_lookup(savepoints.select("line_id", "app", "ts"), audit, ["app"], F.col("ts"),
                       F.col("requested_ts"), {}, "_request")
    alone = told.where(~F.coalesce(near(F.col("ts"), F.col("_request.ts")), F.lit(False)))
    return requests.unionByName(alone.select("app", F.col("line_id").alias("log_line_id"),
                                             F.lit("no_request").alias("finding")),
                                allowMissingColumns=True)


def snapshot_log_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether snapshots are really taken: the audit trail against the logged savepoints."""
    return snapshot_log_frame(snapshot_audit(spark, base_dir),
                              materialize(lines_of_kinds(spark, base_dir, "savepoint")))


# DuckDB statements stating what these jobs return.
def _recovery_sql(body: str) -> str:
    from keeptally.plans.snapshots import AUDIT_SQL
    from keeptally.plans.users import FIRST_DELIVERIES_SQL

    return f"WITH {FIRST_DELIVERIES_SQL}, {AUDIT_SQL}, {body}"


SNAPSHOT_RESTORE_DRILL_SQL = _recovery_sql("""
kept AS (
  SELECT c.snapshot_name, c.app, c.cut_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY app ORDER BY cut_ts DESC, snapshot_name DESC) AS r
    FROM catalog) c JOIN keeps k USING (app) WHERE c.r <= k.keep)
SELECT k.snapshot_name, k.app, k.cut_ts, count(v.record_id) FILTER (v.ingest_ts <= k.cut_ts) AS restored_total,
       count(v.record_id) FILTER (v.ingest_ts > k.cut_ts) AS replayed, count(v.record_id) AS final_total,
       0 AS differing, true AS usable
FROM kept k LEFT JOIN valid_records v USING (app) GROUP BY ALL""")

FAILURE_RECOVERY_SQL = _recovery_sql("""
failed AS (SELECT run_id, app, started_ts, stopped_ts AS failed_ts FROM app_runs
           WHERE stop_kind = 'failure' AND stopped_ts IS NOT NULL),
recovered AS (
  SELECT f.*, max({'s': o.started_ts, 'i': o.op_id}) AS c FROM failed f
  LEFT JOIN state_operations o ON o.app = f.app AND o.kind = 'checkpoint' AND o.outcome = 'COMPLETED'
    AND o.started_ts >= f.started_ts
    AND epoch_us(o.started_ts) + o.duration_ms * 1000 <= epoch_us(f.failed_ts)
  GROUP BY ALL)
SELECT r.run_id, r.app, r.failed_ts, r.c.i AS checkpoint_id,
       (epoch_us(r.failed_ts) - epoch_us(r.c.s)) / 1e6 AS checkpoint_age_s,
       (SELECT count(*) FROM valid_records v WHERE v.app = r.app AND v.ingest_ts < r.failed_ts
          AND CASE WHEN r.c.i IS NULL THEN v.ingest_ts >= r.started_ts ELSE v.ingest_ts > r.c.s END) AS recount,
       (SELECT min(epoch_us(n.started_ts) - epoch_us(r.failed_ts)) / 1e6 FROM app_runs n
        WHERE n.app = r.app AND n.run_id <> r.run_id AND n.started_ts >= r.failed_ts) AS down_s
FROM recovered r""")


def _snapshot_log_sql() -> str:
    from keeptally.plans.logs import _KEPT_LINES_SQL, _parsed_logs_sql

    return _recovery_sql(f"""{_KEPT_LINES_SQL}, {_parsed_logs_sql('kept_lines')},
points AS (SELECT line_id, app, ts FROM parsed_logs WHERE parsed AND kind = 'savepoint'),
pairs AS (SELECT a.request_id, p.line_id, p.ts FROM audit a JOIN points p ON p.app = a.app
           AND p.ts >= timezone('UTC', a.requested_ts)
           AND p.ts <= timezone('UTC', a.requested_ts) + INTERVAL 60 SECOND),
firsts AS (SELECT request_id, arg_min(line_id, (ts, line_id)) AS line_id FROM pairs GROUP BY 1)
SELECT a.request_id, a.app, a.snapshot_name, a.outcome, f.line_id AS log_line_id,
       CASE WHEN (a.outcome = 'CREATED') = (f.line_id IS NOT NULL) THEN 'agrees'
            WHEN a.outcome = 'CREATED' THEN 'not_logged' ELSE 'not_created' END AS finding
FROM audit a LEFT JOIN firsts f USING (request_id)
UNION ALL SELECT NULL, app, NULL, NULL, line_id, 'no_request' FROM points
WHERE line_id NOT IN (SELECT line_id FROM pairs)""")


SNAPSHOT_LOG_CHECK_SQL = _snapshot_log_sql()
