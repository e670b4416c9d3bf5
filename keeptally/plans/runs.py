"""Application runs: restore decisions, what each run did, and how runs end.

Each ``app_runs`` row is one start of an application. Its window is
``[started_ts, stopped_ts)``, open-ended while it runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keeptally.functions.periods import period_index, seconds_between
from keeptally.operators.asof import asof_lookup
from keeptally.operators.intervals import events_in_windows
from keeptally.session import materialize, stored
from keeptally.sources.tables import read_table


def in_window(ts, start="started_ts", stop="stopped_ts"):
    """``ts`` within ``[start, stop)``; an open window has no end."""
    return (ts >= F.col(start)) & (F.col(stop).isNull() | (ts < F.col(stop)))


# Bucket width of lookups into record-level tables: one bucket of the busiest
# application must fit a task, and buckets must be far fewer than records.
RECORD_BUCKET = "1 hour"


def first_records(runs: DataFrame, records: DataFrame, bucket: str = RECORD_BUCKET) -> DataFrame:
    """``(run_id, first)``: time ``ts`` and ``record_id`` of the first record since each run's start.

    It lies in the first time bucket whose last record is not before the start. Only the records of
    such buckets are compared with starts.
    """
    numbered = records.withColumn("_b", period_index(F.col("ingest_ts"), bucket))
    buckets = numbered.groupBy("app", "_b").agg(F.max("ingest_ts").alias("last_ts"))
    found = asof_lookup(runs.select("run_id", "app", "started_ts"), buckets, ["app"],
                        F.col("started_ts"), F.col("last_ts"), {"_b": F.col("_b")}, "_bucket",
                        direction="forward")
    since = numbered.join(found.select("run_id", "app", "started_ts", "_bucket._b"), ["app", "_b"])
    return (since.where(F.col("ingest_ts") >= F.col("started_ts")).groupBy("run_id")
            .agg(F.min(F.struct(F.col("ingest_ts").alias("ts"), "record_id")).alias("first")))


def restore_report_frame(runs: DataFrame, points: DataFrame, records: DataFrame) -> DataFrame:
    """Whether each run restored state, its first record, and the total it reported.

    ``records`` holds the valid records. The restored total is that of the chosen
    snapshot's state, from counts per time bucket. Neither it nor the first record
    takes a numbering of all records or compares a run with all records of its app.
    """
    from keeptally.plans.snapshots import state_at_cuts

    first = runs.select("run_id", "app", "started_ts", "stopped_ts").join(
        first_records(runs, records), "run_id", "left")
    first_id = F.when(in_window(F.col("first.ts")), F.col("first.record_id"))
    cuts = (points.where(F.col("status") == "restored")
            .select("snapshot_name", "app", "cut_ts").distinct())
    totals = (state_at_cuts(cuts, records, RECORD_BUCKET).groupBy("snapshot_name")
              .agg(F.max("total_users").alias("_total")))
    decided = (first.select("run_id", "app", first_id.alias("first_record_id"))
               .join(points.select("run_id", "status", "snapshot_name"), "run_id")
               .join(totals, "snapshot_name", "left"))
    restored = F.col("status") == "restored"
    total = F.when(restored & F.col("first_record_id").isNotNull(),
                   F.coalesce(F.col("_total"), F.lit(0)))
    return decided.select("run_id", "app", restored.alias("restored"), "first_record_id",
                          total.cast("bigint").alias("restored_total"))


def restore_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per start: restored or not, and the total reported when the first record arrived."""
    from keeptally.plans.snapshots import restore_point

    return _restore_report(spark, base_dir, restore_point(spark, base_dir))


def _restore_report(spark: SparkSession, base_dir: str, points: DataFrame) -> DataFrame:
    """The report over the landed tables, with first deliveries looked for only once."""
    from keeptally.plans.users import valid_records

    with stored(valid_records(read_table(spark, base_dir, "user_records"))) as records:
        return materialize(restore_report_frame(read_table(spark, base_dir, "app_runs"), points, records))


def parent_runs(runs: DataFrame, points: DataFrame) -> DataFrame:
    """``(run_id, app, parent_run_id)``: the run in which each run's restored snapshot was cut."""
    restored = points.where(F.col("status") == "restored").select("run_id", "cut_ts")
    # Reused by several lookups below: cut its lineage once instead of replanning it.
    cuts = materialize(runs.select("run_id", "app").join(restored, "run_id"))
    # The run during which the snapshot was cut (the latest started, if several) ...
    windows = runs.select(F.col("run_id").alias("cand_id"), "app", "started_ts", "stopped_ts")
    inside = events_in_windows(cuts.withColumnRenamed("run_id", "child_id"), windows, ["app"],
                               "cut_ts", "started_ts", "stopped_ts", ["cand_id", "started_ts"])
    during = inside.groupBy("child_id").agg(
        F.max(F.struct("started_ts", "cand_id")).getField("cand_id").alias("_during"))
    # ... else the latest run started before the cut.
    before = asof_lookup(
        cuts, windows, ["app"], F.col("cut_ts"), F.col("started_ts"),
        {"run_id": F.col("cand_id")}, "_before", direction="backward", strict=True,
        tiebreak=[F.col("cand_id")])
    parents = (before.join(during, before["run_id"] == during["child_id"], "left")
               .select("run_id", F.coalesce(F.col("_during"), F.col("_before.run_id"))
                       .alias("parent_run_id")))
    return materialize(runs.select("run_id", "app").join(parents, "run_id", "left"))


def state_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run's parent run (where its restored snapshot was cut) and its root and depth."""
    from keeptally.plans.snapshots import restore_point

    nodes = parent_runs(read_table(spark, base_dir, "app_runs"), restore_point(spark, base_dir))
    edges = nodes.withColumn("steps", F.array(F.lit(1).cast("bigint")))
    roots = sums_to_root(edges, "steps").withColumn("depth", F.col("steps")[0].cast("int"))
    return nodes.join(roots, "run_id").select("run_id", "app", "parent_run_id", "root_run_id",
                                              "depth")


def sums_to_root(edges: DataFrame, value: str, max_rounds: int = 64) -> DataFrame:
    """``(run_id, root_run_id, value)`` of a forest given ``(run_id, parent_run_id, value)``.

    ``value`` is an array of whole numbers that belongs to the step from a run to its parent; the
    result adds it up entry by entry along the whole way to the root, whose own doesn't count.

    Each round replaces a run's pointer by its pointer's pointer and adds the sums of both ways, so
    a chain of length d resolves in about log2(d) rounds of one small join each. Each round's
    result is checkpointed to the shared folder so the plan does not grow with the chain.
    """
    none = F.transform(value, lambda _: F.lit(0).cast("bigint"))
    state = materialize(edges.select(
        "run_id", F.coalesce("parent_run_id", "run_id").alias("ptr"),
        F.when(F.col("parent_run_id").isNull(), none).otherwise(F.col(value)).alias(value)))
    for _ in range(max_rounds):
        nxt = state.alias("a").join(state.alias("b"), F.col("a.ptr") == F.col("b.run_id"), "left")
        both = F.zip_with(f"a.{value}", f"b.{value}", lambda x, y: x + F.coalesce(y, F.lit(0)))
        moved = materialize(nxt.select(
            F.col("a.run_id").alias("run_id"),
            F.coalesce(F.col("b.ptr"), F.col("a.ptr")).alias("ptr"),
            F.when(F.col("b.run_id").isNull(), F.col(f"a.{value}")).otherwise(both).alias(value),
            (F.coalesce(F.col("b.ptr"), F.col("a.ptr")) != F.col("a.ptr")).alias("_changed")))
        state = moved.drop("_changed")
        if moved.where("_changed").limit(1).count() == 0:
            break
    else:
        raise RuntimeError("ancestor chains did not resolve; is there a cycle?")
    return state.select("run_id", F.col("ptr").alias("root_run_id"), value)


def run_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per run: length, end, restore status, records counted, snapshots, failures."""
    from keeptally.plans.snapshots import restore_point, snapshot_catalog
    from keeptally.plans.users import valid_records

    runs = read_table(spark, base_dir, "app_runs")
    windows = runs.select("run_id", "app", "started_ts", "stopped_ts")
    records = valid_records(read_table(spark, base_dir, "user_records")).select(
        "app", F.col("ingest_ts").alias("ts"))
    snaps = snapshot_catalog(spark, base_dir).select("app", F.col("cut_ts").alias("ts"))
    fails = (read_table(spark, base_dir, "state_operations")
             .where((F.col("kind") == "checkpoint") & (F.col("outcome") == "FAILED"))
             .select("app", F.col("started_ts").alias("ts")))
    counts = count_in_windows(windows, {"valid_records": (records, "10 minutes"),
                                        "snapshots_created": (snaps, "1 day"),
                                        "failed_checkpoints": (fails, "1 day")})
    status = restore_point(spark, base_dir).select("run_id", F.col("status").alias("restore_status"))
    return (runs.join(counts, "run_id").join(status, "run_id")
            .select("run_id", "app", "started_ts",
                    seconds_between(F.col("stopped_ts"), F.col("started_ts")).alias("duration_s"),
                    "stop_kind", "restore_mode", "restore_status", "valid_records",
                    "snapshots_created", "failed_checkpoints"))


def count_in_windows(windows: DataFrame, events: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per window (``run_id, app, started_ts, stopped_ts``), events of its app inside it.

    ``events`` maps an output column to the events and the time bucket they are
    joined on: fine for record-level events, coarse for sparse ones.
    """
    out = windows.select("run_id")
    for name, (ev, bucket) in events.items():
        inside = events_in_windows(ev.select("app", "ts"), windows, ["app"], "ts", "started_ts",
                                   "stopped_ts", ["run_id"], bucket=bucket)
        per = inside.groupBy("run_id").agg(F.count(F.lit(1)).alias(name))
        out = out.join(per, "run_id", "left").withColumn(
            name, F.coalesce(F.col(name), F.lit(0)).cast("bigint"))
    return out


def run_reliability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per app: runs, failures, force stops, time up and mean time between failures."""
    runs = read_table(spark, base_dir, "app_runs")
    up = seconds_between(F.col("stopped_ts"), F.col("started_ts"))
    agg = runs.groupBy("app").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("stop_kind") == "failure").alias("failures"),
        F.count_if(F.col("stop_kind") == "force_stop").alias("force_stops"),
        F.count_if(F.col("stopped_ts").isNull()).alias("still_running"),
        F.coalesce(F.sum(up), F.lit(0.0)).alias("up_s"))
    return agg.withColumn("mtbf_s", F.when(F.col("failures") > 0,
                                           F.col("up_s") / F.col("failures")))


def app_config_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Configuration problems per application, and applications without configuration."""
    apps = read_table(spark, base_dir, "applications")
    checks = [
        ("retain_out_of_range", ~F.col("retain_snapshots").between(1, 1000)),
        ("schedule_invalid", F.col("snapshot_every_min") < 1),
        ("alarm_invalid", F.col("snapshot_alarm_ms") < 1),
        ("pause_invalid", F.col("pause_ms") < 1),
        ("generate_invalid", F.col("generate_s") < 0),
        ("owner_missing", F.col("owner").isNull() | ~F.col("owner").rlike(r"\S")),
    ]
    problems = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                        lambda x: x.isNotNull())
    configured = apps.select("app", F.explode(problems).alias("problem"))
    seen = (read_table(spark, base_dir, "app_runs").select("app")
            .union(read_table(spark, base_dir, "user_records").select("app")).distinct())
    missing = seen.join(apps.select("app"), "app", "left_anti").select(
        "app", F.lit("unconfigured").alias("problem"))
    return configured.unionByName(missing)


def restart_and_verify(spark: SparkSession, base_dir: str,
                       start_grace: str = "5 minutes") -> DataFrame:
    """Each start's restore decision and restored total against what the app logged."""
    from keeptally.functions.periods import period_micros
    from keeptally.plans.logs import lines_of_kinds
    from keeptally.plans.snapshots import restore_point

    runs = read_table(spark, base_dir, "app_runs")
    points = restore_point(spark, base_dir)
    report = _restore_report(spark, base_dir, points)
    starts = lines_of_kinds(spark, base_dir, "cold_start", "restored_start")
    found = asof_lookup(
        runs.select("run_id", "app", "started_ts"), starts, ["app"], F.col("started_ts"),
        F.col("ts"), {"line_id": F.col("line_id"), "kind": F.col("kind")}, "_line",
        direction="forward", tiebreak=[F.col("line_id")])
    limit = F.timestamp_micros(F.unix_micros("started_ts") + F.lit(period_micros(start_grace)))
    ok = F.col("_line").isNotNull() & (F.col("_line.ts") <= limit)
    logged = found.select("run_id", "app", "started_ts",
                          F.when(ok, F.col("_line.line_id")).alias("log_line_id"),
                          F.when(ok, F.col("_line.kind") == "restored_start").alias("logged_restored"))
    return (logged.join(points.select("run_id", "status", "snapshot_name"), "run_id")
            .join(report.select("run_id", "restored_total"), "run_id")
            .select("run_id", "app", "started_ts", "status", "snapshot_name", "restored_total",
                    "log_line_id", "logged_restored",
                    (F.col("logged_restored") == (F.col("status") == "restored")).alias("agrees")))


def _runs_sql(body: str) -> str:
    from keeptally.plans.snapshots import RESTORE_POINT_CTE_SQL
    from keeptally.plans.users import FIRST_DELIVERIES_SQL

    return f"WITH {FIRST_DELIVERIES_SQL}, {RESTORE_POINT_CTE_SQL}, {body}"


_RESTORE_REPORT_CTE = """
first_records AS (
  SELECT r.run_id, arg_min(v.record_id, (v.ingest_ts, v.record_id)) AS first_record_id
  FROM app_runs r JOIN valid_records v ON v.app = r.app AND v.ingest_ts >= r.started_ts
   AND (r.stopped_ts IS NULL OR v.ingest_ts < r.stopped_ts) GROUP BY r.run_id),
snap_totals AS (
  SELECT c.snapshot_name, count(*) AS total FROM catalog c
  JOIN valid_records v ON v.app = c.app AND v.ingest_ts <= c.cut_ts GROUP BY 1),
restore_report AS (
  SELECT p.run_id, p.app, p.status = 'restored' AS restored, f.first_record_id,
         CASE WHEN p.status = 'restored' AND f.first_record_id IS NOT NULL
              THEN coalesce(t.total, 0) END AS restored_total
  FROM restore_point p LEFT JOIN first_records f USING (run_id)
  LEFT JOIN snap_totals t ON t.snapshot_name = p.snapshot_name)"""

RESTORE_REPORT_SQL = _runs_sql(_RESTORE_REPORT_CTE + "\nSELECT * FROM restore_report")

STATE_LINEAGE_SQL = "WITH RECURSIVE" + _runs_sql("""
parents AS (
  SELECT r.run_id, r.app, coalesce(
    (SELECT arg_max(q.run_id, (q.started_ts, q.run_id)) FROM app_runs q
     WHERE q.app = r.app AND q.started_ts <= p.cut_ts
       AND (q.stopped_ts IS NULL OR p.cut_ts < q.stopped_ts)),
    (SELECT arg_max(q.run_id, (q.started_ts, q.run_id)) FROM app_runs q
     WHERE q.app = r.app AND q.started_ts < p.cut_ts)) AS parent_run_id
  FROM app_runs r LEFT JOIN restore_point p ON p.run_id = r.run_id AND p.status = 'restored'),
chain AS (
  SELECT run_id, run_id AS cur, 0 AS depth FROM parents
  UNION ALL
  SELECT c.run_id, p.parent_run_id, c.depth + 1 FROM chain c JOIN parents p ON p.run_id = c.cur
  WHERE p.parent_run_id IS NOT NULL)
SELECT pr.run_id, pr.app, pr.parent_run_id, arg_max(c.cur, c.depth) AS root_run_id,
       CAST(max(c.depth) AS INTEGER) AS depth
FROM parents pr JOIN chain c USING (run_id) GROUP BY ALL""")[len("WITH"):]

RUN_HISTORY_SQL = _runs_sql("""
counts AS (
  SELECT r.run_id,
    (SELECT count(*) FROM valid_records v WHERE v.app = r.app AND v.ingest_ts >= r.started_ts
       AND (r.stopped_ts IS NULL OR v.ingest_ts < r.stopped_ts)) AS valid_records,
    (SELECT count(*) FROM catalog c WHERE c.app = r.app AND c.cut_ts >= r.started_ts
       AND (r.stopped_ts IS NULL OR c.cut_ts < r.stopped_ts)) AS snapshots_created,
    (SELECT count(*) FROM state_operations o WHERE o.app = r.app AND o.kind = 'checkpoint'
       AND o.outcome = 'FAILED' AND o.started_ts >= r.started_ts
       AND (r.stopped_ts IS NULL OR o.started_ts < r.stopped_ts)) AS failed_checkpoints
  FROM app_runs r)
SELECT r.run_id, r.app, r.started_ts, (epoch_us(r.stopped_ts) - epoch_us(r.started_ts)) / 1e6
         AS duration_s, r.stop_kind, r.restore_mode, p.status AS restore_status,
       c.valid_records, c.snapshots_created, c.failed_checkpoints
FROM app_runs r JOIN counts c USING (run_id) JOIN restore_point p USING (run_id)""")

RUN_RELIABILITY_SQL = """
SELECT app, count(*) AS runs, count(*) FILTER (WHERE stop_kind = 'failure') AS failures,
       count(*) FILTER (WHERE stop_kind = 'force_stop') AS force_stops,
       count(*) FILTER (WHERE stopped_ts IS NULL) AS still_running,
       coalesce(sum((epoch_us(stopped_ts) - epoch_us(started_ts)) / 1e6), 0) AS up_s,
       CASE WHEN count(*) FILTER (WHERE stop_kind = 'failure') > 0
            THEN coalesce(sum((epoch_us(stopped_ts) - epoch_us(started_ts)) / 1e6), 0)
                 / count(*) FILTER (WHERE stop_kind = 'failure') END AS mtbf_s
FROM app_runs GROUP BY app"""

APP_CONFIG_VALIDATION_SQL = """
SELECT app, 'retain_out_of_range' AS problem FROM applications
  WHERE retain_snapshots NOT BETWEEN 1 AND 1000
UNION ALL SELECT app, 'schedule_invalid' FROM applications WHERE snapshot_every_min < 1
UNION ALL SELECT app, 'alarm_invalid' FROM applications WHERE snapshot_alarm_ms < 1
UNION ALL SELECT app, 'pause_invalid' FROM applications WHERE pause_ms < 1
UNION ALL SELECT app, 'generate_invalid' FROM applications WHERE generate_s < 0
UNION ALL SELECT app, 'owner_missing' FROM applications WHERE owner IS NULL OR trim(owner) = ''
UNION ALL SELECT DISTINCT app, 'unconfigured' FROM (SELECT app FROM app_runs UNION SELECT app FROM user_records)
  WHERE app NOT IN (SELECT app FROM applications)"""


def _restart_sql() -> str:
    from keeptally.plans.logs import _KEPT_LINES_SQL, _parsed_logs_sql

    return _runs_sql(_RESTORE_REPORT_CTE + f""", {_KEPT_LINES_SQL}, {_parsed_logs_sql('kept_lines')},
starts AS (SELECT * FROM parsed_logs WHERE parsed AND kind IN ('cold_start', 'restored_start')),
first_line AS (
  SELECT r.run_id, arg_min(s.line_id, (s.ts, s.line_id)) AS log_line_id,
         arg_min(s.kind, (s.ts, s.line_id)) = 'restored_start' AS logged_restored
  FROM app_runs r JOIN starts s ON s.app = r.app AND s.ts >= timezone('UTC', r.started_ts)
   AND s.ts <= timezone('UTC', r.started_ts) + INTERVAL 5 MINUTE
  GROUP BY r.run_id)
SELECT r.run_id, r.app, r.started_ts, p.status, p.snapshot_name, rr.restored_total,
       f.log_line_id, f.logged_restored, f.logged_restored = (p.status = 'restored') AS agrees
FROM app_runs r JOIN restore_point p USING (run_id) JOIN restore_report rr USING (run_id)
LEFT JOIN first_line f USING (run_id)""")


RESTART_AND_VERIFY_SQL = _restart_sql()
