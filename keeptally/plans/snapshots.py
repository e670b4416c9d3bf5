"""Snapshots of the counters' state, kept as ordinary tables.

The scheduler requests snapshots; the audit records what became of each
request; created snapshots form the catalog, each covering the user records
first delivered at or before its cut; retention decides which are kept; a start
restores from the latest kept snapshot, a named one, or none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keeptally.functions.periods import period_index, period_micros
from keeptally.operators.asof import asof_lookup
from keeptally.operators.intervals import status_points
from keeptally.session import materialize
from keeptally.sources.tables import read_table

DEFAULT_KEEP = 10
MAX_KEEP = 1000
DEFAULT_SCHEDULE_MIN = 10


# --- audit ------------------------------------------------------------------------------

def audit_frame(requests: DataFrame, samples: DataFrame, ops: DataFrame) -> DataFrame:
    """One row per request with the outcome the scheduler and runtime produced.

    The first that applies: FORCE_STOPPED, NOT_RUNNING (latest status sample at
    or before the request is not RUNNING, or there is none), DISABLED, FAILED
    (no completed snapshot operation served it), CREATED.
    """
    status = asof_lookup(requests, status_points(samples), ["app"], F.col("requested_ts"),
                         F.col("ts"), {"up": F.col("up")}, "_status", direction="backward")
    completed = (ops.where((F.col("kind") == "snapshot") & (F.col("outcome") == "COMPLETED")
                           & F.col("request_id").isNotNull())
                 .groupBy("request_id").agg(F.lit(True).alias("_completed")))
    joined = status.join(completed, "request_id", "left")
    outcome = (F.when(F.col("cause") == "force_stop", "FORCE_STOPPED")
               .when(~F.coalesce(F.col("_status.up"), F.lit(False)), "NOT_RUNNING")
               .when(F.col("snapshots_enabled") == F.lit(False), "DISABLED")
               .when(F.col("_completed").isNull(), "FAILED")
               .otherwise("CREATED"))
    return joined.select("request_id", "app", "requested_ts", "cause", "snapshot_name",
                         outcome.alias("outcome"))


def snapshot_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit trail of snapshot requests with their outcomes."""
    return materialize(audit_frame(read_table(spark, base_dir, "snapshot_requests"),
                                   read_table(spark, base_dir, "app_status"),
                                   read_table(spark, base_dir, "state_operations")))


def audit_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily request outcomes per application."""
    from keeptally.functions.periods import utc_date

    return (snapshot_audit(spark, base_dir)
            .groupBy("app", utc_date(F.col("requested_ts")).alias("day"), "outcome")
            .agg(F.count(F.lit(1)).alias("requests")))


# --- catalog ----------------------------------------------------------------------------

def catalog_frame(audit: DataFrame, ops: DataFrame) -> DataFrame:
    """One row per created snapshot name: its cut, the request that made it, its size."""
    created = audit.where((F.col("outcome") == "CREATED") & F.col("snapshot_name").isNotNull())
    first = (created.groupBy("snapshot_name")
             .agg(F.min(F.struct("requested_ts", "request_id", "app", "cause")).alias("f")))
    sizes = (ops.where((F.col("kind") == "snapshot") & (F.col("outcome") == "COMPLETED"))
             .groupBy("request_id").agg(F.max("state_bytes").alias("state_bytes")))
    return (first.select("snapshot_name", F.col("f.app").alias("app"),
                         F.col("f.requested_ts").alias("cut_ts"),
                         F.col("f.request_id").alias("request_id"), F.col("f.cause").alias("cause"))
            .join(sizes, "request_id", "left")
            .select("snapshot_name", "app", "cut_ts", "request_id", "cause", "state_bytes"))


def snapshot_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog of created snapshots, each with the cut of input it covers."""
    return materialize(catalog_frame(snapshot_audit(spark, base_dir),
                                     read_table(spark, base_dir, "state_operations")))


# --- state held by snapshots ------------------------------------------------------------

def state_at_cuts(cuts: DataFrame, records: DataFrame, bucket: str = "1 minute") -> DataFrame:
    """Per-age counts of valid records at or before each cut, and their total.

    ``cuts`` has ``snapshot_name, app, cut_ts``; ``records`` holds valid
    records (``app, age, ingest_ts``). Records are counted per ``(app, age,
    time bucket)``; a cut takes the running sum of the buckets before its own
    (one window over that small table, with the cuts sorted in) plus the
    records of its own bucket up to the cut (a join on ``(app, bucket)``, so a
    cut meets only the records of one bucket). No cut is compared with all
    records of its application.
    """
    size = period_micros(bucket)
    recs = records.withColumn("_b", period_index(F.col("ingest_ts"), size))
    per_bucket = recs.groupBy("app", "age", "_b").agg(F.count(F.lit(1)).alias("_n"))
    cut_ages = (cuts.withColumn("age", F.explode(F.sequence(F.lit(1), F.lit(10))))
                .withColumn("_b", period_index(F.col("cut_ts"), size)))
    marks = cut_ages.select("app", "age", "_b", F.lit(0).cast("bigint").alias("_n"),
                            F.lit(0).alias("_tag"), "snapshot_name")
    counted = per_bucket.select("app", "age", "_b", "_n", F.lit(1).alias("_tag"),
                                F.lit(None).cast("string").alias("snapshot_name"))
    w = (Window.partitionBy("app", "age").orderBy("_b", "_tag")
         .rowsBetween(Window.unboundedPreceding, 0))
    before = (marks.unionByName(counted).withColumn("_full", F.sum("_n").over(w))
              .where(F.col("_tag") == 0).select("snapshot_name", "age", "_full"))
    inside = (recs.join(cut_ages.select("snapshot_name", "app", "age", "_b", "cut_ts"),
                        ["app", "age", "_b"])
              .where(F.col("ingest_ts") <= F.col("cut_ts"))
              .groupBy("snapshot_name", "age").agg(F.count(F.lit(1)).alias("_part")))
    amounts = (before.join(inside, ["snapshot_name", "age"], "left")
               .select("snapshot_name", "age",
                       (F.col("_full") + F.coalesce("_part", F.lit(0))).alias("amount"))
               .where(F.col("amount") > 0))
    state = cuts.join(amounts, "snapshot_name")
    return state.withColumn("total_users",
                            F.sum("amount").over(Window.partitionBy("snapshot_name")))


def snapshot_state_frame(catalog: DataFrame, records: DataFrame, bucket: str = "1 minute") -> DataFrame:
    """The state of each catalog snapshot from the valid records (``app, age, ingest_ts``).

    Wider buckets leave fewer counts to sort, but let a record meet more snapshots.
    """
    state = state_at_cuts(catalog.select("snapshot_name", "app", "cut_ts"), records, bucket)
    return state.select("snapshot_name", "app", "cut_ts", "age",
                        F.col("amount").cast("bigint").alias("amount"),
                        F.col("total_users").cast("bigint").alias("total_users"))


def snapshot_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """The counters' state per age held by each created snapshot."""
    from keeptally.plans.users import valid_records

    return snapshot_state_frame(snapshot_catalog(spark, base_dir),
                                valid_records(read_table(spark, base_dir, "user_records")))


def periodic_snapshots(spark: SparkSession, base_dir: str, every: str = "10 minutes") -> DataFrame:
    """Per-age state of each application at every tick of a fixed schedule, idle ticks included."""
    from keeptally.functions.periods import index_start, period_index
    from keeptally.plans.users import valid_records

    recs = valid_records(read_table(spark, base_dir, "user_records"))
    # A record counts from the first tick strictly after its first ingest time.
    ticked = recs.withColumn("tick", period_index(F.col("ingest_ts"), every) + 1)
    counts = ticked.groupBy("app", "age", "tick").agg(F.count(F.lit(1)).alias("n"))
    app_last = ticked.groupBy("app").agg(F.max("tick").alias("last_tick"))
    age_first = counts.groupBy("app", "age").agg(F.min("tick").alias("first_tick"))
    grid = (age_first.join(app_last, "app")
            .select("app", "age", F.explode(F.sequence("first_tick", "last_tick")).alias("tick")))
    w = Window.partitionBy("app", "age").orderBy("tick").rowsBetween(Window.unboundedPreceding, 0)
    filled = (grid.join(counts, ["app", "age", "tick"], "left")
              .withColumn("amount", F.sum(F.coalesce("n", F.lit(0))).over(w)))
    return filled.select("app", index_start(F.col("tick"), every).alias("snapshot_ts"), "age",
                         F.col("amount").cast("bigint").alias("amount"))


# --- retention --------------------------------------------------------------------------

def keep_counts(catalog: DataFrame, apps: DataFrame) -> DataFrame:
    """Per catalog app: retain_snapshots forced into 1..1000, 10 without configuration."""
    cfg = apps.select("app", "retain_snapshots")
    return (catalog.select("app").distinct().join(cfg, "app", "left")
            .select("app", F.when(F.col("retain_snapshots").isNull(), DEFAULT_KEEP)
                    .otherwise(F.least(F.greatest(F.col("retain_snapshots"), F.lit(1)),
                                       F.lit(MAX_KEEP))).cast("int").alias("keep")))


def retention_frame(catalog: DataFrame, apps: DataFrame) -> DataFrame:
    w = Window.partitionBy("app").orderBy(F.col("cut_ts").desc(), F.col("snapshot_name").desc())
    ranked = catalog.withColumn("newest_rank", F.row_number().over(w))
    return (ranked.join(keep_counts(catalog, apps), "app")
            .select("app", "snapshot_name", "cut_ts", "newest_rank", "keep",
                    (F.col("newest_rank") <= F.col("keep")).alias("retained")))


def snapshot_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which snapshots each application keeps under its retention count."""
    return retention_frame(snapshot_catalog(spark, base_dir),
                           read_table(spark, base_dir, "applications"))


def expiry_frame(catalog: DataFrame, apps: DataFrame) -> DataFrame:
    w = Window.partitionBy("app").orderBy("cut_ts", "snapshot_name")
    pos = catalog.withColumn("_pos", F.row_number().over(w)).join(
        keep_counts(catalog, apps), "app")
    later = pos.select(F.col("app").alias("_later_app"), F.col("_pos").alias("_later_pos"),
                       F.col("snapshot_name").alias("expired_by"),
                       F.col("cut_ts").alias("expired_ts"))
    joined = pos.join(later, (F.col("app") == F.col("_later_app"))
                      & (F.col("_later_pos") == F.col("_pos") + F.col("keep")), "left")
    return joined.select("app", "snapshot_name", "cut_ts", "expired_ts", "expired_by")


def snapshot_expiry_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each snapshot expired had retention run at every creation, and what pushed it out."""
    return materialize(expiry_frame(snapshot_catalog(spark, base_dir),
                                    read_table(spark, base_dir, "applications")))


def snapshot_schedule_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consecutive created snapshots further apart than twice the app's schedule."""
    catalog = snapshot_catalog(spark, base_dir)
    apps = read_table(spark, base_dir, "applications").select("app", "snapshot_every_min")
    w = Window.partitionBy("app").orderBy("cut_ts", "snapshot_name")
    pairs = catalog.select(
        "app", F.col("snapshot_name").alias("previous_snapshot"),
        F.col("cut_ts").alias("_prev_ts"),
        F.lead("snapshot_name").over(w).alias("next_snapshot"),
        F.lead("cut_ts").over(w).alias("_next_ts")).where(F.col("next_snapshot").isNotNull())
    every = F.when(F.col("snapshot_every_min") >= 1, F.col("snapshot_every_min")).otherwise(
        DEFAULT_SCHEDULE_MIN)
    out = pairs.join(apps, "app", "left").select(
        "app", "previous_snapshot", "next_snapshot",
        ((F.unix_micros("_next_ts") - F.unix_micros("_prev_ts")) / 1e6).alias("gap_s"),
        (every * 120.0).alias("allowed_s"))
    return out.where(F.col("gap_s") > F.col("allowed_s"))


# --- restore ----------------------------------------------------------------------------

def restore_point_frame(runs: DataFrame, expiry: DataFrame) -> DataFrame:
    """For each run, the snapshot it restores from and the status of that decision."""
    latest = asof_lookup(
        runs.select("run_id", "app", "started_ts", "restore_mode", "restore_snapshot"),
        expiry, ["app"], F.col("started_ts"), F.col("cut_ts"),
        {"snapshot_name": F.col("snapshot_name"), "expired_ts": F.col("expired_ts")},
        "_latest", direction="backward", strict=True, tiebreak=[F.col("snapshot_name")])
    named = expiry.select(F.col("app").alias("_n_app"), F.col("snapshot_name").alias("_n_name"),
                          F.col("cut_ts").alias("_n_cut"), F.col("expired_ts").alias("_n_exp"))
    joined = latest.join(named, (latest["app"] == named["_n_app"])
                         & (latest["restore_snapshot"] == named["_n_name"]), "left")

    def alive(cut, expired):
        return (cut < F.col("started_ts")) & (expired.isNull() | (expired > F.col("started_ts")))

    latest_ok = F.col("_latest").isNotNull() & alive(F.col("_latest.ts"), F.col("_latest.expired_ts"))
    named_ok = F.col("_n_name").isNotNull() & alive(F.col("_n_cut"), F.col("_n_exp"))
    named_expired = (F.col("_n_name").isNotNull() & (F.col("_n_cut") < F.col("started_ts"))
                     & ~named_ok)
    mode = F.col("restore_mode")
    status = (F.when(mode == "latest", F.when(latest_ok, "restored").otherwise("no_snapshot"))
              .when(mode == "named", F.when(named_ok, "restored")
                    .when(named_expired, "expired").otherwise("missing"))
              .otherwise("cold"))
    name = (F.when(mode == "latest", F.when(latest_ok, F.col("_latest.snapshot_name")))
            .when(mode == "named", F.when(named_ok, F.col("_n_name"))))
    cut = (F.when(mode == "latest", F.when(latest_ok, F.col("_latest.ts")))
           .when(mode == "named", F.when(named_ok, F.col("_n_cut"))))
    return joined.select("run_id", "app", "restore_mode", name.alias("snapshot_name"),
                         cut.alias("cut_ts"), status.alias("status"))


def restore_point(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each application start, the snapshot it restores from, if any."""
    return materialize(restore_point_frame(read_table(spark, base_dir, "app_runs"),
                                           snapshot_expiry_times(spark, base_dir)))


def snapshots_before(retention: DataFrame, moments: DataFrame) -> DataFrame:
    """Per app of ``moments`` (``app, ts``), its latest retained snapshot cut at or before ``ts``.

    Ties go to the greater name. Applications without such a snapshot have no row.
    """
    return (retention.where("retained").join(moments, "app").where(F.col("cut_ts") <= F.col("ts"))
            .groupBy("app").agg(F.max(F.struct("cut_ts", "snapshot_name")).alias("s"))
            .select("app", "s.snapshot_name", "s.cut_ts"))


def snapshots_back(retention: DataFrame, records: DataFrame, back: str = "1 hour") -> DataFrame:
    """Per app, its latest retained snapshot at least ``back`` older than its latest valid record."""
    latest = records.groupBy("app").agg(F.max("ingest_ts").alias("ts"))
    return snapshots_before(retention, latest.withColumn(
        "ts", F.timestamp_micros(F.unix_micros("ts") - period_micros(back))))


# DuckDB statements stating what the snapshot jobs return.
AUDIT_SQL = """
status_pts AS (SELECT app, ts, bool_or(upper(trim(status)) = 'RUNNING') AS up
               FROM app_status WHERE status IS NOT NULL GROUP BY app, ts),
req_status AS (SELECT r.*, p.up FROM snapshot_requests r
               ASOF LEFT JOIN status_pts p ON r.app = p.app AND r.requested_ts >= p.ts),
completed AS (SELECT DISTINCT request_id FROM state_operations
              WHERE kind = 'snapshot' AND outcome = 'COMPLETED' AND request_id IS NOT NULL),
audit AS (
  SELECT r.request_id, r.app, r.requested_ts, r.cause, r.snapshot_name,
         CASE WHEN r.cause = 'force_stop' THEN 'FORCE_STOPPED'
              WHEN NOT coalesce(r.up, false) THEN 'NOT_RUNNING'
              WHEN r.snapshots_enabled = false THEN 'DISABLED'
              WHEN c.request_id IS NULL THEN 'FAILED'
              ELSE 'CREATED' END AS outcome
  FROM req_status r LEFT JOIN completed c USING (request_id)),
catalog AS (
  SELECT a.snapshot_name, a.app, a.cut_ts, a.request_id, a.cause, s.state_bytes
  FROM (SELECT snapshot_name, arg_min(app, (requested_ts, request_id)) AS app,
               min(requested_ts) AS cut_ts, arg_min(request_id, (requested_ts, request_id)) AS request_id,
               arg_min(cause, (requested_ts, request_id)) AS cause
        FROM audit WHERE outcome = 'CREATED' AND snapshot_name IS NOT NULL GROUP BY snapshot_name) a
  LEFT JOIN (SELECT request_id, max(state_bytes) AS state_bytes FROM state_operations
             WHERE kind = 'snapshot' AND outcome = 'COMPLETED' GROUP BY request_id) s USING (request_id)),
keeps AS (
  SELECT c.app, CASE WHEN a.retain_snapshots IS NULL THEN 10
                     ELSE least(greatest(a.retain_snapshots, 1), 1000) END AS keep
  FROM (SELECT DISTINCT app FROM catalog) c LEFT JOIN applications a USING (app)),
positions AS (SELECT c.*, row_number() OVER (PARTITION BY app ORDER BY cut_ts, snapshot_name) AS pos
              FROM catalog c),
expiry AS (
  SELECT p.app, p.snapshot_name, p.cut_ts, q.cut_ts AS expired_ts, q.snapshot_name AS expired_by
  FROM positions p JOIN keeps k USING (app)
  LEFT JOIN positions q ON q.app = p.app AND q.pos = p.pos + k.keep)"""

SNAPSHOT_AUDIT_SQL = f"WITH {AUDIT_SQL} SELECT * FROM audit"

AUDIT_SUMMARY_SQL = f"""
WITH {AUDIT_SQL}
SELECT app, CAST(timezone('UTC', requested_ts) AS DATE) AS day, outcome, count(*) AS requests
FROM audit GROUP BY 1, 2, 3"""

SNAPSHOT_CATALOG_SQL = f"WITH {AUDIT_SQL} SELECT * FROM catalog"

SNAPSHOT_RETENTION_SQL = f"""
WITH {AUDIT_SQL},
ranked AS (SELECT app, snapshot_name, cut_ts,
                  CAST(row_number() OVER (PARTITION BY app ORDER BY cut_ts DESC, snapshot_name DESC)
                       AS INTEGER) AS newest_rank FROM catalog)
SELECT r.*, CAST(k.keep AS INTEGER) AS keep, r.newest_rank <= k.keep AS retained
FROM ranked r JOIN keeps k USING (app)"""

SNAPSHOT_EXPIRY_TIMES_SQL = f"WITH {AUDIT_SQL} SELECT * FROM expiry"

RESTORE_POINT_CTE_SQL = f"""
{AUDIT_SQL},
candidates AS (
  SELECT r.run_id, e.snapshot_name, e.cut_ts FROM app_runs r JOIN expiry e
    ON e.app = r.app AND e.cut_ts < r.started_ts
   AND (e.expired_ts IS NULL OR e.expired_ts > r.started_ts)),
latest AS (SELECT run_id, arg_max(snapshot_name, (cut_ts, snapshot_name)) AS name,
                  max(cut_ts) AS cut FROM candidates GROUP BY run_id),
restore_point AS (
  SELECT r.run_id, r.app, r.restore_mode,
         CASE WHEN r.restore_mode = 'latest' THEN l.name
              WHEN r.restore_mode = 'named' THEN nc.snapshot_name END AS snapshot_name,
         CASE WHEN r.restore_mode = 'latest' THEN l.cut
              WHEN r.restore_mode = 'named' THEN nc.cut_ts END AS cut_ts,
         CASE WHEN r.restore_mode = 'latest'
                THEN CASE WHEN l.name IS NOT NULL THEN 'restored' ELSE 'no_snapshot' END
              WHEN r.restore_mode = 'named'
                THEN CASE WHEN nc.snapshot_name IS NOT NULL THEN 'restored'
                          WHEN ne.snapshot_name IS NOT NULL THEN 'expired' ELSE 'missing' END
              ELSE 'cold' END AS status,
         r.started_ts, r.stopped_ts
  FROM app_runs r LEFT JOIN latest l USING (run_id)
  LEFT JOIN candidates nc ON nc.run_id = r.run_id AND nc.snapshot_name = r.restore_snapshot
  LEFT JOIN expiry ne ON ne.app = r.app AND ne.snapshot_name = r.restore_snapshot
                     AND ne.cut_ts < r.started_ts)"""

RESTORE_POINT_SQL = f"""
WITH {RESTORE_POINT_CTE_SQL}
SELECT run_id, app, restore_mode, snapshot_name, cut_ts, status FROM restore_point"""

SNAPSHOT_SCHEDULE_GAPS_SQL = f"""
WITH {AUDIT_SQL},
pairs AS (SELECT app, snapshot_name AS previous_snapshot, cut_ts AS prev_ts,
                 lead(snapshot_name) OVER w AS next_snapshot, lead(cut_ts) OVER w AS next_ts
          FROM catalog WINDOW w AS (PARTITION BY app ORDER BY cut_ts, snapshot_name))
SELECT p.app, previous_snapshot, next_snapshot,
       (epoch_us(next_ts) - epoch_us(prev_ts)) / 1e6 AS gap_s,
       CASE WHEN a.snapshot_every_min >= 1 THEN a.snapshot_every_min ELSE 10 END * 120.0 AS allowed_s
FROM pairs p LEFT JOIN applications a USING (app)
WHERE next_snapshot IS NOT NULL
  AND (epoch_us(next_ts) - epoch_us(prev_ts)) / 1e6
      > CASE WHEN a.snapshot_every_min >= 1 THEN a.snapshot_every_min ELSE 10 END * 120.0"""


def snapshot_cycle_frame(audit: DataFrame, catalog: DataFrame, state: DataFrame,
                         retention: DataFrame) -> DataFrame:
    """Per request: its audit outcome and, when created, the snapshot's total and retention."""
    totals = state.groupBy("snapshot_name").agg(F.max("total_users").alias("_total"))
    kept = retention.select("snapshot_name", F.col("retained").alias("_retained"))
    joined = audit.join(totals, "snapshot_name", "left").join(kept, "snapshot_name", "left")
    created = F.col("outcome") == "CREATED"
    return joined.select(
        "request_id", "app", "requested_ts", "snapshot_name", "outcome",
        F.when(created, F.coalesce(F.col("_total"), F.lit(0))).cast("bigint").alias("total_users"),
        F.when(created, F.col("_retained")).alias("retained"))


def snapshot_cycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """The snapshot job end to end: audit, state of created snapshots, retention."""
    from keeptally.plans.users import valid_records

    audit = snapshot_audit(spark, base_dir)
    catalog = materialize(catalog_frame(audit, read_table(spark, base_dir, "state_operations")))
    state = snapshot_state_frame(catalog, valid_records(read_table(spark, base_dir, "user_records")))
    retention = retention_frame(catalog, read_table(spark, base_dir, "applications"))
    return snapshot_cycle_frame(audit, catalog, state, retention)


def choose_snapshot(catalog: DataFrame) -> str:
    """A default snapshot to resume from: the middle one of the app with the most snapshots."""
    per_app = Window.partitionBy("app")
    ordered = per_app.orderBy("cut_ts", "snapshot_name")
    picked = (catalog.withColumn("_n", F.count(F.lit(1)).over(per_app))
              .withColumn("_pos", F.row_number().over(ordered))
              .where(F.col("_pos") == F.ceil(F.col("_n") / 2))
              .orderBy(F.col("_n").desc(), F.col("app"))
              .select("snapshot_name").limit(1).collect())
    if not picked:
        raise ValueError("the snapshot catalog is empty")
    return picked[0][0]


def resume_frame(rows: DataFrame, catalog: DataFrame, snapshot_name: str,
                 state: DataFrame | None = None) -> DataFrame:
    """Both counters of the snapshot's app, continued from its state over the records after it.

    ``state`` is a table of snapshots' states as ``snapshot_state`` returns it; its amounts
    are the starting counts, and records after the snapshot's cut are counted on top of them.
    Without it the state is worked out from the records. A record belongs to the application that
    it was first delivered to, so all deliveries of the application's records are looked at.
    """
    from keeptally.plans.users import count_users, valid_records

    snapshot = catalog.where(F.col("snapshot_name") == snapshot_name).select(
        "snapshot_name", "app", "cut_ts")
    found = snapshot.select("app", F.unix_micros("cut_ts").alias("cut_us")).first()
    if found is None:
        raise ValueError(f"unknown snapshot {snapshot_name!r}")
    own_ids = rows.where(F.col("app") == found.app).select("record_id")
    records = valid_records(rows.join(own_ids, "record_id", "left_semi")).where(
        F.col("app") == found.app)
    if state is None:
        state = snapshot_state_frame(snapshot, records)
    own = state.where(F.col("snapshot_name") == snapshot_name)
    replay = records.where(F.col("ingest_ts") > F.timestamp_micros(F.lit(found.cut_us)))
    return count_users(replay, carry_in=own.select("app", "total_users").distinct(),
                       age_carry_in=own.select("app", "age", "amount"))


def resume_from_snapshot(spark: SparkSession, base_dir: str, snapshot_name: str | None = None,
                         state_path: str | None = None) -> DataFrame:
    """Continue an application's counters from a snapshot, replaying the records it does not cover.

    Without ``snapshot_name`` the middle snapshot of the application with the most snapshots
    is used. An unknown name is an error. ``state_path`` names the stored table of snapshots'
    states to start from; without it the snapshot's state is worked out anew.
    """
    catalog = snapshot_catalog(spark, base_dir)
    name = snapshot_name or choose_snapshot(catalog)
    state = spark.read.parquet(state_path) if state_path else None
    return resume_frame(read_table(spark, base_dir, "user_records"), catalog, name, state)


def _with_records(ctes: str) -> str:
    from keeptally.plans.users import FIRST_DELIVERIES_SQL

    return f"WITH {FIRST_DELIVERIES_SQL}, {ctes}"


SNAPSHOT_STATE_SQL = _with_records(f"""{AUDIT_SQL},
s AS (SELECT c.snapshot_name, c.app, c.cut_ts, v.age, count(*) AS amount
      FROM catalog c JOIN valid_records v ON v.app = c.app AND v.ingest_ts <= c.cut_ts
      GROUP BY ALL)
SELECT *, sum(amount) OVER (PARTITION BY snapshot_name) AS total_users FROM s""")

PERIODIC_SNAPSHOTS_SQL = _with_records("""
t AS (SELECT app, age, epoch_us(ingest_ts) // 600000000 + 1 AS tick FROM valid_records),
bounds AS (SELECT app, max(tick) AS hi FROM t GROUP BY app),
c AS (SELECT app, age, tick, count(*) AS n FROM t GROUP BY ALL),
firsts AS (SELECT app, age, min(tick) AS lo FROM t GROUP BY ALL),
grid AS (SELECT f.app, f.age, unnest(range(f.lo, b.hi + 1)) AS tick FROM firsts f JOIN bounds b USING (app)),
cum AS (SELECT g.app, g.age, g.tick,
               sum(coalesce(c.n, 0)) OVER (PARTITION BY g.app, g.age ORDER BY g.tick) AS amount
        FROM grid g LEFT JOIN c USING (app, age, tick))
SELECT app, make_timestamp(tick * 600000000) AS snapshot_ts, age, CAST(amount AS BIGINT) AS amount
FROM cum WHERE amount > 0""")

SNAPSHOT_CYCLE_SQL = _with_records(f"""{AUDIT_SQL},
totals AS (SELECT c.snapshot_name, count(v.record_id) AS total
           FROM catalog c LEFT JOIN valid_records v ON v.app = c.app AND v.ingest_ts <= c.cut_ts
           GROUP BY 1),
ranked AS (SELECT app, snapshot_name,
                  row_number() OVER (PARTITION BY app ORDER BY cut_ts DESC, snapshot_name DESC) AS r
           FROM catalog)
SELECT a.request_id, a.app, a.requested_ts, a.snapshot_name, a.outcome,
       CASE WHEN a.outcome = 'CREATED' THEN coalesce(t.total, 0) END AS total_users,
       CASE WHEN a.outcome = 'CREATED' THEN rk.r <= k.keep END AS retained
FROM audit a LEFT JOIN totals t USING (snapshot_name)
LEFT JOIN ranked rk USING (snapshot_name) LEFT JOIN keeps k ON k.app = rk.app""")

RESUME_FROM_SNAPSHOT_SQL = _with_records(f"""{AUDIT_SQL},
per_app AS (SELECT *, count(*) OVER (PARTITION BY app) AS n,
                   row_number() OVER (PARTITION BY app ORDER BY cut_ts, snapshot_name) AS pos
            FROM catalog),
chosen AS (SELECT app, cut_ts FROM per_app WHERE pos = ceil(n / 2) ORDER BY n DESC, app LIMIT 1),
counted AS (
  SELECT record_id, app, ingest_ts, age,
         ['Kate', 'Jon', 'Bob', 'Peter', 'Rob'][age % 5 + 1] AS name,
         row_number() OVER (PARTITION BY app ORDER BY ingest_ts, record_id) AS total_users,
         row_number() OVER (PARTITION BY app, age ORDER BY ingest_ts, record_id) AS amount
  FROM valid_records)
SELECT c.* FROM counted c JOIN chosen s ON s.app = c.app AND c.ingest_ts > s.cut_ts""")
