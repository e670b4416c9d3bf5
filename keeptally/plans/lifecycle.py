"""What each application's counting job put out over its real life of starts and stops.

A run starts cold, from zero, or restored, from the counts of a snapshot that an earlier run took.
It then counts the records that arrive until it stops. So counts are handed down a tree of runs.

No run is counted anew. Within an application, a run's records are one stretch of the arrival
order, and every record already has its place in that order (``user_service``). A run's count at a
record is that place less the records before the run's stretch, plus what the run started from:
a constant for each run and age. The constants come from counts of records at a few moments and
are added up along the tree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keeptally.functions.logline import COLD_START, RESTORED_START, format_line
from keeptally.operators.asof import asof_lookup
from keeptally.operators.intervals import events_in_windows
from keeptally.plans.runs import RECORD_BUCKET, parent_runs, sums_to_root
from keeptally.plans.snapshots import restore_point, state_at_cuts
from keeptally.plans.users import count_users, user_service_frame, valid_records
from keeptally.session import materialize, new_work_dir, stored
from keeptally.sources.tables import read_table
from keeptally.streaming.tables import append_new

AGES = range(1, 11)


def counts_at(moments: DataFrame, records: DataFrame, bucket: str = RECORD_BUCKET) -> DataFrame:
    """Add ``counts`` to ``(id, app, ts)``: valid records of each age 1..10 that arrived up to ``ts``.

    ``counts`` is an array of ten numbers; before an application's first record, and where ``ts``
    is null, all are 0.
    """
    state = state_at_cuts(moments.where(F.col("ts").isNotNull()).select(
        F.col("id").alias("snapshot_name"), "app", F.col("ts").alias("cut_ts")), records, bucket)
    by_age = F.map_from_entries(F.collect_list(F.struct("age", F.col("amount").cast("bigint"))))
    found = state.groupBy(F.col("snapshot_name").alias("id")).agg(by_age.alias("_by_age"))
    counts = F.array(*[F.coalesce(F.try_element_at("_by_age", F.lit(age)), F.lit(0)) for age in AGES])
    return moments.join(found, "id", "left").select("id", "app", "ts", counts.alias("counts"))


def run_stretches(runs: DataFrame, points: DataFrame) -> DataFrame:
    """Each run's stretch of arrivals: later than ``after_ts``, up to ``until_ts`` (null: no end)."""
    before = lambda ts: F.timestamp_micros(F.unix_micros(ts) - 1)
    decided = points.select("run_id", (F.col("status") == "restored").alias("restored"), "cut_ts")
    return runs.join(decided, "run_id").select(
        "run_id", "app", "restored", "cut_ts", "started_ts", "stopped_ts", "stop_kind",
        F.when(F.col("restored"), F.col("cut_ts")).otherwise(before("started_ts")).alias("after_ts"),
        before("stopped_ts").alias("until_ts"))


def run_counts(runs: DataFrame, points: DataFrame, records: DataFrame) -> DataFrame:
    """Runs with ``before`` (records up to the run's stretch) and ``start`` (counts begun with).

    Both are arrays by age. A restored run starts from the counts that its parent run had reached
    at the snapshot's cut; without a parent, and at a cold start, from zero.
    """
    stretches = materialize(run_stretches(runs, points))
    parents = parent_runs(runs, points)
    own = stretches.select("run_id", "app", "after_ts", "cut_ts")
    of_parent = stretches.select(F.col("run_id").alias("parent_run_id"),
                                 F.col("after_ts").alias("parent_after_ts"), "until_ts")
    steps = own.join(parents.select("run_id", "parent_run_id"), "run_id").join(
        of_parent, "parent_run_id", "left")
    # The parent took records up to the cut, or to its own end if that came first.
    handed = F.greatest(F.least("cut_ts", "until_ts"), "parent_after_ts")
    name = lambda kind: F.concat_ws(":", F.lit(kind), "run_id")
    moments = steps.select(F.explode(F.array(
        F.struct(name("after").alias("id"), "app", F.col("after_ts").alias("ts")),
        F.struct(name("handed").alias("id"), "app",
                 F.when(F.col("parent_run_id").isNotNull(), handed).alias("ts")))).alias("m")).select("m.*")
    at = materialize(counts_at(moments, records)).select("id", "counts")
    before = at.where(F.col("id").startswith("after:")).select(
        F.substring_index("id", ":", -1).cast("bigint").alias("run_id"), F.col("counts").alias("before"))
    reached = at.where(F.col("id").startswith("handed:")).select(
        F.substring_index("id", ":", -1).cast("bigint").alias("run_id"), F.col("counts").alias("reached"))
    parents_before = before.select(F.col("run_id").alias("parent_run_id"),
                                   F.col("before").alias("parents_before"))
    edges = (parents.select("run_id", "parent_run_id").join(reached, "run_id")
             .join(parents_before, "parent_run_id", "left")
             .select("run_id", "parent_run_id", F.zip_with(
                 "reached", F.coalesce("parents_before", "reached"), lambda x, y: x - y).alias("start")))
    return stretches.join(before, "run_id").join(sums_to_root(edges, "start"), "run_id")


def lifecycle_frame(counted: DataFrame, runs: DataFrame) -> DataFrame:
    """One row for each run and record that it took, with the run's counts.

    ``counted`` is the result of ``user_service``, from a table or a stream; ``runs`` that of
    ``run_counts``.
    """
    total = lambda counts: F.aggregate(counts, F.lit(0).cast("bigint"), lambda s, n: s + n)
    windows = runs.select(
        "run_id", "app", F.timestamp_micros(F.unix_micros("after_ts") + 1).alias("from_ts"), "stopped_ts",
        F.zip_with("start", "before", lambda x, y: x - y).alias("shifts"),
        F.when(F.col("restored"), total("start")).alias("restored_total"), total("start").alias("begun"))
    taken = events_in_windows(
        counted.select("record_id", "app", "ingest_ts", "age", "total_users", "amount"), windows,
        ["app"], "ingest_ts", "from_ts", "stopped_ts", ["run_id", "shifts", "restored_total", "begun"])
    total_users = F.col("total_users") + total("shifts")
    return taken.select(
        "run_id", "record_id", "app", "ingest_ts", "age", total_users.alias("total_users"),
        (F.col("amount") + F.element_at("shifts", F.col("age"))).alias("amount"),
        F.when(total_users == F.col("begun") + 1, F.col("restored_total")).alias("carried_total"))


def service_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of every run at every record that it took, starts and restores included."""
    rows = read_table(spark, base_dir, "user_records")
    with stored(valid_records(rows)) as records:
        runs = materialize(run_counts(read_table(spark, base_dir, "app_runs"), restore_point(spark, base_dir),
                                      records))
    return lifecycle_frame(user_service_frame(rows), runs)


def stop_snapshots(runs: DataFrame, records: DataFrame) -> DataFrame:
    """The snapshot that each gracefully stopped run leaves: its counts by age at the stop.

    ``runs`` is the result of ``run_counts``. Forced stops and failures leave none.
    """
    stopped = runs.where((F.col("stop_kind") == "stop") & F.col("until_ts").isNotNull())
    ends = counts_at(stopped.select(F.col("run_id").cast("string").alias("id"), "app",
                                    F.greatest("until_ts", "after_ts").alias("ts")), records)
    ended = stopped.join(ends.select(F.col("id").cast("bigint").alias("run_id"), "counts"), "run_id")
    grown = F.zip_with("counts", F.zip_with("start", "before", lambda x, y: x - y), lambda x, y: x + y)
    return (ended.select("run_id", "app", F.col("stopped_ts").alias("cut_ts"),
                         F.posexplode(grown).alias("at", "amount"))
            .where(F.col("amount") > 0)
            .select("run_id", "app", "cut_ts", (F.col("at") + 1).alias("age"), "amount"))


def lifecycle_log(lifecycle: DataFrame, runs: DataFrame) -> DataFrame:
    """Log lines of starts: whether state was restored, and its total at the first record."""
    logger = F.lit("users.TotalCounter")
    starts = runs.select("run_id", "app", F.col("started_ts").alias("ts"), F.when(
        F.col("restored"), RESTORED_START).otherwise(COLD_START).alias("message"))
    totals = lifecycle.where(F.col("carried_total").isNotNull()).select(
        "run_id", "app", F.col("ingest_ts").alias("ts"), F.concat(
            F.lit("The amount of processed users after context restore is "),
            F.col("carried_total")).alias("message"))
    return starts.unionByName(totals).select(
        "run_id", "app", "ts", format_line(F.col("ts"), "WARN", logger, F.col("message")).alias("line"))


# --- records that a cold start or a gap left out --------------------------------------------

def lines_of_descent(parents: DataFrame, runs: DataFrame, max_rounds: int = 64) -> DataFrame:
    """``(app, run_id)``: the given runs and all runs that their counts come from.

    Each round follows twice as many steps at once as the one before.
    """
    found = materialize(runs.select("app", "run_id"))
    jumps = materialize(parents.where(F.col("parent_run_id").isNotNull()).select(
        "run_id", F.col("parent_run_id").alias("to")))
    for _ in range(max_rounds):
        further = found.join(jumps, "run_id").select("app", F.col("to").alias("run_id"))
        if further.limit(1).count() == 0:
            return found
        found = materialize(found.union(further).distinct())
        jumps = materialize(jumps.join(jumps.select(F.col("run_id").alias("to"), F.col("to").alias("next")), "to")
                            .select("run_id", F.col("next").alias("to")))
    raise RuntimeError("lines of descent did not end; is there a cycle?")


def lost_records(runs: DataFrame, parents: DataFrame, records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records that the latest run of each app should know of but doesn't, and its final counts.

    A run's state holds its own stretch of arrivals and, up to each snapshot's cut, those of the runs
    it descends from. ``runs`` is the result of ``run_counts``. Records that arrive after the run's stop
    only wait for the next start.
    """
    latest = materialize(runs.groupBy("app").agg(F.max_by(
        F.struct("run_id", "until_ts", "after_ts", "start", "before"),
        F.struct("started_ts", "run_id")).alias("r")).select("app", "r.*"))
    line = lines_of_descent(parents, latest)
    stretch = runs.select(F.col("run_id").alias("parent_run_id"), "after_ts", "until_ts")
    # What a member of the line took over from its parent ends at its own snapshot's cut.
    handed = (line.join(parents.select("run_id", "parent_run_id"), "run_id")
              .join(runs.select("run_id", "cut_ts"), "run_id").join(stretch, "parent_run_id")
              .select("app", "after_ts", F.least("until_ts", "cut_ts").alias("end_ts")))
    ever = F.lit("9999-01-01 00:00:00").cast("timestamp")
    held = handed.unionByName(latest.select("app", "after_ts", F.coalesce("until_ts", ever).alias("end_ts")))
    due = records.join(latest.select("app", "run_id", "until_ts"), "app").where(
        F.col("until_ts").isNull() | (F.col("ingest_ts") <= F.col("until_ts"))).drop("until_ts")
    known = asof_lookup(due, held, ["app"], F.col("ingest_ts"), F.col("after_ts"), {"end_ts": F.col("end_ts")},
                        "_held", strict=True, first_by=[F.col("end_ts")], bucket=RECORD_BUCKET)
    lost = known.where(~F.coalesce(F.col("_held.end_ts") >= F.col("ingest_ts"), F.lit(False))).drop("_held")

    ends = counts_at(latest.select(F.col("run_id").cast("string").alias("id"), "app", F.greatest(
        F.coalesce("until_ts", ever), "after_ts").alias("ts")), records)
    grown = F.zip_with("counts", F.zip_with("start", "before", lambda x, y: x - y), lambda x, y: x + y)
    final = latest.join(ends.select(F.col("id").cast("bigint").alias("run_id"), "counts"), "run_id").select(
        "app", "run_id", F.posexplode(grown).alias("at", "amount"))
    return lost, final.select("app", "run_id", (F.col("at") + 1).alias("age"), "amount")


def lost_record_backfill(spark: SparkSession, base_dir: str, state_path: str | None = None) -> DataFrame:
    """Count the lost records of every application on top of its latest run's counts.

    The mended counts are added to the table of snapshot states at ``state_path`` (a new one, if not
    given) as snapshot ``backfill-<run_id>``. Snapshots there stay as they are; a rerun adds nothing.
    """
    runs, points = read_table(spark, base_dir, "app_runs"), restore_point(spark, base_dir)
    with stored(valid_records(read_table(spark, base_dir, "user_records"))) as records:
        lost, final = lost_records(materialize(run_counts(runs, points, records)), parent_runs(runs, points),
                                   records)
        lost, final = materialize(lost), materialize(final)
    totals = final.groupBy("app").agg(F.sum("amount").alias("total_users"))
    counted = count_users(lost.drop("run_id"), carry_in=totals, age_carry_in=final)
    mended = (final.unionByName(lost.select("app", "run_id", "age", F.lit(1).cast("bigint").alias("amount")))
              .groupBy("app", "run_id", "age").agg(F.sum("amount").alias("amount")).where(F.col("amount") > 0))
    mended = mended.join(mended.groupBy("app").agg(F.sum("amount").alias("total_users")), "app").select(
        F.concat(F.lit("backfill-"), "run_id").alias("snapshot_name"), "app", "age", "amount", "total_users")
    append_new(mended.join(lost.select("app").distinct(), "app", "left_semi"),
               state_path or new_work_dir(spark, "mended-state"), ["snapshot_name"])
    return counted.join(lost.select("record_id", "run_id"), "record_id").select(
        "record_id", "app", "run_id", "ingest_ts", "age", "total_users", "amount")


def _lifecycle_sql() -> str:
    from keeptally.plans.runs import STATE_LINEAGE_SQL

    # The statement on lineages, up to its own result.
    lineage = STATE_LINEAGE_SQL[:STATE_LINEAGE_SQL.rindex("SELECT pr.run_id")]
    return f"""{lineage.rstrip()},
taken AS (
  SELECT r.run_id, v.* FROM app_runs r JOIN restore_point p USING (run_id) JOIN valid_records v
    ON v.app = r.app AND (r.stopped_ts IS NULL OR v.ingest_ts < r.stopped_ts)
   AND CASE WHEN p.status = 'restored' THEN v.ingest_ts > p.cut_ts ELSE v.ingest_ts >= r.started_ts END),
handed AS (
  SELECT c.run_id, t.age, count(*) AS n FROM parents c JOIN restore_point p USING (run_id)
  JOIN taken t ON t.run_id = c.parent_run_id AND t.ingest_ts <= p.cut_ts GROUP BY ALL),
starts AS (SELECT c.run_id, h.age, sum(h.n) AS n FROM chain c JOIN handed h ON h.run_id = c.cur GROUP BY ALL),
totals AS (SELECT run_id, sum(n) AS n FROM starts GROUP BY run_id),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY ingest_ts, record_id) AS place,
         row_number() OVER (PARTITION BY run_id, age ORDER BY ingest_ts, record_id) AS age_place
  FROM taken)"""


SERVICE_LIFECYCLE_SQL = f"""{_lifecycle_sql()}
SELECT n.run_id, n.record_id, n.app, n.ingest_ts, n.age, coalesce(t.n, 0) + n.place AS total_users,
       coalesce(s.n, 0) + n.age_place AS amount,
       CASE WHEN n.place = 1 AND p.status = 'restored' THEN coalesce(t.n, 0) END AS carried_total
FROM numbered n JOIN restore_point p USING (run_id) LEFT JOIN totals t USING (run_id)
LEFT JOIN starts s ON s.run_id = n.run_id AND s.age = n.age"""

LOST_RECORD_BACKFILL_SQL = f"""{_lifecycle_sql()},
last_runs AS (SELECT app, arg_max(run_id, (started_ts, run_id)) AS run_id,
                  arg_max({{'s': stopped_ts}}, (started_ts, run_id)).s AS stopped_ts FROM app_runs GROUP BY app),
held AS (
  SELECT l.run_id, t.record_id, t.age FROM last_runs l JOIN chain c ON c.run_id = l.run_id
  LEFT JOIN chain child ON child.run_id = l.run_id AND child.depth = c.depth - 1
  LEFT JOIN restore_point p ON p.run_id = child.cur
  JOIN taken t ON t.run_id = c.cur AND (c.depth = 0 OR t.ingest_ts <= p.cut_ts)),
lost AS (SELECT v.*, l.run_id FROM last_runs l JOIN valid_records v ON v.app = l.app
          AND (l.stopped_ts IS NULL OR v.ingest_ts < l.stopped_ts)
         WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.run_id = l.run_id AND h.record_id = v.record_id))
SELECT record_id, app, run_id, ingest_ts, age,
       (SELECT count(*) FROM held h WHERE h.run_id = l.run_id)
         + row_number() OVER (PARTITION BY app ORDER BY ingest_ts, record_id) AS total_users,
       (SELECT count(*) FROM held h WHERE h.run_id = l.run_id AND h.age = l.age)
         + row_number() OVER (PARTITION BY app, age ORDER BY ingest_ts, record_id) AS amount
FROM lost l"""
