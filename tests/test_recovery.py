"""Runs, restore drills, failures and savepoint checks on small cases worked by hand."""

from __future__ import annotations

import datetime as dt

from keeptally.plans import lifecycle, recovery
from keeptally.plans.users import count_users
from keeptally.sources.tables import SCHEMAS

T0 = dt.datetime(2025, 3, 3)
RECORDS = "record_id BIGINT, app STRING, ingest_ts TIMESTAMP, age INT"
POINTS = "run_id BIGINT, app STRING, snapshot_name STRING, cut_ts TIMESTAMP, status STRING"


def at(minute):
    return None if minute is None else T0 + dt.timedelta(minutes=minute)


def records(spark, *minutes_and_ages, app="a"):
    return spark.createDataFrame([(i, app, at(m), age) for i, (m, age) in enumerate(minutes_and_ages)],
                                 RECORDS)


def run(run_id, start, stop, kind=None):
    return run_id, "a", at(start), at(stop), kind, "none", None


def test_counts_are_handed_down_through_restores_and_reset_by_a_cold_start(spark):
    # Run 1 starts cold; run 2 goes on from a snapshot at minute 15, run 3 from one of run 2 at 35.
    # Run 4 starts cold again. Minute 22 falls between two runs: run 2 catches up on it.
    runs = spark.createDataFrame([run(1, 0, 20, "stop"), run(2, 25, 40, "force_stop"), run(3, 45, 50, "stop"),
                                  run(4, 60, None)], SCHEMAS["app_runs"])
    points = spark.createDataFrame(
        [(1, "a", None, None, "cold"), (2, "a", "s15", at(15), "restored"),
         (3, "a", "s35", at(35), "restored"), (4, "a", None, None, "cold")], POINTS)
    rows = records(spark, (1, 1), (10, 2), (17, 1), (22, 1), (30, 2), (37, 1), (47, 2), (55, 1), (61, 1), (62, 2))
    counts = lifecycle.run_counts(runs, points, rows)
    taken = lifecycle.lifecycle_frame(count_users(rows), counts)
    assert sorted((r.run_id, r.record_id, r.total_users, r.amount, r.carried_total) for r in taken.collect()) == [
        (1, 0, 1, 1, None), (1, 1, 2, 1, None), (1, 2, 3, 2, None),
        (2, 2, 3, 2, 2), (2, 3, 4, 3, None), (2, 4, 5, 2, None), (2, 5, 6, 4, None),
        (3, 5, 6, 4, 5), (3, 6, 7, 3, None),
        (4, 8, 1, 1, None), (4, 9, 2, 1, None)]
    left = lifecycle.stop_snapshots(counts, rows)
    assert {(r.run_id, r.age, r.amount) for r in left.collect()} == {(1, 1, 2), (1, 2, 1), (3, 1, 4), (3, 2, 3)}
    lines = [r.line.split("] ")[1] for r in lifecycle.lifecycle_log(taken, counts).orderBy("run_id", "ts").collect()]
    assert lines == ["The application was not restored from context",
                     "The amount of processed users after context restore is 2",
                     "The application was restored from context",
                     "The amount of processed users after context restore is 5",
                     "The application was restored from context",
                     "The application was not restored from context"]


def test_only_snapshots_with_right_counts_are_usable(spark):
    rows = records(spark, (1, 1), (2, 2), (3, 1), (9, 2))
    good = [("a", 1, 1, 2), ("a", 2, 1, 2)]
    cases = {  # stored (app, age, amount, total) rows of a snapshot cut after two of the four records
        "good": good, "changed": [("a", 1, 2, 2), good[1]], "missing": good[:1],
        "extra": [*good, ("a", 3, 1, 2)], "twice": [*good, good[0]], "no such age": [*good, ("a", 11, 1, 2)],
        "total": [("a", 1, 1, 3), ("a", 2, 1, 3)], "totals": [good[0], ("a", 2, 1, 1)], "nothing": []}
    schema = "snapshot_name STRING, app STRING, age INT, amount BIGINT, total_users BIGINT"
    stored = spark.createDataFrame([(n, *r) for n, state in cases.items() for r in state]
                                   + [("end", "a", 1, 2, 4), ("end", "a", 2, 1, 4)], schema)
    kept = spark.createDataFrame([(n, "a", at(2), True) for n in cases] + [("end", "a", at(10), True),
                                 ("old", "a", at(2), False)],
                                 "snapshot_name STRING, app STRING, cut_ts TIMESTAMP, retained BOOLEAN")
    found = {r.snapshot_name: r for r in recovery.restore_drill_frame(kept, stored, rows).collect()}
    assert {n for n, r in found.items() if r.usable} == {"good"} and "old" not in found
    tell = lambda n: (found[n].restored_total, found[n].replayed, found[n].final_total, found[n].differing)
    assert tell("good") == (2, 2, 4, 0)
    assert tell("changed") == tell("twice") == (2, 2, 4, 1)
    assert tell("total") == (3, 2, 5, 2) and tell("nothing") == (0, 2, 2, 2)
    assert tell("end") == (4, 0, 4, 0)


def test_recovery_uses_the_latest_started_checkpoint_that_had_ended(spark):
    runs = spark.createDataFrame(
        [run(1, 0, 20, "failure"), run(2, 30, 40, "failure"), run(3, 40, 40, "failure"), run(4, 50, 60, "stop")],
        SCHEMAS["app_runs"])
    ops = spark.createDataFrame(
        [(n, "a", "checkpoint", None, at(start), None if long is None else long * 60_000, outcome, None)
         for n, start, long, outcome in [
             (1, 5, 14, "COMPLETED"),    # ends at 19, after the next two, but started first
             (2, 8, 2, "COMPLETED"), (3, 12, 3, "COMPLETED"), (4, 14, 9, "COMPLETED"),  # the last ends too late
             (5, 15, 1, "FAILED"), (6, 16, None, "COMPLETED"), (7, 27, 1, "COMPLETED")]],
        SCHEMAS["state_operations"])
    rows = records(spark, (1, 1), (12, 1), (13, 1), (19, 1), (20, 1), (30, 2), (35, 2))
    found = recovery.failure_recovery_frame(runs, ops, rows)
    assert sorted((r.run_id, r.checkpoint_id, r.checkpoint_age_s, r.recount, r.down_s) for r in found.collect()) == [
        (1, 3, 480.0, 2, 600.0), (2, None, None, 2, 0.0), (3, None, None, 0, 600.0)]


def test_a_savepoint_line_may_belong_to_two_requests(spark):
    schema = "request_id BIGINT, app STRING, requested_ts TIMESTAMP, snapshot_name STRING, outcome STRING"
    audit = spark.createDataFrame(
        [(1, "a", at(0), "s1", "CREATED"), (2, "a", at(0.5), "s1", "FAILED"), (3, "a", at(10), "s3", "CREATED"),
         (4, "a", at(20), "s4", "DISABLED"), (5, "b", at(0), "s5", "CREATED")], schema)
    lines = spark.createDataFrame([(7, "a", at(1)), (8, "a", at(1)), (9, "a", at(11.1)), (10, "a", at(30))],
                                  "line_id BIGINT, app STRING, ts TIMESTAMP")
    found = recovery.snapshot_log_frame(audit, lines)
    assert {(r.request_id, r.app, r.log_line_id, r.finding) for r in found.collect()} == {
        (1, "a", 7, "agrees"), (2, "a", 7, "not_created"), (3, "a", None, "not_logged"), (4, "a", None, "agrees"),
        (5, "b", None, "not_logged"), (None, "a", 9, "no_request"), (None, "a", 10, "no_request")}


def test_records_lost_by_a_cold_start_are_counted_once(spark, tmp_path):
    # Run 2 started cold and forgot what run 1 knew; run 3 goes on from a snapshot of run 2 at minute 35.
    spark.createDataFrame([run(1, 0, 20, "stop"), run(2, 25, 40, "stop"), run(3, 45, 60, "stop")],
                          SCHEMAS["app_runs"]).write.parquet(str(tmp_path / "app_runs.parquet"))
    points = spark.createDataFrame([(1, "a", None, None, "cold"), (2, "a", None, None, "cold"),
                                    (3, "a", "s35", at(35), "restored")], POINTS)
    runs = spark.read.parquet(str(tmp_path / "app_runs.parquet"))
    rows = records(spark, (1, 1), (10, 2), (22, 1), (26, 1), (37, 2), (50, 1), (60, 1), (70, 1))
    counts = lifecycle.run_counts(runs, points, rows)
    lost, final = lifecycle.lost_records(counts, lifecycle.parent_runs(runs, points), rows)
    assert sorted(r.record_id for r in lost.collect()) == [0, 1, 2]
    assert {(r.run_id, r.age, r.amount) for r in final.where("amount > 0").collect()} == {(3, 1, 2), (3, 2, 1)}


def test_a_second_backfill_adds_nothing(spark, small_dir, tmp_path):
    path = str(tmp_path / "state")
    first = lifecycle.lost_record_backfill(spark, small_dir, path).count()
    stored = spark.read.parquet(path).collect()
    assert first and stored
    assert lifecycle.lost_record_backfill(spark, small_dir, path).count() == first
    assert sorted(map(str, spark.read.parquet(path).collect())) == sorted(map(str, stored))
