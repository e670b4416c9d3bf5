"""Alarm, uptime and notification boundaries on hand-built rows."""

from __future__ import annotations

import datetime as dt

from keeptally.plans.monitoring import (alarm_entries, downtime_alarm_frame, duration_alarms_frame,
                                        failed_checkpoint_alarm_frame, operation_stats_frame,
                                        record_counts_frame)
from keeptally.operators.intervals import up_down_per_period

OPS = ("op_id BIGINT, app STRING, kind STRING, request_id BIGINT, started_ts TIMESTAMP, "
       "duration_ms BIGINT, outcome STRING, state_bytes BIGINT")
APPS = ("app STRING, owner STRING, created_ts TIMESTAMP, snapshot_every_min INT, "
        "retain_snapshots INT, snapshots_enabled BOOLEAN, snapshot_alarm_ms BIGINT, "
        "generate_s INT, pause_ms INT, parallelism INT")


def hour(h: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2025, 3, 3, h, minute)


def test_duration_threshold_is_strict(spark):
    ops = spark.createDataFrame(
        [(1, "a", "snapshot", 1, hour(0), 29999, "COMPLETED", 1),
         (2, "a", "snapshot", 2, hour(1), 30000, "COMPLETED", 1),
         (3, "a", "snapshot", 3, hour(2), 30001, "FAILED", None),
         (4, "b", "snapshot", 4, hour(2), 45000, "COMPLETED", 1),
         (5, "a", "checkpoint", None, hour(3), None, "IN_PROGRESS", None)], OPS)
    apps = spark.createDataFrame([("b", None, hour(0), 10, 10, True, 40000, 15, 1000, 1)], APPS)
    got = {(r.app, r.period_start.hour): (r.observed, r.threshold, r.state)
           for r in duration_alarms_frame(ops, apps).collect()}
    assert got == {("a", 0): (29999, 30000, "OK"), ("a", 1): (30000, 30000, "OK"),
                   ("a", 2): (30001, 30000, "ALARM"), ("b", 2): (45000, 40000, "ALARM")}


def test_failed_checkpoints_ignore_in_progress_and_snapshots(spark):
    ops = spark.createDataFrame(
        [(1, "a", "checkpoint", None, hour(0), 10, "FAILED", None),
         (2, "a", "checkpoint", None, hour(0, 5), None, "IN_PROGRESS", None),
         (3, "a", "snapshot", 9, hour(1), 10, "FAILED", None),
         (4, "a", "checkpoint", None, hour(1, 5), 10, "COMPLETED", 5)], OPS)
    got = {r.period_start.hour: (r.observed, r.state)
           for r in failed_checkpoint_alarm_frame(ops).collect()}
    assert got == {0: (1, "ALARM"), 1: (0, "OK")}


def test_uptime_splits_at_period_edges_and_ignores_repeats(spark):
    samples = spark.createDataFrame(
        [(1, "a", hour(0, 30), "RUNNING"), (2, "a", hour(0, 30), "running"),
         (3, "a", hour(1, 30), " READY "), (4, "a", hour(2, 0), None),
         (5, "a", hour(2, 15), "RUNNING")],
        "sample_id BIGINT, app STRING, ts TIMESTAMP, status STRING")
    got = {r.period_start.hour: (r.up_us, r.down_us)
           for r in up_down_per_period(samples, "1 hour").collect()}
    m = 60_000_000
    assert got == {0: (30 * m, 0), 1: (30 * m, 30 * m), 2: (0, 15 * m)}


def test_alarm_notifies_only_on_entry(spark):
    alarms = spark.createDataFrame(
        [("a", "x", hour(0), 1, 0, "ALARM"), ("a", "x", hour(1), 1, 0, "ALARM"),
         ("a", "x", hour(3), 0, 0, "OK"), ("a", "x", hour(5), 2, 0, "ALARM")],
        "app STRING, alarm STRING, period_start TIMESTAMP, observed BIGINT, threshold BIGINT, "
        "state STRING")
    assert sorted(r.period_start.hour for r in alarm_entries(alarms).collect()) == [0, 5]


def test_lookback_counts_the_edge_of_the_span_and_not_the_row_itself(spark):
    from keeptally.operators.lookback import lookback_stats

    rows = spark.sql("""SELECT * FROM VALUES
        (1, 'a', timestamp '2025-03-03 00:00:00', 10L), (2, 'a', timestamp '2025-03-05 00:00:00', 20L),
        (3, 'a', timestamp '2025-03-10 00:00:00', 60L), (4, 'a', timestamp '2025-03-10 00:00:00', 70L),
        (5, 'a', timestamp '2025-03-10 00:00:01', 30L), (6, 'b', timestamp '2025-03-10 00:00:00', 5L)
        AS t(id, app, ts, ms)""")
    found = {r.id: (r.baseline_n, r.baseline_mean, r.baseline_sd)
             for r in lookback_stats(rows, ["app"], "ts", "ms", "7 days").collect()}
    assert found[1] == found[6] == (0, None, None)
    assert found[2] == (1, 10.0, 0.0)
    assert found[3] == found[4] == (2, 15.0, 5.0)
    assert found[5][:2] == (3, 50.0)


def test_operation_stats_leave_unfinished_attempts_out_of_durations(spark):
    ops = spark.createDataFrame(
        [(1, "a", "checkpoint", None, hour(0), 10, "COMPLETED", 5),
         (2, "a", "checkpoint", None, hour(23, 59), 30, "FAILED", None),
         (3, "a", "checkpoint", None, hour(5), None, "IN_PROGRESS", None),
         (4, "a", "snapshot", 7, hour(5), 100, "COMPLETED", 5),
         (5, "a", "checkpoint", None, hour(0) + dt.timedelta(days=1), 40, "COMPLETED", 5)], OPS)
    got = {(r.kind, r.period_start.day): tuple(r)[3:] for r in operation_stats_frame(ops).collect()}
    assert got == {("checkpoint", 3): (3, 1, 1, 1, 20.0, 30), ("snapshot", 3): (1, 1, 0, 0, 100.0, 100),
                   ("checkpoint", 4): (1, 1, 0, 0, 40.0, 40)}


def test_record_counts_take_repeated_points_once(spark):
    points = spark.createDataFrame(
        [(1, "a", "records_in", hour(0), 5.0), (2, "a", "records_in", hour(0), 5.0),
         (3, "a", "records_in", hour(1), 4.0), (4, "a", "records_out", hour(0), 9.0),
         (5, "b", "records_in", hour(0), 3.0), (6, "b", "records_out", hour(0), 2.0),
         (7, "c", "records_in", hour(0), 3.0), (8, "a", "uptime_ms", hour(0), 1000.0)],
        "point_id BIGINT, app STRING, metric STRING, ts TIMESTAMP, value DOUBLE").selectExpr(
            "*", "ts AS received_ts")
    got = {r.app: (r.sent, r.received, r.matches) for r in record_counts_frame(points).collect()}
    assert got == {"a": (9.0, 9.0, True), "b": (3.0, 2.0, False), "c": (3.0, None, False)}


def test_downtime_alarms_above_its_threshold_only(spark):
    samples = spark.createDataFrame(
        [(1, "a", hour(0), "RUNNING"), (2, "a", hour(0, 50), "READY"), (3, "a", hour(1, 20), "RUNNING"),
         (4, "a", hour(2), "RUNNING")], "sample_id BIGINT, app STRING, ts TIMESTAMP, status STRING")
    got = {r.period_start.hour: (r.observed, r.state)
           for r in downtime_alarm_frame(samples, threshold_s=600).collect()}
    assert got == {0: (600, "OK"), 1: (1200, "ALARM")}
