"""Retention, expiry and restore decisions on hand-built catalogs."""

from __future__ import annotations

import datetime as dt

from keeptally.plans.runs import restore_report_frame
from keeptally.plans.snapshots import (audit_frame, expiry_frame, restore_point_frame, resume_frame,
                                       retention_frame)

CATALOG = "snapshot_name STRING, app STRING, cut_ts TIMESTAMP"
APPS = ("app STRING, owner STRING, created_ts TIMESTAMP, snapshot_every_min INT, "
        "retain_snapshots INT, snapshots_enabled BOOLEAN, snapshot_alarm_ms BIGINT, "
        "generate_s INT, pause_ms INT, parallelism INT")
RUNS = ("run_id BIGINT, app STRING, started_ts TIMESTAMP, stopped_ts TIMESTAMP, stop_kind STRING, "
        "restore_mode STRING, restore_snapshot STRING")


def t(minutes: int) -> dt.datetime:
    return dt.datetime(2025, 3, 3) + dt.timedelta(minutes=minutes)


def test_twelve_snapshots_keep_ten(spark):
    catalog = spark.createDataFrame([(f"s{i:02d}", "a", t(10 * i)) for i in range(12)], CATALOG)
    apps = spark.createDataFrame([("a", "o", t(0), 10, 10, True, 30000, 15, 1000, 1)], APPS)
    kept = {r.snapshot_name: r.retained for r in retention_frame(catalog, apps).collect()}
    assert [n for n, k in sorted(kept.items()) if not k] == ["s00", "s01"]
    expiry = {r.snapshot_name: r.expired_by for r in expiry_frame(catalog, apps).collect()}
    assert expiry["s00"] == "s10" and expiry["s01"] == "s11" and expiry["s02"] is None


def test_retention_without_configuration_or_out_of_range(spark):
    catalog = spark.createDataFrame([(f"s{i:02d}", app, t(i)) for i in range(12)
                                     for app in ("none", "zero")], CATALOG)
    catalog = catalog.selectExpr("concat(app, '-', snapshot_name) AS snapshot_name", "app", "cut_ts")
    apps = spark.createDataFrame([("zero", "o", t(0), 10, 0, True, 30000, 15, 1000, 1)], APPS)
    keep = {r.app: r.keep for r in retention_frame(catalog, apps).collect()}
    assert keep == {"none": 10, "zero": 1}


def test_restore_latest_named_expired_missing_and_cold(spark):
    catalog = spark.createDataFrame(
        [("sched", "a", t(10)), ("stop", "a", t(20)), ("later", "a", t(40))], CATALOG)
    apps = spark.createDataFrame([("a", "o", t(0), 10, 2, True, 30000, 15, 1000, 1)], APPS)
    expiry = expiry_frame(catalog, apps)
    runs = spark.createDataFrame(
        [(1, "a", t(30), None, None, "latest", None),
         (2, "a", t(50), None, None, "named", "sched"),
         (3, "a", t(30), None, None, "named", "stop"),
         (4, "a", t(30), None, None, "named", "nope"),
         (5, "a", t(5), None, None, "latest", None),
         (6, "a", t(30), None, None, "none", None)], RUNS)
    got = {r.run_id: (r.status, r.snapshot_name) for r in restore_point_frame(runs, expiry).collect()}
    assert got == {1: ("restored", "stop"), 2: ("expired", None), 3: ("restored", "stop"),
                   4: ("missing", None), 5: ("no_snapshot", None), 6: ("cold", None)}


def test_audit_gives_each_request_the_first_outcome_that_applies(spark):
    requests = spark.createDataFrame(
        [(1, "a", t(1), "force_stop", True, None), (2, "a", t(11), "scheduled", False, "s2"),
         (3, "a", t(2), "scheduled", False, "s3"), (4, "a", t(3), "scheduled", True, "s4"),
         (5, "a", t(4), "manual", None, "s5"), (6, "b", t(4), "manual", True, "s6"),
         (7, "a", t(5), "stop", True, "s7")],
        "request_id BIGINT, app STRING, requested_ts TIMESTAMP, cause STRING, "
        "snapshots_enabled BOOLEAN, snapshot_name STRING")
    samples = spark.createDataFrame([(1, "a", t(0), "running"), (2, "a", t(10), "READY")],
                                    "sample_id BIGINT, app STRING, ts TIMESTAMP, status STRING")
    ops = spark.createDataFrame(
        [(1, "snapshot", "FAILED", 4), (2, "snapshot", "FAILED", 5), (3, "snapshot", "COMPLETED", 5),
         (4, "checkpoint", "COMPLETED", 7), (5, "snapshot", "COMPLETED", 3)],
        "op_id BIGINT, kind STRING, outcome STRING, request_id BIGINT")
    got = {r.request_id: r.outcome for r in audit_frame(requests, samples, ops).collect()}
    assert got == {1: "FORCE_STOPPED", 2: "NOT_RUNNING", 3: "DISABLED", 4: "FAILED", 5: "CREATED",
                   6: "NOT_RUNNING", 7: "FAILED"}


RECORDS = ("record_id BIGINT, app STRING, ingest_ts TIMESTAMP, age INT, source_file STRING")


def test_restored_total_is_reported_with_the_first_record(spark):
    records = spark.createDataFrame([(i, "a", t(m), 3, "f") for i, m in enumerate((0, 5, 10, 20), 1)],
                                    RECORDS)
    runs = spark.createDataFrame(
        [(1, "a", t(15), t(30), "stop", "latest", None), (2, "a", t(12), t(14), "stop", "latest", None),
         (3, "a", t(8), None, None, "none", None), (4, "a", t(16), None, None, "named", "early")], RUNS)
    points = spark.createDataFrame(
        [(1, "a", "s", t(10), "restored"), (2, "a", "s", t(10), "restored"), (3, "a", None, None, "cold"),
         (4, "a", "early", t(-5), "restored")],
        "run_id BIGINT, app STRING, snapshot_name STRING, cut_ts TIMESTAMP, status STRING")
    got = {r.run_id: (r.restored, r.first_record_id, r.restored_total)
           for r in restore_report_frame(runs, points, records).collect()}
    assert got == {1: (True, 4, 3), 2: (True, None, None), 3: (False, 3, None), 4: (True, 4, 0)}


def test_resuming_starts_from_the_amounts_that_were_stored(spark):
    rows = spark.createDataFrame([(1, "a", t(0), 3, "f"), (2, "a", t(5), 3, "f"), (3, "a", t(6), 4, "f"),
                                  (4, "b", t(6), 4, "f")], RECORDS)
    catalog = spark.createDataFrame([("s", "a", t(1))], CATALOG)
    counts = lambda df: sorted((r.record_id, r.total_users, r.amount) for r in df.collect())
    assert counts(resume_frame(rows, catalog, "s")) == [(2, 2, 2), (3, 3, 1)]
    stored = spark.createDataFrame([("s", "a", 3, 10, 10), ("other", "a", 4, 5, 5)],
                                   "snapshot_name STRING, app STRING, age INT, amount BIGINT, "
                                   "total_users BIGINT")
    assert counts(resume_frame(rows, catalog, "s", stored)) == [(2, 11, 11), (3, 12, 1)]
