"""Repairs of published counts, slow operations, incidents and schedules on hand-worked cases."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from keeptally.plans import restate
from keeptally.sources.tables import SCHEMAS

T0 = dt.datetime(2025, 3, 3)


def at(minute):
    return T0 + dt.timedelta(minutes=minute)


def test_a_repair_replaces_rows_from_the_snapshot_on_and_only_once(spark, tmp_path):
    tell = lambda p: '{"producer":"%s"}' % p
    # Records 4 and 6 are bad; the snapshot after record 2 is the last one before them. Application b
    # has no snapshot, c no bad record, and record 8 was sent by the bad producer again, not first.
    rows = [(1, "a", 1, 1, "bad"), (2, "a", 2, 2, "ok"), (3, "a", 5, 1, "ok"), (4, "a", 60, 1, "bad"),
            (5, "a", 61, 1, "ok"), (6, "b", 50, 3, "bad"), (7, "b", 51, 3, "ok"), (8, "c", 50, 4, "ok"),
            (8, "c", 55, 4, "bad")]
    landed = spark.createDataFrame([(i, app, at(m), at(m), None, age, f"f{m}", tell(p))
                                    for i, app, m, age, p in rows], SCHEMAS["user_records"])
    schema = "app STRING, snapshot_name STRING, cut_ts TIMESTAMP, retained BOOLEAN"
    retention = spark.createDataFrame([("a", "s1", at(2), True), ("a", "s2", at(60), True),
                                       ("a", "s3", at(4), False)], schema)
    state = spark.createDataFrame([("s1", "a", 1, 1, 2), ("s1", "a", 2, 1, 2)],
                                  "snapshot_name STRING, app STRING, age INT, amount BIGINT, total_users BIGINT")
    table = restate.PublishedCounts(spark, str(tmp_path / "published"))
    with pytest.raises(ValueError, match="nothing is published"):
        table.read()
    table.publish("all", restate.count_users(restate.valid_records(landed)))
    marked = restate.marked_records(landed, "bad", since=str(at(30)))
    restarts = restate.restart_points(marked, retention)
    assert {(r.app, r.snapshot_name) for r in restarts.collect()} == {("a", "s1"), ("b", None)}
    restated = restate.restated_rows(marked, restarts, state, table.read())
    assert {(r.record_id, r.total_users, r.amount, r.published_total, r.published_amount)
            for r in restated.collect()} == {(3, 3, 2, 3, 2), (5, 4, 3, 5, 4), (7, 1, 1, 2, 2)}

    ranges = restarts.select("app", F.col("cut_ts").alias("after_ts"))
    os.makedirs(tmp_path / "published" / "_left-by-a-crash")
    repair = lambda: table.publish("repair", restated.withColumn("name", F.lit("x")).select(
        *restate.USER_SERVICE_COLUMNS), ranges, marked.where("bad"))
    stand = lambda **of: sorted((r.record_id, r.total_users) for r in table.read(**of).collect())
    before = stand()
    assert repair() and not repair()
    assert stand() == [(1, 1), (2, 2), (3, 3), (5, 4), (7, 1), (8, 1)]
    assert stand(before="repair") == before and len(before) == 8
    bad = spark.read.parquet(str(tmp_path / "published" / "edition-000001-repair" / "quarantine"))
    assert sorted(r.record_id for r in bad.collect()) == [4, 6]


def test_a_repair_looks_for_first_deliveries_once(spark, tmp_path, monkeypatch):
    tell = lambda p: '{"producer":"%s"}' % p
    # Record 5 has no application and record 6 no arrival time; record 2 comes twice.
    rows = [(1, "a", 1, 1, "ok"), (2, "a", 20, 1, "bad"), (2, "a", 20, 1, "bad"), (3, "a", 30, 1, "ok"),
            (4, "b", 30, 2, "ok"), (5, None, 30, 2, "bad"), (6, "a", None, 1, "bad"), (7, "a", 31, 11, "ok")]
    tables = {
        "user_records": [(i, app, at(0), None if m is None else at(m), None, age, "f", tell(p))
                         for i, app, m, age, p in rows],
        "applications": [], "app_status": [(1, "a", at(0), "RUNNING")],
        "snapshot_requests": [(1, "a", at(10), "schedule", True, "s1"), (2, "a", at(25), "schedule", True, "s2")],
        "state_operations": [(n, "a", "snapshot", n, at(10), 5, "COMPLETED", 1) for n in (1, 2)]}
    for name, landed in tables.items():
        spark.createDataFrame(landed, SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    looked = []
    monkeypatch.setattr(restate, "valid_records", lambda *a, found=restate.valid_records: looked.append(1) or found(*a))
    root = str(tmp_path / "published")
    restated = restate.restate_counts(spark, str(tmp_path), "bad", published_root=root)
    assert [(r.record_id, r.snapshot_name, r.total_users, r.amount, r.published_total, r.published_amount)
            for r in restated.collect()] == [(3, "s1", 3, 3, 4, 4)]
    # Counts of records without an application are published as well.
    everything = restate.PublishedCounts(spark, root).read("repair")
    assert sorted(r.record_id for r in everything.collect()) == [1, 2, 3, 4, 5, 6]
    assert len(looked) == 1


def operation(n, kind, minute, minutes, outcome="COMPLETED"):
    return n, "a", kind, None, at(minute), None if minutes is None else int(minutes * 60_000), outcome, None
