"""The streaming counting job on hand-built landing files, with a crash and a restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from keeptally.operators.running import bucketed_running_counts
from keeptally.plans.snapshots import resume_frame
from keeptally.plans.users import user_service_frame
from keeptally.sources.tables import SCHEMAS
from keeptally.streaming.keyed_count import (KeyedLayout, export_keyed_counts, keyed_counts,
                                              start_from_counts, start_keyed_count_stream)
from keeptally.streaming.operations import start_log_parse_stream
from keeptally.streaming.tables import latest_version, upsert_version
from keeptally.streaming.user_counts import (CountBatch, CountingLayout, counted_rows, export_counts,
                                             keep_new_records, start_from_snapshot,
                                             start_user_service_stream)

ROW_SCHEMA = ("record_id BIGINT, app STRING, event_ts TIMESTAMP, ingest_ts TIMESTAMP, "
              "name STRING, age INT, source_file STRING, attrs STRING")
T0 = dt.datetime(2025, 3, 3)


def row(rid, app, sec, age, f):
    t = T0 + dt.timedelta(seconds=sec)
    return (rid, app, t, t, "x", age, f, "{}")


# Three arrival files: a redelivery and a copy cross file borders; odd ages are left out.
FILES = [
    [row(1, "a", 1, 3, "f1"), row(2, "a", 2, 3, "f1"), row(3, "b", 3, 7, "f1"),
     row(2, "a", 2, 3, "f1")],
    [row(4, "a", 10, 8, "f2"), row(1, "a", 11, 3, "f2"), row(5, "a", 12, None, "f2"),
     row(6, "b", 13, 7, "f2")],
    [row(7, "a", 20, 3, "f3"), row(8, "a", 21, 0, "f3"), row(4, "a", 22, 8, "f3"),
     row(9, "b", 23, 2, "f3")],
]


def land(spark, landing, files):
    os.makedirs(landing, exist_ok=True)
    for i, data in enumerate(files):
        staging = tempfile.mkdtemp()
        spark.createDataFrame(data, ROW_SCHEMA).coalesce(1).write.mode("overwrite").parquet(staging)
        part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
        dst = os.path.join(landing, f"{i:04d}.parquet")
        with open(os.path.join(staging, part), "rb") as src, open(dst, "wb") as out:
            out.write(src.read())
        os.utime(dst, (1_700_000_000 + i, 1_700_000_000 + i))


class CrashOnce:
    def __init__(self, inner, batch):
        self.inner, self.batch, self.done = inner, batch, False

    def __call__(self, df, batch_id):
        self.inner(df, batch_id)
        if batch_id == self.batch and not self.done:
            self.done = True
            raise RuntimeError("crash after writing, before commit")


def test_stream_equals_batch_across_a_crash(spark):
    work = tempfile.mkdtemp()
    landing = os.path.join(work, "landing")
    land(spark, landing, FILES)
    layout = CountingLayout(os.path.join(work, "job"))
    crashing = CrashOnce(CountBatch(layout), batch=1)
    query = start_user_service_stream(spark, landing, layout, batch_function=crashing)
    try:
        query.awaitTermination()
    except Exception:
        pass
    assert crashing.done
    start_user_service_stream(spark, landing, layout).awaitTermination()

    streamed = {tuple(r) for r in counted_rows(spark, layout).collect()}
    batch_rows = spark.createDataFrame([r for f in FILES for r in f], ROW_SCHEMA)
    expected = {tuple(r) for r in user_service_frame(batch_rows).collect()}
    assert streamed == expected
    assert counted_rows(spark, layout).count() == len(expected) == 7

    state = {(r.app, r.age): (r.amount, r.total_users)
             for r in export_counts(spark, layout, 2, "after-all").collect()}
    assert state == {("a", 3): (3, 4), ("a", 8): (1, 4), ("b", 7): (2, 3), ("b", 2): (1, 3)}


def count_by(spark, files, keys, start=None):
    """Rows counted by the keys, the stream being stopped after each file, and their layout."""
    work = tempfile.mkdtemp()
    layout = KeyedLayout(os.path.join(work, "job"), keys)
    if start:
        start_from_counts(*start, layout)
    for n in range(1, len(files) + 1):
        land(spark, os.path.join(work, "landing"), files[:n])
        start_keyed_count_stream(spark, os.path.join(work, "landing"), layout).awaitTermination()
    return keyed_counts(spark, layout), layout


def test_keyed_counts_continue_and_export_after_a_batch(spark):
    rows, layout = count_by(spark, FILES, ("app", "age"))
    assert {(r.record_id, r.app, r.age, r.amount) for r in rows.collect()} == {
        (1, "a", 3, 1), (2, "a", 3, 2), (7, "a", 3, 3), (4, "a", 8, 1), (3, "b", 7, 1), (6, "b", 7, 2),
        (9, "b", 2, 1)}
    export = lambda batch: {tuple(r) for r in export_keyed_counts(spark, layout, batch).collect()}
    assert export(0) == {("a", 3, 2), ("b", 7, 1)}
    assert export(2) == {("a", 3, 3), ("a", 8, 1), ("b", 7, 2), ("b", 2, 1)}
    with pytest.raises(ValueError, match="not committed"):
        export(9)
    with pytest.raises(ValueError, match="has begun"):
        start_from_counts(export_keyed_counts(spark, layout, 0), rows, layout)


def test_one_count_over_all_records_is_spread_over_tasks(spark):
    rows, _ = count_by(spark, FILES, ())
    assert sorted((r.amount, r.record_id) for r in rows.collect()) == list(
        enumerate([1, 2, 3, 4, 6, 7, 9], start=1))
    counted = bucketed_running_counts(
        rows.select("record_id", "ingest_ts").withColumn("key", F.lit(0)), {"n": ["key"]},
        [F.col("record_id")], F.col("record_id"))
    plan = counted._jdf.queryExecution().executedPlan().toString().splitlines()
    single = [i for i, line in enumerate(plan) if "SinglePartition" in line]
    # Only the table of bucket sizes meets in one task.
    assert single and all("HashAggregate" in plan[i + 1] for i in single)


def test_null_is_a_key_of_its_own(spark):
    told = lambda r, attrs: (*r[:7], attrs)
    rows, _ = count_by(spark, [[told(r, '{"producer":"p"}' if r[0] % 2 else None) for r in f]
                               for f in FILES], ("producer",))
    assert {(r.record_id, r.producer, r.amount) for r in rows.collect()} == {
        (1, "p", 1), (3, "p", 2), (7, "p", 3), (9, "p", 4), (2, None, 1), (4, None, 2), (6, None, 3)}


# Redeliveries that carry another age or application than the first delivery did.
CHANGED = [[row(1, "a", 1, None, "f1"), row(2, "a", 2, 3, "f1"), row(3, "b", 3, 3, "f1")],
           [row(1, "a", 10, 3, "f2"), row(2, "a", 11, 4, "f2"), row(3, "a", 12, 3, "f2"),
            row(4, "a", 13, 3, "f2")]]


def test_a_redelivery_with_other_values_never_counts(spark):
    rows, _ = count_by(spark, CHANGED, ("app", "age"))
    assert {(r.record_id, r.app, r.age, r.amount) for r in rows.collect()} == {
        (2, "a", 3, 1), (3, "b", 3, 1), (4, "a", 3, 2)}
    landed = spark.createDataFrame([r for f in CHANGED for r in f], ROW_SCHEMA)
    catalog = spark.createDataFrame([("s", "a", T0 + dt.timedelta(seconds=1))],
                                    "snapshot_name STRING, app STRING, cut_ts TIMESTAMP")
    expected = [(2, "a", 1), (4, "a", 2)]
    resumed = resume_frame(landed, catalog, "s").collect()
    assert sorted((r.record_id, r.app, r.total_users) for r in resumed) == expected
    work = tempfile.mkdtemp()
    land(spark, os.path.join(work, "landing"), CHANGED)
    layout = CountingLayout(os.path.join(work, "job"))
    state = spark.createDataFrame([], "snapshot_name STRING, app STRING, age INT, amount BIGINT, total_users BIGINT")
    start_from_snapshot(spark, os.path.join(work, "landing"), layout, "s", catalog, state).awaitTermination()
    assert sorted((r.record_id, r.app, r.total_users)
                  for r in counted_rows(spark, layout).collect()) == expected


def test_a_count_goes_on_from_stored_snapshots_as_they_are(spark):
    stored = spark.createDataFrame([("a", 3, 100)], "app STRING, age INT, amount BIGINT")
    cuts = spark.createDataFrame([("a", "s", T0 + dt.timedelta(seconds=2))],
                                 "app STRING, snapshot_name STRING, cut_ts TIMESTAMP")
    rows, _ = count_by(spark, FILES, ("app", "age"), start=(stored, cuts))
    assert {(r.record_id, r.amount) for r in rows.collect()} == {
        (7, 101), (4, 1), (3, 1), (6, 2), (9, 1)}


def test_records_arriving_at_the_same_time_in_two_files_are_all_counted(spark):
    files = [[row(1, "a", 1, 3, "f1"), row(2, "a", 5, 3, "f1")],
             [row(3, "a", 5, 3, "f2"), row(2, "a", 5, 3, "f2"), row(4, "a", 6, 8, "f2")]]
    work = tempfile.mkdtemp()
    land(spark, os.path.join(work, "landing"), files)
    layout = CountingLayout(os.path.join(work, "job"))
    crashing = CrashOnce(CountBatch(layout), batch=1)
    query = start_user_service_stream(spark, os.path.join(work, "landing"), layout,
                                      batch_function=crashing)
    try:
        query.awaitTermination()
    except Exception:
        assert crashing.done
    start_user_service_stream(spark, os.path.join(work, "landing"), layout).awaitTermination()
    expected = user_service_frame(spark.createDataFrame([r for f in files for r in f], ROW_SCHEMA))
    assert sorted(map(tuple, counted_rows(spark, layout).collect())) == sorted(
        map(tuple, expected.collect()))


def test_missing_counts_of_the_batch_before_are_an_error(spark):
    layout = CountingLayout(os.path.join(tempfile.mkdtemp(), "job"))
    with pytest.raises(RuntimeError, match="missing"):
        CountBatch(layout).previous_state(spark, 3)


def test_a_stream_with_an_interval_keeps_reading_new_files(spark):
    work = tempfile.mkdtemp()
    landing, sink = f"{work}/landing", f"{work}/sink"

    def arrive(line_id):
        line = (line_id, "a", "a/task-0", T0, "03/03/2025 00:00:00.000  INFO [job       ] started")
        spark.createDataFrame([line], SCHEMAS["app_logs"]).write.mode("append").parquet(landing)

    arrive(1)
    query = start_log_parse_stream(spark, landing, sink, f"{work}/checkpoint", every="1 second")
    try:
        query.processAllAvailable()
        arrive(2)
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert sorted(r.line_id for r in spark.read.parquet(sink).collect()) == [1, 2]


def test_a_live_stream_emits_users_at_the_pace_of_their_application(spark):
    from keeptally.streaming.synthetic import start_live_user_stream

    work = tempfile.mkdtemp()
    apps = spark.createDataFrame([("a", T0, 1, 250), ("idle", T0, 1, 0)],
                                 "app STRING, created_ts TIMESTAMP, generate_s INT, pause_ms INT")
    query = start_live_user_stream(spark, apps, f"{work}/sink", f"{work}/checkpoint", seed=1,
                                   ticks_per_second=4)
    try:
        query.awaitTermination(12)
    finally:
        query.stop()
    users = spark.read.parquet(f"{work}/sink").collect()
    assert sorted((r.app, r.seq) for r in users) == [("a", i) for i in range(4)]


def test_a_versioned_table_computes_a_batch_once_and_keeps_two_versions(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(value):
        computed.add(1)
        return value

    written: set[int] = set()
    for batch in range(4):
        rows = spark.createDataFrame([(batch % 2, batch)], "k long, v long").select(
            "k", counted.asNondeterministic()("v").alias("v"))
        upsert_version(rows, ["k"], str(tmp_path / "t"), batch, "k BIGINT, v BIGINT", written)
        assert computed.value == batch + 1
    assert {p.name for p in (tmp_path / "t").iterdir()} == {"version=2", "version=3"}
    assert sorted(map(tuple, latest_version(spark, str(tmp_path / "t"), "k BIGINT, v BIGINT").collect())) == [
        (0, 2), (1, 3)]


def test_a_batch_keeps_only_records_that_no_earlier_batch_delivered(spark, tmp_path):
    table = str(tmp_path / "records")
    batches = [[row(1, "a", 1, 3, "f1"), row(None, "a", 2, 3, "f1"), row(5, "a", 3, 0, "f1")],
               [row(5, "a", 9, 4, "f2"), row(2, "b", 8, 4, "f2"), row(2, "a", 7, 4, "f2"), row(None, "a", 9, 3, "f2")]]
    kept = lambda batch: sorted((r.record_id or 0, r.app, r.age) for r in keep_new_records(
        spark.createDataFrame(batches[batch], ROW_SCHEMA), table, batch).collect())
    assert kept(0) == [(0, "a", 3), (1, "a", 3), (5, "a", 0)]
    assert kept(1) == kept(1) == [(2, "a", 4)]


def test_a_resumed_stream_works_the_snapshots_state_out_once(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(value):
        computed.add(1)
        return value

    land(spark, str(tmp_path / "landing"), FILES[:1])
    catalog = spark.createDataFrame([("s", "a", T0 + dt.timedelta(seconds=1))],
                                    "snapshot_name STRING, app STRING, cut_ts TIMESTAMP")
    state = spark.createDataFrame([("s", "a", 3, 1, 1)], "snapshot_name STRING, app STRING, age INT, amount BIGINT, "
                                  "total_users BIGINT").withColumn("amount", counted.asNondeterministic()("amount"))
    layout = CountingLayout(str(tmp_path / "job"))
    start_from_snapshot(spark, str(tmp_path / "landing"), layout, "s", catalog, state).awaitTermination()
    assert [(r.record_id, r.total_users, r.amount) for r in counted_rows(spark, layout).collect()] == [(2, 2, 2)]
    assert computed.value == 1
