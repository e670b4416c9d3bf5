"""The stored outputs are idempotent: a rerun leaves them as they were."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from keeptally.plans.stores import (MetricsTable, append_outbox, store_alarm_evaluation,
                                    store_snapshot_cycle)
from keeptally.sources.tables import read_table


def snapshot(spark, path):
    return sorted(tuple(r) for r in spark.read.parquet(path).collect())


def test_alarm_store_and_outbox_rerun_changes_nothing(spark, small_dir):
    out = tempfile.mkdtemp()
    first = store_alarm_evaluation(spark, small_dir, out).count()
    outbox = snapshot(spark, os.path.join(out, "outbox"))
    again = store_alarm_evaluation(spark, small_dir, out).count()
    assert first == again > 0
    assert snapshot(spark, os.path.join(out, "outbox")) == outbox
    versions = spark.read.parquet(os.path.join(out, "alarms")).select("version").distinct().count()
    assert versions == 1


def test_metrics_merge_in_batches_equals_one_load(spark, small_dir):
    points = read_table(spark, small_dir, "metric_points")
    cut = points.agg(F.expr("percentile_approx(unix_micros(received_ts), 0.5)")).collect()[0][0]
    early = points.where(F.unix_micros("received_ts") <= cut)
    late = points.where(F.unix_micros("received_ts") > cut)
    batched = MetricsTable(tempfile.mkdtemp())
    batched.merge(spark, early, 0)
    batched.merge(spark, late, 1)
    batched.merge(spark, late, 1)
    whole = MetricsTable(tempfile.mkdtemp())
    whole.merge(spark, points, 0)
    a, b = batched.current(spark), whole.current(spark)
    assert a.count() == b.count() and a.exceptAll(b).count() == 0


def test_snapshot_cycle_rerun_keeps_tables(spark, small_dir):
    out = tempfile.mkdtemp()
    store_snapshot_cycle(spark, small_dir, out).count()
    before = [snapshot(spark, os.path.join(out, t)) for t in ("audit", "snapshot_state", "outbox")]
    store_snapshot_cycle(spark, small_dir, out).count()
    after = [snapshot(spark, os.path.join(out, t)) for t in ("audit", "snapshot_state", "outbox")]
    assert before == after
    assert spark.read.parquet(os.path.join(out, "catalog")).where("retained").count() > 0


def test_user_service_store_writes_counts_state_and_quarantine(spark, small_dir):
    from keeptally.plans.stores import store_user_service
    from keeptally.plans.users import age_statistics

    out = tempfile.mkdtemp()
    store_user_service(spark, small_dir, out)
    state = spark.read.parquet(os.path.join(out, "age_state"))
    assert state.exceptAll(age_statistics(spark, small_dir).select(*state.columns)).count() == 0
    quarantined = spark.read.parquet(os.path.join(out, "quarantine"))
    assert quarantined.where("rejected").count() > 0
    assert spark.read.parquet(os.path.join(out, "user_counts")).count() > 0


def test_an_alarm_is_queued_once_when_its_observed_value_rises(spark):
    path = os.path.join(tempfile.mkdtemp(), "outbox")
    hour = "timestamp '2025-03-03 10:00:00'"
    for value in (31_000, 45_000):
        append_outbox(spark.sql(f"""
            SELECT 'a' AS app, {hour} AS ts, 'alarm:duration' AS topic, 'observed {value}' AS detail
            UNION ALL SELECT 'a', {hour}, 'snapshot:failed', 'request 1 snapshot s1 (manual)'
            UNION ALL SELECT 'a', {hour}, 'snapshot:failed', 'request 2 snapshot s2 (manual)'"""), path)
    assert sorted(r.detail for r in spark.read.parquet(path).collect()) == [
        "observed 31000", "request 1 snapshot s1 (manual)", "request 2 snapshot s2 (manual)"]
