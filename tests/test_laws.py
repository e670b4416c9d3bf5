"""Laws the counters and snapshots obey on the whole test tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from keeptally.plans.snapshots import resume_frame, snapshot_catalog, snapshot_state
from keeptally.plans.users import age_statistics, total_users, user_service
from keeptally.sources.tables import read_table


def test_counts_have_no_gaps_and_agree(spark, small_dir):
    us = user_service(spark, small_dir)
    per_app = us.groupBy("app").agg(F.count(F.lit(1)).alias("n"), F.min("total_users").alias("lo"),
                                    F.max("total_users").alias("hi"),
                                    F.countDistinct("total_users").alias("d"))
    assert per_app.where("lo != 1 OR hi != n OR d != n").count() == 0
    per_age = us.groupBy("app", "age").agg(F.count(F.lit(1)).alias("m"),
                                          F.max("amount").alias("hi"),
                                          F.countDistinct("amount").alias("d"))
    assert per_age.where("hi != m OR d != m").count() == 0
    stats = {(r.app, r.age): r.amount for r in age_statistics(spark, small_dir).collect()}
    assert stats == {(r.app, r.age): r.hi for r in per_age.collect()}
    totals = {r.app: r.total_users for r in total_users(spark, small_dir).collect()}
    for app, hi in ((r.app, r.hi) for r in per_app.collect()):
        assert totals[app] == hi == sum(v for (a, _), v in stats.items() if a == app)


def test_resuming_from_any_snapshot_equals_the_uninterrupted_run(spark, small_dir):
    catalog = snapshot_catalog(spark, small_dir)
    names = [r.snapshot_name for r in catalog.orderBy("cut_ts", "snapshot_name").collect()]
    picks = [names[0], names[len(names) // 3], names[-1]]
    rows = read_table(spark, small_dir, "user_records")
    full = user_service(spark, small_dir)
    for name in picks:
        cut = catalog.where(F.col("snapshot_name") == name).select("app", "cut_ts")
        expected = full.join(cut, "app").where(F.col("ingest_ts") > F.col("cut_ts")).drop("cut_ts")
        resumed = resume_frame(rows, catalog, name)
        assert resumed.exceptAll(expected.select(*resumed.columns)).count() == 0
        assert expected.select(*resumed.columns).exceptAll(resumed).count() == 0


def test_later_snapshots_never_hold_less(spark, small_dir):
    state = snapshot_state(spark, small_dir)
    assert state.groupBy("snapshot_name").agg(
        (F.sum("amount") == F.max("total_users")).alias("ok")).where(~F.col("ok")).count() == 0
    from pyspark.sql import Window

    w = Window.partitionBy("app", "age").orderBy("cut_ts", "snapshot_name")
    shrinking = state.withColumn("prev", F.lag("amount").over(w)).where(F.col("amount") < F.col("prev"))
    assert shrinking.count() == 0


def test_unknown_snapshot_is_an_error(spark, small_dir):
    import pytest

    with pytest.raises(ValueError):
        resume_frame(read_table(spark, small_dir, "user_records"), snapshot_catalog(spark, small_dir),
                     "no-such-snapshot")


def test_periodic_state_grows_and_ends_at_the_final_counts(spark, small_dir):
    from pyspark.sql import Window

    from keeptally.plans.snapshots import periodic_snapshots

    ticks = periodic_snapshots(spark, small_dir)
    w = Window.partitionBy("app", "age").orderBy("snapshot_ts")
    assert ticks.withColumn("prev", F.lag("amount").over(w)).where("amount < prev").count() == 0
    last = ticks.withColumn("r", F.row_number().over(w.orderBy(F.col("snapshot_ts").desc())))
    final = {(r.app, r.age): r.amount for r in last.where("r = 1").collect()}
    assert final == {(r.app, r.age): r.amount for r in age_statistics(spark, small_dir).collect()}


def test_expiry_leaves_exactly_the_retained_snapshots(spark, small_dir):
    from keeptally.plans.snapshots import snapshot_expiry_times, snapshot_retention

    alive = {r.snapshot_name for r in snapshot_expiry_times(spark, small_dir)
             .where(F.col("expired_ts").isNull()).collect()}
    kept = {r.snapshot_name for r in snapshot_retention(spark, small_dir).where("retained").collect()}
    assert alive == kept and alive
