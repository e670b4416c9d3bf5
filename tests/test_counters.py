"""The counters on small hand-built inputs, including odd rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from keeptally.operators.deliveries import first_deliveries
from keeptally.operators.running import bucketed_running_counts
from keeptally.plans.users import count_users, user_service_frame

T0 = dt.datetime(2025, 3, 3, 0, 0, 0)
ROW_SCHEMA = ("record_id BIGINT, app STRING, event_ts TIMESTAMP, ingest_ts TIMESTAMP, "
              "name STRING, age INT, source_file STRING, attrs STRING")


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def rows(spark, data):
    return spark.createDataFrame(
        [(rid, app, at(s), at(s), name, age, f, "{}") for rid, app, s, name, age, f in data],
        ROW_SCHEMA)


def test_counts_follow_arrival_order_per_app_and_age(spark):
    # seq, name, age as in the job's hand-worked example; ages 3 and 8 share a name.
    data = [(10, "a", 0, "Peter", 3, "f1"), (11, "a", 1, "Bob", 7, "f1"), (12, "a", 2, "Peter", 3, "f1"),
            (13, "a", 3, "Kate", 10, "f1"), (14, "a", 4, "Peter", 8, "f1"), (15, "a", 5, "Peter", 3, "f1")]
    got = {r.record_id: (r.total_users, r.amount, r.name)
           for r in user_service_frame(rows(spark, data)).collect()}
    assert got == {10: (1, 1, "Peter"), 11: (2, 1, "Bob"), 12: (3, 2, "Peter"),
                   13: (4, 1, "Kate"), 14: (5, 1, "Peter"), 15: (6, 3, "Peter")}


def test_redeliveries_copies_and_invalid_ages_are_not_counted(spark):
    data = [(1, "a", 0, "Jon", 1, "f1"),
            (1, "a", 0, "Jon", 1, "f1"),          # exact copy
            (1, "a", 50, "Jon", 1, "f2"),         # later redelivery
            (2, "a", 10, "Rob", None, "f1"),      # null age
            (3, "a", 20, "Kate", 0, "f1"),        # out of range
            (4, "a", 30, " jon ", 6, "f1"),  # padded name: the raw name plays no part
            (5, "b", 5, "Bob", 2, "f1")]
    got = {r.record_id: (r.app, r.total_users, r.amount)
           for r in user_service_frame(rows(spark, data)).collect()}
    assert got == {1: ("a", 1, 1), 4: ("a", 2, 1), 5: ("b", 1, 1)}


def test_first_delivery_breaks_ingest_ties_by_source_file(spark):
    data = [(7, "a", 0, "Jon", 1, "f9"), (7, "b", 0, "Jon", 1, "f2")]
    first = first_deliveries(rows(spark, data)).collect()
    assert [(r.app, r.source_file) for r in first] == [("b", "f2")]


def test_ties_in_ingest_time_are_ordered_by_record_id(spark):
    data = [(30, "a", 0, "Jon", 1, "f1"), (20, "a", 0, "Jon", 1, "f1")]
    got = {r.record_id: r.total_users for r in user_service_frame(rows(spark, data)).collect()}
    assert got == {20: 1, 30: 2}


def test_counts_do_not_depend_on_bucket_width(spark, small_dir):
    from keeptally.plans.users import user_service

    fine = user_service(spark, small_dir, bucket="1 second")
    coarse = user_service(spark, small_dir, bucket="7 days")
    assert fine.exceptAll(coarse).count() == 0 and coarse.exceptAll(fine).count() == 0


def test_carry_in_continues_counts(spark):
    recs = spark.createDataFrame([(1, "a", at(0), 3), (2, "a", at(1), 4)],
                                 "record_id BIGINT, app STRING, ingest_ts TIMESTAMP, age INT")
    carry = spark.createDataFrame([("a", 10)], "app STRING, total_users BIGINT")
    ages = spark.createDataFrame([("a", 3, 4)], "app STRING, age INT, amount BIGINT")
    got = {r.record_id: (r.total_users, r.amount)
           for r in count_users(recs, carry_in=carry, age_carry_in=ages).collect()}
    assert got == {1: (11, 5), 2: (12, 1)}


def test_hot_key_is_spread_over_buckets(spark):
    n = 5000
    df = spark.range(n).select(
        F.col("id").alias("record_id"),
        F.when(F.col("id") >= 0, F.lit("hot")).otherwise(F.lit("cold")).alias("app"),
        F.timestamp_micros(F.col("id") * 1_000_000).alias("ingest_ts"))
    counted = bucketed_running_counts(df, {"total": ["app"]}, [F.col("ingest_ts"), F.col("record_id")],
                                      F.floor(F.unix_micros("ingest_ts") / 60_000_000))
    assert counted.where(F.col("total") != F.col("record_id") + 1).count() == 0
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert "hashpartitioning(app" in plan and "_order_bucket" in plan
