"""Plan shape: no Python in batch jobs, filters and projections reach the scan."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from keeptally.operators.asof import asof_lookup
from keeptally.operators.running import bucketed_running_counts
from keeptally.plans import daily, logs, monitoring, runs, users
from keeptally.sources.tables import read_table


def test_user_service_scans_only_needed_columns(spark, small_dir):
    plan = users.user_service(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("attrs" not in s and "event_ts" not in s for s in scans)


def test_filters_are_pushed_to_the_scan(spark, small_dir):
    df = monitoring.failed_checkpoint_alarm(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(kind), EqualTo(kind,checkpoint)]" in plan


def test_a_daily_run_reads_one_day(spark, small_dir, tmp_path):
    rows = read_table(spark, small_dir, "user_records")
    df = daily.new_records_of_day(spark, rows, str(tmp_path / "seen"), dt.date(2025, 3, 5))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(ingest_ts," in plan and "LessThan(ingest_ts," in plan


@pytest.mark.parametrize("job", [logs.log_lifecycle, logs.log_user_counts, logs.log_state_readout,
                                 logs.log_parameter_check, logs.log_restore_consistency],
                         ids=lambda j: j.__name__)
def test_log_lines_are_filtered_by_kind_before_the_shuffle(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    scan = next(i for i, line in enumerate(plan) if "value#" in line and "Relation" in line)
    above = [line for line in plan[:scan] if "Filter" in line or "Aggregate" in line]
    assert "Filter" in above[-1] and "value#" in above[-1]
    # The parser stands in the plan once or twice, not once for each use of each of its fields.
    assert sum(line.count("regexp_replace") for line in plan) <= 40


def test_forward_lookups_take_time_in_proportion_to_rows(spark):
    moments = spark.range(10).select(F.lit("a").alias("app"), F.timestamp_seconds("id").alias("ts"))
    found = asof_lookup(moments, moments, ["app"], F.col("ts"), F.col("ts"), {}, "next", direction="forward")
    plan = found._jdf.queryExecution().optimizedPlan().toString().lower()
    # Spark works such frames out anew for each row, up to the end of the partition.
    assert "rowframe" in plan and "unboundedfollowing" not in plan


def test_the_first_record_of_a_run_is_found_without_frames_to_the_end(spark, small_dir):
    plan = runs.restore_report(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString().lower()
    # Sums over whole partitions may reach to the end: they are worked out once.
    assert plan.count("unboundedfollowing") == plan.count("unboundedpreceding$(), unboundedfollowing")


def test_earlier_counts_are_not_joined_to_records_by_key_alone(spark):
    records = spark.range(4).select(F.lit(0).alias("key"), F.col("id"))
    before = spark.range(1).select(F.lit(0).alias("key"), F.lit(10).cast("bigint").alias("n"))
    counted = bucketed_running_counts(records, {"n": ["key"]}, [F.col("id")], F.floor(F.col("id") / 2),
                                      carry_in={"n": before})
    plan = counted._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1
    assert sorted(r.n for r in counted.collect()) == [11, 12, 13, 14]


def test_all_running_counts_take_one_shuffle_of_the_records(spark):
    records = spark.range(40).select(F.lit("a").alias("app"), (F.col("id") % 3).alias("age"), "id")
    counted = bucketed_running_counts(records, {"n": ["app"], "of_age": ["app", "age"]}, [F.col("id")],
                                      F.floor(F.col("id") / 7))
    plan = counted._jdf.queryExecution().optimizedPlan().toString().splitlines()
    # One join brings the records their offsets; the others are among the offsets.
    above = plan[:next(i for i, line in enumerate(plan) if "RepartitionByExpression" in line)]
    assert sum("Join " in line for line in above) == 1
    assert all((r.n, r.of_age) == (r.id + 1, r.id // 3 + 1) for r in counted.collect())


def test_first_records_are_looked_for_in_few_buckets(spark):
    rows = spark.range(1, 60).select(
        F.lit("a").alias("app"), F.timestamp_seconds(F.col("id") * 600).alias("ingest_ts"),
        (100 - F.col("id")).alias("record_id"))
    starts = spark.createDataFrame([(1, 0), (2, 600), (3, 3601), (4, 7199), (5, 35000)], "run_id int, s int")
    found = runs.first_records(starts.select("run_id", F.lit("a").alias("app"), F.timestamp_seconds("s")
                                             .alias("started_ts")), rows)
    assert {r.run_id: r.first.record_id for r in found.collect()} == {1: 99, 2: 99, 3: 93, 4: 88, 5: 41}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    # Windows run over one row for each bucket, never over the records.
    assert plan.count("max(ingest_ts") >= 1 and "record_id" not in "".join(
        line for line in plan.splitlines() if "Window [" in line)
