"""Daily batch jobs that carry state from one run to the next.

Each run handles one UTC ingest day and writes that day's partitions with
dynamic partition overwrite, so rerunning a day replaces exactly its own output
and state. A record counts on the day of its first delivery: the ids seen on
earlier days are kept per day, and a day's first deliveries are those not seen
before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keeptally.functions.names import is_valid_age
from keeptally.functions.periods import DAY_US, utc_date
from keeptally.operators.deliveries import first_deliveries
from keeptally.plans.users import DEFAULT_BUCKET, USER_SERVICE_COLUMNS, count_users
from keeptally.session import materialize
from keeptally.sources.tables import read_table
from keeptally.streaming.tables import path_exists, upsert_version, write_partition

SEEN_SCHEMA = "record_id BIGINT"
APP_STATE_SCHEMA = "app STRING, total_users BIGINT"
AGE_STATE_SCHEMA = "app STRING, age INT, amount BIGINT"
MERGED_STATE_SCHEMA = "app STRING, age INT, amount BIGINT, last_ingest_ts TIMESTAMP"
EPOCH = dt.date(1970, 1, 1)


def ingest_days(rows: DataFrame) -> list[dt.date]:
    """The UTC ingest days present, in order (one small aggregate)."""
    days = rows.select(utc_date(F.col("ingest_ts")).alias("d")).distinct().orderBy("d").collect()
    return [r.d for r in days]


def _earlier(spark: SparkSession, path: str, day: dt.date, schema: str) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    table = spark.read.schema(f"{schema}, day DATE").parquet(path)
    return table.where(F.col("day") < F.lit(day))


def _latest_before(spark: SparkSession, path: str, day: dt.date, schema: str) -> DataFrame | None:
    earlier = _earlier(spark, path, day, schema)
    if earlier is None:
        return None
    last = earlier.agg(F.max("day")).collect()[0][0]
    return None if last is None else earlier.where(F.col("day") == F.lit(last)).drop("day")


def new_records_of_day(spark: SparkSession, rows: DataFrame, seen_path: str,
                       day: dt.date) -> DataFrame:
    """First deliveries of records first delivered on ``day``; records seen before are left out.

    Seen ids are stored in order and mostly rise with time, so the scan skips those outside
    the range of the day's own ids instead of reading every earlier day.
    """
    start = (day - EPOCH).days * DAY_US
    # A range of plain timestamps reaches the scan, so only the day's row groups are read.
    day_rows = rows.where((F.col("ingest_ts") >= F.timestamp_micros(F.lit(start)))
                          & (F.col("ingest_ts") < F.timestamp_micros(F.lit(start + DAY_US))))
    firsts = first_deliveries(day_rows, ["record_id", "app", "ingest_ts", "age"])
    seen = _earlier(spark, seen_path, day, SEEN_SCHEMA)
    if seen is not None:
        ids = day_rows.agg(F.min("record_id").alias("low"), F.max("record_id").alias("high")).first()
        seen = seen.where(F.col("record_id").between(ids.low, ids.high))
        firsts = firsts.join(seen.select("record_id"), "record_id", "left_anti")
    return firsts


class IncrementalCounting:
    """The daily form of the counters, with its output and state under ``root``."""

    def __init__(self, root: str, bucket: str = DEFAULT_BUCKET):
        self.root = root.rstrip("/")
        self.bucket = bucket

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def run_day(self, spark: SparkSession, rows: DataFrame, day: dt.date) -> None:
        """Count the records first delivered on ``day`` on top of the previous run's state."""
        fresh = materialize(new_records_of_day(spark, rows, self.path("seen"), day))
        apps = _latest_before(spark, self.path("state_apps"), day, APP_STATE_SCHEMA)
        ages = _latest_before(spark, self.path("state_ages"), day, AGE_STATE_SCHEMA)
        apps = apps if apps is not None else spark.createDataFrame([], APP_STATE_SCHEMA)
        ages = ages if ages is not None else spark.createDataFrame([], AGE_STATE_SCHEMA)
        counted = count_users(fresh.where(is_valid_age(F.col("age"))), carry_in=apps,
                              age_carry_in=ages, bucket=self.bucket)
        out = materialize(counted.select(*USER_SERVICE_COLUMNS).withColumn(
            "ingest_date", utc_date(F.col("ingest_ts"))))
        write_partition(out.drop("ingest_date"), self.path("output"), "ingest_date", day)
        write_partition(fresh.select("record_id").sort("record_id"), self.path("seen"), "day", day)
        new_ages = (ages.unionByName(out.select("app", "age", "amount"))
                    .groupBy("app", "age").agg(F.max("amount").alias("amount")))
        new_apps = (apps.unionByName(out.select("app", "total_users"))
                    .groupBy("app").agg(F.max("total_users").alias("total_users")))
        write_partition(new_ages, self.path("state_ages"), "day", day)
        write_partition(new_apps, self.path("state_apps"), "day", day)

    def output(self, spark: SparkSession) -> DataFrame:
        out = spark.read.parquet(self.path("output"))
        return out.select("record_id", "app", "ingest_ts", "ingest_date", "age", "name",
                          "total_users", "amount")


def incremental_user_service(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the daily counting job over every ingest day in order; return all rows written."""
    from keeptally.session import new_work_dir

    rows = read_table(spark, base_dir, "user_records")
    job = IncrementalCounting(new_work_dir(spark, "incremental-user-service"))
    for day in ingest_days(rows):
        job.run_day(spark, rows, day)
    return job.output(spark)


class MergedState:
    """The per-(app, age) counter state, merged from each day's new records.

    Version ``day=D`` of the state is the previous version with the day's
    increments merged in by key; applied days are the versions present, so
    rerunning an applied day is a no-op.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def applied(self, spark: SparkSession) -> set[dt.date]:
        if not path_exists(spark, f"{self.root}/state"):
            return set()
        days = spark.read.parquet(f"{self.root}/state").select("day").distinct().collect()
        return {r.day for r in days}

    def run_day(self, spark: SparkSession, rows: DataFrame, day: dt.date) -> None:
        if day in self.applied(spark):
            return
        fresh = materialize(new_records_of_day(spark, rows, f"{self.root}/seen", day))
        increments = (fresh.where(is_valid_age(F.col("age"))).groupBy("app", "age")
                      .agg(F.count(F.lit(1)).alias("inc"), F.max("ingest_ts").alias("inc_ts")))
        prev = _latest_before(spark, f"{self.root}/state", day, MERGED_STATE_SCHEMA)
        prev = prev if prev is not None else spark.createDataFrame([], MERGED_STATE_SCHEMA)
        merged = prev.join(increments, ["app", "age"], "full_outer").select(
            "app", "age",
            (F.coalesce("amount", F.lit(0)) + F.coalesce("inc", F.lit(0))).cast("bigint")
            .alias("amount"),
            F.greatest("last_ingest_ts", "inc_ts").alias("last_ingest_ts"))
        write_partition(fresh.select("record_id").sort("record_id"), f"{self.root}/seen", "day", day)
        write_partition(merged, f"{self.root}/state", "day", day)

    def current(self, spark: SparkSession) -> DataFrame:
        state = spark.read.parquet(f"{self.root}/state")
        last = state.agg(F.max("day")).collect()[0][0]
        return state.where(F.col("day") == F.lit(last)).select(
            "app", "age", "amount", "last_ingest_ts")


def state_table_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge each ingest day's new valid records into the per-(app, age) state table."""
    from keeptally.session import new_work_dir

    rows = read_table(spark, base_dir, "user_records")
    job = MergedState(new_work_dir(spark, "state-table-merge"))
    for day in ingest_days(rows):
        job.run_day(spark, rows, day)
    return job.current(spark)


AUDIT_TABLE_SCHEMA = ("request_id BIGINT, app STRING, requested_ts TIMESTAMP, cause STRING, "
                      "snapshot_name STRING, outcome STRING")


def merge_audit(spark: SparkSession, table_root: str, version: int, requests: DataFrame,
                status: DataFrame, ops: DataFrame) -> None:
    """Audit the requests seen so far and merge them into the audit table by request id.

    New ids are inserted and changed outcomes updated; nothing is deleted.
    """
    from keeptally.plans.snapshots import audit_frame

    upsert_version(audit_frame(requests, status, ops), ["request_id"], table_root, version,
                   AUDIT_TABLE_SCHEMA)


def audit_table_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep the audit table current: one merge per request day, then one for late operations."""
    from keeptally.session import new_work_dir
    from keeptally.streaming.tables import latest_version

    requests = read_table(spark, base_dir, "snapshot_requests")
    status = read_table(spark, base_dir, "app_status")
    ops = read_table(spark, base_dir, "state_operations")
    root = new_work_dir(spark, "audit-table")
    days = [r.d for r in requests.select(utc_date(F.col("requested_ts")).alias("d"))
            .distinct().orderBy("d").collect()]
    version = 0
    for day in days:
        end = F.timestamp_micros(F.lit(((day - EPOCH).days + 1) * DAY_US))
        merge_audit(spark, root, version, requests.where(F.col("requested_ts") < end),
                    status.where(F.col("ts") < end), ops.where(F.col("started_ts") < end))
        version += 1
    # Operation outcomes that arrived after the last request day.
    merge_audit(spark, root, version, requests, status, ops)
    return latest_version(spark, root, AUDIT_TABLE_SCHEMA)


def _result_statements():
    from keeptally.plans.snapshots import SNAPSHOT_AUDIT_SQL
    from keeptally.plans.users import FIRST_DELIVERIES_SQL, USER_SERVICE_SQL

    incremental = f"""
SELECT record_id, app, ingest_ts, CAST(timezone('UTC', ingest_ts) AS DATE) AS ingest_date, age, name,
       total_users, amount
FROM ({USER_SERVICE_SQL})"""
    merged = f"""
WITH {FIRST_DELIVERIES_SQL}
SELECT app, age, count(*) AS amount, max(ingest_ts) AS last_ingest_ts FROM valid_records GROUP BY 1, 2"""
    return incremental, merged, SNAPSHOT_AUDIT_SQL


# DuckDB statements stating what the daily jobs hold after their last run.
INCREMENTAL_USER_SERVICE_SQL, STATE_TABLE_MERGE_SQL, AUDIT_TABLE_MERGE_SQL = _result_statements()
