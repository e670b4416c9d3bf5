"""The user counters: per-record running totals, overall and per age, per application.

For every valid user record of an application, in arrival order, the job reports
how many valid records the application has counted so far (``total_users``) and
how many of the same age (``amount``). The state the counters hold after the
whole input is ``total_users`` per application and ``age_statistics`` per age.

Records are landed deliveries reduced to first deliveries
(:mod:`keeptally.operators.deliveries`); a record is valid when its age is 1..10.
Arrival order within an application is (first ``ingest_ts``, ``record_id``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keeptally.functions.names import canonical_name, is_valid_age
from keeptally.functions.periods import period_index
from keeptally.operators.deliveries import first_deliveries
from keeptally.operators.running import bucketed_running_counts
from keeptally.sources.tables import read_table

# Width of the order buckets of the running counts: small enough that one
# bucket of the hottest application fits a task, large enough that the table
# of per-bucket offsets stays small.
DEFAULT_BUCKET = "1 hour"

USER_SERVICE_COLUMNS = ["record_id", "app", "ingest_ts", "age", "name", "total_users", "amount"]


def valid_records(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """First deliveries with an age of 1..10, the records the counters count."""
    cols = list(dict.fromkeys(["record_id", "app", "ingest_ts", "age"] + (columns or [])))
    return first_deliveries(rows, cols).where(is_valid_age(F.col("age")))


def count_users(records: DataFrame, carry_in: DataFrame | None = None,
                age_carry_in: DataFrame | None = None,
                bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Running ``total_users`` per app and ``amount`` per (app, age) over valid records.

    ``records`` holds one row per record (``record_id, app, ingest_ts, age``).
    ``carry_in`` (``app, total_users``) and ``age_carry_in`` (``app, age,
    amount``) give counts reached before these records, as after a restore.
    """
    carry = {}
    if carry_in is not None:
        carry["total_users"] = carry_in
    if age_carry_in is not None:
        carry["amount"] = age_carry_in
    counted = bucketed_running_counts(
        records,
        counts={"total_users": ["app"], "amount": ["app", "age"]},
        order=[F.col("ingest_ts"), F.col("record_id")],
        bucket=period_index(F.col("ingest_ts"), bucket),
        carry_in=carry,
    )
    return counted.select(
        "record_id", "app", "ingest_ts", "age",
        canonical_name(F.col("age")).alias("name"), "total_users", "amount")


def user_service_frame(rows: DataFrame, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """``user_service`` over a DataFrame of landed delivery rows."""
    return count_users(valid_records(rows), bucket=bucket)


def user_service(spark: SparkSession, base_dir: str, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """For every valid user record, the app's running total and the running count of its age."""
    return user_service_frame(read_table(spark, base_dir, "user_records"), bucket)


def running_user_total(spark: SparkSession, base_dir: str,
                       bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """For every valid record, the number of valid records of its app so far, itself included."""
    recs = valid_records(read_table(spark, base_dir, "user_records"))
    counted = bucketed_running_counts(
        recs, {"total_users": ["app"]}, [F.col("ingest_ts"), F.col("record_id")],
        period_index(F.col("ingest_ts"), bucket))
    return counted.select("record_id", "app", "total_users")


def running_age_count(spark: SparkSession, base_dir: str,
                      bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """For every valid record, the number of valid records of its app and age so far."""
    recs = valid_records(read_table(spark, base_dir, "user_records"))
    counted = bucketed_running_counts(
        recs, {"amount": ["app", "age"]}, [F.col("ingest_ts"), F.col("record_id")],
        period_index(F.col("ingest_ts"), bucket))
    return counted.select("record_id", "app", "age", "amount")


def age_statistics_frame(rows: DataFrame) -> DataFrame:
    """Valid records per (app, age): the per-age counter's state after the input."""
    return (valid_records(rows).groupBy("app", "age")
            .agg(F.count(F.lit(1)).alias("amount")))


def age_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid records per (app, age): the per-age counter's state after the whole input."""
    return age_statistics_frame(read_table(spark, base_dir, "user_records"))


def total_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid records per app, 0 for apps configured or landed without any."""
    rows = read_table(spark, base_dir, "user_records")
    apps = read_table(spark, base_dir, "applications").select("app").union(
        rows.select("app")).distinct()
    counts = valid_records(rows).groupBy("app").agg(F.count(F.lit(1)).alias("total_users"))
    return (apps.join(counts, "app", "left")
            .select("app", F.coalesce("total_users", F.lit(0)).cast("bigint").alias("total_users")))


# DuckDB statements stating what the counters return, over the landed tables.
FIRST_DELIVERIES_SQL = """
first_deliveries AS (
  SELECT * EXCLUDE (delivery_rank) FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY ingest_ts, source_file)
              AS delivery_rank
    FROM user_records) WHERE delivery_rank = 1),
valid_records AS (SELECT * FROM first_deliveries WHERE age BETWEEN 1 AND 10)"""

USER_SERVICE_SQL = f"""
WITH {FIRST_DELIVERIES_SQL}
SELECT record_id, app, ingest_ts, age,
       ['Kate', 'Jon', 'Bob', 'Peter', 'Rob'][age % 5 + 1] AS name,
       row_number() OVER (PARTITION BY app ORDER BY ingest_ts, record_id) AS total_users,
       row_number() OVER (PARTITION BY app, age ORDER BY ingest_ts, record_id) AS amount
FROM valid_records"""

RUNNING_USER_TOTAL_SQL = f"""
WITH {FIRST_DELIVERIES_SQL}
SELECT record_id, app,
       row_number() OVER (PARTITION BY app ORDER BY ingest_ts, record_id) AS total_users
FROM valid_records"""

RUNNING_AGE_COUNT_SQL = f"""
WITH {FIRST_DELIVERIES_SQL}
SELECT record_id, app, age,
       row_number() OVER (PARTITION BY app, age ORDER BY ingest_ts, record_id) AS amount
FROM valid_records"""

AGE_STATISTICS_SQL = f"""
WITH {FIRST_DELIVERIES_SQL}
SELECT app, age, count(*) AS amount FROM valid_records GROUP BY app, age"""

TOTAL_USERS_SQL = f"""
WITH {FIRST_DELIVERIES_SQL},
apps AS (SELECT app FROM applications UNION SELECT app FROM user_records)
SELECT a.app, coalesce(c.n, 0) AS total_users
FROM apps a LEFT JOIN (SELECT app, count(*) AS n FROM valid_records GROUP BY app) c USING (app)"""
