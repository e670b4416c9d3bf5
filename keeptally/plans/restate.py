"""Repair published counts after a data problem, without counting everything again.

A producer sent bad records. Each application that counted any goes back to its last snapshot
before the first of them and replays its records since then, but for the bad ones.

The published table is kept in editions. The first holds all counts; a repair adds one with the
restated rows and, for each application, the time from which they replace what was there. An
edition is written aside and then renamed into place. That one step publishes it, so readers see
all of a repair or nothing of it, and rows before the restart point are never written again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keeptally.functions.attrs import attrs_string_field
from keeptally.functions.names import canonical_name
from keeptally.functions.periods import period_micros
from keeptally.plans.snapshots import (retention_frame, snapshot_catalog, snapshot_state_frame,
                                       snapshots_before)
from keeptally.plans.users import DEFAULT_BUCKET, USER_SERVICE_COLUMNS, count_users, valid_records
from keeptally.session import materialize, new_work_dir, stored
from keeptally.sources.tables import read_table

RANGES_SCHEMA = "app STRING, after_ts TIMESTAMP"


@dataclass(frozen=True)
class PublishedCounts:
    """The published counts of users, one edition a folder under ``root``."""

    spark: SparkSession
    root: str

    def _path(self, name: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")

    def _files(self):
        return self._path("").getFileSystem(self.spark._jsc.hadoopConfiguration())

    def editions(self) -> list[tuple[int, str]]:
        """Number and name of every edition, oldest first."""
        found = self._files().globStatus(self._path("edition-*")) or []
        parts = [status.getPath().getName().split("-", 2) for status in found]
        return sorted((int(number), name) for _, number, name in parts)

    def publish(self, name: str, counts: DataFrame, ranges: DataFrame | None = None,
                quarantine: DataFrame | None = None) -> bool:
        """Add an edition; returns False, and changes nothing, if there is one of that name.

        ``ranges`` (``app, after_ts``) tells what the counts replace: an application's rows that
        arrived after that time, or all of them if it is null. Without it they replace nothing.
        """
        editions = self.editions()
        if name in [known for _, known in editions]:
            return False
        staged = new_work_dir(self.spark, "staged-edition")
        counts.write.parquet(f"{staged}/rows")
        if ranges is None:
            ranges = self.spark.createDataFrame([], RANGES_SCHEMA)
        ranges.select("app", "after_ts").write.parquet(f"{staged}/ranges")
        if quarantine is not None:
            quarantine.write.parquet(f"{staged}/quarantine")
        files, number = self._files(), 1 + max((n for n, _ in editions), default=-1)
        files.mkdirs(self._path(""))
        if not files.rename(self.spark._jvm.org.apache.hadoop.fs.Path(staged),
                            self._path(f"edition-{number:06d}-{name}")):
            raise RuntimeError(f"could not publish {name!r} under {self.root}")
        return True

    def read(self, before: str | None = None) -> DataFrame:
        """The counts as they stand: of each row, what no later edition has replaced.

        With ``before``, as they stood before the edition of that name, if there is one.
        """
        rows = ranges = None
        for number, name in self.editions():
            if name == before:
                break
            folder = f"{self.root}/edition-{number:06d}-{name}"
            part = self.spark.read.parquet(f"{folder}/rows").withColumn("edition", F.lit(number))
            span = self.spark.read.schema(RANGES_SCHEMA).parquet(f"{folder}/ranges").select(
                "app", F.struct(F.lit(number).alias("edition"), "after_ts").alias("range"))
            rows = part if rows is None else rows.unionByName(part)
            ranges = span if ranges is None else ranges.unionByName(span)
        if rows is None or ranges is None:
            raise ValueError(f"nothing is published under {self.root}")
        # One entry for each repair that an application ever had.
        replaced = ranges.groupBy("app").agg(F.collect_list("range").alias("ranges"))
        newer = F.exists("ranges", lambda r: (r["edition"] > F.col("edition")) & (
            r["after_ts"].isNull() | (F.col("ingest_ts") > r["after_ts"])))
        return (rows.join(replaced, "app", "left").where(~F.coalesce(newer, F.lit(False)))
                .drop("edition", "ranges"))


def marked_records(rows: DataFrame, producer: str, since: str | None = None,
                   last: str = "1 hour") -> DataFrame:
    """All valid records with ``bad``: first delivered by ``producer``, at or after ``since``.

    Without ``since``, the time begins ``last`` before the application's latest valid record.
    """
    sent = attrs_string_field(F.col("attrs"), "producer")
    records = materialize(valid_records(
        rows.withColumn("suspect", F.coalesce(sent == producer, F.lit(False))), ["suspect"]))
    if since is not None:
        from_then = F.col("ingest_ts") >= F.lit(since).cast("timestamp")
        return records.withColumn("bad", F.col("suspect") & from_then)
    latest = records.groupBy("app").agg(F.max("ingest_ts").alias("_latest"))
    from_then = F.unix_micros("ingest_ts") >= F.unix_micros("_latest") - period_micros(last)
    # One row for each application; records stay where they are, also those without an application.
    return (records.join(F.broadcast(latest), "app", "left")
            .withColumn("bad", F.col("suspect") & from_then).drop("_latest"))


def restart_points(marked: DataFrame, retention: DataFrame) -> DataFrame:
    """``(app, snapshot_name, cut_ts)`` of every app with bad records: its last snapshot before them.

    Both are null where no retained snapshot is old enough; the application then starts from zero.
    """
    first = marked.where("bad").groupBy("app").agg(
        F.timestamp_micros(F.unix_micros(F.min("ingest_ts")) - 1).alias("ts"))
    return materialize(first.select("app").join(snapshots_before(retention, first), "app", "left"))


def restated_rows(marked: DataFrame, restarts: DataFrame, state: DataFrame,
                  published: DataFrame) -> DataFrame:
    """Counts without the bad records from the restart points on, beside the published ones.

    ``state`` is the stored state of snapshots; it is counted on from as it is.
    """
    stored = state.join(restarts.select("snapshot_name"), "snapshot_name")
    # One row for each application; only rows after its restart point are moved.
    since = lambda df: df.join(F.broadcast(restarts), "app").where(
        F.col("cut_ts").isNull() | (F.col("ingest_ts") > F.col("cut_ts")))
    replayed = materialize(since(marked).where(~F.col("bad")).select("record_id", "app", "ingest_ts", "age"))
    counted = count_users(
        replayed, carry_in=stored.select("app", "total_users").distinct(),
        age_carry_in=stored.select("app", "age", "amount"))
    before = since(published).select("record_id", F.col("total_users").alias("published_total"),
                                     F.col("amount").alias("published_amount"))
    return (counted.join(before, "record_id").join(F.broadcast(restarts.select("app", "snapshot_name")), "app")
            .select("record_id", "app", "snapshot_name", "ingest_ts", "age", "total_users", "amount",
                    "published_total", "published_amount"))


def restate_counts(spark: SparkSession, base_dir: str, producer: str = "src-1",
                   since: str | None = None, published_root: str | None = None,
                   name: str = "repair") -> DataFrame:
    """Take a producer's bad records out of the published counts, from the last good snapshots on.

    The bad records go to the new edition's quarantine table. ``name`` tells repairs apart: run
    again, one that is published changes nothing. Without ``published_root`` the counts are
    published first.
    """
    rows = read_table(spark, base_dir, "user_records")
    table = PublishedCounts(spark, published_root or new_work_dir(spark, "published-counts"))
    with stored(marked_records(rows, producer, since)) as marked:
        if not table.editions():
            table.publish("all", count_users(marked))
        bad = materialize(marked.where("bad"))
        catalog = snapshot_catalog(spark, base_dir)
        restarts = restart_points(bad, retention_frame(catalog, read_table(spark, base_dir, "applications")))
        state = new_work_dir(spark, "restart-state")
        # One snapshot for each application at most, so a record meets no more than one in an hour.
        chosen = catalog.join(restarts.select("snapshot_name"), "snapshot_name", "left_semi")
        snapshot_state_frame(F.broadcast(chosen), marked, DEFAULT_BUCKET).write.parquet(state)
        restated = materialize(restated_rows(marked, restarts, spark.read.parquet(state), table.read(name)))
        counts = restated.withColumn("name", canonical_name(F.col("age"))).select(*USER_SERVICE_COLUMNS)
        table.publish(name, counts, restarts.select("app", F.col("cut_ts").alias("after_ts")),
                      bad.drop("bad", "suspect"))
    return restated


def _restate_sql() -> str:
    from keeptally.plans.snapshots import AUDIT_SQL
    from keeptally.plans.users import FIRST_DELIVERIES_SQL

    return f"""
WITH {FIRST_DELIVERIES_SQL}, {AUDIT_SQL},
kept AS (
  SELECT c.app, c.cut_ts, c.snapshot_name FROM (
    SELECT *, row_number() OVER (PARTITION BY app ORDER BY cut_ts DESC, snapshot_name DESC) AS r
    FROM catalog) c JOIN keeps k USING (app) WHERE c.r <= k.keep),
marked AS (
  SELECT *, coalesce(CASE WHEN json_valid(attrs) AND json_type(attrs) = 'OBJECT'
                AND json_type(attrs, '$.producer') = 'VARCHAR' THEN attrs ->> '$.producer' END = 'src-1', false)
            AND ingest_ts >= max(ingest_ts) OVER (PARTITION BY app) - INTERVAL 1 HOUR AS bad
  FROM valid_records),
firsts AS (SELECT app, min(ingest_ts) AS ts FROM marked WHERE bad GROUP BY app),
restarts AS (SELECT f.app, max(k.cut_ts) AS cut_ts, arg_max(k.snapshot_name, (k.cut_ts, k.snapshot_name)) AS snapshot_name
             FROM firsts f LEFT JOIN kept k ON k.app = f.app AND k.cut_ts < f.ts GROUP BY f.app),
counted AS (
  SELECT *, row_number() OVER by_app AS published_total, row_number() OVER by_age AS published_amount,
         count(*) FILTER (bad) OVER by_app AS bad_total, count(*) FILTER (bad) OVER by_age AS bad_amount
  FROM marked WINDOW by_app AS (PARTITION BY app ORDER BY ingest_ts, record_id),
                     by_age AS (PARTITION BY app, age ORDER BY ingest_ts, record_id))
SELECT c.record_id, c.app, r.snapshot_name, c.ingest_ts, c.age, published_total - bad_total AS total_users,
       published_amount - bad_amount AS amount, published_total, published_amount
FROM counted c JOIN restarts r USING (app) WHERE NOT bad AND (r.cut_ts IS NULL OR c.ingest_ts > r.cut_ts)"""


RESTATE_COUNTS_SQL = _restate_sql()
