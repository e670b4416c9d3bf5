"""The counting job as a stream over landed user records.

Landing files are read in ingest order, in micro-batches of any size. Each
batch:

1. takes the first delivery of each record that no earlier batch delivered, and
   keeps it in a table that later batches look record ids up in; redeliveries
   and copies are left out;
2. counts the valid ones with the previous batch's counts as carry-in;
3. writes its output rows and the new counts as partition ``batch_id=N``.

Batch N reads the records of the batches before it and the counts of batch N-1,
never "the latest", and overwrites its own partitions, so a replay after a crash
gives the same rows exactly once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keeptally.functions.names import is_valid_age
from keeptally.plans.users import DEFAULT_BUCKET, USER_SERVICE_COLUMNS, count_users
from keeptally.session import materialize
from keeptally.sources.tables import SCHEMAS
from keeptally.streaming.tables import (empty_table, path_exists, read_partition, read_table,
                                        write_partition)
from keeptally.streaming.triggers import trigger

APP_STATE_SCHEMA = "app STRING, total_users BIGINT"
AGE_STATE_SCHEMA = "app STRING, age INT, amount BIGINT"
OUTPUT_SCHEMA = ("record_id BIGINT, app STRING, ingest_ts TIMESTAMP, age INT, name STRING, "
                 "total_users BIGINT, amount BIGINT")


@dataclass(frozen=True)
class CountingLayout:
    """Where one counting job keeps its output, the records seen and per-batch counts."""

    root: str

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    @property
    def records(self) -> str:
        return f"{self.root}/records"

    @property
    def app_state(self) -> str:
        return f"{self.root}/state_apps"

    @property
    def age_state(self) -> str:
        return f"{self.root}/state_ages"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


def keep_new_records(deliveries: DataFrame, table: str, batch_id: int, *more: str) -> DataFrame:
    """First deliveries of the records that no earlier batch delivered, kept as the batch's part of ``table``.

    They have the columns that counting needs and those named in ``more``. Record ids mostly rise
    with time, so the scan of earlier batches skips files outside the range of the batch's own ids.
    """
    spark = deliveries.sparkSession
    rows = deliveries.select("record_id", F.struct("ingest_ts", "source_file", "app", "age", *more).alias("delivery"))
    if batch_id > 0:
        ids = deliveries.agg(F.min("record_id").alias("low"), F.max("record_id").alias("high")).first()
        seen = read_table(spark, table, "record_id BIGINT, batch_id BIGINT").where(
            (F.col("batch_id") < batch_id)
            & (F.col("record_id").between(ids.low, ids.high) | F.col("record_id").isNull()))
        rows = rows.unionByName(seen.select("record_id"), allowMissingColumns=True)
    # An id seen before has no delivery here and stands before all deliveries of its record.
    order = Window.partitionBy("record_id").orderBy(F.col("delivery").asc_nulls_first())
    new = (rows.withColumn("_is_first", F.lag(F.lit(True)).over(order).isNull())
           .where(F.col("_is_first") & F.col("delivery").isNotNull()).select("record_id", "delivery.*"))
    write_partition(new.drop("source_file"), table, "batch_id", batch_id)
    return read_partition(spark, table, "batch_id", batch_id, new.drop("source_file").schema)


class CountBatch:
    """The ``foreachBatch`` function of the counting job.

    ``start_state`` optionally seeds the counts before the first batch, as
    ``(apps, ages)`` DataFrames shaped like the state tables; ``counted_from``
    leaves out records first delivered at or before a per-app cut (``app,
    cut_ts``) while still remembering them as seen.
    """

    def __init__(self, layout: CountingLayout, bucket: str = DEFAULT_BUCKET,
                 start_state: tuple[DataFrame, DataFrame] | None = None,
                 counted_from: DataFrame | None = None):
        self.layout = layout
        self.bucket = bucket
        self.start_state = start_state
        self.counted_from = counted_from

    def previous_state(self, spark: SparkSession, batch_id: int):
        if batch_id > 0:
            apps = read_partition(spark, self.layout.app_state, "batch_id", batch_id - 1,
                                  APP_STATE_SCHEMA)
            ages = read_partition(spark, self.layout.age_state, "batch_id", batch_id - 1,
                                  AGE_STATE_SCHEMA)
            if apps is None or ages is None:
                raise RuntimeError(f"the counts of batch {batch_id - 1} are missing in "
                                   f"{self.layout.root}; counting cannot go on without them")
            return apps, ages
        if self.start_state is not None:
            return self.start_state
        return empty_table(spark, APP_STATE_SCHEMA), empty_table(spark, AGE_STATE_SCHEMA)

    def __call__(self, deliveries: DataFrame, batch_id: int) -> None:
        spark = deliveries.sparkSession
        prev_apps, prev_ages = self.previous_state(spark, batch_id)
        valid = keep_new_records(deliveries, self.layout.records, batch_id).where(is_valid_age(F.col("age")))
        if self.counted_from is not None:
            valid = (valid.join(F.broadcast(self.counted_from.select("app", "cut_ts")), "app")
                     .where(F.col("ingest_ts") > F.col("cut_ts")).drop("cut_ts"))
        counted = count_users(
            valid.select("record_id", "app", "ingest_ts", "age"),
            carry_in=prev_apps.select("app", "total_users"),
            age_carry_in=prev_ages, bucket=self.bucket).select(*USER_SERVICE_COLUMNS)
        write_partition(counted, self.layout.output, "batch_id", batch_id)

        out = read_partition(spark, self.layout.output, "batch_id", batch_id, OUTPUT_SCHEMA)
        new_ages = (prev_ages.unionByName(out.select("app", "age", "amount"))
                    .groupBy("app", "age").agg(F.max("amount").alias("amount")))
        new_apps = (prev_apps.unionByName(out.select("app", "total_users"))
                    .groupBy("app").agg(F.max("total_users").alias("total_users")))
        write_partition(new_ages, self.layout.age_state, "batch_id", batch_id)
        write_partition(new_apps, self.layout.app_state, "batch_id", batch_id)


def start_user_service_stream(
    spark: SparkSession, landing_dir: str, layout: CountingLayout,
    max_files_per_trigger: int = 1, available_now: bool = True,
    batch_function: Callable[[DataFrame, int], None] | None = None,
    query_name: str = "user_service_stream",
) -> StreamingQuery:
    """Start the counting job over a landing folder of user-record files.

    Files must arrive in ingest order per application. With ``available_now``
    the query reads what is there and stops; otherwise it keeps running.
    """
    stream = (spark.readStream.schema(SCHEMAS["user_records"])
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir))
    writer = (stream.writeStream.queryName(query_name)
              .outputMode("append")
              .foreachBatch(batch_function or CountBatch(layout))
              .option("checkpointLocation", layout.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def counted_rows(spark: SparkSession, layout: CountingLayout) -> DataFrame:
    """Every row the counting job has written, across batches."""
    if not path_exists(spark, layout.output):
        return empty_table(spark, OUTPUT_SCHEMA)
    return read_table(spark, layout.output).select(*USER_SERVICE_COLUMNS)


def export_counts(spark: SparkSession, layout: CountingLayout, batch_id: int,
                  snapshot_name: str) -> DataFrame:
    """The counters' state after committed batch ``batch_id``, in the snapshot-state shape.

    Only committed batches can be exported: a batch whose commit is not in the
    checkpoint may still be replayed.
    """
    if not path_exists(spark, f"{layout.checkpoint}/commits/{batch_id}"):
        raise ValueError(f"batch {batch_id} is not committed")
    apps = read_partition(spark, layout.app_state, "batch_id", batch_id, APP_STATE_SCHEMA)
    ages = read_partition(spark, layout.age_state, "batch_id", batch_id, AGE_STATE_SCHEMA)
    return (ages.join(apps.select("app", "total_users"), "app")
            .select(F.lit(snapshot_name).alias("snapshot_name"), "app", "age", "amount",
                    "total_users"))


def start_from_snapshot(spark: SparkSession, landing_dir: str, layout: CountingLayout,
                        snapshot_name: str, catalog: DataFrame, state: DataFrame,
                        max_files_per_trigger: int = 1,
                        every: str | None = None) -> StreamingQuery:
    """Start the counting job afresh, in a new checkpoint, from a snapshot's state.

    The snapshot's per-age amounts and total are the initial counts; the stream
    reads the landing area from its start and counts only records first delivered
    to the snapshot's application after its cut. Deliveries to other applications
    are remembered too, since they may be a record's first. The old
    checkpoint is never touched. An unknown snapshot name is an error.
    """
    snap = catalog.where(F.col("snapshot_name") == snapshot_name).select("app", "cut_ts")
    if snap.limit(1).count() == 0:
        raise ValueError(f"unknown snapshot {snapshot_name!r}")
    # The first batch reads the state several times.
    own = materialize(state.where(F.col("snapshot_name") == snapshot_name))
    apps = (snap.select("app").join(own.groupBy("app").agg(F.max("total_users").alias("total_users")),
                                    "app", "left")
            .select("app", F.coalesce("total_users", F.lit(0)).cast("bigint").alias("total_users")))
    ages = own.select("app", "age", F.col("amount").cast("bigint").alias("amount"))
    stream = (spark.readStream.schema(SCHEMAS["user_records"])
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir))
    batch = CountBatch(layout, start_state=(apps, ages), counted_from=snap)
    return (stream.writeStream.queryName("resumed_user_service")
            .outputMode("append").foreachBatch(batch)
            .option("checkpointLocation", layout.checkpoint)
            .trigger(**trigger(every)).start())
