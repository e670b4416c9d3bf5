"""A live running count of user records under any key, such as (app, age) or none at all.

Every record is counted once, at its first delivery, whatever later deliveries carry. Which
records were seen is kept in a table with one part for each micro-batch. The new records of a
micro-batch are numbered in arrival order on top of the counts that the batch before left. The
numbering is cut into time buckets, so that one key may hold every record and still be spread
over many tasks.

The counts after batch N are partition ``batch_id=N`` of a small table with one row for each key.
Batch N reads those of N-1 and overwrites its own partitions, so a replay after a crash gives the
same rows. A stream can also start from counts reached elsewhere, such as stored snapshots; they
take the place of batch -1.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keeptally.functions.attrs import attrs_string_field
from keeptally.functions.names import canonical_name, is_valid_age
from keeptally.functions.periods import period_index
from keeptally.operators.running import bucketed_running_counts
from keeptally.plans.users import DEFAULT_BUCKET
from keeptally.streaming.operations import file_stream
from keeptally.streaming.tables import (empty_table, path_exists, read_partition, read_table,
                                        write_partition)
from keeptally.streaming.triggers import trigger
from keeptally.streaming.user_counts import keep_new_records

KEY_TYPES = {"app": "STRING", "age": "INT", "name": "STRING", "producer": "STRING"}
CUT_SCHEMA = "app STRING, snapshot_name STRING, cut_ts TIMESTAMP"
BEFORE_FIRST = -1


@dataclass(frozen=True)
class KeyedLayout:
    """Where one keyed count keeps its output, the records seen, counts and checkpoint."""

    root: str
    keys: tuple[str, ...] = ("app", "age")
    tell_producer: bool = False  # also if it is no key; it must be parsed out of long texts

    def __post_init__(self) -> None:
        if unknown := set(self.keys) - set(KEY_TYPES):
            raise ValueError(f"records can't be counted by {sorted(unknown)}; choose from {list(KEY_TYPES)}")

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    @property
    def records(self) -> str:
        return f"{self.root}/records"

    @property
    def counts(self) -> str:
        return f"{self.root}/counts_by_{'_'.join(self.keys) or 'nothing'}"

    @property
    def cuts(self) -> str:
        return f"{self.root}/cuts"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def counts_schema(self) -> str:
        return ", ".join([*(f"{k} {KEY_TYPES[k]}" for k in self.keys), "amount BIGINT"])

    @property
    def columns(self) -> list[str]:
        producer = ["producer"] if self.reads_producer else []
        return ["record_id", "app", "age", "name", *producer, "ingest_ts", "amount"]

    @property
    def reads_producer(self) -> bool:
        return self.tell_producer or "producer" in self.keys


class KeyedCountBatch:
    """The ``foreachBatch`` function of a keyed count."""

    def __init__(self, layout: KeyedLayout, bucket: str = DEFAULT_BUCKET):
        self.layout = layout
        self.bucket = bucket

    def key(self) -> Column:
        """All key columns as one, in which null equals null; a constant without any."""
        return F.struct(*self.layout.keys) if self.layout.keys else F.struct(F.lit(0).alias("all"))

    def counts_before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        schema = self.layout.counts_schema
        found = read_partition(spark, self.layout.counts, "batch_id", batch_id - 1, schema)
        if found is not None:
            return found
        if batch_id > 0:
            raise RuntimeError(f"the counts of batch {batch_id - 1} are missing in "
                               f"{self.layout.counts}; counting cannot go on without them")
        return empty_table(spark, schema)

    def __call__(self, deliveries: DataFrame, batch_id: int) -> None:
        spark = deliveries.sparkSession
        before = self.counts_before(spark, batch_id)
        more = ["producer"] if self.layout.reads_producer else []
        new = (keep_new_records(deliveries, self.layout.records, batch_id, *more)
               .where(is_valid_age(F.col("age"))).withColumn("name", canonical_name(F.col("age"))))
        if path_exists(spark, self.layout.cuts):
            cuts = read_table(spark, self.layout.cuts, CUT_SCHEMA).select("app", "cut_ts")
            new = new.join(F.broadcast(cuts), "app", "left").where(
                F.col("cut_ts").isNull() | (F.col("ingest_ts") > F.col("cut_ts")))
        counted = bucketed_running_counts(
            new.withColumn("key", self.key()), {"amount": ["key"]},
            [F.col("ingest_ts"), F.col("record_id")], period_index(F.col("ingest_ts"), self.bucket),
            carry_in={"amount": before.select(self.key().alias("key"), "amount")})
        write_partition(counted.select(*self.layout.columns), self.layout.output, "batch_id", batch_id)

        written = read_table(spark, f"{self.layout.output}/batch_id={batch_id}")
        after = (before.unionByName(written.select(*self.layout.keys, "amount"))
                 .groupBy(*self.layout.keys).agg(F.max("amount").alias("amount"))
                 .where(F.col("amount").isNotNull()))
        write_partition(after, self.layout.counts, "batch_id", batch_id)


def start_from_counts(counts: DataFrame, cuts: DataFrame, layout: KeyedLayout) -> None:
    """Let a new keyed count go on from ``counts`` (its keys and ``amount``).

    ``cuts`` (``app, snapshot_name, cut_ts``) tells up to when the records of an application are in
    these counts already; those first delivered later are counted, and all of an application
    without a cut. Both are stored as given, before the stream starts. A count that has begun can't
    be given another start.
    """
    spark = counts.sparkSession
    if path_exists(spark, layout.checkpoint):
        raise ValueError(f"{layout.root} has begun to count; choose a new folder")
    write_partition(counts.select(*layout.keys, F.col("amount").cast("bigint").alias("amount")),
                    layout.counts, "batch_id", BEFORE_FIRST)
    cuts.select("app", "snapshot_name", "cut_ts").write.mode("overwrite").parquet(layout.cuts)


def start_keyed_count_stream(spark: SparkSession, landing_dir: str, layout: KeyedLayout,
                             max_files_per_trigger: int = 1,
                             every: str | None = None) -> StreamingQuery:
    """Count landed user records by the layout's keys as they stream in.

    Files must arrive in ingest order. Started again with the same layout, the count goes on where
    it stopped.
    """
    stream = file_stream(spark, "user_records", landing_dir, max_files_per_trigger)
    if layout.reads_producer:
        stream = stream.withColumn("producer", attrs_string_field(F.col("attrs"), "producer"))
    return (stream.writeStream.queryName("keyed_count")
            .outputMode("append").foreachBatch(KeyedCountBatch(layout))
            .option("checkpointLocation", layout.checkpoint).trigger(**trigger(every)).start())


def keyed_counts(spark: SparkSession, layout: KeyedLayout) -> DataFrame:
    """Every record counted so far, with the count of its key when it arrived."""
    if not path_exists(spark, layout.output):
        types = KEY_TYPES | {"record_id": "BIGINT", "ingest_ts": "TIMESTAMP", "amount": "BIGINT"}
        return empty_table(spark, ", ".join(f"{c} {types[c]}" for c in layout.columns))
    return read_table(spark, layout.output).select(*layout.columns)


def export_keyed_counts(spark: SparkSession, layout: KeyedLayout, batch_id: int) -> DataFrame:
    """The counts by key after a committed batch; one not committed may still be replayed."""
    if not path_exists(spark, f"{layout.checkpoint}/commits/{batch_id}"):
        raise ValueError(f"batch {batch_id} is not committed")
    return read_partition(spark, layout.counts, "batch_id", batch_id, layout.counts_schema)
