"""Idempotent table writes for micro-batches and daily runs.

A micro-batch or a daily run writes its own partition (``batch_id=N`` or
``day=D``), so a replay after a failure replaces exactly what the failed attempt
wrote and nothing else. A run without rows leaves an empty partition, which
tells it from one that never ran.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keeptally.session import materialize


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any file system that Spark reads."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """A table without rows. Spark knows that it is empty and leaves out the work on it."""
    row = F.lit(None).cast(StructType.fromDDL(schema)).alias("row")
    return spark.range(0).select(row).select("row.*")


def write_partition(df: DataFrame, path: str, column: str, value) -> None:
    """Replace partition ``column=value`` of the Parquet table at ``path`` with ``df``."""
    df.drop(column).write.mode("overwrite").parquet(f"{path}/{column}={value}")


def read_partition(spark: SparkSession, path: str, column: str, value,
                   schema: str | None = None) -> DataFrame | None:
    """Rows of partition ``column=value``, or None when it was never written."""
    partition = f"{path}/{column}={value}"
    return read_table(spark, partition, schema) if path_exists(spark, partition) else None


def read_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All partitions of a table written by ``write_partition``."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


def upsert_version(rows: DataFrame, keys: list[str], root: str, batch_id: int, schema: str,
                   written: set[int] | None = None) -> None:
    """Write version ``batch_id`` of a keyed table: version ``batch_id - 1`` with ``rows`` upserted.

    Each version is a complete table in partition ``version=N``. A replay of
    batch N rebuilds version N from version N-1 again, so it is idempotent.
    Suits tables of aggregates (one row per app and period), not record-level data.

    ``written`` holds the versions that the running job wrote itself. Those before N-1 are then
    deleted; a replay needs none of them.
    """
    spark = rows.sparkSession
    prev = read_partition(spark, root, "version", batch_id - 1, schema) if batch_id > 0 else None
    # A batch is read twice below; what it takes to compute it is done once.
    current = materialize(rows.select(*[F.col(c) for c in _names(schema)]))
    if prev is not None:
        current = prev.join(current.select(*keys), keys, "left_anti").unionByName(current)
    write_partition(current, root, "version", batch_id)
    if written is not None:
        written.add(batch_id)
        for old in sorted(v for v in written if v < batch_id - 1):
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/version={old}")
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            written.discard(old)


def latest_version(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The newest complete version of a table written by ``upsert_version``."""
    if not path_exists(spark, root):
        return empty_table(spark, schema)
    versions = spark.read.schema(schema + ", version BIGINT").parquet(root)
    newest = versions.agg(F.max("version")).collect()[0][0]
    if newest is None:
        return empty_table(spark, schema)
    return versions.where(F.col("version") == newest).drop("version")


def _names(schema: str) -> list[str]:
    return [part.strip().split()[0] for part in schema.split(",")]


def append_new(rows: DataFrame, path: str, keys: list[str],
               partition_by: list[str] | None = None) -> None:
    """Append the rows whose key is not in the table yet; a rerun appends nothing twice.

    Meant for append-only outputs such as an outbox, an audit trail or
    per-snapshot state that must never be rewritten.
    """
    spark = rows.sparkSession
    fresh = rows
    if path_exists(spark, path):
        fresh = rows.join(spark.read.parquet(path).select(*keys), keys, "left_anti").select(
            *rows.columns)
    writer = fresh.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def next_version(spark: SparkSession, root: str) -> int:
    """The number of the next version of a table written by ``upsert_version``."""
    if not path_exists(spark, root):
        return 0
    newest = spark.read.parquet(root).agg(F.max("version")).collect()[0][0]
    return 0 if newest is None else int(newest) + 1
