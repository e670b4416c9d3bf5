"""Session helpers: the settings the jobs rely on, and where they may write."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(app_name: str = "keeptally", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume.

    Timestamps are interpreted in UTC, adaptive execution is on so joins and
    shuffles are re-planned from runtime sizes, and skewed joins are split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that write state, sinks or lineage cuts put them under this folder, so that they
    survive the loss of any executor. A session on one machine that names no folder gets
    one of its own; on a cluster a missing setting is an error.
    """
    value = (spark.conf.get(CHECKPOINT_DIR_KEY, None)
             or spark.sparkContext.getCheckpointDir())
    if not value:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="keeptally-"))
        value = spark.sparkContext.getCheckpointDir()
    return value.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of an intermediate that several branches or rounds read.

    It is written once to the shared folder and every branch reads it from there, instead
    of each branch recomputing its whole plan.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def stored(df: DataFrame) -> Iterator[DataFrame]:
    """The rows of ``df``, worked out once and kept in a table while the block runs.

    For many rows this is lighter than ``materialize``: readers load only the columns that they
    need, and the table is deleted at the end of the block.
    """
    spark = df.sparkSession
    folder = new_work_dir(spark, "rows")
    df.write.parquet(folder)
    try:
        yield spark.read.schema(df.schema).parquet(folder)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def shuffles_deleted(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each job of the block as soon as it ends.

    For blocks whose jobs write tables and read only those: Spark otherwise keeps the files of all
    jobs until the driver collects garbage.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP_KEY, "false")
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, before)
