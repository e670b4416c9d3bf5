"""The demonstration: users are generated and counted live, and their counts survive a restart.

A first stream counts the users of every application and is stopped. Its counts are stored as a
snapshot. A second stream, with a checkpoint of its own, starts from that table and counts the users
that come next. The log tells all of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keeptally.functions.logline import COLD_START, RESTORED_START
from keeptally.operators.running import bucketed_running_counts
from keeptally.plans.generate import DEFAULT_SEED
from keeptally.session import materialize, new_work_dir
from keeptally.sources.synthetic import CHUNK_ROWS
from keeptally.sources.tables import read_table
from keeptally.streaming.synthetic import generator_params, run_user_stream, start_live_user_stream
from keeptally.streaming.tables import read_partition, write_partition

COUNTS_SCHEMA = "app STRING, age INT, amount BIGINT"
USERS_SCHEMA = "app STRING, seq BIGINT, ts TIMESTAMP, age INT, name STRING, total_users BIGINT, amount BIGINT"


class CountUsers:
    """The ``foreachBatch`` function of one run: numbers the users that were not counted yet.

    ``snapshot`` names the stored counts to start from, if any. ``stop_before`` (``app, stop_at``)
    stops an application's count at that user; without it the run counts until its stream is stopped.
    """

    def __init__(self, root: str, snapshot: str | None = None, stop_before: DataFrame | None = None):
        self.root, self.snapshot, self.stop_before = root, snapshot, stop_before

    def counts(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Counts by age after a batch; before the first, those of the snapshot."""
        found = read_partition(spark, f"{self.root}/counts", "batch_id", batch_id, COUNTS_SCHEMA)
        if found is not None:
            return found
        if batch_id >= 0:
            raise RuntimeError(f"the counts of batch {batch_id} are missing in {self.root}")
        return (spark.read.schema(COUNTS_SCHEMA).parquet(self.snapshot) if self.snapshot
                else spark.createDataFrame([], COUNTS_SCHEMA))

    def __call__(self, users: DataFrame, batch_id: int) -> None:
        before = self.counts(users.sparkSession, batch_id - 1)
        # Users are numbered from 0, so the total is also the number of the next one.
        totals = before.groupBy("app").agg(F.sum("amount").alias("total_users"))
        new = users.join(totals, "app", "left").where(
            F.col("seq") >= F.coalesce("total_users", F.lit(0))).drop("total_users")
        if self.stop_before is not None:
            new = new.join(self.stop_before, "app").where(F.col("seq") < F.col("stop_at")).drop("stop_at")
        counted = bucketed_running_counts(
            materialize(new), {"total_users": ["app"], "amount": ["app", "age"]}, [F.col("seq")],
            F.floor(F.col("seq") / CHUNK_ROWS), carry_in={"total_users": totals, "amount": before})
        write_partition(counted, f"{self.root}/users", "batch_id", batch_id)
        written = users.sparkSession.read.parquet(f"{self.root}/users/batch_id={batch_id}")
        after = before.unionByName(written.select("app", "age", "amount")).groupBy("app", "age").agg(
            F.max("amount").alias("amount"))
        write_partition(after, f"{self.root}/counts", "batch_id", batch_id)

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def last_batch(self, spark: SparkSession) -> int:
        """The last batch that was committed; one cut short by a stop doesn't count."""
        commits = spark._jvm.org.apache.hadoop.fs.Path(f"{self.checkpoint}/commits/[0-9]*")
        found = commits.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(commits) or []
        return max((int(status.getPath().getName()) for status in found), default=-1)

    def store_snapshot(self, spark: SparkSession, path: str) -> None:
        """Write the counts after the run's last batch, once its stream has stopped."""
        self.counts(spark, self.last_batch(spark)).write.parquet(path)

    def counted(self, spark: SparkSession) -> DataFrame:
        """Every user that the run counted."""
        last = self.last_batch(spark)
        if last < 0:
            return spark.createDataFrame([], USERS_SCHEMA)
        users = spark.read.schema(f"{USERS_SCHEMA}, batch_id BIGINT").parquet(f"{self.root}/users")
        return users.where(F.col("batch_id") <= last).drop("batch_id")


def demo_log(apps: DataFrame, users: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Log lines ``(app, line_no, seq, kind, message)`` of a run, its stop, and a second run.

    ``users`` holds the counted users of both runs and ``snapshot`` the counts between them.
    """
    line = lambda number, kind, message: F.struct(
        number.cast("bigint").alias("line_no"), F.lit(kind).alias("kind"), message.alias("message"))
    counted = snapshot.groupBy("app").agg(F.sum("amount").alias("held"))
    held = F.coalesce("held", F.lit(0))
    # Three lines at the start and for each user; one at the stop, three at the restart.
    first, stop = F.lit(0), 3 + 3 * held
    timer = F.format_string("The generateUsersTimer parameter is %d seconds", "generate_s")
    pause = F.format_string("The pauseBetweenUserGeneration parameter is %d ms", "pause_ms")
    start = lambda at, kind, message: [line(at + 1, "parameter", timer), line(at + 2, "parameter", pause),
                                       line(at + 3, kind, F.lit(message))]
    savepoint = F.concat(F.lit("Triggering Savepoint for job "), "app")
    runs = apps.join(counted, "app", "left").select("app", F.lit(None).cast("bigint").alias("seq"), F.explode(
        F.array(*start(first, "cold_start", COLD_START), line(stop + 1, "savepoint", savepoint),
                *start(stop + 1, "restored_start", RESTORED_START))).alias("line"))

    again, at_restart = F.col("seq") >= held, F.col("seq") == held
    before = 3 + 3 * F.col("seq") + F.when(again, 4).otherwise(0) + F.when(F.col("seq") > held, 1).otherwise(0)
    shift = F.when(at_restart, 1).otherwise(0)
    own = F.array(
        line(before + 1, "created", F.format_string("Created a new user with name %s and age %d", "name", "age")),
        F.when(at_restart, line(before + 2, "restored_total", F.format_string(
            "The amount of processed users after context restore is %d", held))),
        line(before + 2 + shift, "total", F.format_string("Amount of users: %d", "total_users")),
        line(before + 3 + shift, "age_statistic", F.format_string("AgeStatistic(age=%d, amount=%d)", "age", "amount")))
    of_users = users.join(counted, "app", "left").select("app", "seq", F.explode(own).alias("line")).where(
        F.col("line").isNotNull())
    told = F.when(F.col("line.kind") != "restored_total", F.col("seq"))
    return runs.unionByName(of_users).select("app", "line.line_no", told.alias("seq"), "line.kind", "line.message")


def snapshot_demo(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED, tick_ms: int = 60_000,
                  ticks_per_batch: int = 720) -> DataFrame:
    """Count half of each application's users, stop, restart from the snapshot, and return the log.

    The users are replayed faster than they would come; ``live_demo`` keeps their pace.
    """
    work = new_work_dir(spark, "snapshot-demo")
    apps = read_table(spark, base_dir, "applications")
    halves = generator_params(apps).select("app", F.ceil(F.col("n") / 2).alias("stop_at"))
    first = CountUsers(f"{work}/first", stop_before=halves)
    second = CountUsers(f"{work}/second", snapshot=f"{work}/snapshot")
    replay = lambda run: run_user_stream(spark, apps, run, run.checkpoint, seed, tick_ms, ticks_per_batch)
    replay(first)
    first.store_snapshot(spark, f"{work}/snapshot")
    replay(second)
    return _log_of(spark, apps, first, second)


def live_demo(spark: SparkSession, apps: DataFrame, root: str, seconds: float, seed: int = DEFAULT_SEED) -> DataFrame:
    """The same at the users' own pace: each run goes on for so many seconds until it is stopped."""
    first = CountUsers(f"{root}/first")
    second = CountUsers(f"{root}/second", snapshot=f"{root}/snapshot")
    for run in (first, second):
        query = start_live_user_stream(spark, apps, run, run.checkpoint, seed)
        query.awaitTermination(seconds)
        query.stop()
        if run is first:
            first.store_snapshot(spark, f"{root}/snapshot")
    return _log_of(spark, apps, first, second)


def _log_of(spark: SparkSession, apps: DataFrame, first: CountUsers, second: CountUsers) -> DataFrame:
    users = first.counted(spark).unionByName(second.counted(spark))
    generating = apps.join(generator_params(apps).select("app"), "app", "left_semi")
    return demo_log(generating, users, spark.read.schema(COUNTS_SCHEMA).parquet(second.snapshot))
