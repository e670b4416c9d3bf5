"""Synthetic users as a stream: each application's users, one per pause, until its count is out.

A rate source supplies ticks of ``tick_ms`` milliseconds, replayed or at the pace of the clock; tick
k emits, for every application still generating, the users whose due time
``seq * pause_ms`` falls in ``[k * tick_ms, (k + 1) * tick_ms)``. The rows are
those of :func:`keeptally.sources.synthetic.generate_users_frame` with the same
seed. The source's offsets live in the checkpoint, so a restart continues with
the next tick; rows past an application's count are never produced.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from keeptally.functions.names import canonical_name
from keeptally.sources.synthetic import synthetic_age, user_count


TICKS_PER_BLOCK = 1000


def generator_params(apps: DataFrame) -> DataFrame:
    """``(app, created_ts, pause_ms, n)`` of applications that generate users."""
    return (apps.where((F.col("pause_ms") > 0) & (F.col("generate_s") >= 0))
            .select("app", "created_ts", F.col("pause_ms").cast("bigint").alias("pause_ms"),
                    user_count(F.col("generate_s"), F.col("pause_ms")).alias("n"))
            .where(F.col("n") > 0))


def replayed_ticks(spark: SparkSession, tick_ms: int, ticks_per_batch: int) -> DataFrame:
    """Ticks numbered from 0 as fast as they are read."""
    return (spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", ticks_per_batch).option("startTimestamp", 0)
            .option("advanceMillisPerBatch", tick_ms * ticks_per_batch).load())


def live_ticks(spark: SparkSession, ticks_per_second: int) -> DataFrame:
    """Ticks numbered from 0 at the pace of the clock."""
    return spark.readStream.format("rate").option("rowsPerSecond", ticks_per_second).load()


def users_due(ticks: DataFrame, apps: DataFrame, seed: int, tick_ms: int) -> DataFrame:
    """The users ``(app, seq, ts, age, name)`` due at a stream of ticks."""
    # Applications meet only the blocks of ticks in which they still generate users.
    last_tick = F.floor((F.col("n") * F.col("pause_ms") - 1) / F.lit(tick_ms))
    params = generator_params(apps).withColumn("block", F.explode(F.sequence(
        F.lit(0).cast("bigint"), F.floor(last_tick / TICKS_PER_BLOCK))))
    active = (ticks.withColumn("block", F.floor(F.col("value") / TICKS_PER_BLOCK))
              .join(params, "block")
              .where(F.col("value") * F.lit(tick_ms) < F.col("n") * F.col("pause_ms")))
    lo = F.ceil(F.col("value") * F.lit(tick_ms) / F.col("pause_ms")).cast("bigint")
    hi = F.least(F.col("n"), F.ceil((F.col("value") + 1) * F.lit(tick_ms) / F.col("pause_ms"))
                 .cast("bigint")) - 1
    rows = active.where(hi >= lo).withColumn("seq", F.explode(F.sequence(lo, hi)))
    ts = F.timestamp_micros(F.unix_micros("created_ts") + F.col("seq") * F.col("pause_ms") * 1000)
    age = synthetic_age(seed, F.col("app"), F.col("seq"))
    return rows.select("app", "seq", ts.alias("ts"), age.alias("age"),
                       canonical_name(age).alias("name"))


BatchFunction = Callable[[DataFrame, int], None]


def written_to(users: DataFrame, sink: str | BatchFunction) -> DataStreamWriter:
    """A writer of the user stream to a Parquet folder or to a function of each batch."""
    return (users.writeStream.format("parquet").option("path", sink) if isinstance(sink, str)
            else users.writeStream.foreachBatch(sink))


def start_live_user_stream(spark: SparkSession, apps: DataFrame, sink: str | BatchFunction,
                           checkpoint_dir: str, seed: int,
                           ticks_per_second: int = 1) -> StreamingQuery:
    """Emit each application's users at its own pace, one for every pause, until stopped."""
    if 1000 % ticks_per_second:
        raise ValueError("a tick must last a whole number of milliseconds")
    users = users_due(live_ticks(spark, ticks_per_second), apps, seed, 1000 // ticks_per_second)
    return (written_to(users, sink).queryName("live_user_stream")
            .option("checkpointLocation", checkpoint_dir).start())


def run_user_stream(spark: SparkSession, apps: DataFrame, sink: str | BatchFunction, checkpoint_dir: str,
                    seed: int, tick_ms: int = 1000, ticks_per_batch: int = 1,
                    max_runs: int | None = None) -> int:
    """Replay the user stream into a sink, one micro-batch per run, until every app is done.

    Returns the number of runs made. Each run resumes from the checkpoint.
    """
    last_due = generator_params(apps).agg(F.max(F.col("n") * F.col("pause_ms"))).collect()[0][0]
    needed_ticks = 0 if last_due is None else -(-int(last_due) // tick_ms)
    runs = 0
    while max_runs is None or runs < max_runs:
        users = users_due(replayed_ticks(spark, tick_ms, ticks_per_batch), apps, seed, tick_ms)
        query = (written_to(users, sink).queryName("user_stream")
                 .option("checkpointLocation", checkpoint_dir)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        runs += 1
        progress = query.lastProgress
        if progress is None:
            break
        # The source's end offset names the next tick, as {"offset": N, ...}.
        found = re.search(r"offset\D+(\d+)", str(progress["sources"][0]["endOffset"]))
        done = int(found.group(1)) if found else 0
        if done >= needed_ticks:
            break
    return runs
