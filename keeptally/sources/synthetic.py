"""Synthetic users generated from each application's source parameters.

An application with ``pause_ms > 0`` emits ``n = ceil(generate_s * 1000 /
pause_ms)`` users, one per pause from its creation time. Ages are uniform on
1..10 and depend only on ``(seed, app, seq)``, so any partitioning of the work
gives the same rows; names follow from ages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keeptally.functions.names import canonical_name

# Rows per generation chunk: the unit of parallel work for large applications.
CHUNK_ROWS = 100_000


def user_count(generate_s: Column, pause_ms: Column) -> Column:
    """Users an application emits: ``ceil(generate_s * 1000 / pause_ms)``."""
    return F.ceil(generate_s.cast("decimal(20,0)") * 1000 / pause_ms).cast("bigint")


def synthetic_age(seed: int, app: Column, seq: Column) -> Column:
    """A uniform age in 1..10 determined by ``(seed, app, seq)`` alone."""
    return (F.pmod(F.xxhash64(F.lit(seed), app, seq), F.lit(10)) + 1).cast("int")


def generate_users_frame(apps: DataFrame, seed: int, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """``(app, seq, ts, age, name)`` for every application with a positive pause.

    Each application is cut into chunks of ``chunk_rows`` sequence numbers, the
    chunks are spread over tasks, and only then expanded to rows, so a large
    application is generated by many tasks.
    """
    params = (apps.where((F.col("pause_ms") > 0) & (F.col("generate_s") >= 0))
              .select("app", "created_ts", "pause_ms",
                      user_count(F.col("generate_s"), F.col("pause_ms")).alias("n"))
              .where(F.col("n") > 0))
    chunks = params.withColumn(
        "chunk", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                      F.floor((F.col("n") - 1) / chunk_rows).cast("bigint"))))
    spread = chunks.repartition("app", "chunk")
    rows = spread.withColumn(
        "seq", F.explode(F.sequence(F.col("chunk") * chunk_rows,
                                    F.least(F.col("n"), (F.col("chunk") + 1) * chunk_rows) - 1)))
    ts = F.timestamp_micros(F.unix_micros("created_ts") + F.col("seq") * F.col("pause_ms") * 1000)
    age = synthetic_age(seed, F.col("app"), F.col("seq"))
    return rows.select("app", "seq", ts.alias("ts"), age.alias("age"),
                       canonical_name(age).alias("name"))
