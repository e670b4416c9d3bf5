"""Status intervals from samples, and their split at period edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keeptally.functions.periods import index_start, period_index, period_micros
from keeptally.operators.asof import asof_lookup


def is_running(status: Column) -> Column:
    """A status means up when, trimmed and ignoring case, it is RUNNING."""
    return F.upper(F.trim(status)) == "RUNNING"


def status_points(samples: DataFrame) -> DataFrame:
    """One point per (app, ts) from non-null samples; up if any sample there says RUNNING.

    Repeated samples collapse here, so they change nothing downstream.
    """
    return (samples.where(F.col("status").isNotNull())
            .groupBy("app", "ts").agg(F.max(is_running(F.col("status"))).alias("up")))


def status_intervals(samples: DataFrame, bucket: str = "1 day") -> DataFrame:
    """``(app, start, end, up)``: each point's status holds until the app's next point.

    The last point of an app opens no interval. The next point is found by a
    bucketed as-of lookup, so one application's history is not one task.
    """
    points = status_points(samples)
    nxt = asof_lookup(points, points.select("app", "ts"), ["app"], F.col("ts"), F.col("ts"),
                      {}, "next", direction="forward", strict=True, bucket=bucket)
    return (nxt.where(F.col("next").isNotNull())
            .select("app", F.col("ts").alias("start"), F.col("next.ts").alias("end"), "up"))


def split_at_periods(intervals: DataFrame, period: str | int) -> DataFrame:
    """Cut ``[start, end)`` intervals at period edges: one row per (interval, period) piece.

    Adds ``period_start`` and ``micros``, the length of the piece.
    """
    size = period_micros(period)
    last_instant = F.timestamp_micros(F.unix_micros(F.col("end")) - 1)
    pieces = (intervals.where(F.col("end") > F.col("start"))
              .withColumn("_p", F.explode(F.sequence(period_index(F.col("start"), size),
                                                     period_index(last_instant, size)))))
    p_start = F.unix_micros(index_start(F.col("_p"), size))
    lo = F.greatest(F.unix_micros(F.col("start")), p_start)
    hi = F.least(F.unix_micros(F.col("end")), p_start + F.lit(size))
    return pieces.select(*intervals.columns, index_start(F.col("_p"), size).alias("period_start"),
                         (hi - lo).alias("micros"))


def up_down_per_period(samples: DataFrame, period: str | int) -> DataFrame:
    """``(app, period_start, up_us, down_us)`` from status samples."""
    pieces = split_at_periods(status_intervals(samples), period)
    return (pieces.groupBy("app", "period_start")
            .agg(F.sum(F.when(F.col("up"), F.col("micros")).otherwise(0)).cast("bigint")
                 .alias("up_us"),
                 F.sum(F.when(F.col("up"), 0).otherwise(F.col("micros"))).cast("bigint")
                 .alias("down_us")))


def events_in_windows(events: DataFrame, windows: DataFrame, keys: list[str], ts: str,
                      start: str, stop: str, window_cols: list[str],
                      bucket: str = "1 hour") -> DataFrame:
    """Pair each event with every window of its key that holds it: ``start <= ts < stop``.

    A null ``stop`` is an open window. Windows are cut into time buckets and
    joined to events on ``(keys, bucket)``, so an event meets only the few
    windows overlapping its bucket, never all windows of its key. Adds
    ``window_cols`` of the matching window to each event row.
    """
    size = period_micros(bucket)
    # Open windows end just after the last event of their key.
    horizon = events.groupBy(*keys).agg(F.max(F.col(ts)).alias("_h"))
    open_end = F.timestamp_micros(F.unix_micros(F.col("_h")) + 1)
    w = (windows.join(horizon, keys, "left")
         .withColumn("_stop", F.coalesce(F.col(stop), open_end))
         .where(F.col("_stop") > F.col(start)))
    last = F.timestamp_micros(F.unix_micros(F.col("_stop")) - 1)
    w = w.withColumn("_b", F.explode(F.sequence(period_index(F.col(start), size),
                                                 period_index(last, size))))
    w = w.select(*keys, "_b", F.col(start).alias("_ws"), F.col("_stop").alias("_we"),
                 *[F.col(c).alias(f"_w_{c}") for c in window_cols])
    e = events.withColumn("_b", period_index(F.col(ts), size))
    joined = e.join(w, [*keys, "_b"]).where((F.col(ts) >= F.col("_ws")) & (F.col(ts) < F.col("_we")))
    return joined.select(*events.columns, *[F.col(f"_w_{c}").alias(c) for c in window_cols])
