"""Statistics of a bounded time before each row, from running sums.

The rows of a key in the span before a row are those before the row less those before the span.
Both are running sums read at two moments, so the work grows with the rows, not with their
number in a span. Time is cut into buckets as wide as the span; each bucket also holds the rows
of the one before it, which is all that a span can reach, so no key's history is one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keeptally.functions.periods import period_micros


def lookback_stats(df: DataFrame, keys: list[str], ts: str, value: str,
                   lookback: str | int) -> DataFrame:
    """Add count, mean and standard deviation of the key's values in ``[ts - lookback, ts)``.

    ``value`` is a whole number; sums are exact. The columns are ``baseline_n``,
    ``baseline_mean`` and ``baseline_sd`` (of the population); the last two are null without rows.
    Rows must be distinct.
    """
    span = period_micros(lookback)
    at = F.unix_micros(F.col(ts))
    bucket = F.floor(at / F.lit(span))
    none = F.lit(None).cast("bigint")

    def moment(in_bucket, time, sign, seen):
        # A moment sorts before values of the same time, which are not yet counted there.
        return F.struct(in_bucket.alias("_bucket"), time.alias("_time"),
                        F.lit(sign).alias("_sign"), F.lit(sign == 0).alias("_is_value"),
                        seen.cast("bigint").alias("_value"))

    moments = df.withColumn("_m", F.explode(F.array(
        moment(bucket, at, 0, F.col(value)), moment(bucket + 1, at, 0, F.col(value)),
        moment(bucket, at, 1, none), moment(bucket, at - span, -1, none)))).select(*df.columns, "_m.*")
    so_far = (Window.partitionBy(*keys, "_bucket").orderBy("_time", "_is_value")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    exact = F.col("_value").cast("decimal(19,0)")
    sums = {"n": F.count("_value"), "s": F.sum(exact), "q": F.sum(exact * exact)}
    read = moments.select("*", *[F.coalesce(c.over(so_far), F.lit(0)).alias(f"_{k}")
                                 for k, c in sums.items()]).where("_sign <> 0")
    totals = read.groupBy(*df.columns).agg(
        *[F.sum(F.col("_sign") * F.col(f"_{k}")).alias(f"_{k}") for k in sums])
    n, s = F.col("_n").cast("double"), F.col("_s").cast("double")
    exact_n, exact_s = F.col("_n").cast("decimal(12,0)"), F.col("_s").cast("decimal(19,0)")
    spread = (exact_n * F.col("_q").cast("decimal(25,0)") - exact_s * exact_s).cast("double")
    return totals.select(*df.columns, F.col("_n").cast("bigint").alias("baseline_n"),
                         F.try_divide(s, n).alias("baseline_mean"),
                         F.try_divide(F.sqrt(spread), n).alias("baseline_sd"))
