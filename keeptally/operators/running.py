"""Running counts that scale past one task per key.

A running count is ``row_number()`` over the records of a key in arrival order.
Written as one window per key, a hot key (one application may carry a third of
all records) lands in a single task, and a global count in one partition.

Here the order is cut into buckets along the leading order column (a time
bucket keeps order; a hash would not). Then:

1. number the records within ``(key, bucket)`` -- many small, parallel tasks;
2. count records per ``(key, bucket)`` -- partially aggregated, a small table;
3. an exclusive prefix sum over buckets gives each bucket's offset -- a window
   over that small table only;
4. count = offset + row number; counts reached earlier are part of the offsets.

The row numbers of all key sets take one shuffle of the records. The offsets of a bucket come to
them in one row for each of the leading keys, so one join serves all key sets and finds the records
where the shuffle left them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_order_bucket"


def bucketed_running_counts(
    df: DataFrame,
    counts: dict[str, list[str]],
    order: list[Column],
    bucket: Column,
    carry_in: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Add one running-count column per entry of ``counts``.

    ``counts`` maps an output column to its key columns; every key set must
    start with the same leading keys (``counts``' shortest key set), so one
    shuffle on ``(leading keys, bucket)`` serves all of them. ``order`` is the
    total arrival order within a key; ``bucket`` must be non-decreasing along
    it. ``carry_in`` optionally maps an output column to a DataFrame of the
    key columns plus a column of the same name holding the count already
    reached before these records (missing keys start at 0). Keys beyond the
    leading ones should have few values in a bucket, such as ages: their offsets
    travel together.
    """
    carry_in = carry_in or {}
    key_sets = sorted(counts.items(), key=lambda kv: len(kv[1]))
    lead = key_sets[0][1]
    for _, keys in key_sets:
        if keys[: len(lead)] != lead:
            raise ValueError("all key sets must start with the shortest one")

    # One shuffle numbers every key set: rows of a (leading keys, bucket) stay together.
    base = df.withColumn(BUCKET, bucket).repartition(*[F.col(k) for k in lead], F.col(BUCKET))
    data = base
    # The leading keys come last, since the join below needs the rows in their order.
    for out, keys in reversed(key_sets):
        w = Window.partitionBy(*keys, BUCKET).orderBy(*order)
        data = data.withColumn(f"_rn_{out}", F.row_number().over(w).cast("bigint"))

    # Rows per (finest key, bucket), aggregated map-side before a shuffle of only
    # the partial counts; coarser key sets roll this small table up.
    finest = key_sets[-1][1]
    if any(not set(keys) <= set(finest) for _, keys in key_sets):
        finest = sorted({k for _, keys in key_sets for k in keys})
    finest_counts = df.withColumn(BUCKET, bucket).groupBy(*finest, BUCKET).agg(
        F.count(F.lit(1)).alias("_n"))
    offsets = None
    for out, keys in key_sets:
        per_bucket = (finest_counts if list(keys) == list(finest) else
                      finest_counts.groupBy(*keys, BUCKET).agg(F.sum("_n").alias("_n")))
        if out in carry_in:
            # Counts reached before these records stand in a bucket before all others.
            per_bucket = per_bucket.unionByName(carry_in[out].select(
                *keys, F.lit(None).cast(per_bucket.schema[BUCKET].dataType).alias(BUCKET),
                F.col(out).cast("bigint").alias("_n")))
        before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(
            Window.unboundedPreceding, -1)
        own = per_bucket.select(
            *keys, BUCKET,
            F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("bigint").alias(f"_off_{out}"))
        if further := keys[len(lead):]:
            entry = F.struct(F.struct(*further).alias("key"), F.col(f"_off_{out}").alias("value"))
            own = own.groupBy(*lead, BUCKET).agg(
                F.map_from_entries(F.collect_list(entry)).alias(f"_off_{out}"))
        offsets = own if offsets is None else offsets.join(own, [*lead, BUCKET])

    data = data.join(offsets, on=[*lead, BUCKET], how="left")
    for out, keys in key_sets:
        offset = F.col(f"_off_{out}")
        if further := keys[len(lead):]:
            offset = offset[F.struct(*further)]
        data = data.withColumn(out, offset + F.col(f"_rn_{out}"))

    drop = [BUCKET] + [c for c in data.columns if c.startswith(("_rn_", "_off_"))]
    return data.drop(*drop)
