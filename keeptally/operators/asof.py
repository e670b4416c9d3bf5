"""As-of lookups: for each row, the latest (or next) matching row of another table.

Both sides are unioned and ordered by time within ``(keys, time bucket)``; a
running ``max`` (or ``min``) of the other side's rows, packed in a struct that
starts with their time, gives the match found inside the bucket. Rows with no
match in their own bucket take the last (or first) match of the earlier (or
later) buckets, computed from one small row per ``(keys, bucket)``.

No key's history has to fit one task, which matters when one application owns a
large share of the rows, and nothing is broadcast unless adaptive execution
finds it small at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keeptally.functions.periods import period_index

_TS = "_asof_ts"
_TAG = "_asof_tag"
_BUCKET = "_asof_bucket"
_LEFT = "_asof_left"
_MATCH = "_asof_match"


def asof_lookup(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_ts: Column,
    right_ts: Column,
    match: dict[str, Column],
    out: str,
    direction: str = "backward",
    strict: bool = False,
    tiebreak: list[Column] | None = None,
    bucket: str = "1 day",
    then_by: tuple[list[Column], list[Column]] | None = None,
    first_by: list[Column] | None = None,
) -> DataFrame:
    """Add struct column ``out`` holding ``match`` fields of the right row found for each left row.

    ``backward`` finds the right row with the greatest time at or before the
    left row's (strictly before when ``strict``); ``forward`` the one with the
    smallest time at or after it. Among right rows with the same time, the
    greatest (backward) or smallest (forward) ``tiebreak`` wins. ``out`` is null
    when no right row qualifies. Its fields are ``match``'s plus ``ts``.

    ``then_by`` extends the order past time with further columns, given for the
    left and the right side: rows are then compared on ``(time, *then_by)``, so a
    right row at the same time but an earlier ``then_by`` value comes before.

    ``first_by`` changes which of the qualifying right rows is taken: the one with the
    greatest (forward: smallest) such values, and only among equals the nearest in time.
    """
    if direction not in ("backward", "forward"):
        raise ValueError("direction must be 'backward' or 'forward'")
    tiebreak = tiebreak or []
    left_then, right_then = then_by or ([], [])
    backward = direction == "backward"
    # Sort position of right rows relative to left rows at an equal time.
    right_first = backward != strict
    left_tag, right_tag = (1, 0) if right_first else (0, 1)

    packed = F.struct(
        *[c.alias(f"_by{i}") for i, c in enumerate(first_by or [])],
        right_ts.alias("ts"),
        *[t.alias(f"_then{i}") for i, t in enumerate(right_then)],
        *[t.alias(f"_tb{i}") for i, t in enumerate(tiebreak)],
        *[c.alias(name) for name, c in match.items()],
    )
    match_type = right.select(packed.alias("m")).schema["m"].dataType
    left_cols = left.columns

    then_cols = [f"_asof_then{i}" for i in range(len(left_then))]
    lhs = left.select(
        *[F.col(k) for k in keys], left_ts.alias(_TS),
        *[c.alias(n) for c, n in zip(left_then, then_cols)], F.lit(left_tag).alias(_TAG),
        F.struct(*[F.col(c) for c in left_cols]).alias(_LEFT),
        F.lit(None).cast(match_type).alias(_MATCH))
    rhs = right.where(right_ts.isNotNull()).select(
        *[F.col(k) for k in keys], right_ts.alias(_TS),
        *[c.alias(n) for c, n in zip(right_then, then_cols)], F.lit(right_tag).alias(_TAG),
        F.lit(None).cast(lhs.schema[_LEFT].dataType).alias(_LEFT), packed.alias(_MATCH))
    both = lhs.unionByName(rhs).withColumn(_BUCKET, period_index(F.col(_TS), bucket))

    # A forward lookup reads the rows from the end. Frames that reach to the end of a partition are
    # worked out anew for each row, in time that grows with the square of the partition.
    agg, along = (F.max, F.asc) if backward else (F.min, F.desc)
    order = [along(c) for c in (_TS, *then_cols, _TAG)]
    frame = Window.partitionBy(*keys, _BUCKET).orderBy(*order)
    inside = agg(_MATCH).over(frame.rowsBetween(Window.unboundedPreceding, 0))
    found = both.withColumn("_asof_inside", inside).where(F.col(_TAG) == left_tag)

    # One row per (keys, bucket) holding any row: the bucket's own last (or first) match.
    per_bucket = both.groupBy(*keys, _BUCKET).agg(
        agg(F.when(F.col(_TAG) == right_tag, F.col(_MATCH))).alias("_asof_edge"))
    over_buckets = Window.partitionBy(*keys).orderBy(along(_BUCKET))
    carried = agg("_asof_edge").over(over_buckets.rowsBetween(Window.unboundedPreceding, -1))
    edges = per_bucket.select(*keys, _BUCKET, carried.alias("_asof_carried"))
    joined = found.join(edges, [*keys, _BUCKET], "left")
    result = F.coalesce(F.col("_asof_inside"), F.col("_asof_carried"))
    return joined.select(*[F.col(f"{_LEFT}.{c}").alias(c) for c in left_cols],
                         result.alias(out))
