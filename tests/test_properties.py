"""Generated inputs: the bucketed operators against brute-force Python versions."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keeptally.operators.asof import asof_lookup
from keeptally.operators.running import bucketed_running_counts

T0 = dt.datetime(2025, 3, 3)
EVENTS = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 3),
                            st.integers(0, 400)), min_size=1, max_size=60)


def frame(spark, events):
    rows = [(i, app, key, T0 + dt.timedelta(seconds=sec)) for i, (app, key, sec) in enumerate(events)]
    return spark.createDataFrame(rows, "rid BIGINT, app STRING, k INT, ts TIMESTAMP")


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events=EVENTS, width=st.sampled_from([1, 7, 60, 1000]))
def test_running_counts_equal_brute_force(spark, events, width):
    df = frame(spark, events)
    got = bucketed_running_counts(
        df, {"total": ["app"], "per_key": ["app", "k"]}, [F.col("ts"), F.col("rid")],
        F.floor(F.unix_micros("ts") / (width * 1_000_000))).collect()
    order = sorted(range(len(events)), key=lambda i: (events[i][2], i))
    want, seen_app, seen_key = {}, {}, {}
    for i in order:
        app, key, _ = events[i]
        seen_app[app] = seen_app.get(app, 0) + 1
        seen_key[(app, key)] = seen_key.get((app, key), 0) + 1
        want[i] = (seen_app[app], seen_key[(app, key)])
    assert {r.rid: (r.total, r.per_key) for r in got} == want


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=EVENTS, right=EVENTS, strict=st.booleans(), forward=st.booleans())
def test_asof_equals_brute_force(spark, left, right, strict, forward):
    lf = frame(spark, left)
    rf = frame(spark, right).select("app", F.col("ts").alias("rts"), F.col("rid").alias("r"))
    got = asof_lookup(lf, rf, ["app"], F.col("ts"), F.col("rts"), {"r": F.col("r")}, "m",
                      direction="forward" if forward else "backward", strict=strict,
                      tiebreak=[F.col("r")], bucket="1 minute").collect()
    want = {}
    for i, (app, _, sec) in enumerate(left):
        cands = [(s, j) for j, (a, _, s) in enumerate(right) if a == app and (
            (s > sec if strict else s >= sec) if forward else (s < sec if strict else s <= sec))]
        want[i] = (min(cands) if forward else max(cands))[1] if cands else None
    assert {r.rid: (r.m.r if r.m is not None else None) for r in got} == want
