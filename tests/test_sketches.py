"""Approximate jobs within their stated error, and reproducible synthetic users."""

from __future__ import annotations

import calendar

import duckdb

from keeptally.plans.generate import generate_users
from keeptally.plans.monitoring import duration_percentiles
from keeptally.sources.synthetic import generate_users_frame
from keeptally.sources.tables import read_table
from tests.compare import duckdb_frame


def near_rank(values: list, value: float, q: float) -> bool:
    """Whether ``value`` lies within one percent of rank ``q``, or one row in a small group."""
    ranks = [k for k, v in enumerate(values, 1) if abs(v - value) < 1e-6]
    return any(abs(k - q * len(values)) <= max(1, 0.01 * len(values)) for k in ranks)


def test_percentiles_within_one_percent_rank(spark, mid_dir):
    got = duration_percentiles(spark, mid_dir).collect()
    con = duckdb.connect()
    path = f"{mid_dir}/state_operations.parquet"
    for r in got:
        values = sorted(v for (v,) in con.execute(
            f"SELECT duration_ms FROM '{path}' WHERE app = ? AND kind = ? AND duration_ms IS NOT NULL "
            f"AND CAST(timezone('UTC', started_ts) AS DATE) = ?", [r.app, r.kind, r.day]).fetchall())
        n = len(values)
        assert r.n == n and r.p50 <= r.p95 <= r.p99
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert near_rank(values, v, q), (r, q)


def test_generated_users_do_not_depend_on_partitioning(spark, mid_dir):
    apps = read_table(spark, mid_dir, "applications")
    a = generate_users_frame(apps, 7, chunk_rows=1000)
    b = generate_users_frame(apps.repartition(5), 7, chunk_rows=333)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = generate_users_frame(apps, 8, chunk_rows=1000)
    assert a.join(c, ["app", "seq"]).where(a.age != c.age).count() > 0


def test_generated_users_are_uniform_and_sized(spark, mid_dir):
    df = generate_users(spark, mid_dir)
    total = df.count()
    assert total >= 100_000
    for r in df.groupBy("age").count().collect():
        assert 0.09 <= r["count"] / total <= 0.11
    sizes = duckdb_frame(mid_dir, """
        SELECT app, CAST(ceil(generate_s * 1000.0 / pause_ms) AS BIGINT) AS n FROM applications
        WHERE pause_ms > 0 AND generate_s >= 0""")
    got = {r.app: r["count"] for r in df.groupBy("app").count().collect()}
    assert got == {r.app: r.n for r in sizes.itertuples() if r.n > 0}
