"""The demonstration's log on small applications, against lines written one after another."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from keeptally.plans.generate import generate_users
from keeptally.sources.tables import SCHEMAS
from keeptally.streaming.demo import live_demo, snapshot_demo

T0 = dt.datetime(2025, 3, 3)


def applications(spark, *pace):
    rows = [(f"a{i}", None, T0, 10, 10, True, 30000, generate_s, pause_ms, 1)
            for i, (generate_s, pause_ms) in enumerate(pace)]
    return spark.createDataFrame(rows, SCHEMAS["applications"])


def expected_log(app, generate_s, pause_ms, users, held):
    total, by_age = 0, Counter()
    start = [(None, "parameter", f"The generateUsersTimer parameter is {generate_s} seconds"),
             (None, "parameter", f"The pauseBetweenUserGeneration parameter is {pause_ms} ms")]
    lines = start + [(None, "cold_start", "The application was not restored from context")]
    for part in (users[:held], users[held:]):
        for user in part:
            lines.append((user.seq, "created", f"Created a new user with name {user.name} and age {user.age}"))
            if user.seq == held:
                lines.append((None, "restored_total", f"The amount of processed users after context restore is {held}"))
            total, by_age[user.age] = total + 1, by_age[user.age] + 1
            lines += [(user.seq, "total", f"Amount of users: {total}"),
                      (user.seq, "age_statistic", f"AgeStatistic(age={user.age}, amount={by_age[user.age]})")]
        if part is not users[held:] and len(lines) == 3 + 3 * held:
            lines += [(None, "savepoint", f"Triggering Savepoint for job {app}"), *start,
                      (None, "restored_start", "The application was restored from context")]
    return [(app, number, *line) for number, line in enumerate(lines, start=1)]


def test_counts_go_on_in_the_log_after_the_restart(spark, tmp_path):
    pace = [(25, 1000), (1, 2000), (0, 1000), (5, 0), (12, 3000)]
    applications(spark, *pace).write.parquet(str(tmp_path / "applications.parquet"))
    users = generate_users(spark, str(tmp_path), seed=7).orderBy("app", "seq").collect()
    log = snapshot_demo(spark, str(tmp_path), seed=7, tick_ms=1000, ticks_per_batch=8)
    expected = []
    for i, (generate_s, pause_ms) in enumerate(pace):
        own = [u for u in users if u.app == f"a{i}"]
        if own:
            expected += expected_log(f"a{i}", generate_s, pause_ms, own, -(-len(own) // 2))
    assert [tuple(r) for r in log.orderBy("app", "line_no").collect()] == expected


def test_a_live_run_restarts_from_its_snapshot(spark, tmp_path):
    log = live_demo(spark, applications(spark, (60, 1000)), str(tmp_path), seconds=8, seed=7)
    lines = log.orderBy("line_no").collect()
    assert [r.line_no for r in lines] == list(range(1, len(lines) + 1))
    totals = [int(r.message.split()[-1]) for r in lines if r.kind == "total"]
    assert totals == list(range(1, len(totals) + 1))
    assert {"savepoint", "restored_start"} <= {r.kind for r in lines}
