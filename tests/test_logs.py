"""Log parsing on hand-written lines and the round trip from emitted lines."""

from __future__ import annotations

import datetime as dt

from keeptally.plans.logs import parse_lines
from keeptally.plans.output import log_lines_frame

# Made-up log lines for the test, in the applications' layout, with broken ones.
LINES = [
    "02/01/2024 10:00:00.000  WARN [counter.TotalUsers] The application was not restored from context",
    "02/01/2024 10:00:02.010  WARN [counter.TotalUsers] Amount of users: 3",
    "02/01/2024 10:10:00.000  INFO [ops       ] Triggering Savepoint for job user-service",
    "02/01/2024 10:15:00.000  WARN [svc] The application was restored from context\r",
    "02/01/2024 10:15:00.020  WARN [svc] The amount of processed users after context restore is 3",
    "    at example.Frame.call(Unknown Source)",
    "31/02/2024 10:16:00.000  WARN [ops       ] impossible date",
    "",
    "02/01/2024 10:17:00.000  WARN [svc] AgeStatistic(age=3, amount=99999999999)",
    "02/01/2024 10:18:00.000  WARN [svc] Created a new user with name Bob and age 99999999999",
    "02/01/2024 10:19:00.000  warn [svc] Amount of users: 4",
    "02/01/2024 10:20:00.000 ERROR [svc] triggering savepoint now",
]


def parsed(spark):
    df = spark.createDataFrame([(i, "a", v) for i, v in enumerate(LINES)],
                               "line_id BIGINT, app STRING, value STRING")
    return {r.line_id: r for r in parse_lines(df).collect()}


def test_kinds_fields_and_flags(spark):
    p = parsed(spark)
    assert p[0].kind == "cold_start" and p[0].ts == dt.datetime(2024, 1, 2, 10, 0, 0)
    assert (p[1].kind, p[1].amount, p[1].level) == ("total", 3, "WARN")
    assert p[1].ts == dt.datetime(2024, 1, 2, 10, 0, 2, 10000)
    assert (p[2].kind, p[2].logger) == ("savepoint", "ops")
    assert p[3].kind == "restored_start" and p[3].message.endswith("context")
    assert (p[4].kind, p[4].amount) == ("restored_total", 3)
    for i in (5, 6, 7, 10):
        assert p[i].parsed is False and p[i].ts is None and p[i].kind is None
    assert (p[8].kind, p[8].age, p[8].amount) == ("age_statistic", 3, 99999999999)
    assert (p[9].kind, p[9].age, p[9].name) == ("other", None, None)
    assert p[11].kind == "savepoint"


def test_emitted_lines_parse_back(spark):
    counted = spark.createDataFrame(
        [(1, "a", dt.datetime(2025, 3, 3, 1, 2, 3, 456789), 3, "Peter", 7, 2)],
        "record_id BIGINT, app STRING, ingest_ts TIMESTAMP, age INT, name STRING, "
        "total_users BIGINT, amount BIGINT")
    lines = log_lines_frame(counted).select("record_id", "kind", "line")
    back = parse_lines(lines.selectExpr("record_id AS line_id", "'a' AS app", "line AS value"))
    got = {r.kind: r for r in back.collect()}
    assert set(got) == {"created", "total", "age_statistic"}
    assert all(r.ts == dt.datetime(2025, 3, 3, 1, 2, 3, 456000) for r in got.values())
    assert (got["created"].name, got["created"].age) == ("Peter", 3)
    assert got["total"].amount == 7
    assert (got["age_statistic"].age, got["age_statistic"].amount) == (3, 2)


def test_one_trailing_carriage_return_is_ignored(spark):
    from pyspark.sql import functions as F

    from keeptally.functions.logline import strip_one_cr

    lines = spark.createDataFrame([("a\r\r",), ("a\r",), ("a\r\n",)], "value string")
    assert [r[0] for r in lines.select(strip_one_cr(F.col("value"))).collect()] == ["a\r", "a", "a\r\n"]
