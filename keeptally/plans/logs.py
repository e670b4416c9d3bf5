"""Log analytics over the applications' raw log lines.

``parse_logs`` turns raw lines into a table; ``log_ingest`` is the loading job
(drop lines received twice, store good lines, quarantine bad ones). The other
jobs answer the questions operators ask of the logs: when did an application
start, with or without state; what totals did it log; did a restore resume from
the total logged before it; did it log the parameters it was configured with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keeptally.functions.logline import may_be_of_kinds, with_line_fields, with_message_kind
from keeptally.functions.periods import period_start, utc_date
from keeptally.operators.asof import asof_lookup
from keeptally.sources.tables import read_table

PARSED_COLUMNS = ["line_id", "app", "ts", "level", "logger", "message", "kind", "name",
                  "age", "amount"]


def parse_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per raw line with its parsed fields, its kind and ``parsed``.

    Columns named in ``keep`` are carried through unchanged after ``parsed``.
    """
    parsed = with_message_kind(with_line_fields(lines.select("line_id", "app", "value", *keep)))
    return parsed.select("line_id", "app", "ts", "level", "logger", "message", "kind", "name",
                         "age", "amount", "parsed", *keep)


def parse_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw log lines as a queryable table; bad lines kept with ``parsed = false``."""
    return parse_lines(read_table(spark, base_dir, "app_logs"))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Lines received twice (same app and value) reduced to the one with the smallest line_id."""
    return (lines.groupBy("app", "value")
            .agg(F.min("line_id").alias("line_id"),
                 F.min_by("received_ts", "line_id").alias("received_ts"))
            .select("line_id", "app", "received_ts", "value"))


def ingest_frames(lines: DataFrame, kinds: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(parsed lines, quarantined lines) of the log loading job.

    With ``kinds``, only lines of those kinds. Raw lines without the fixed text of such a message
    are left out first, so they are neither parsed nor shuffled. The kind itself is tested last:
    put before the shuffle, Spark would copy the whole parser into the filter.

    Lines are parsed where they are read, then reduced to one per (app,
    value) keeping the smallest line_id with its parsed fields, so each line is
    parsed once and the shuffle carries it once.
    """
    if kinds:
        lines = lines.where(may_be_of_kinds(F.col("value"), kinds))
    parsed = parse_lines(lines, keep=("received_ts", "value"))
    fields = [c for c in parsed.columns if c not in ("app", "value")]
    kept = (parsed.groupBy("app", "value")
            .agg(F.min_by(F.struct(*fields), F.col("line_id")).alias("k"))
            .select("app", "value", "k.*"))
    good = kept.where("parsed").select(*PARSED_COLUMNS)
    if kinds:
        good = good.where(F.col("kind").isin(*kinds))
    bad = kept.where(~F.col("parsed")).select("line_id", "app", "received_ts", "value")
    return good, bad


def log_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed, deduplicated log lines; unparsable ones go to quarantine (see ``write_log_ingest``)."""
    return ingest_frames(read_table(spark, base_dir, "app_logs"))[0]


def lines_of_kinds(spark: SparkSession, base_dir: str, *kinds: str) -> DataFrame:
    """The parsed, deduplicated log lines of some kinds."""
    return ingest_frames(read_table(spark, base_dir, "app_logs"), kinds)[0]


def write_log_ingest(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Store parsed lines by app and date, and quarantine the rest; a rerun overwrites both."""
    good, bad = ingest_frames(read_table(spark, base_dir, "app_logs"))
    (good.withColumn("date", utc_date(F.col("ts")))
     .write.mode("overwrite").partitionBy("app", "date").parquet(f"{out_dir}/log_lines"))
    bad.write.mode("overwrite").parquet(f"{out_dir}/log_quarantine")


def log_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Starts with and without restored state, and savepoints, per application."""
    return (lines_of_kinds(spark, base_dir, "cold_start", "restored_start", "savepoint")
            .select("line_id", "app", "ts", "kind"))


def log_user_counts(spark: SparkSession, base_dir: str, period: str = "1 hour") -> DataFrame:
    """Per app and period: total lines logged and the total in the latest of them."""
    totals = lines_of_kinds(spark, base_dir, "total")
    return (totals.groupBy("app", period_start(F.col("ts"), period).alias("period_start"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.max(F.struct("ts", "amount")).getField("amount").alias("latest_total")))


def log_restore_consistency(spark: SparkSession, base_dir: str,
                            bucket: str = "10 minutes") -> DataFrame:
    """Each restored total against the last total the app logged before it."""
    logs = lines_of_kinds(spark, base_dir, "restored_total", "total")
    restored = logs.where(F.col("kind") == "restored_total").select(
        "line_id", "app", "ts", F.col("amount").alias("restored_amount"))
    totals = logs.where(F.col("kind") == "total")
    found = asof_lookup(restored, totals, ["app"], F.col("ts"), F.col("ts"),
                        {"amount": F.col("amount")}, "prev", direction="backward",
                        strict=True, tiebreak=[F.col("amount")], bucket=bucket)
    return found.select(
        "line_id", "app", "ts", "restored_amount",
        F.col("prev.amount").alias("previous_total"),
        (F.col("restored_amount") == F.col("prev.amount")).alias("consistent"))


def log_parameter_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source parameters logged at start against the application's configuration."""
    params = lines_of_kinds(spark, base_dir, "parameter")
    apps = read_table(spark, base_dir, "applications").select("app", "generate_s", "pause_ms")
    name = F.when(F.col("message").startswith("The generateUsersTimer"), "generateUsersTimer") \
        .otherwise("pauseBetweenUserGeneration")
    joined = params.withColumn("parameter", name).join(apps, "app", "left")
    configured = F.when(F.col("parameter") == "generateUsersTimer", F.col("generate_s")) \
        .otherwise(F.col("pause_ms")).cast("bigint")
    return joined.select(
        "line_id", "app", "ts", "parameter", F.col("amount").alias("logged"),
        configured.alias("configured"), (F.col("amount") == configured).alias("matches"))


def log_level_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily lines per app and level; unparsable lines under UNPARSED by received date."""
    kept = with_line_fields(distinct_lines(read_table(spark, base_dir, "app_logs")))
    day = F.when(F.col("parsed"), utc_date(F.col("ts"))).otherwise(utc_date(F.col("received_ts")))
    level = F.when(F.col("parsed"), F.col("level")).otherwise(F.lit("UNPARSED"))
    return (kept.groupBy("app", day.alias("day"), level.alias("level"))
            .agg(F.count(F.lit(1)).alias("lines")))


def log_state_readout(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-age counter state each application last logged."""
    stats = lines_of_kinds(spark, base_dir, "age_statistic")
    last = stats.groupBy("app", "age").agg(F.max(F.struct("ts", "amount")).alias("m"))
    return last.select("app", "age", F.col("m.amount").alias("amount"), F.col("m.ts").alias("ts"))


def _parsed_logs_sql(source: str) -> str:
    from keeptally.functions import logline as L
    return f"""
lines AS (SELECT line_id, app, received_ts, regexp_replace(value, '\\r$', '') AS line FROM {source}),
g AS (
  SELECT *, regexp_extract(line, '{L.LINE_PATTERN}',
              ['d', 'mo', 'y', 'h', 'mi', 's', 'ms', 'level', 'logger', 'message']) AS x,
         regexp_matches(line, '{L.LINE_PATTERN}') AS matched
  FROM lines),
t AS (
  SELECT *, CASE WHEN matched AND TRY_CAST(x.s AS INT) < 60 THEN
              try_strptime(x.d || '/' || x.mo || '/' || x.y || ' ' || x.h || ':' || x.mi || ':'
                           || x.s || '.' || x.ms, '%d/%m/%Y %H:%M:%S.%g') END AS pts
  FROM g),
p AS (
  SELECT line_id, app, received_ts, pts IS NOT NULL AS parsed,
         pts AS ts, CASE WHEN pts IS NOT NULL THEN x.level END AS level,
         CASE WHEN pts IS NOT NULL THEN x.logger END AS logger,
         CASE WHEN pts IS NOT NULL THEN x.message END AS message
  FROM t),
k AS (
  SELECT *,
    CASE WHEN message IS NULL THEN NULL
      WHEN regexp_matches(message, '{L.CREATED}')
           AND TRY_CAST(regexp_extract(message, '{L.CREATED}', 2) AS INTEGER) IS NOT NULL THEN 'created'
      WHEN regexp_matches(message, '{L.TOTAL}')
           AND TRY_CAST(regexp_extract(message, '{L.TOTAL}', 1) AS BIGINT) IS NOT NULL THEN 'total'
      WHEN regexp_matches(message, '{L.AGE_STATISTIC}')
           AND TRY_CAST(regexp_extract(message, '{L.AGE_STATISTIC}', 1) AS INTEGER) IS NOT NULL
           AND TRY_CAST(regexp_extract(message, '{L.AGE_STATISTIC}', 2) AS BIGINT) IS NOT NULL
        THEN 'age_statistic'
      WHEN message = '{L.RESTORED_START}' THEN 'restored_start'
      WHEN message = '{L.COLD_START}' THEN 'cold_start'
      WHEN regexp_matches(message, '{L.RESTORED_TOTAL}')
           AND TRY_CAST(regexp_extract(message, '{L.RESTORED_TOTAL}', 1) AS BIGINT) IS NOT NULL
        THEN 'restored_total'
      WHEN (regexp_matches(message, '{L.GENERATE_PARAMETER}')
            AND TRY_CAST(regexp_extract(message, '{L.GENERATE_PARAMETER}', 1) AS BIGINT) IS NOT NULL)
        OR (regexp_matches(message, '{L.PAUSE_PARAMETER}')
            AND TRY_CAST(regexp_extract(message, '{L.PAUSE_PARAMETER}', 1) AS BIGINT) IS NOT NULL)
        THEN 'parameter'
      WHEN starts_with(lower(message), 'triggering savepoint') THEN 'savepoint'
      ELSE 'other' END AS kind
  FROM p),
parsed_logs AS (
  SELECT line_id, app, ts, level, logger, message, kind,
    CASE WHEN kind = 'created' THEN regexp_extract(message, '{L.CREATED}', 1) END AS name,
    CASE WHEN kind = 'created' THEN TRY_CAST(regexp_extract(message, '{L.CREATED}', 2) AS INTEGER)
         WHEN kind = 'age_statistic'
           THEN TRY_CAST(regexp_extract(message, '{L.AGE_STATISTIC}', 1) AS INTEGER) END AS age,
    CASE WHEN kind = 'total' THEN TRY_CAST(regexp_extract(message, '{L.TOTAL}', 1) AS BIGINT)
         WHEN kind = 'age_statistic'
           THEN TRY_CAST(regexp_extract(message, '{L.AGE_STATISTIC}', 2) AS BIGINT)
         WHEN kind = 'restored_total'
           THEN TRY_CAST(regexp_extract(message, '{L.RESTORED_TOTAL}', 1) AS BIGINT)
         WHEN kind = 'parameter' THEN coalesce(
           TRY_CAST(regexp_extract(message, '{L.GENERATE_PARAMETER}', 1) AS BIGINT),
           TRY_CAST(regexp_extract(message, '{L.PAUSE_PARAMETER}', 1) AS BIGINT)) END AS amount,
    parsed, received_ts
  FROM k)"""


# DuckDB statements stating what the log jobs return.
PARSE_LOGS_SQL = f"""
WITH {_parsed_logs_sql('app_logs')}
SELECT line_id, app, ts, level, logger, message, kind, name, age, amount, parsed FROM parsed_logs"""

_KEPT_LINES_SQL = """
kept_lines AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY app, value ORDER BY line_id) AS r
                 FROM app_logs) WHERE r = 1)"""

LOG_INGEST_SQL = f"""
WITH {_KEPT_LINES_SQL}, {_parsed_logs_sql('kept_lines')}
SELECT line_id, app, ts, level, logger, message, kind, name, age, amount
FROM parsed_logs WHERE parsed"""

LOG_LIFECYCLE_SQL = f"""
WITH {_KEPT_LINES_SQL}, {_parsed_logs_sql('kept_lines')}
SELECT line_id, app, ts, kind FROM parsed_logs
WHERE parsed AND kind IN ('cold_start', 'restored_start', 'savepoint')"""

LOG_USER_COUNTS_SQL = f"""
WITH {_KEPT_LINES_SQL}, {_parsed_logs_sql('kept_lines')}
SELECT app, time_bucket(INTERVAL 1 HOUR, ts) AS period_start, count(*) AS events,
       arg_max(amount, (ts, amount)) AS latest_total
FROM parsed_logs WHERE parsed AND kind = 'total' GROUP BY 1, 2"""

LOG_RESTORE_CONSISTENCY_SQL = f"""
WITH {_KEPT_LINES_SQL}, {_parsed_logs_sql('kept_lines')},
good AS (SELECT * FROM parsed_logs WHERE parsed),
r AS (SELECT line_id, app, ts, amount AS restored_amount FROM good WHERE kind = 'restored_total'),
prev AS (
  SELECT r.line_id, arg_max(t.amount, (t.ts, t.amount)) AS previous_total
  FROM r JOIN good t ON t.app = r.app AND t.kind = 'total' AND t.ts < r.ts
  GROUP BY r.line_id)
SELECT r.line_id, r.app, r.ts, r.restored_amount, prev.previous_total,
       r.restored_amount = prev.previous_total AS consistent
FROM r LEFT JOIN prev USING (line_id)"""

LOG_PARAMETER_CHECK_SQL = f"""
WITH {_KEPT_LINES_SQL}, {_parsed_logs_sql('kept_lines')}
SELECT p.line_id, p.app, p.ts,
       CASE WHEN starts_with(p.message, 'The generateUsersTimer') THEN 'generateUsersTimer'
            ELSE 'pauseBetweenUserGeneration' END AS parameter,
       p.amount AS logged,
       CAST(CASE WHEN starts_with(p.message, 'The generateUsersTimer') THEN a.generate_s
                 ELSE a.pause_ms END AS BIGINT) AS configured,
       p.amount = CAST(CASE WHEN starts_with(p.message, 'The generateUsersTimer') THEN a.generate_s
                            ELSE a.pause_ms END AS BIGINT) AS matches
FROM parsed_logs p LEFT JOIN applications a USING (app)
WHERE p.parsed AND p.kind = 'parameter'"""

LOG_LEVEL_COUNTS_SQL = f"""
WITH {_KEPT_LINES_SQL}, {_parsed_logs_sql('kept_lines')}
SELECT app,
       CASE WHEN parsed THEN CAST(ts AS DATE)
            ELSE CAST(timezone('UTC', received_ts) AS DATE) END AS day,
       CASE WHEN parsed THEN level ELSE 'UNPARSED' END AS level, count(*) AS lines
FROM parsed_logs GROUP BY 1, 2, 3"""

LOG_STATE_READOUT_SQL = f"""
WITH {_KEPT_LINES_SQL}, {_parsed_logs_sql('kept_lines')}
SELECT app, age, arg_max(amount, (ts, amount)) AS amount, max(ts) AS ts
FROM parsed_logs WHERE parsed AND kind = 'age_statistic' GROUP BY 1, 2"""
