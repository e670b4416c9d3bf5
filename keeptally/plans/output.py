"""The counting job's visible output: log lines for every counted record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keeptally.functions.logline import LOGGERS, format_line
from keeptally.plans.users import user_service_frame
from keeptally.sources.tables import read_table


def log_lines_frame(counted: DataFrame) -> DataFrame:
    """Three lines per counted record: created, total and age statistic."""
    entries = F.array(
        F.struct(F.lit("created").alias("kind"),
                 F.format_string("Created a new user with name %s and age %d", "name", "age")
                 .alias("message")),
        F.struct(F.lit("total").alias("kind"),
                 F.format_string("Amount of users: %d", "total_users").alias("message")),
        F.struct(F.lit("age_statistic").alias("kind"),
                 F.format_string("AgeStatistic(age=%d, amount=%d)", "age", "amount")
                 .alias("message")))
    loggers = F.create_map(*[x for k, v in LOGGERS.items() for x in (F.lit(k), F.lit(v))])
    exploded = counted.select("record_id", "ingest_ts", F.explode(entries).alias("e"))
    return exploded.select(
        "record_id", F.col("e.kind").alias("kind"), F.col("e.message").alias("message"),
        format_line(F.col("ingest_ts"), "WARN", loggers[F.col("e.kind")], F.col("e.message"))
        .alias("line"))


def emit_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The created, total and age-statistic lines for every counted user record."""
    return log_lines_frame(user_service_frame(read_table(spark, base_dir, "user_records")))


def write_log_lines(lines: DataFrame, path: str) -> None:
    """Write the lines as text files; a rerun replaces them."""
    lines.select("line").write.mode("overwrite").text(path)


def _emit_sql() -> str:
    from keeptally.plans.users import USER_SERVICE_SQL

    fmt = "strftime(timezone('UTC', ingest_ts), '%d/%m/%Y %H:%M:%S.%g')"
    return f"""
WITH us AS ({USER_SERVICE_SQL}),
e AS (
  SELECT record_id, ingest_ts, 'created' AS kind, 'users.Source' AS logger,
         'Created a new user with name ' || name || ' and age ' || age AS message FROM us
  UNION ALL
  SELECT record_id, ingest_ts, 'total', 'users.TotalCounter', 'Amount of users: ' || total_users FROM us
  UNION ALL
  SELECT record_id, ingest_ts, 'age_statistic', 'users.AgeCounter',
         'AgeStatistic(age=' || age || ', amount=' || amount || ')' FROM us)
SELECT record_id, kind, message,
       {fmt} || '  WARN [' || rpad(logger, CAST(greatest(length(logger), 10) AS INTEGER), ' ') || '] ' || message AS line
FROM e"""


EMIT_LOG_LINES_SQL = _emit_sql()
