"""The counting job's log lines: their layout and the messages it writes.

A line is ``dd/MM/yyyy HH:mm:ss.SSS LEVEL [logger] message``: the level is
right-aligned to 5 characters and the logger left-aligned to 10. Parsing is
strict: the time must be a real UTC date-time, the level upper case, the logger
free of spaces and ``]``. Anything else is kept and flagged, never fatal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keeptally.functions.periods import utc_wall_clock

LINE_PATTERN = (r"(?s)^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2})\.(\d{3}) +"
                r"([A-Z]+) \[([^\s\]]+) *\] (.*)\z")
LINE_TIME_FORMAT = "dd/MM/yyyy HH:mm:ss.SSS"

# The job's messages, whole-message patterns; {n} placeholders are integers.
CREATED = r"^Created a new user with name (.*) and age (-?\d+)\z"
TOTAL = r"^Amount of users: (-?\d+)\z"
AGE_STATISTIC = r"^AgeStatistic\(age=(-?\d+), amount=(-?\d+)\)\z"
RESTORED_START = "The application was restored from context"
COLD_START = "The application was not restored from context"
RESTORED_TOTAL = r"^The amount of processed users after context restore is (-?\d+)\z"
GENERATE_PARAMETER = r"^The generateUsersTimer parameter is (-?\d+) seconds\z"
PAUSE_PARAMETER = r"^The pauseBetweenUserGeneration parameter is (-?\d+) ms\z"
SAVEPOINT_PREFIX = "triggering savepoint"

LOGGERS = {"created": "users.Source", "total": "users.TotalCounter",
           "age_statistic": "users.AgeCounter"}


def strip_one_cr(value: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(value, r"\r\z", "")


# Marks a line whose layout matched: the match is rewritten to this marker and
# the captured fields, joined by a separator that cannot occur in a line.
_MATCHED = "ok"
_SEP = "\u0000"


def with_line_fields(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``ts, level, logger, message, parsed`` of the raw line in column ``value``.

    One regular-expression pass rewrites a matching line into its captured
    fields; a line that does not match is left as it was and flagged. The pass
    runs in its own projection, so it is evaluated once per line however many
    fields are read from it.
    """
    line = strip_one_cr(F.col(value))
    fields = "".join(f"{_SEP}${i}" for i in range(1, 11))
    staged = df.withColumn(
        "_line_parts", F.split(F.regexp_replace(line, LINE_PATTERN, _MATCHED + fields), _SEP, 11))
    parts = F.col("_line_parts")
    # A line that does not match stays as it was, and starts with a digit, not the marker.
    matched = F.coalesce(F.col(value).substr(1, 1).between("0", "9") & (parts[0] == _MATCHED)
                         & (F.size(parts) == 11), F.lit(False))
    grp = [None] + [parts[i] for i in range(1, 11)]
    seconds = F.concat(grp[6], F.lit("."), grp[7]).cast("decimal(8,6)")
    ts = F.when(matched & (grp[6].cast("int") < 60), F.try_make_timestamp(
        grp[3].cast("int"), grp[2].cast("int"), grp[1].cast("int"),
        grp[4].cast("int"), grp[5].cast("int"), seconds, F.lit("UTC")))
    timed = staged.withColumn("ts", ts)
    ok = F.col("ts").isNotNull()
    return (timed.withColumn("level", F.when(ok, grp[8]))
            .withColumn("logger", F.when(ok, grp[9]))
            .withColumn("message", F.when(ok, grp[10]))
            .withColumn("parsed", ok)
            .drop("_line_parts"))


_FIXED_MESSAGES = {"restored_start": RESTORED_START, "cold_start": COLD_START}
# Messages with fields: (kind, fixed prefix, whole-message pattern, fields as name/age/amount).
_FIELD_MESSAGES = [
    ("created", "Created a new user with name ", CREATED, "$1\u0000$2\u0000"),
    ("total", "Amount of users: ", TOTAL, "\u0000\u0000$1"),
    ("age_statistic", "AgeStatistic(age=", AGE_STATISTIC, "\u0000$1\u0000$2"),
    ("restored_total", "The amount of processed users after context restore is ", RESTORED_TOTAL,
     "\u0000\u0000$1"),
    ("parameter", "The generateUsersTimer parameter is ", GENERATE_PARAMETER, "\u0000\u0000$1"),
    ("parameter", "The pauseBetweenUserGeneration parameter is ", PAUSE_PARAMETER,
     "\u0000\u0000$1"),
]


def may_be_of_kinds(value: Column, kinds: tuple[str, ...]) -> Column:
    """Whether a raw line holds the fixed text of a message of some kinds.

    Every line of these kinds does, and few others; the test costs far less than parsing.
    """
    texts = {prefix for kind, prefix, _, _ in _FIELD_MESSAGES if kind in kinds}
    texts |= {text for kind, text in _FIXED_MESSAGES.items() if kind in kinds}
    found = F.lit(False)
    for text in sorted(texts):
        found = found | value.contains(text)
    return found | F.lower(value).contains(SAVEPOINT_PREFIX) if "savepoint" in kinds else found


def with_message_kind(df: DataFrame, message: str = "message") -> DataFrame:
    """Add ``kind, name, age, amount`` of the message in column ``message``.

    A cheap prefix test picks the one pattern a message can match; that pattern
    alone is applied, once, rewriting the message into its fields. Numbers that
    overflow their column make the message ``other``.
    """
    msg = F.col(message)
    rewritten = None
    guess = None
    for kind, prefix, pattern, fields in _FIELD_MESSAGES:
        cond = msg.startswith(prefix)
        value = F.regexp_replace(msg, pattern, _MATCHED + _SEP + fields)
        rewritten = F.when(cond, value) if rewritten is None else rewritten.when(cond, value)
        guess = F.when(cond, kind) if guess is None else guess.when(cond, kind)
    staged = df.withColumn("_msg_parts", F.split(rewritten, _SEP, 4)).withColumn("_guess", guess)
    parts = F.col("_msg_parts")
    shaped = F.coalesce((parts[0] == _MATCHED) & (F.size(parts) == 4), F.lit(False))
    typed = (staged.withColumn("_age", F.when(shaped & (parts[2] != ""), parts[2].try_cast("int")))
             .withColumn("_amount", F.when(shaped & (parts[3] != ""),
                                           parts[3].try_cast("bigint")))
             .withColumn("_name", F.when(shaped, parts[1])))
    g, age, amount = F.col("_guess"), F.col("_age"), F.col("_amount")
    numbers_ok = (F.when(g == "created", age.isNotNull())
                  .when(g == "age_statistic", age.isNotNull() & amount.isNotNull())
                  .otherwise(amount.isNotNull()))
    kind = (F.when(msg.isNull(), None)
            .when(g.isNotNull() & numbers_ok, g)
            .when(msg == RESTORED_START, "restored_start")
            .when(msg == COLD_START, "cold_start")
            .when(F.lower(msg).startswith(SAVEPOINT_PREFIX), "savepoint")
            .otherwise("other"))
    k = F.col("kind")
    return (typed.withColumn("kind", kind)
            .withColumn("name", F.when(k == "created", F.col("_name")))
            .withColumn("age", F.when(k.isin("created", "age_statistic"), age))
            .withColumn("amount", F.when(k.isin("total", "age_statistic", "restored_total",
                                                 "parameter"), amount))
            .drop("_msg_parts", "_guess", "_age", "_amount", "_name"))


def format_line(ts: Column, level: str, logger: Column, message: Column) -> Column:
    """A line in the job's layout, time in UTC truncated to milliseconds."""
    return F.concat(
        F.date_format(utc_wall_clock(ts), LINE_TIME_FORMAT), F.lit(" "),
        F.lpad(F.lit(level), 5, " "), F.lit(" ["),
        F.rpad(logger, F.greatest(F.length(logger), F.lit(10)), " "),
        F.lit("] "), message)
