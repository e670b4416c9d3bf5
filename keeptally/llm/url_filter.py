"""Accept or reject pages by their URL: by rules where one fits, else by their spelling.

Two character models, one of accepted and one of rejected URLs, are learned from the pages
that the rules decide. Each predicts a character from up to three before it, backing off to
shorter contexts. The average log ratio of both decides, against a limit calibrated on decided
pages that were held out, so that few accepted ones would be lost.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

ALLOW, BLOCK = "allow", "block"
RULES = [(ALLOW, "com/"), (BLOCK, "example.com/en/"), (ALLOW, "www.example.com/en/"),
         (BLOCK, "net/es/"), (BLOCK, "net/fr/")]

# All digits count as one character, and all that are not listed as "*". The models' tables
# so have a fixed size, whatever the URLs hold.
SYMBOLS = "^$*0" + string.ascii_lowercase + "./:_?=&#%-"
ORDER = 3
HELD_OUT = 5


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both are empty where it is null or has no ``://``."""
    part = lambda group: F.coalesce(
        F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return lower_ascii(part(1)), part(2)


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits the host or a domain above it and starts the path."""
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        domain, _, rest = rule.partition("/")
        on_host = (host == domain) | F.endswith(host, F.lit("." + domain))
        fits.append(F.when(on_host & F.startswith(path, F.lit("/" + rest)),
                           F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits)


def spelling(url: Column) -> Column:
    """A URL in the models' characters, with marks for its start and end."""
    plain = F.regexp_replace(lower_ascii(F.coalesce(url, F.lit(""))), "[0-9]", "0")
    return F.concat(F.lit("^" * ORDER), F.regexp_replace(plain, "[^a-z0./:_?=&#%-]", "*"),
                    F.lit("$"))


def sequence_counts(pages: DataFrame) -> dict[str, np.ndarray]:
    """How often each run of four characters occurs in the URLs of each verdict."""
    size = len(SYMBOLS)
    starts = F.sequence(F.lit(1), F.length("spelling") - ORDER)
    runs = pages.select("verdict", F.explode(F.transform(
        starts, lambda i: F.col("spelling").substr(i, F.lit(ORDER + 1)))).alias("run"))
    counts = {v: np.zeros((size,) * (ORDER + 1)) for v in (ALLOW, BLOCK)}
    for verdict, run, count in runs.groupBy("verdict", "run").count().collect():
        counts[verdict][tuple(map(SYMBOLS.index, run))] = count
    return counts


def log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Log probability of each last character after the three before it.

    A context gives as much weight to the next shorter one as it has seen different
    characters; below the empty context all characters are equally likely.
    """
    found = np.full(counts.shape[-1], 1 / counts.shape[-1])
    for order in range(ORDER + 1):
        seen = counts.sum(tuple(range(ORDER - order)))
        total = seen.sum(-1, keepdims=True)
        kinds = np.maximum((seen > 0).sum(-1, keepdims=True), 1)
        found = (seen + kinds * found) / (total + kinds)
    return np.log(found)


def add_score(df: DataFrame, ratios: np.ndarray, name: str = "score") -> DataFrame:
    """Average log ratio over the characters of ``spelling``; positive speaks for accepting."""
    flat = ratios.astype(np.float32).ravel()
    code_of = np.zeros(128, np.int64)
    code_of[[ord(c) for c in SYMBOLS]] = np.arange(len(SYMBOLS))

    def of_batch(column: pa.Array) -> pa.Array:
        scores = []
        for text in column.to_pylist():
            codes = code_of[np.frombuffer(text.encode("ascii"), np.uint8)]
            runs = codes[:-ORDER]
            for i in range(1, ORDER + 1):
                runs = runs * len(SYMBOLS) + codes[i:len(codes) - ORDER + i]
            scores.append(float(flat[runs].mean()))
        return pa.array(scores, pa.float64())

    return df.withColumn(name, F.arrow_udf(of_batch, DoubleType())(F.col("spelling")))


def threshold(decided: DataFrame, share: float = 0.05) -> float:
    """The limit between accepted and rejected pages.

    It lies halfway between the scores that all but the lowest ``share`` of accepted and all but
    the highest of rejected pages keep. Where these overlap, it is that of the accepted ones, so
    few of them are lost.
    """
    bounds = {v: q for v, q in decided.groupBy("verdict").agg(F.percentile_approx(
        "score", [share, 1 - share])).collect()}
    if len(bounds) < 2:
        return 0.0
    accepted, rejected = bounds[ALLOW][0], bounds[BLOCK][1]
    return accepted if rejected >= accepted else (accepted + rejected) / 2


def judge(pages: DataFrame, url: str = "url", id: str = "page_id",
          rules: list[tuple[str, str]] = RULES) -> DataFrame:
    """Judge every page: (id, host, path, rule, verdict, score).

    ``rule`` is null where none fits; the verdict is then that of the character models. If
    the rules accept, or reject, no page at all, there is nothing to compare and the models
    accept. Null URLs have an empty host and path and are judged as empty ones.
    """
    host, path = host_and_path(F.col(url))
    read = (pages.select(F.col(id), host.alias("host"), path.alias("path"),
                         spelling(F.col(url)).alias("spelling"))
            .withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
            .select(id, "host", "path", "spelling", "fit.rule", "fit.verdict"))
    held_out = F.pmod(F.xxhash64("spelling"), F.lit(HELD_OUT)) == 0
    decided = read.where("verdict is not null")
    counts = sequence_counts(decided.where(~held_out))
    if counts[ALLOW].any() and counts[BLOCK].any():
        ratios = log_probabilities(counts[ALLOW]) - log_probabilities(counts[BLOCK])
        limit = threshold(add_score(decided.where(held_out), ratios))
    else:
        ratios, limit = np.zeros((len(SYMBOLS),) * (ORDER + 1)), 0.0
    by_model = F.when(F.col("score") >= limit, ALLOW).otherwise(BLOCK)
    return add_score(read, ratios).select(
        id, "host", "path", "rule", F.coalesce("verdict", by_model).alias("verdict"), "score")


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict on every page by the standing rules and the models learned from them."""
    return judge(spark.read.parquet(f"{base_dir}/pages.parquet").select("page_id", "url"))
