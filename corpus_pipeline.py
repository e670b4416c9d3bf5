"""Prepare the documents table for training: filter, deduplicate, clean and encode it.

Each stage takes all that the one before kept. Between stages the documents are written to
the shared checkpoint folder and read again, so a lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keeptally.llm import decontamination, language_id, pii, sentencepiece, simhash
from keeptally.session import new_work_dir


def keep_identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are written in no language."""
    return language_id.drop_unidentified(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_bits=2)


def keep_clear_of_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold questions of the benchmark table."""
    return decontamination.drop_contaminated(
        docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, with the text they decode to."""
    encoded = sentencepiece.encode(docs).drop("text")
    return sentencepiece.decode(encoded, text="text").withColumn(
        "n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("language identification", keep_identified_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", keep_clear_of_benchmark),
    ("personal data", redact_personal_data),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the encoded documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
