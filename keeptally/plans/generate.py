"""Synthetic user tables for the applications, from their source parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keeptally.sources.synthetic import generate_users_frame
from keeptally.sources.tables import read_table

DEFAULT_SEED = 42


def generate_users(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A reproducible synthetic user table per application, from its source parameters."""
    return generate_users_frame(read_table(spark, base_dir, "applications"), seed)


GENERATE_USERS_COUNTS_SQL = """
SELECT app, CAST(ceil(generate_s * 1000.0 / pause_ms) AS BIGINT) AS n
FROM applications WHERE pause_ms > 0 AND generate_s >= 0 AND ceil(generate_s * 1000.0 / pause_ms) > 0"""
