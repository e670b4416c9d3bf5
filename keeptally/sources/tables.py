"""Declared schemas (DDL) of the landed tables and their readers.

Every table is read with its declared schema, never an inferred one, so a
landing file with a drifting or partial schema fails loudly instead of
silently changing column types. All timestamps are UTC instants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "user_records": (
        "record_id BIGINT, app STRING, event_ts TIMESTAMP, ingest_ts TIMESTAMP, "
        "name STRING, age INT, source_file STRING, attrs STRING"),
    "applications": (
        "app STRING, owner STRING, created_ts TIMESTAMP, snapshot_every_min INT, "
        "retain_snapshots INT, snapshots_enabled BOOLEAN, snapshot_alarm_ms BIGINT, "
        "generate_s INT, pause_ms INT, parallelism INT"),
    "app_runs": (
        "run_id BIGINT, app STRING, started_ts TIMESTAMP, stopped_ts TIMESTAMP, "
        "stop_kind STRING, restore_mode STRING, restore_snapshot STRING"),
    "app_status": (
        "sample_id BIGINT, app STRING, ts TIMESTAMP, status STRING"),
    "snapshot_requests": (
        "request_id BIGINT, app STRING, requested_ts TIMESTAMP, cause STRING, "
        "snapshots_enabled BOOLEAN, snapshot_name STRING"),
    "state_operations": (
        "op_id BIGINT, app STRING, kind STRING, request_id BIGINT, started_ts TIMESTAMP, "
        "duration_ms BIGINT, outcome STRING, state_bytes BIGINT"),
    "metric_points": (
        "point_id BIGINT, app STRING, metric STRING, ts TIMESTAMP, value DOUBLE, "
        "received_ts TIMESTAMP"),
    "app_logs": (
        "line_id BIGINT, app STRING, log_stream STRING, received_ts TIMESTAMP, value STRING"),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet dataset per table)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    """Read several landed tables, in the order named."""
    return [read_table(spark, base_dir, n) for n in names]
