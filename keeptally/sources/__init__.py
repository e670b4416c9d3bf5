"""Declared schemas, table readers and synthetic user sources."""

from keeptally.sources.tables import SCHEMAS, read_table, read_tables

__all__ = ["SCHEMAS", "read_table", "read_tables"]
