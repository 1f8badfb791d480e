"""Typed scans of the stored tables and raw inputs."""

from parlance.sources.tables import SCHEMAS, read_table, table_path

__all__ = ["SCHEMAS", "read_table", "table_path"]
