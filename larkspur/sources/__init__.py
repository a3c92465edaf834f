"""Readers for landed tables and streams."""

from larkspur.sources.tables import read_table, stream_table, table_schema

__all__ = ["read_table", "stream_table", "table_schema"]
