"""Typed readers and idempotent writers: archives, topics, dictionaries, snapshots, logs."""

from trendlens.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
