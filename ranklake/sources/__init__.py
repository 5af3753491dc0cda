"""Readers of the landed tables, the lake zones and the paged API sources."""

from ranklake.sources.tables import (
    read_catalogue,
    read_feed_pages,
    read_index_snapshot,
    read_raw_files,
    table_path,
)

__all__ = ["read_catalogue", "read_feed_pages", "read_index_snapshot", "read_raw_files", "table_path"]
