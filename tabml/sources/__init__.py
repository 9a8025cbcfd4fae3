"""Readers for the stored tables, the CSV listing feed and the shared work folder."""

from tabml.sources.tables import read_table, work_path

__all__ = ["read_table", "work_path"]
