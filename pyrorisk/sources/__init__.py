"""Readers and writers for the landed tables and the job outputs."""
from pyrorisk.sources.tables import read_table, require_columns

__all__ = [ "read_table", "require_columns"]
