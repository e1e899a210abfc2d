"""Reading, typing and checking the raw tables."""

from offerlens.sources.tables import RawTables, read_csv, read_table, read_tables

__all__ = ["RawTables", "read_csv", "read_table", "read_tables"]
