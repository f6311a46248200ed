"""Readers for the raw marketplace feeds, the CSV scan, and catalog sinks."""

from emporium.sources.raw import RAW_SCHEMAS, RAW_TABLES, RawTables, read_raw

__all__ = ["RAW_SCHEMAS", "RAW_TABLES", "RawTables", "read_raw"]
