"""Reading and writing the raw tables: Parquet, CSV and JDBC."""

from saaspulse.sources.schemas import RAW_SCHEMAS, TABLE_NAMES, conform
from saaspulse.sources.tables import RawTables, read_raw_tables, read_table

__all__ = ["RAW_SCHEMAS", "TABLE_NAMES", "RawTables", "conform", "read_raw_tables", "read_table"]
