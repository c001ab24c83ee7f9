"""Table sources and sinks: declared schemas, Parquet loading, CSV and Parquet output."""

from shopledger.sources.schemas import RAW_TABLES, KEY_COLUMNS
from shopledger.sources.tables import read_table

__all__ = ["RAW_TABLES", "KEY_COLUMNS", "read_table"]
