"""Readers and writers: Parquet and catalog tables, CSV with fixed or inferred
types, and single-file CSV / text exports that refuse to overwrite."""

from quarry.sources.sinks import save_table, write_csv, write_csv_headerless, write_text
from quarry.sources.tables import load, read_csv, read_exported_csv, read_prices_csv, read_table

__all__ = ["load", "read_table", "read_csv", "read_exported_csv", "read_prices_csv", "save_table", "write_csv", "write_csv_headerless", "write_text"]
