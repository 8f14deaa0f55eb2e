"""Table schemas, readers and writers."""

from qalyze.sources.tables import SCHEMAS, read_table
from qalyze.sources.files import csv_scan, csv_sink, describe_table, overwrite_parquet

__all__ = ["SCHEMAS", "read_table", "csv_scan", "csv_sink", "describe_table", "overwrite_parquet"]
