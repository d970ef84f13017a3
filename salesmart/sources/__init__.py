"""Readers of landed tables and CSV exports, and the writers of every output."""

from salesmart.sources.tables import read_table
from salesmart.sources.sinks import read_csv_folder, write_csv, write_json_object, write_table

__all__ = ["read_table", "read_csv_folder", "write_csv", "write_json_object", "write_table"]
