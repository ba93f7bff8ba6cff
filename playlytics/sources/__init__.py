"""Readers for raw and processed event data."""

from playlytics.sources.files import (
    read_csv, read_json_lines, read_parquet, read_raw_table, read_table, read_text)

__all__ = ["read_csv", "read_json_lines", "read_parquet", "read_raw_table", "read_table",
           "read_text"]
