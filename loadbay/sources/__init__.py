"""Readers for tables in any input format, raw lines with source metadata, and previous load reports."""

from loadbay.sources.delimited import read_delimited
from loadbay.sources.json_lines import read_json_lines
from loadbay.sources.tables import read_table

__all__ = ["read_delimited", "read_json_lines", "read_table"]
