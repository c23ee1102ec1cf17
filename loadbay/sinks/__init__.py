"""Sinks for file-based tables, catalog tables and delimited text."""

from loadbay.sinks.catalog import ExternalTable, ManagedTable
from loadbay.sinks.delimited import write_delimited
from loadbay.sinks.files import FileTable
from loadbay.sinks.target import Target

__all__ = ["ExternalTable", "FileTable", "ManagedTable", "Target", "write_delimited"]
