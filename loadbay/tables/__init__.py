"""Table definitions: names, schemas and partitioning."""

from loadbay.tables.spec import TableSet, TableSpec
from loadbay.tables.tpcds import BASE_TABLES, REFRESH_TABLES

__all__ = ["BASE_TABLES", "REFRESH_TABLES", "TableSet", "TableSpec"]
