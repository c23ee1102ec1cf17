"""Bulk loading, conversion and maintenance of warehouse tables on Spark."""

from loadbay.errors import (
    InvalidRequestError,
    LoadError,
    MissingConnectorError,
    PendingRewriteError,
    TargetExistsError,
)
from loadbay.functions.delimited import LOSSLESS_TEXT, RAW_TEXT, Dialect
from loadbay.operators.layout import Layout
from loadbay.plans.check import find_duplicates, find_orphans
from loadbay.plans.compaction import compact_table
from loadbay.plans.incremental import load_new_files
from loadbay.plans.load import load_dataset
from loadbay.plans.merge import merge_rows
from loadbay.plans.refresh import apply_refresh
from loadbay.plans.reload import reload_partitions
from loadbay.plans.removal import delete_date_ranges, remove_doubled_rows
from loadbay.plans.report import LoadReport
from loadbay.plans.request import LoadRequest
from loadbay.plans.resume import load_resumably
from loadbay.plans.screening import (
    load_accepted_files,
    load_sound_folders,
    load_sound_records,
)
from loadbay.plans.verify import verify_load
from loadbay.sinks import ExternalTable, FileTable, ManagedTable, write_delimited
from loadbay.sources import read_delimited, read_json_lines, read_table
from loadbay.tables import BASE_TABLES, REFRESH_TABLES, TableSet, TableSpec

__all__ = [
    "BASE_TABLES",
    "LOSSLESS_TEXT",
    "RAW_TEXT",
    "REFRESH_TABLES",
    "Dialect",
    "ExternalTable",
    "FileTable",
    "InvalidRequestError",
    "Layout",
    "LoadError",
    "LoadReport",
    "LoadRequest",
    "ManagedTable",
    "MissingConnectorError",
    "PendingRewriteError",
    "TableSet",
    "TableSpec",
    "TargetExistsError",
    "apply_refresh",
    "compact_table",
    "delete_date_ranges",
    "find_duplicates",
    "find_orphans",
    "load_accepted_files",
    "load_dataset",
    "load_new_files",
    "load_resumably",
    "load_sound_folders",
    "load_sound_records",
    "merge_rows",
    "read_delimited",
    "read_json_lines",
    "read_table",
    "reload_partitions",
    "remove_doubled_rows",
    "verify_load",
    "write_delimited",
]
