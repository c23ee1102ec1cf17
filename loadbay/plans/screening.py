"""Loads that validate raw lines before writing, instead of silently converting malformed values to nulls.

The input is either a line archive or lines read directly from text directories (see :mod:`loadbay.sources.lines`).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.errors import LoadError, TargetExistsError
from loadbay.formats import ERROR_IF_EXISTS_MODES, validate_choice
from loadbay.functions.delimited import RAW_TEXT, Dialect
from loadbay.operators.keys import exclude_keys
from loadbay.operators.layout import PASSTHROUGH_LAYOUT
from loadbay.operators.text_quality import (
    find_invalid_records,
    is_invalid_record,
    validate_files,
    parse_valid_records,
)
from loadbay.session import run_concurrently
from loadbay.sinks import FileTable
from loadbay.sources.lines import read_line_archive, read_raw_lines, parse_table_records
from loadbay.storage import Storage, join_path, shared_scratch
from loadbay.tables import TableSet, TableSpec


@dataclass(frozen=True)
class ValidatedLoad:
    """The number of rows loaded per table, and the validation results read back from storage."""

    n_loaded: dict[str, int]
    findings: DataFrame


def load_sound_records(
    archive: DataFrame,
    tables: TableSet,
    output_prefix: str,
    quarantine_location: str,
    *,
    dialect: Dialect = RAW_TEXT,
    mode: str = "errorifexists",
) -> ValidatedLoad:
    """Load valid records, and write invalid ones to a quarantine table with their source and validation error."""
    dialect.check_fits_single_lines()
    _check_targets(
        archive.sparkSession, tables, output_prefix, quarantine_location, mode
    )
    invalid_df = find_invalid_records(archive, tables, dialect)
    return _write_valid_and_quarantined(
        archive, invalid_df, tables, output_prefix, quarantine_location, dialect, mode
    )


def load_sound_folders(
    spark: SparkSession,
    input_prefix: str,
    tables: TableSet,
    output_prefix: str,
    quarantine_location: str,
    *,
    dialect: Dialect = RAW_TEXT,
    mode: str = "errorifexists",
) -> ValidatedLoad:
    """Like :func:`load_sound_records`, but read text directories directly. Only invalid lines get line numbers."""
    dialect.check_fits_single_lines()
    _check_targets(spark, tables, output_prefix, quarantine_location, mode)
    with shared_scratch(spark, "faulty_lines") as scratch_dir:
        invalid_lines_df = read_line_archive(
            spark,
            input_prefix,
            tables,
            scratch_dir,
            where=is_invalid_record(tables, dialect),
        )
        lines_df = read_raw_lines(spark, input_prefix, tables)
        invalid_df = find_invalid_records(invalid_lines_df, tables, dialect)
        return _write_valid_and_quarantined(
            lines_df,
            invalid_df,
            tables,
            output_prefix,
            quarantine_location,
            dialect,
            mode,
        )


def _write_valid_and_quarantined(
    lines_df: DataFrame,
    invalid_df: DataFrame,
    tables: TableSet,
    output_prefix: str,
    quarantine_location: str,
    dialect: Dialect,
    mode: str,
) -> ValidatedLoad:
    """Write the quarantine table and each table's valid records concurrently."""
    quarantine_table = FileTable(
        lines_df.sparkSession,
        quarantine_location,
        invalid_df.schema,
        PASSTHROUGH_LAYOUT,
    )
    writers = [
        _make_table_writer(
            parse_valid_records(lines_df, table, dialect), table, output_prefix, mode
        )
        for table in tables
    ]
    _, *n_loaded = run_concurrently(
        lines_df.sparkSession,
        call,
        [partial(quarantine_table.write, invalid_df, mode), *writers],
    )
    return ValidatedLoad(dict(zip(tables.names, n_loaded)), quarantine_table.read())


def load_accepted_files(
    archive: DataFrame,
    tables: TableSet,
    output_prefix: str,
    validation_location: str,
    *,
    max_unsound_share: float = 0.05,
    dialect: Dialect = RAW_TEXT,
    mode: str = "errorifexists",
) -> ValidatedLoad:
    """Load whole files, rejecting those whose fraction of invalid records exceeds ``max_unsound_share``.

    All files are validated and the results saved before any row is loaded, so rows from a rejected file
    never appear in a target. Line numbers are not required, so the input can come from ``read_raw_lines``.
    """
    dialect.check_fits_single_lines()
    _check_targets(
        archive.sparkSession, tables, output_prefix, validation_location, mode
    )
    validation_df = validate_files(archive, tables, max_unsound_share, dialect)
    validation_df = validation_df.withColumn(
        "n_loaded", F.expr("IF(accepted, n_records, 0)")
    )
    validation_table = FileTable(
        archive.sparkSession,
        validation_location,
        validation_df.schema,
        PASSTHROUGH_LAYOUT,
    )
    validation_table.write(validation_df, mode)

    rejected_files_df = (
        validation_table.read().filter("NOT accepted").select("table_name", "file_name")
    )
    accepted_lines_df = exclude_keys(archive, rejected_files_df)
    writers = [
        _make_table_writer(
            parse_table_records(accepted_lines_df, table, dialect),
            table,
            output_prefix,
            mode,
        )
        for table in tables
    ]
    n_loaded = dict(
        zip(tables.names, run_concurrently(archive.sparkSession, call, writers))
    )
    for name, n_accepted in (
        validation_table.read().groupBy("table_name").sum("n_loaded").collect()
    ):
        if n_loaded[name] != n_accepted:
            raise LoadError(
                f"{name} got {n_loaded[name]} rows, not {n_accepted}; its input changed during the load"
            )
    return ValidatedLoad(n_loaded, validation_table.read())


def _check_targets(
    spark: SparkSession,
    tables: TableSet,
    output_prefix: str,
    validation_location: str,
    mode: str,
) -> None:
    """Require the tables and validation results to be all new or all overwritten, so that they stay consistent."""
    validate_choice(
        "save mode of a screened load", mode, (*ERROR_IF_EXISTS_MODES, "overwrite")
    )
    storage = Storage(spark)
    for location in [
        validation_location,
        *[join_path(output_prefix, name) for name in tables.names],
    ]:
        if mode in ERROR_IF_EXISTS_MODES and storage.exists(location):
            raise TargetExistsError(location)


def _make_table_writer(
    df: DataFrame, table: TableSpec, output_prefix: str, mode: str
) -> Callable[[], int]:
    return partial(
        FileTable.under(df.sparkSession, output_prefix, table).write, df, mode
    )
