"""Bulk load: read each table in a set, apply its layout, write it in the output format, and record timings."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from loadbay.errors import InvalidRequestError
from loadbay.formats import require_connector
from loadbay.plans.report import LoadedTable, LoadReport
from loadbay.plans.request import LoadRequest
from loadbay.session import described_jobs, run_concurrently
from loadbay.sinks.catalog import analyze_table, create_database
from loadbay.storage import Storage, join_path
from loadbay.tables import TableSpec

log = logging.getLogger(__name__)


def load_dataset(spark: SparkSession, request: LoadRequest) -> LoadReport:
    """Convert the requested tables and return a report of the run.

    A fact table takes one scan and one shuffle; other tables take one scan. No rows pass through Python.
    A fact table larger than ``task_bytes`` is first scanned to size each date partition.
    The first failure aborts the run and is raised. Completed tables are not rolled back, and are
    recorded in the history table as part of a failed run.
    """
    return run_load(spark, request, lambda table: load_table(spark, request, table))


def load_table(
    spark: SparkSession, request: LoadRequest, table: TableSpec
) -> LoadedTable:
    """Read one requested table and write it to its target."""
    start_time = time.perf_counter()
    with described_jobs(spark, f"load {table.name} as {request.output_format}"):
        source_df = request.read(spark, table)
        target = request.target(spark, table, source_df.schema)
        n_rows = target.write(source_df, request.mode)
        if request.analyze and n_rows:
            analyze_table(spark, target.location)
    seconds = time.perf_counter() - start_time
    log.info(
        "wrote %d rows of %s to %s in %.2f s",
        n_rows,
        table.name,
        target.location,
        seconds,
    )
    return LoadedTable(table.name, target, n_rows, seconds)


def run_load(
    spark: SparkSession,
    request: LoadRequest,
    load_fn: Callable[[TableSpec], LoadedTable],
) -> LoadReport:
    """Prepare the destination, call ``load_fn`` for each requested table, and save the report."""
    _prepare_destination(spark, request)
    tables = request.chosen_tables
    loaded_tables: dict[str, LoadedTable] = {}

    def load_and_record(table: TableSpec) -> None:
        loaded_tables[table.name] = load_fn(table)

    started_at = datetime.now(UTC)
    try:
        run_concurrently(spark, load_and_record, tables, request.concurrency)
    finally:
        report = LoadReport(
            spark,
            run_id=str(uuid.uuid4()),
            table_set=tables.name,
            output_format=request.output_format,
            started_at=started_at,
            finished_at=datetime.now(UTC),
            tables=tuple(
                loaded_tables[name] for name in tables.names if name in loaded_tables
            ),
            succeeded=len(loaded_tables) == len(tables),
            concurrency=request.concurrency,
        )
        if request.history_location and report.tables:
            report.append_to_history(request.history_location)
    if request.report_location:
        report.save_text(request.report_location)
    return report


def _prepare_destination(spark: SparkSession, request: LoadRequest) -> None:
    require_connector(spark, request.input_format)
    require_connector(spark, request.output_format)
    if request.input_format != "catalog":
        _validate_no_path_overlap(Storage(spark), request)
    if request.kind != "path":
        create_database(
            spark,
            request.database,
            request.output_prefix if request.kind == "managed" else None,
        )


def _validate_no_path_overlap(storage: Storage, request: LoadRequest) -> None:
    """Reject overlapping input and target paths, since an overwrite would delete the input before reading it."""
    for table in request.chosen_tables:
        source = request.input_location(table)
        target = join_path(request.output_prefix, table.name)
        if storage.lies_in(source, target) or storage.lies_in(target, source):
            raise InvalidRequestError(
                f"the target {target} must differ from the input {source}, and not overlap it"
            )
