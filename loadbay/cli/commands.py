"""Handlers for the CLI subcommands."""

from __future__ import annotations

import json
from argparse import Namespace
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from loadbay.errors import InvalidRequestError, LoadError
from loadbay.functions.delimited import Dialect
from loadbay.operators.statistics import compute_exact_column_statistics
from loadbay.operators.timings import fit_load_times, gpu_speedups, stalled_timings
from loadbay.operators.totals import is_exact_number, union_with_table_name
from loadbay.plans.benchmark import benchmark_load
from loadbay.plans.check import find_duplicates, find_orphans
from loadbay.plans.compaction import compact_table
from loadbay.plans.incremental import load_new_files
from loadbay.plans.load import load_dataset
from loadbay.plans.merge import merge_rows
from loadbay.plans.refresh import apply_refresh
from loadbay.plans.reload import reload_partitions
from loadbay.plans.removal import remove_doubled_rows
from loadbay.plans.request import LoadRequest, default_target_kind
from loadbay.plans.resume import load_resumably
from loadbay.plans.screening import load_accepted_files, load_sound_folders
from loadbay.plans.verify import verify_load
from loadbay.session import build_session
from loadbay.sinks import FileTable, write_delimited
from loadbay.sources import read_table
from loadbay.sources.lines import list_raw_files, read_raw_lines
from loadbay.sources.reports import parse_reports, read_report_files
from loadbay.storage import join_path, materialize
from loadbay.streaming import append_stream, await_streams, stream_delimited
from loadbay.tables import BASE_TABLES, REFRESH_TABLES, TableSet, TableSpec

_TABLE_SETS = {tables.name: tables for tables in (BASE_TABLES, REFRESH_TABLES)}


def load(spark: SparkSession, options: Namespace) -> None:
    request = _build_load_request(options)
    if options.balanced:
        request = request.balanced(spark)
    report = (
        load_resumably(spark, request, options.journal)
        if options.journal
        else load_dataset(spark, request)
    )
    print(report.text())
    if options.verify and (
        mismatch := verify_load(spark, request).filter("NOT matches").first()
    ):
        raise LoadError(
            f"{mismatch.table_name} differs from its input, as in partition {mismatch.partition}"
        )


def _build_load_request(options: Namespace) -> LoadRequest:
    file_options = {
        "header": options.header,
        "encoding": options.encoding,
        "fallback_encoding": options.fallback_encoding,
    }
    return LoadRequest(
        options.source,
        options.destination,
        options.report,
        history_location=options.history,
        table_set=_select_tables(options),
        input_format=options.input_format,
        input_suffix=options.suffix,
        dialect=_build_dialect(options, **file_options),
        infer_json=options.infer_json,
        doubles=options.doubles,
        output_format=options.output_format,
        mode=options.mode,
        codec=options.codec,
        target_kind=_get_target_kind(options),
        database=options.database,
        iceberg_file_format=options.iceberg_files,
        analyze=options.analyze,
        max_file_rows=options.max_file_rows,
        concurrency=options.concurrency,
    )


def _get_target_kind(options: Namespace) -> str:
    """Resolve the target kind. With ``--hive``, file output defaults to external tables in the metastore."""
    default_kind = default_target_kind(options.output_format)
    return options.target_kind or (
        "external" if options.hive and default_kind == "path" else default_kind
    )


def load_new(spark: SparkSession, options: Namespace) -> None:
    tables = _select_tables(options)
    files = list_raw_files(spark, options.source, tables)
    lines = read_raw_lines(spark, options.source, tables)
    run_number = load_new_files(
        files,
        lines,
        tables,
        options.destination,
        options.ledger,
        _build_dialect(options),
    )
    print(f"finished run {run_number}")


def stream(spark: SparkSession, options: Namespace) -> None:
    def start_query(table: TableSpec) -> StreamingQuery:
        df = stream_delimited(
            spark,
            join_path(options.source, table.name),
            table.schema,
            _build_dialect(options),
        )
        target = FileTable.under(spark, options.destination, table)
        return append_stream(
            df, target, join_path(options.progress, table.name), options.every
        )

    await_streams([start_query(table) for table in _select_tables(options)])


def screen(spark: SparkSession, options: Namespace) -> None:
    tables = _select_tables(options)
    paths = (options.destination, options.findings)
    kwargs = {"dialect": _build_dialect(options), "mode": options.mode}
    if options.gate is None:
        result = load_sound_folders(spark, options.source, tables, *paths, **kwargs)
    else:
        lines = read_raw_lines(spark, options.source, tables)
        result = load_accepted_files(
            lines, tables, *paths, max_unsound_share=options.gate, **kwargs
        )
    for name, n_rows in result.n_loaded.items():
        print(f"{name}: {n_rows} rows loaded")


def merge(spark: SparkSession, options: Namespace) -> None:
    table = _select_tables(options)[options.table]
    changes_df = spark.read.parquet(options.changes)
    merge_rows(
        _get_stored_table(spark, options, table),
        changes_df,
        options.key or table.key,
        options.order_by,
    )


def reload(spark: SparkSession, options: Namespace) -> None:
    table = _select_tables(options)[options.table]
    incoming_df = read_table(spark, options.delivery, table, "parquet")
    partitions_df = reload_partitions(
        _get_stored_table(spark, options, table), incoming_df
    )
    print(
        f"{partitions_df.filter('rewritten').count()} of {partitions_df.count()} delivered partitions rewritten"
    )


def refresh(spark: SparkSession, options: Namespace) -> None:
    new_sales_df = apply_refresh(
        spark,
        options.source,
        options.destination,
        options.progress,
        options.stored_format,
    )
    print(f"stock counts applied, {new_sales_df.count()} sales appended")


def check(spark: SparkSession, options: Namespace) -> None:
    tables = _select_tables(options)
    table_dfs = {
        table.name: _get_stored_table(spark, options, table).read() for table in tables
    }
    violations = {
        "duplicates": find_duplicates(tables, table_dfs),
        "orphans": find_orphans(tables, table_dfs),
    }
    counts = {
        name: materialize(df, join_path(options.findings, name)).count()
        for name, df in violations.items()
    }
    if any(counts.values()):
        raise LoadError(
            f"{counts['duplicates']} duplicate and {counts['orphans']} orphan keys; see {options.findings}"
        )


def profile(spark: SparkSession, options: Namespace) -> None:
    tables = {
        table.name: _get_stored_table(spark, options, table)
        for table in _select_tables(options)
    }
    numeric_dfs = {
        name: table.read()
        for name, table in tables.items()
        if any(map(is_exact_number, table.schema))
    }
    stats_df = union_with_table_name(
        {name: compute_exact_column_statistics(df) for name, df in numeric_dfs.items()}
    )
    stats_df.write.parquet(options.destination)


def compact(spark: SparkSession, options: Namespace) -> None:
    for table in _select_tables(options):
        pre_compaction_df = compact_table(_get_stored_table(spark, options, table))
        print(
            f"{table.name}: {pre_compaction_df.filter('fragmented').count()} partitions compacted"
        )


def repair(spark: SparkSession, options: Namespace) -> None:
    for table in _select_tables(options):
        dedup_stats = remove_doubled_rows(
            _get_stored_table(spark, options, table)
        ).collect()
        print(
            f"{table.name}: {sum(partition.n_removed for partition in dedup_stats)} copies removed"
        )


def export(spark: SparkSession, options: Namespace) -> None:
    dialect = _build_dialect(options, header=options.header, encoding=options.encoding)
    for table in _select_tables(options):
        df = _get_stored_table(spark, options, table).read()
        output_dir = join_path(options.destination, table.name)
        write_delimited(df, output_dir, dialect, mode=options.mode, codec=options.codec)


def benchmark(spark: SparkSession, options: Namespace) -> None:
    request = LoadRequest(
        options.source,
        options.destination,
        table_set=_select_tables(options),
        dialect=_build_dialect(options),
    )
    profiles = (
        {"on": {options.toggle: "true"}, "off": {options.toggle: "false"}}
        if options.toggle
        else None
    )
    benchmark_load(spark, request, options.formats, profiles).show(truncate=False)


def timings(spark: SparkSession, options: Namespace) -> None:
    timings_df = parse_reports(read_report_files(spark, options.source))
    materialized_df = materialize(timings_df, join_path(options.destination, "timings"))
    for name, analyze in {
        "speedups": gpu_speedups,
        "stalls": stalled_timings,
        "model": fit_load_times,
    }.items():
        analyze(materialized_df).write.parquet(join_path(options.destination, name))


def create_session(options: Namespace) -> SparkSession:
    """Create a session with the command's catalog and warehouse settings, which cannot be changed after startup."""
    app_name = f"loadbay {options.command}"
    use_hive = options.hive
    settings = {}
    if options.command == "load":
        # Reports are distinguished by the format suffix of the application name.
        app_name = f"loadbay - {options.output_format}"
        target_kind = _get_target_kind(options)
        if target_kind == "managed":
            settings["spark.sql.warehouse.dir"] = options.destination
        if options.output_format == "iceberg":
            settings["spark.sql.catalog.spark_catalog.warehouse"] = options.destination
        elif target_kind != "path" or options.input_format == "catalog":
            # Spark's in-memory catalog starts empty and is lost when the process exits.
            use_hive = True
    spark = build_session(app_name, hive=use_hive, settings=settings)
    if options.log_level:
        spark.sparkContext.setLogLevel(options.log_level)
    return spark


def _select_tables(options: Namespace) -> TableSet:
    if options.table_set in _TABLE_SETS:
        tables = _TABLE_SETS[options.table_set]
    elif (spec_path := Path(options.table_set)).is_file():
        tables = TableSet.from_definition(
            spec_path.stem, json.loads(spec_path.read_text(encoding="utf-8"))
        )
    else:
        raise InvalidRequestError(
            f"the table set {options.table_set!r} is neither a file nor one of: base, refresh"
        )
    return tables.select(options.tables) if options.tables else tables


def _build_dialect(options: Namespace, **file_options) -> Dialect:
    return Dialect(
        options.delimiter,
        closed=not options.open_ended,
        escaped=options.escaped,
        **file_options,
    )


def _get_stored_table(
    spark: SparkSession, options: Namespace, table: TableSpec
) -> FileTable:
    """Return the table that a previous load wrote under the source prefix."""
    schema = read_table(
        spark, join_path(options.source, table.name), table, options.stored_format
    ).schema
    return FileTable.under(
        spark, options.source, table, schema=schema, format=options.stored_format
    )
