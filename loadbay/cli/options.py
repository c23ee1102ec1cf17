"""Argument parser for the CLI subcommands and their options."""

from __future__ import annotations

import argparse
from collections.abc import Callable

from loadbay.cli import commands
from loadbay.formats import (
    FILE_FORMATS,
    ICEBERG_CODECS,
    INPUT_FORMATS,
    OUTPUT_FORMATS,
    SAVE_MODES,
)
from loadbay.plans.request import TARGET_KINDS


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="loadbay", description="Load, convert and maintain warehouse tables."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, summary: str, *option_groups: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for add_options in (*option_groups, _add_session_options):
            add_options(subparser)
        return subparser

    text_opts = (_add_table_options, _add_text_options)
    table_opts = (_add_table_options, _add_stored_format_option)
    file_opts = (*text_opts, _add_mode_option, _add_file_options)
    add_command(
        "load",
        commands.load,
        "convert a set of tables and time it",
        *file_opts,
        _add_load_options,
    )
    add_command(
        "export",
        commands.export,
        "unload loaded tables as delimited text",
        *file_opts,
        _add_stored_format_option,
    )
    add_command(
        "compact", commands.compact, "replace small files with large ones", *table_opts
    )
    add_command(
        "repair",
        commands.repair,
        "remove the copies of rows that were loaded twice",
        *table_opts,
    )

    load_new = add_command(
        "load-new",
        commands.load_new,
        "append the text files that no earlier run took",
        *text_opts,
    )
    load_new.add_argument(
        "--ledger", required=True, help="folder that records which files are loaded"
    )

    stream = add_command(
        "stream", commands.stream, "append text files as they land", *text_opts
    )
    stream.add_argument(
        "--progress", required=True, help="folder that lets a stopped stream continue"
    )
    stream.add_argument(
        "--every",
        help="how often to look, such as '1 minute' (default: take what is there and end)",
    )

    screen = add_command(
        "screen",
        commands.screen,
        "hold back damaged records or files",
        *text_opts,
        _add_mode_option,
    )
    screen.add_argument(
        "--findings",
        required=True,
        help="folder for the quarantine table, or the files' verdicts",
    )
    screen.add_argument(
        "--gate",
        type=float,
        metavar="SHARE",
        help="judge whole files, allowing this share of damage",
    )

    merge = add_command(
        "merge", commands.merge, "upsert changes into a loaded table", *table_opts
    )
    merge.add_argument("table", help="the table's name")
    merge.add_argument(
        "changes",
        help="Parquet files with the table's columns and the --order-by columns",
    )
    merge.add_argument(
        "--key",
        type=_parse_names,
        help="columns that identify a row (default: the table's key)",
    )
    merge.add_argument(
        "--order-by",
        type=_parse_names,
        required=True,
        help="columns by which the last change wins",
    )

    reload = add_command(
        "reload",
        commands.reload,
        "replace the dates that a delivery changes",
        *table_opts,
    )
    reload.add_argument("table", help="the table's name")
    reload.add_argument(
        "delivery", help="Parquet files with all rows of the restated dates"
    )

    refresh = add_command(
        "refresh",
        commands.refresh,
        "apply stock counts and purchases to the base set",
        _add_stored_format_option,
    )
    refresh.add_argument(
        "source", help="folder that holds one folder of text per refresh table"
    )
    refresh.add_argument("destination", help="folder that holds the loaded base set")
    refresh.add_argument(
        "--progress",
        required=True,
        help="folder for this delivery's rejects and progress",
    )

    check = add_command(
        "check", commands.check, "fail on duplicate or orphan keys", *table_opts
    )
    check.add_argument(
        "--findings",
        required=True,
        help="new folder for the tables duplicates and orphans",
    )

    profile = add_command(
        "profile", commands.profile, "collect exact column statistics", *table_opts
    )
    profile.add_argument("destination", help="new folder for the statistics")

    benchmark = add_command(
        "benchmark",
        commands.benchmark,
        "compare formats and money types on one load",
        *text_opts,
    )
    benchmark.add_argument(
        "--formats",
        type=_parse_names,
        default=FILE_FORMATS,
        help="default: all file formats",
    )
    benchmark.add_argument(
        "--toggle",
        metavar="SETTING",
        help="a switch to try on and off, such as a GPU plugin's",
    )

    timings = add_command(
        "timings", commands.timings, "study the reports of earlier loads"
    )
    timings.add_argument("source", help="folder of text reports")
    timings.add_argument(
        "destination",
        help="new folder for the tables timings, speedups, stalls and model",
    )
    return parser


def _add_session_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--hive", action="store_true", help="use the Hive metastore as the catalog"
    )
    parser.add_argument("--log-level", help="Spark's log level")


def _add_table_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("source", help="folder that holds one folder per table")
    parser.add_argument(
        "--table-set",
        default="base",
        help="'base' (default), 'refresh', or a JSON file of your own",
    )
    parser.add_argument(
        "--tables",
        type=_parse_names,
        help="comma-separated names, in order (default: the whole set)",
    )


def _add_text_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("destination", help="folder that gets one folder per table")
    parser.add_argument(
        "--delimiter", default="|", help="field delimiter of the text (default: |)"
    )
    parser.add_argument(
        "--open-ended",
        action="store_true",
        help="no delimiter follows a line's last field",
    )
    parser.add_argument(
        "--escaped",
        action="store_true",
        help="the lossless text form, which can hold any string",
    )


def _add_mode_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--mode",
        choices=SAVE_MODES,
        default="errorifexists",
        help="what to do if a target exists",
    )


def _add_file_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--header", action="store_true", help="each text file starts with a header line"
    )
    parser.add_argument(
        "--encoding", default="UTF-8", help="character set of the text (default: UTF-8)"
    )
    parser.add_argument(
        "--codec", help="compression of the output (default: the format's own)"
    )


def _add_stored_format_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--format",
        dest="stored_format",
        choices=FILE_FORMATS,
        default="parquet",
        help="as loaded",
    )


def _add_load_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--from", dest="input_format", choices=INPUT_FORMATS, default="csv"
    )
    parser.add_argument(
        "--to", dest="output_format", choices=OUTPUT_FORMATS, default="parquet"
    )
    parser.add_argument(
        "--suffix",
        default="",
        help="what follows a table's name in its input, such as .dat",
    )
    parser.add_argument(
        "--fallback-encoding",
        help="character set of the lines that are not valid UTF-8",
    )
    parser.add_argument(
        "--infer-json",
        action="store_true",
        help="infer JSON schemas even where one is declared",
    )
    parser.add_argument(
        "--doubles", action="store_true", help="store decimals as doubles"
    )
    parser.add_argument(
        "--as",
        dest="target_kind",
        choices=TARGET_KINDS,
        help="plain folders or catalog tables",
    )
    parser.add_argument(
        "--database", default="default", help="database of catalog tables"
    )
    parser.add_argument(
        "--iceberg-files",
        choices=list(ICEBERG_CODECS),
        default="parquet",
        help="Iceberg's data files",
    )
    parser.add_argument(
        "--analyze", action="store_true", help="store statistics in the catalog"
    )
    parser.add_argument(
        "--balanced",
        action="store_true",
        help="split peak dates early: faster, but more files",
    )
    parser.add_argument(
        "--max-file-rows", type=int, help="exact limit on the rows of a file"
    )
    parser.add_argument(
        "--concurrency", type=int, default=1, help="tables loaded at once (default: 1)"
    )
    parser.add_argument("--report", help="file for the text report, on any storage")
    parser.add_argument("--history", help="Parquet table to append the timings to")
    parser.add_argument(
        "--journal",
        help="folder for progress notes; running again with it resumes a failed load",
    )
    parser.add_argument(
        "--verify",
        action="store_true",
        help="afterwards, compare every table with its input",
    )


def _parse_names(text: str) -> list[str]:
    return text.split(",")
