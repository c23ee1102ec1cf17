"""Scheduled incremental load that appends each input file exactly once, including late-arriving files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadbay.functions.delimited import RAW_TEXT, Dialect, is_blank
from loadbay.operators.keys import MAX_LITERAL_KEYS, filter_by_keys_in_batches
from loadbay.operators.layout import PASSTHROUGH_LAYOUT
from loadbay.session import run_concurrently
from loadbay.sinks import FileTable
from loadbay.sources.lines import parse_table_records
from loadbay.storage import Storage, join_path
from loadbay.tables import TableSet, TableSpec

_FILE_KEY = ["table_name", "file_name"]
_LEDGER_SCHEMA = "table_name string, file_name string, run_no int, n_rows bigint"


class FileLedger:
    """Append-only Parquet table that tracks which run claimed each file.

    A run first *claims* its files, then appends their rows, and is then marked *done*.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._table = FileTable(
            spark, location, StructType.fromDDL(_LEDGER_SCHEMA), PASSTHROUGH_LAYOUT
        )
        self._storage = Storage(spark)
        self._runs = join_path(location, "_runs")

    def recover(self) -> int:
        """Complete any interrupted claim and return the latest run number with a claim, or 0 if there is none."""
        self._table.create_if_absent()
        run_numbers_desc = sorted(
            map(int, self._storage.children(self._runs)), reverse=True
        )
        return next(
            (
                run_no
                for run_no in run_numbers_desc
                if self._table.finish_append(self.note(run_no, "claimed")) is not None
            ),
            0,
        )

    def entries(self) -> DataFrame:
        """Return ``table_name``, ``file_name``, ``run_no`` and ``n_rows`` for every claimed file."""
        return self._table.read()

    def claim(self, run_no: int, files: DataFrame) -> None:
        """Record the files and their ``n_rows`` as claimed by the given run."""
        self._table.append_once(
            files.withColumn("run_no", F.lit(run_no)), self.note(run_no, "claimed")
        )

    def is_done(self, run_no: int) -> bool:
        return run_no == 0 or self._storage.exists(self.note(run_no, "done"))

    def mark_done(self, run_no: int) -> None:
        self._storage.write_note(self.note(run_no, "done"), {})

    def note(self, run_no: int, marker_name: str) -> str:
        return join_path(self._runs, str(run_no), f"{marker_name}.json")


def load_new_files(
    files: DataFrame,
    lines: DataFrame,
    tables: TableSet,
    output_prefix: str,
    ledger_location: str,
    dialect: Dialect = RAW_TEXT,
    files_per_scan: int = MAX_LITERAL_KEYS,
) -> int:
    """Append records from unprocessed files to ``<output_prefix>/<table>`` and return the run number.

    ``files`` lists the ``table_name`` and ``file_name`` of every file that has landed, and ``lines`` adds
    their ``line``. For directories of text files, use ``list_raw_files`` and ``read_raw_lines``; previously
    loaded files are then not reopened. Files are identified by name only, not by timestamp or content.
    Each run loads all new files, in batches of up to ``files_per_scan`` files per scan.

    If the previous run was interrupted after its claim, it is completed first with exactly the files it claimed.
    """
    dialect.check_fits_single_lines()
    spark = lines.sparkSession
    ledger = FileLedger(spark, ledger_location)

    def load_claimed_files(run_no: int, claimed_lines_df: DataFrame) -> None:
        def append_table(table: TableSpec) -> None:
            target = FileTable.under(spark, output_prefix, table)
            records_df = parse_table_records(claimed_lines_df, table, dialect)
            target.append_once(
                records_df, receipt=ledger.note(run_no, f"appended_{table.name}")
            )

        non_empty_tables_df = (
            ledger.entries()
            .filter(f"run_no = {run_no} AND n_rows > 0")
            .select("table_name")
            .distinct()
        )
        run_concurrently(
            spark,
            append_table,
            tables.select(name for (name,) in non_empty_tables_df.collect()),
        )
        ledger.mark_done(run_no)

    last_run = ledger.recover()
    if not ledger.is_done(last_run):
        claimed_files_df = (
            ledger.entries().filter(f"run_no = {last_run}").select(*_FILE_KEY)
        )
        load_claimed_files(
            last_run, filter_by_keys_in_batches(lines, claimed_files_df, files_per_scan)
        )

    landed_files_df = files.filter(F.col("table_name").isin(tables.names)).select(
        *_FILE_KEY
    )
    new_lines_df = filter_by_keys_in_batches(
        lines,
        landed_files_df.join(ledger.entries(), _FILE_KEY, "left_anti"),
        files_per_scan,
    )
    n_rows = F.count_if(~is_blank(F.col("line"))).alias("n_rows")
    ledger.claim(last_run + 1, new_lines_df.groupBy(*_FILE_KEY).agg(n_rows))
    load_claimed_files(last_run + 1, new_lines_df)
    return last_run + 1
