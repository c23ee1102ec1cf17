"""Load results and timings, available as a DataFrame, a text report, or rows in a history table."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadbay.frames import create_local_dataframe
from loadbay.session import run_concurrently
from loadbay.sinks import FileTable, Target
from loadbay.storage import Storage, join_path

AUDIT_SCHEMA = (
    "run_id string, table_set string, output_format string, table_name string, load_order int, n_rows bigint, "
    "seconds double, started_at timestamp, finished_at timestamp, total_seconds double, run_seed string, "
    "succeeded boolean, "
    "concurrency int"
)

# Tools that parse load test results, including `loadbay.sources.reports`, depend on this report format.
_REPORT_TEMPLATE = """\
Load Test Time: {total_seconds:.6f} seconds
Load Test Finished at: {finished_at:%Y-%m-%d %H:%M:%S.%f}
RNGSEED used: {seed}
{timings}


Spark configuration follows:

{settings}"""
_TIMING_TEMPLATE = "Time to convert '{name}' was {seconds:.4f}s\n"
_SETTING_TEMPLATE = "('{name}', '{value}')\n"

# Allowlist of settings relevant to load times. Others are omitted because they may contain credentials.
_REPORTED_SETTINGS = (
    "spark.app.name",
    "spark.dynamicAllocation.enabled",
    "spark.executor.cores",
    "spark.executor.instances",
    "spark.executor.memory",
    "spark.executor.resource.gpu.amount",
    "spark.plugins",
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.shuffle.partitions",
)


@dataclass(frozen=True)
class LoadedTable:
    """The result of loading one table: its target, the number of rows written, and the read and write time."""

    name: str
    target: Target
    n_rows: int
    seconds: float


@dataclass(frozen=True)
class LoadReport:
    """The result of one load run. A failed run lists only the tables that completed.

    With ``concurrency`` above 1, a table's duration includes time spent waiting for other tables.
    """

    spark: SparkSession
    run_id: str
    table_set: str
    output_format: str
    started_at: datetime
    finished_at: datetime
    tables: tuple[LoadedTable, ...]
    succeeded: bool = True
    concurrency: int = 1

    @property
    def total_seconds(self) -> float:
        return (self.finished_at - self.started_at).total_seconds()

    @property
    def seed(self) -> str:
        """The RNG seed: the load's UTC end time, formatted from the month down to tenths of a second.

        TPC-DS seeds its query generator with this so that the queries cannot be known before the load.
        """
        end_time = self.finished_at.astimezone(UTC)
        return f"{end_time:%m%d%H%M%S}{end_time.microsecond // 100_000}"

    def read_back(self) -> dict[str, DataFrame]:
        """Read each loaded table from its target, keyed by table name. File listing runs concurrently."""
        return dict(
            run_concurrently(
                self.spark, lambda table: (table.name, table.target.read()), self.tables
            )
        )

    def audit(self) -> DataFrame:
        """Return one audit row per table, with the run-level metrics repeated in each."""
        run_metadata = (self.run_id, self.table_set, self.output_format)
        run_timing = (self.started_at, self.finished_at, self.total_seconds, self.seed)
        rows = [
            (
                *run_metadata,
                table.name,
                load_order,
                table.n_rows,
                table.seconds,
                *run_timing,
                self.succeeded,
                self.concurrency,
            )
            for load_order, table in enumerate(self.tables, start=1)
        ]
        return create_local_dataframe(self.spark, rows, AUDIT_SCHEMA)

    def text(self) -> str:
        settings = {
            name: self.spark.conf.get(name, None) for name in _REPORTED_SETTINGS
        }
        return _REPORT_TEMPLATE.format(
            total_seconds=self.total_seconds,
            finished_at=self.finished_at.astimezone(UTC),
            seed=self.seed,
            timings="".join(
                _TIMING_TEMPLATE.format(name=table.name, seconds=table.seconds)
                for table in self.tables
            ),
            settings="".join(
                _SETTING_TEMPLATE.format(name=name, value=value)
                for name, value in settings.items()
                if value
            ),
        )

    def save_text(self, location: str) -> None:
        """Write the text report. Object stores are accessed with Spark's connector and credentials."""
        Storage(self.spark).write_text(location, self.text())

    def append_to_history(self, location: str) -> None:
        """Append the audit rows to a history table exactly once. Safe for concurrent runs."""
        commit_marker_path = join_path(location, "_runs", f"{self.run_id}.json")
        history_table(self.spark, location).append_once(
            self.audit(), commit_marker_path
        )


def history_table(spark: SparkSession, location: str) -> FileTable:
    """Return the table that stores audit rows across runs."""
    return FileTable(spark, location, StructType.fromDDL(AUDIT_SCHEMA))
