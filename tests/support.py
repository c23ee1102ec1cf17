"""Test helpers for comparing rows and inspecting output files."""

from collections import Counter
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.types import DecimalType, LongType, StringType, StructType

from loadbay import FileTable, Layout, TableSet, TableSpec
from loadbay.frames import create_local_dataframe
from loadbay.storage import unique_name

FACT_SCHEMA = "day bigint, id bigint, note string"
ARCHIVE_SCHEMA = "table_name string, file_name string, line_no bigint, line string"
DAY_LAYOUT = Layout(partition_by=("day",))

SALE_SCHEMA = (
    StructType()
    .add("day", LongType())
    .add("id", LongType())
    .add("paid", DecimalType(7, 2))
)
SALE_TABLE = TableSpec("sale", SALE_SCHEMA, partition_key="day")
STORE_TABLE = TableSpec(
    "store", StructType().add("id", LongType()).add("name", StringType())
)
SHOP_TABLES = TableSet("shop", (SALE_TABLE, STORE_TABLE))
# Expected rows for the `shop_load` fixture's text input.
SHOP_ROWS = {
    "sale": Counter(
        [(1, 10, Decimal("1.50"))] * 2
        + [(1, 11, None), (None, 12, Decimal("2.00")), (2, 13, Decimal("1.01"))]
    ),
    "store": Counter([(1, "Côte"), (2, None)]),
}


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


def _query_duckdb(data_dir, sql):
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(sql).to_arrow_table()


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return the rows as dictionaries."""
    return _query_duckdb(data_dir, sql).to_pylist()


def assert_matches_sql(result_df, data_dir, sql, places=None):
    """Assert that the DataFrame matches the SQL result's column names, type families and rows (in any order).

    Floats are compared exactly, or rounded to ``places`` decimal places if given.
    """
    tables = result_df.toArrow(), _query_duckdb(data_dir, sql)
    actual, expected = (
        [(field.name, _type_family(field.type)) for field in table.schema]
        for table in tables
    )
    assert actual == expected
    actual, expected = (
        Counter(_normalize_value(row, places) for row in table.to_pylist())
        for table in tables
    )
    assert (
        list((actual - expected).elements())
        == list((expected - actual).elements())
        == []
    )


def _type_family(data_type):
    """Describe a type without its width, which Spark and DuckDB infer differently for sums and literals."""
    if pa.types.is_integer(data_type) or pa.types.is_decimal(data_type):
        return f"number with {getattr(data_type, 'scale', 0)} places"
    return [
        _type_family(data_type.field(n).type) for n in range(data_type.num_fields)
    ] or str(data_type)


def _normalize_value(value, places):
    if isinstance(value, float):
        return repr((value if places is None else round(value, places)) + 0.0)
    if isinstance(value, dict):
        return tuple(
            (name, _normalize_value(item, places)) for name, item in value.items()
        )
    if isinstance(value, list):
        return tuple(_normalize_value(item, places) for item in value)
    return value


def collect_multiset(df):
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def read_loaded_rows(report):
    """Read back each table in a load report as a multiset of rows, keyed by table name."""
    return {name: collect_multiset(df) for name, df in report.read_back().items()}


def make_archive(spark, files):
    """Build a line archive DataFrame from a ``{(table, file): lines}`` mapping."""
    rows = [
        (*file_key, line_no, line)
        for file_key, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return create_local_dataframe(spark, rows, ARCHIVE_SCHEMA)


def make_fact_df(spark, *rows):
    return create_local_dataframe(spark, rows, FACT_SCHEMA)


def create_fact_table(spark, path, *rows, layout=DAY_LAYOUT, **options):
    """Create a table with ``FACT_SCHEMA`` and write the given rows to it."""
    df = make_fact_df(spark, *rows)
    table = FileTable(spark, str(path), df.schema, layout, **options)
    table.write(df)
    return table


def list_data_files(table_dir):
    """Return the modification time of each non-hidden file in a table, keyed by relative path."""
    table_dir = Path(table_dir)
    return {
        str(file.relative_to(table_dir)): file.stat().st_mtime_ns
        for file in table_dir.rglob("*")
        if file.is_file()
        and not any(
            part.startswith(("_", ".")) for part in file.relative_to(table_dir).parts
        )
    }


def count_files_per_folder(table_dir):
    return Counter(str(Path(name).parent) for name in list_data_files(table_dir))


def write_lines(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path.parent)


def executed_plan(df):
    """Execute the DataFrame and return its final physical plan, after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def spark_jobs(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs started in the block."""
    sc = spark.sparkContext
    job_group = unique_name("watched")
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def count_rows_read(spark, job_ids):
    """Return the number of rows that the given completed jobs read from files."""
    tracker = spark.sparkContext.statusTracker()
    status_store = spark.sparkContext._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )


def simulate_crash_at(target, method_name, job, calls_allowed=0, raised=SimulatedCrash):
    """Run ``job`` with a method patched to crash after ``calls_allowed`` calls, and assert it raises ``raised``."""
    original, calls = getattr(target, method_name), []

    def call_or_crash(*args, **kwargs):
        calls.append(args)
        if len(calls) > calls_allowed:
            raise SimulatedCrash("stopped by the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        raised, match="stopped by the test"
    ):
        patch.setattr(target, method_name, call_or_crash)
        job()
