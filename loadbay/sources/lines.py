"""Read raw text as a table of lines with their source file and line number.

A *line archive* has one row per line: ``table_name``, ``file_name``, ``line_no`` and ``line``. Data quality
checks use it because they must report the file and line of every violation. This module reads text
directories into that format, parses lines into typed rows, and restores an archive to text directories.
Store archives sorted by ``table_name`` so that reading one table can skip the lines of the others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadbay.frames import prepend_literal_columns, create_local_dataframe, union_all
from loadbay.functions.delimited import RAW_TEXT, Dialect, is_blank
from loadbay.session import scoped_settings
from loadbay.sources.delimited import parse_lines
from loadbay.storage import Storage, join_path, materialize
from loadbay.tables import TableSet, TableSpec

# Restored files are split into chunks of this many lines so no single task has to write an entire large file.
LINES_PER_CHUNK = 250_000


def belongs_to_table(table: TableSpec) -> Column:
    """Return a predicate matching the archive lines of the given table."""
    return F.col("table_name") == table.name


def case_by_table(
    tables: TableSet, build_expr: Callable[[TableSpec], Column]
) -> Column:
    """Select each line's expression by table, so one pass handles all tables. Null for unlisted tables."""
    return F.coalesce(
        *[F.when(belongs_to_table(table), build_expr(table)) for table in tables]
    )


def filter_table_lines(archive_df: DataFrame, table: TableSpec) -> DataFrame:
    """Return the non-blank lines of one table."""
    return archive_df.filter(belongs_to_table(table) & ~is_blank(F.col("line")))


def with_table_schemas(archive_df: DataFrame, tables: TableSet) -> DataFrame:
    """Join the non-blank lines of the given tables to their metadata from :func:`declared_table_schemas`."""
    records_df = archive_df.filter(
        F.col("table_name").isin(tables.names) & ~is_blank(F.col("line"))
    )
    return records_df.join(
        F.broadcast(declared_table_schemas(archive_df.sparkSession, tables)),
        "table_name",
    )


def declared_table_schemas(spark: SparkSession, tables: TableSet) -> DataFrame:
    """Return one row per declared table: ``table_no``, ``table_name``, ``column_names`` and ``column_types``."""
    schema_rows = [
        (
            table_no,
            table.name,
            table.schema.names,
            [field.dataType.simpleString() for field in table.schema],
        )
        for table_no, table in enumerate(tables)
    ]
    schema_ddl = "table_no int, table_name string, column_names array<string>, column_types array<string>"
    return create_local_dataframe(spark, schema_rows, schema_ddl)


def parse_table_records(
    archive_df: DataFrame,
    table: TableSpec,
    dialect: Dialect = RAW_TEXT,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Parse one table's lines into typed rows, with the archive's ``keep`` columns first."""
    return parse_lines(
        archive_df.filter(belongs_to_table(table)), table.schema, dialect, keep
    )


def list_raw_files(
    spark: SparkSession, input_prefix: str, tables: TableSet
) -> DataFrame:
    """Return ``table_name`` and ``file_name`` for each non-empty file in the table directories without opening it."""

    def list_table_files(table: TableSpec) -> DataFrame:
        folder = join_path(input_prefix, table.name)
        files_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(folder)
        )
        return prepend_literal_columns(
            files_df.select(_relative_file_name(spark, folder)), table_name=table.name
        )

    return union_all(map(list_table_files, tables))


def read_raw_lines(
    spark: SparkSession, input_prefix: str, tables: TableSet
) -> DataFrame:
    """Return ``table_name``, ``file_name`` and ``line`` for every line in the table directories."""
    return _scan_lines(spark, input_prefix, tables).drop("split_start")


def read_line_archive(
    spark: SparkSession,
    input_prefix: str,
    tables: TableSet,
    scratch_dir: str,
    where: Column | None = None,
) -> DataFrame:
    """Read the table directories as a line archive backed by ``scratch_dir``, a new directory on shared storage.

    ``where`` is an optional predicate on ``table_name`` and ``line``; only matching lines are materialized.
    Line numbers are assigned without shuffling a whole file to one task: lines are counted per input split,
    and only those counts are accumulated per file.
    """
    split_keys = ["table_name", "file_name", "split_start"]
    scanned_df = _scan_lines(spark, input_prefix, tables).withColumn(
        "ordinal", F.monotonically_increasing_id()
    )
    if where is None:
        counted_df = scanned_df.withColumn("n_lines", F.lit(1))
    else:
        # Collapse each split's non-matching lines into one row that keeps their count but not their text.
        counted_df = (
            scanned_df.withColumn("line", F.when(where, F.col("line")))
            .groupBy(
                *split_keys,
                "line",
                F.expr("IF(line IS NULL, NULL, ordinal) AS own_ordinal"),
            )
            .agg(F.count("*").alias("n_lines"), F.min("ordinal").alias("ordinal"))
        )
    lines_df = materialize(counted_df, join_path(scratch_dir, "lines"))

    cumulative_window = Window.partitionBy("table_name", "file_name").orderBy(
        "split_start"
    )
    n_preceding_lines = F.sum("n_lines").over(cumulative_window) - F.col("n_lines")
    offsets_df = (
        lines_df.groupBy(*split_keys)
        .agg(F.sum("n_lines").alias("n_lines"), F.min("ordinal").alias("first_ordinal"))
        .select(
            *split_keys, (n_preceding_lines + 1 - F.col("first_ordinal")).alias("shift")
        )
    )
    joined_df = lines_df.filter("line IS NOT NULL").join(
        materialize(offsets_df, join_path(scratch_dir, "shifts")), split_keys
    )
    return joined_df.select(
        "table_name",
        "file_name",
        (F.col("ordinal") + F.col("shift")).alias("line_no"),
        "line",
    )


def _scan_lines(spark: SparkSession, input_prefix: str, tables: TableSet) -> DataFrame:
    def scan_table(table: TableSpec) -> DataFrame:
        folder = join_path(input_prefix, table.name)
        lines_df = spark.read.text(folder, recursiveFileLookup=True).select(
            _relative_file_name(spark, folder),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.col("value").alias("line"),
        )
        return prepend_literal_columns(lines_df, table_name=table.name)

    return union_all(map(scan_table, tables))


def _relative_file_name(spark: SparkSession, folder: str) -> Column:
    """Return a ``file_name`` column with the source file's path relative to ``folder``."""
    relative_uri = F.substr(
        "_metadata.file_path", F.lit(len(Storage(spark).uri(folder)) + 2)
    )
    return F.url_decode(F.replace(relative_uri, F.lit("+"), F.lit("%2B"))).alias(
        "file_name"
    )


def restore_table_folders(archive_df: DataFrame, tables: TableSet, prefix: str) -> None:
    """Write each table's lines as text files in a new directory ``<prefix>/<table>``.

    Runs in one pass with no shuffle. The original file boundaries and line order are not preserved, as they
    are irrelevant for headerless text. A table with no lines gets an empty directory.
    """
    storage = Storage(archive_df.sparkSession)
    lines_df = archive_df.filter(F.col("table_name").isin(tables.names)).select(
        "table_name", "line"
    )
    if len(tables) == 1:
        lines_df.select("line").write.text(join_path(prefix, tables.names[0]))
        return

    table_position = F.array_position(F.lit(tables.names), F.col("table_name"))
    # Allow one concurrent writer per table so tasks do not have to sort their lines by table first.
    writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": str(len(tables) + 1)}
    with storage.scratch_folder(prefix, "_restoring") as scratch_dir, scoped_settings(
        archive_df.sparkSession, writer_conf
    ):
        lines_df.select(table_position.alias("table"), "line").write.mode(
            "append"
        ).partitionBy("table").text(scratch_dir)
        for table_no, name in enumerate(tables.names, start=1):
            partition_dir = join_path(scratch_dir, f"table={table_no}")
            storage.make_folder(partition_dir)
            storage.move(partition_dir, join_path(prefix, name))


def restore_files(
    lines_df: DataFrame,
    folder: str,
    *,
    header: bool = False,
    lines_per_piece: int = LINES_PER_CHUNK,
) -> None:
    """Write lines in their original order as UTF-8 text chunks under ``<folder>/file_name=<name>/piece=<n>/``.

    If ``header`` is set, every chunk starts with the first non-blank line of its file.
    """
    chunks_df = lines_df.select(
        "file_name",
        F.expr(f"line_no div {lines_per_piece}").alias("piece"),
        "line_no",
        "line",
    )
    if header:
        chunks_df = chunks_df.unionByName(_replicate_chunk_headers(chunks_df))
    (
        chunks_df.repartition("file_name", "piece")
        .sortWithinPartitions("file_name", "piece", "line_no")
        .drop("line_no")
        .write.partitionBy("file_name", "piece")
        .text(folder)
    )


def _replicate_chunk_headers(chunks_df: DataFrame) -> DataFrame:
    return (
        chunks_df.filter(~is_blank(F.col("line")))
        .groupBy("file_name", "piece")
        .agg(F.min(F.struct("line_no", "line")).alias("first"))
        .withColumn("header", F.min("first").over(Window.partitionBy("file_name")))
        .filter(F.col("header.line_no") < F.col("first.line_no"))
        .select("file_name", "piece", "header.*")
    )
