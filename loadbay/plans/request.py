"""Load configuration, validated before any data is read or written."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import KW_ONLY, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadbay.errors import InvalidRequestError
from loadbay.formats import (
    INPUT_FORMATS,
    SAVE_MODES,
    TABLE_FORMATS,
    validate_choice,
    validate_output_format,
)
from loadbay.functions.delimited import RAW_TEXT, Dialect
from loadbay.jvm import estimate_input_bytes
from loadbay.operators.layout import BULK_TASK_BYTES, Layout, balanced_task_bytes
from loadbay.sinks import ExternalTable, FileTable, ManagedTable, Target
from loadbay.sinks.catalog import table_identifier
from loadbay.sources import read_table
from loadbay.storage import Storage, join_path
from loadbay.tables import BASE_TABLES, TableSet, TableSpec

TARGET_KINDS = ("path", "external", "managed")


def default_target_kind(output_format: str) -> str:
    return "managed" if output_format in TABLE_FORMATS else "path"


@dataclass(frozen=True)
class LoadRequest:
    """The configuration of a load: its tables, source, destination, and read and write options.

    Attributes:
        input_prefix: The input directory, with one subdirectory per table. For 'catalog' input, a database.
        output_prefix: The output directory, with one subdirectory per table, or the warehouse for managed tables.
        report_location: The path of the run's text report, on any storage that Spark can access.
        history_location: A Parquet table that every run appends its timings to.
        table_set: The tables that can be loaded: the base set, the refresh set, or a custom set.
        tables: The names of the tables to load, in order. Defaults to the whole set.
        input_format: 'csv', 'parquet', 'orc', 'avro', 'json', 'iceberg', 'delta' or 'catalog'.
        input_suffix: The suffix appended to the table name in its input path, such as '.dat' or '.parquet'.
        dialect: Delimiter, header and encoding of 'csv' input.
        infer_json: Infer the schema of 'json' input even if one is declared.
        doubles: Store every decimal as a double.
        output_format: 'parquet', 'orc', 'avro', 'json', 'iceberg' or 'delta'.
        mode: The save mode for an existing target: 'errorifexists', 'error', 'overwrite', 'append' or 'ignore'.
        codec: The compression codec. If unset, the format's default is used.
        target_kind: 'path' for plain directories, 'external' to also register them in the catalog, or
            'managed'. Defaults to 'managed' for Iceberg and Delta and 'path' otherwise.
        database: The database for external and managed tables. Created if it does not exist.
        iceberg_file_format: The format of an Iceberg table's data files: 'parquet', 'orc' or 'avro'.
        analyze: Compute catalog statistics for external and managed tables. Counts toward their load time.
        task_bytes: The approximate bytes per write task. Larger date partitions are split into multiple files.
        max_file_rows: A hard limit on rows per file. Requires an extra scan of each fact table's date key.
        concurrency: The number of tables loaded at once. With 1, each table is timed on an otherwise idle cluster.
    """

    input_prefix: str
    output_prefix: str
    report_location: str | None = None
    _: KW_ONLY
    history_location: str | None = None
    table_set: TableSet = BASE_TABLES
    tables: Sequence[str] | None = None
    input_format: str = "csv"
    input_suffix: str = ""
    dialect: Dialect = RAW_TEXT
    infer_json: bool = False
    doubles: bool = False
    output_format: str = "parquet"
    mode: str = "errorifexists"
    codec: str | None = None
    target_kind: str | None = None
    database: str = "default"
    iceberg_file_format: str = "parquet"
    analyze: bool = False
    task_bytes: int = BULK_TASK_BYTES
    max_file_rows: int | None = None
    concurrency: int = 1

    def __post_init__(self) -> None:
        validate_choice("input format", self.input_format, INPUT_FORMATS)
        validate_output_format(self.output_format, self.codec, self.iceberg_file_format)
        validate_choice("save mode", self.mode, SAVE_MODES)
        validate_choice("kind of target", self.kind, TARGET_KINDS)
        if not self.output_prefix:
            raise InvalidRequestError("the output prefix must not be empty")
        if self.output_format == "iceberg" and self.kind != "managed":
            raise InvalidRequestError(
                "an Iceberg table is always managed by its catalog"
            )
        if self.analyze and self.kind == "path":
            raise InvalidRequestError(
                "only external and managed tables have a catalog entry to keep statistics in"
            )
        schemaless_tables = [
            table.name for table in self.chosen_tables if table.schema is None
        ]
        if schemaless_tables and self.input_format == "csv":
            raise InvalidRequestError(
                f"delimited text needs a declared schema for: {', '.join(schemaless_tables)}"
            )

    @property
    def chosen_tables(self) -> TableSet:
        return (
            self.table_set
            if self.tables is None
            else self.table_set.select(self.tables)
        )

    @property
    def kind(self) -> str:
        return self.target_kind or default_target_kind(self.output_format)

    def input_location(self, table: TableSpec) -> str:
        """Return a table's input path or catalog identifier."""
        if self.input_format == "catalog":
            return table_identifier(self.input_prefix, table.name)
        return join_path(self.input_prefix, table.name + self.input_suffix)

    def read(self, spark: SparkSession, table: TableSpec) -> DataFrame:
        """Read a table's input with the request's format and options."""
        options = {
            "dialect": self.dialect,
            "doubles": self.doubles,
            "infer_json": self.infer_json,
        }
        return read_table(
            spark, self.input_location(table), table, self.input_format, **options
        )

    def balanced(self, spark: SparkSession) -> LoadRequest:
        """Return a copy of the request with ``task_bytes`` tuned to the input and cluster size.

        This splits skewed date partitions to avoid straggler tasks, at the cost of more files.
        """
        locations = [self.input_location(table) for table in self.chosen_tables]
        if self.input_format == "catalog":
            n_bytes = sum(
                estimate_input_bytes(spark.table(location)) for location in locations
            )
        else:
            n_bytes = sum(map(Storage(spark).size, locations))
        return replace(self, task_bytes=balanced_task_bytes(spark, n_bytes))

    def target(
        self, spark: SparkSession, table: TableSpec, schema: StructType
    ) -> Target:
        """Build the write target for a table with the given schema."""
        if table.partition_key not in (None, *schema.names):
            raise InvalidRequestError(
                f"the input of {table.name} has no column {table.partition_key} to partition by"
            )
        layout = Layout(
            table.partition_by,
            task_bytes=self.task_bytes,
            max_file_rows=self.max_file_rows,
        )
        format_options = {"format": self.output_format, "codec": self.codec}
        path = join_path(self.output_prefix, table.name)
        identifier = table_identifier(self.database, table.name)
        if self.kind == "path":
            return FileTable(spark, path, schema, layout, **format_options)
        if self.kind == "external":
            return ExternalTable(
                spark, identifier, schema, layout, path=path, **format_options
            )
        return ManagedTable(
            spark,
            identifier,
            schema,
            layout,
            iceberg_file_format=self.iceberg_file_format,
            **format_options,
        )

    def target_exists(self, spark: SparkSession, table: TableSpec) -> bool:
        """Check whether a table's target exists, without reading its input."""
        return self.target(spark, TableSpec(table.name), StructType()).exists()
