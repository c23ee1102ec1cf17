"""Tables registered in the session catalog, which may be a Hive metastore."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import KW_ONLY, dataclass
from itertools import takewhile
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from loadbay.errors import InvalidRequestError, TargetExistsError
from loadbay.formats import FILE_FORMATS, validate_output_format, get_source_name
from loadbay.frames import quoted, to_sql_literal
from loadbay.operators.layout import Layout
from loadbay.sinks.files import FileTable
from loadbay.sinks.target import Target
from loadbay.storage import Storage
from loadbay.tables import TableSet, TableSpec


def table_identifier(database: str, table: str) -> str:
    """Return the quoted, qualified table name, so callers need not change the session's current database."""
    return f"{quoted(database)}.{quoted(table)}"


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create a database if it does not exist. If ``location`` is set, verify that managed tables are stored under it."""
    statement = f"CREATE DATABASE IF NOT EXISTS {quoted(database)}"
    if location is None:
        spark.sql(statement)
        return
    storage = Storage(spark)
    spark.sql(f"{statement} LOCATION {to_sql_literal(storage.qualified(location))}")
    actual_location = unquote(spark.catalog.getDatabase(database).locationUri)
    if not storage.lies_in(actual_location, location):
        raise InvalidRequestError(
            f"database {database} keeps its tables at {actual_location}, not under {location}"
        )


def create_view(df: DataFrame, name: str, layout: Layout) -> None:
    """Apply ``layout`` to ``df`` and register the result as a new session-scoped temporary view."""
    layout.arrange(df).createTempView(quoted(name))


@dataclass(frozen=True)
class CatalogEntry:
    """Catalog metadata for a table."""

    table_type: str
    provider: str | None
    location: str | None
    partition_by: tuple[str, ...]


def describe_table(spark: SparkSession, identifier: str) -> CatalogEntry:
    """Return a table's catalog metadata."""
    rows = [
        (row[0], row[1])
        for row in spark.sql(f"DESCRIBE TABLE EXTENDED {identifier}").collect()
    ]

    def parse_section(heading: str) -> dict[str, str]:
        labels = [label for label, _ in rows]
        remaining_rows = rows[labels.index(heading) + 1 :] if heading in labels else []
        return {
            label: value
            for label, value in takewhile(lambda row: row[0], remaining_rows)
            if label != "# col_name"
        }

    details = parse_section("# Detailed Table Information")
    partition_by = tuple(parse_section("# Partition Information"))
    return CatalogEntry(
        details["Type"], details.get("Provider"), details.get("Location"), partition_by
    )


def catalog_tables(
    spark: SparkSession, database: str, table_names: Iterable[str]
) -> TableSet:
    """Build a source ``TableSet`` from catalog tables, using each one's first partition column as its partition key."""

    def build_table_spec(name: str) -> TableSpec:
        partition_by = describe_table(
            spark, table_identifier(database, name)
        ).partition_by
        return TableSpec(name, partition_key=next(iter(partition_by), None))

    return TableSet(database, tuple(map(build_table_spec, table_names)))


def analyze_table(spark: SparkSession, identifier: str) -> None:
    """Compute table size and column statistics in one scan and store them in the catalog for the query optimizer."""
    supported_types = (
        NumericType,
        StringType,
        BooleanType,
        DateType,
        TimestampType,
        TimestampNTZType,
    )
    columns = [
        quoted(field.name)
        for field in spark.table(identifier).schema
        if isinstance(field.dataType, supported_types)
    ]
    columns_clause = f"FOR COLUMNS {', '.join(columns)}" if columns else ""
    spark.sql(f"ANALYZE TABLE {identifier} COMPUTE STATISTICS {columns_clause}")


def register_external_table(file_table: FileTable, identifier: str) -> None:
    """Register a directory as an external table without copying or rewriting any files.

    This is idempotent. Calling it again registers any partitions added since the previous call.
    """
    spark = file_table.spark
    partition_by = file_table.layout.partition_by
    storage = Storage(spark)
    location = storage.qualified(file_table.location)
    if not spark.catalog.tableExists(identifier):
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
            if partition_by
            else ""
        )
        spark.sql(
            f"CREATE TABLE {identifier} ({file_table.schema.toNullable().toDDL()}) USING {get_source_name(file_table.format)} "
            f"{partition_clause} LOCATION {to_sql_literal(location)}"
        )
    elif (
        storage.qualified(describe_table(spark, identifier).location or "/") != location
    ):
        raise TargetExistsError(identifier)
    if partition_by and file_table.format in FILE_FORMATS:
        spark.catalog.recoverPartitions(identifier)
    spark.catalog.refreshTable(identifier)


@dataclass(frozen=True)
class ExternalTable(Target):
    """An external table backed by files at ``path``. Dropping the table does not delete the files."""

    _: KW_ONLY
    path: str

    @property
    def files(self) -> FileTable:
        return FileTable(
            self.spark,
            self.path,
            self.schema,
            self.layout,
            format=self.format,
            codec=self.codec,
        )

    def exists(self) -> bool:
        """Return whether the table or its files exist, so unregistered files get the same overwrite protection."""
        return self.spark.catalog.tableExists(self.location) or self.files.exists()

    def _scan(self) -> DataFrame:
        return self.spark.table(self.location)

    def _save(self, df: DataFrame, mode: str) -> None:
        is_registered = self.spark.catalog.tableExists(self.location)
        if is_registered:
            self._check_entry(mode)
        self.files._save(df, mode)
        if is_registered and mode == "overwrite":
            # The existing catalog entry has stale partitions and possibly a stale schema.
            self.spark.sql(f"DROP TABLE {self.location}")
        register_external_table(self.files, self.location)

    def _check_entry(self, mode: str) -> None:
        entry = describe_table(self.spark, self.location)
        if entry.table_type != "EXTERNAL":
            raise InvalidRequestError(
                f"{self.location} exists and is not an external table"
            )
        storage = Storage(self.spark)
        if mode == "append" and storage.qualified(entry.location) != storage.qualified(
            self.path
        ):
            raise InvalidRequestError(
                f"{self.location} keeps its files at {entry.location}, not at {self.path}"
            )


@dataclass(frozen=True)
class ManagedTable(Target):
    """A table created from a query, with its files managed by the catalog. Supports every output format.

    Iceberg and Delta replace a table in one transaction. With a plain file format, Spark drops the old
    table before it writes the new one.
    """

    _: KW_ONLY
    iceberg_file_format: str = "parquet"

    def __post_init__(self) -> None:
        validate_output_format(self.format, self.codec, self.iceberg_file_format)

    @property
    def iceberg_properties(self) -> dict[str, str]:
        """Iceberg table properties that set the data file format and compression codec."""
        properties = {"write.format.default": self.iceberg_file_format}
        if self.codec is not None:
            properties[f"write.{self.iceberg_file_format}.compression-codec"] = (
                self.codec.lower()
            )
        return properties

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.location)

    def _scan(self) -> DataFrame:
        return self.spark.table(self.location)

    def _save(self, df: DataFrame, mode: str) -> None:
        if self.format == "iceberg":
            self._save_iceberg(df, mode)
        else:
            self._writer(df, mode).saveAsTable(self.location)

    def _save_iceberg(self, df: DataFrame, mode: str) -> None:
        # The layout is already applied, so disable Iceberg's write distribution to avoid a second shuffle.
        writer = df.writeTo(self.location).option("distribution-mode", "none")
        if mode == "append" and self.exists():
            writer.append()
            return
        writer = writer.using(get_source_name(self.format))
        if self.layout.partition_by:
            writer = writer.partitionedBy(
                *[F.col(quoted(key)) for key in self.layout.partition_by]
            )
        for name, value in self.iceberg_properties.items():
            writer = writer.tableProperty(name, value)
        if mode == "overwrite":
            writer.createOrReplace()
        else:
            writer.create()
