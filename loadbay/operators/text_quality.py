"""Detect malformed data in raw lines that a permissive load would silently convert to nulls.

All functions take a line archive (see :mod:`loadbay.sources.lines`) of headerless delimited text.
Lines of tables outside the given set are skipped. All tables are checked in one pass, and only the few
lines that fail the fast-path check are validated field by field.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from loadbay.functions.delimited import (
    RAW_TEXT,
    Dialect,
    classify_field_loss,
    is_blank,
    is_empty_field,
    matches_fast_path,
    is_valid_record,
    parse_with_validation,
    is_valid_parsed_record,
    split_fields,
)
from loadbay.sources.delimited import select_declared_columns
from loadbay.sources.lines import (
    declared_table_schemas,
    case_by_table,
    filter_table_lines,
    with_table_schemas,
)
from loadbay.tables import TableSet, TableSpec


def parse_valid_records(
    lines_df: DataFrame, table: TableSpec, dialect: Dialect = RAW_TEXT
) -> DataFrame:
    """Parse a table's valid records into typed rows. :func:`find_invalid_records` returns all remaining records."""
    line = F.col("line")
    # Wrap the parse in a generator to block predicate pushdown, which would make it run twice.
    record = F.explode(F.array(parse_with_validation(line, table.schema, dialect)))
    parsed_df = filter_table_lines(lines_df, table).select(line, record.alias("record"))
    valid_df = parsed_df.filter(
        is_valid_parsed_record(line, F.col("record"), table.schema, dialect)
    )
    return select_declared_columns(valid_df.select("record.*"), table.schema, dialect)


def is_invalid_record(tables: TableSet, dialect: Dialect = RAW_TEXT) -> Column:
    """Return a predicate matching non-blank lines that belong to one of the tables and fail validation."""
    line = F.col("line")
    return ~is_blank(line) & case_by_table(
        tables, lambda table: ~is_valid_record(line, table.schema, dialect)
    )


def find_invalid_records(
    lines_df: DataFrame, tables: TableSet, dialect: Dialect = RAW_TEXT
) -> DataFrame:
    """Return each invalid record with its source location, its ``fault`` and, for a bad field, its ``column_name``.

    The fault is the first that applies: 'short' for too few fields, 'long' for data after the last
    field, and otherwise 'bad_field'.
    """
    n_columns = F.size("column_types")
    n_expected_fields = n_columns + int(dialect.closed)
    error_type = (
        F.when(F.size("fields") < n_expected_fields, "short")
        .when(
            (F.size("fields") > n_expected_fields) | (F.get("fields", n_columns) != ""),
            "long",
        )
        .otherwise("bad_field")
    )
    field_losses = F.zip_with(
        "fields",
        "column_types",
        lambda text, type_name: _classify_loss_by_type(
            text, type_name, tables, dialect
        ),
    )
    first_bad_column = F.get(
        "column_names", F.array_position(field_losses, "bad").cast("int") - 1
    )
    return (
        with_table_schemas(lines_df.filter(is_invalid_record(tables, dialect)), tables)
        .withColumn("fields", split_fields(F.col("line"), dialect))
        .withColumn("fault", error_type)
        .withColumn(
            "column_name", F.when(F.col("fault") == "bad_field", first_bad_column)
        )
        .select("table_name", "file_name", "line_no", "line", "fault", "column_name")
    )


def validate_files(
    lines_df: DataFrame,
    tables: TableSet,
    max_invalid_ratio: float = 0.05,
    dialect: Dialect = RAW_TEXT,
) -> DataFrame:
    """Return each file's record count (``n_records``), invalid count (``n_unsound``) and ``accepted`` flag.

    A file is accepted if its ratio of invalid records is at most ``max_invalid_ratio``.
    """
    line = F.col("line")
    is_record = ~is_blank(line)
    is_valid = case_by_table(
        tables, lambda table: is_valid_record(line, table.schema, dialect)
    )
    # Use a decimal so that floating-point rounding cannot reject a file exactly at the threshold.
    threshold = F.lit(Decimal(str(max_invalid_ratio)))
    return (
        lines_df.filter(F.col("table_name").isin(tables.names))
        .groupBy("table_name", "file_name")
        .agg(
            _count_where(is_record).alias("n_records"),
            _count_where(is_record & ~is_valid).alias("n_unsound"),
        )
        .withColumn("accepted", F.col("n_unsound") <= F.col("n_records") * threshold)
    )


def count_parse_losses(
    lines_df: DataFrame, tables: TableSet, dialect: Dialect = RAW_TEXT
) -> DataFrame:
    """Count the empty, bad and loaded values per column, and how many of the loaded values were rounded."""
    line, text = F.col("line"), F.col("text")
    counts_df = (
        with_table_schemas(lines_df, tables)
        .withColumn(
            "doubtful",
            case_by_table(
                tables, lambda table: ~matches_fast_path(line, table.schema, dialect)
            ),
        )
        .select(
            "*", F.posexplode(split_fields(line, dialect)).alias("position", "text")
        )
        .filter("position < size(column_types)")
        .withColumn(
            "loss",
            F.when(
                F.col("doubtful"),
                _classify_loss_by_type(
                    text, F.get("column_types", "position"), tables, dialect
                ),
            ),
        )
        .groupBy("table_no", "position")
        .agg(
            F.count("*").alias("n_fields"),
            _count_where(~is_empty_field(text, dialect)).alias("n_written"),
            *[
                _count_where(F.col("loss") == loss).alias(f"n_{loss}")
                for loss in ("bad", "rounded")
            ],
        )
    )
    # Trailing fields may be missing, but every record has a first field, so the maximum is the record count.
    n_records = F.max("n_fields").over(Window.partitionBy("table_name"))
    return (
        declared_table_schemas(lines_df.sparkSession, tables)
        .selectExpr(
            "table_no",
            "table_name",
            "posexplode(column_names) AS (position, column_name)",
        )
        .join(counts_df, ["table_no", "position"], "left")
        .fillna(0)
        .withColumn("n_records", n_records)
        .filter("n_records > 0")
        .withColumns(
            {
                "n_empty": F.expr("n_records - n_written"),
                "n_loaded": F.expr("n_written - n_bad"),
            }
        )
        .select(
            "table_name", "column_name", "n_empty", "n_bad", "n_loaded", "n_rounded"
        )
    )


def _classify_loss_by_type(
    text: Column, type_name: Column, tables: TableSet, dialect: Dialect
) -> Column:
    """Apply :func:`classify_field_loss` to a field, using the data type given by ``type_name``.

    There is one branch per type. With one per column, the generated code would be too long for the JVM to compile.
    """
    data_types = dict.fromkeys(
        field.dataType for table in tables for field in table.schema
    )
    branches = [
        F.when(
            type_name == data_type.simpleString(),
            classify_field_loss(text, data_type, dialect),
        )
        for data_type in data_types
        if not isinstance(data_type, StringType)
    ]
    return F.coalesce(*branches, F.lit(None).cast("string"))


def _count_where(condition: Column) -> Column:
    return F.count(F.when(condition, 1))
