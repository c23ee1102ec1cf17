"""Infer the type widening a declared schema needs so that no number in the raw text is lost or rounded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType

from loadbay.frames import create_local_dataframe
from loadbay.functions.delimited import (
    RAW_TEXT,
    Dialect,
    matches_fast_path,
    split_fields,
)
from loadbay.sources.lines import case_by_table
from loadbay.tables import TableSet

# The narrowest decimals that hold all values of the integer types.
_INTEGER_DECIMAL_TYPES = {
    IntegerType(): DecimalType(10, 0),
    LongType(): DecimalType(19, 0),
}
_NUMBER_PATTERN = r'\A("?)([+-]?[0-9]+(?:\.[0-9]+)?)\1\z'

_FITS_DECLARED_TYPE_SQL = """CASE declared_type WHEN 'int' THEN try_cast(number AS int) IS NOT NULL
                              WHEN 'bigint' THEN try_cast(number AS bigint) IS NOT NULL
                              ELSE digits <= declared_digits AND places <= declared_places END"""
_LOSSLESS_TYPE_SQL = """CASE WHEN declared_type = 'int' AND all_fit_bigint THEN 'bigint'
                         WHEN digits + places <= 38 THEN format_string('decimal(%d,%d)', digits + places, places)
                         ELSE 'string' END"""


def infer_lossless_types(
    lines_df: DataFrame, tables: TableSet, dialect: Dialect = RAW_TEXT
) -> DataFrame:
    """Find columns whose type is too narrow for the numbers in a line archive, and infer a lossless type for each.

    The result has ``table_name``, ``column_name``, ``declared_type``, ``lossless_type`` and ``n_misfits``,
    the count of values that the declared type rounds or converts to null. Non-numeric fields are treated as
    malformed and do not trigger widening. Lines that match the fast path are skipped without being split.
    """
    line = F.col("line")
    numbers_df = (
        lines_df.filter(
            case_by_table(
                tables, lambda table: ~matches_fast_path(line, table.schema, dialect)
            )
        )
        .select(
            "table_name",
            F.posexplode(split_fields(line, dialect)).alias("position", "field"),
        )
        .select(
            "table_name",
            "position",
            F.regexp_extract("field", _NUMBER_PATTERN, 2).alias("number"),
        )
        .filter("number != ''")
        .withColumn(
            "digits", F.length(F.regexp_extract("number", r"\A[+-]?0*([0-9]*)", 1))
        )
        .withColumn(
            "places", F.length(F.regexp_extract("number", r"\.([0-9]*[1-9])", 1))
        )
    )
    return (
        numbers_df.join(
            F.broadcast(_numeric_columns(lines_df.sparkSession, tables)),
            ["table_name", "position"],
        )
        .filter(f"NOT {_FITS_DECLARED_TYPE_SQL}")
        .groupBy("table_name", "column_name", "declared_type")
        .agg(
            F.count("*").alias("n_misfits"),
            F.max(F.greatest("digits", "declared_digits")).alias("digits"),
            F.max(F.greatest("places", "declared_places")).alias("places"),
            F.bool_and(F.col("number").try_cast("bigint").isNotNull()).alias(
                "all_fit_bigint"
            ),
        )
        .selectExpr(
            "table_name",
            "column_name",
            "declared_type",
            f"{_LOSSLESS_TYPE_SQL} AS lossless_type",
            "n_misfits",
        )
    )


def _numeric_columns(spark: SparkSession, tables: TableSet) -> DataFrame:
    column_specs = [
        (
            table.name,
            position,
            field.name,
            field.dataType.simpleString(),
            decimal_type.precision - decimal_type.scale,
            decimal_type.scale,
        )
        for table in tables
        for position, field in enumerate(table.schema)
        if isinstance(
            decimal_type := _INTEGER_DECIMAL_TYPES.get(field.dataType, field.dataType),
            DecimalType,
        )
    ]
    base_schema = (
        "table_name string, position int, column_name string, declared_type string"
    )
    return create_local_dataframe(
        spark, column_specs, f"{base_schema}, declared_digits int, declared_places int"
    )
