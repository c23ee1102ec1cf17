"""Read a table from any supported input format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from loadbay.errors import InvalidRequestError
from loadbay.formats import (
    FILE_FORMATS,
    INPUT_FORMATS,
    validate_choice,
    require_connector,
    get_source_name,
)
from loadbay.frames import quoted
from loadbay.functions.delimited import RAW_TEXT, Dialect
from loadbay.sources.delimited import read_delimited
from loadbay.sources.json_lines import (
    CORRUPT_RECORD_COLUMN,
    infer_json_schema,
    read_json_lines,
)
from loadbay.sources.schemas import infer_merged_schema
from loadbay.storage import load_folder
from loadbay.tables.spec import TableSpec, decimals_as_doubles


def read_table(
    spark: SparkSession,
    location: str,
    table: TableSpec,
    input_format: str = "csv",
    *,
    dialect: Dialect = RAW_TEXT,
    doubles: bool = False,
    infer_json: bool = False,
) -> DataFrame:
    """Read the table at ``location``, which is a directory or, for the 'catalog' format, a table name.

    Text is read with the declared schema. For JSON, the schema is inferred if none is declared or ``infer_json``
    is set. Other formats use their stored types and the merged schema of all files, with nulls where a file lacks
    a column. If ``doubles`` is set, all decimals become doubles, and text is parsed directly to double so that no
    digits are lost to decimal precision or scale limits.
    """
    validate_choice("input format", input_format, INPUT_FORMATS)
    require_connector(spark, input_format)
    schema = table.with_doubles().schema if doubles else table.schema

    if input_format == "csv":
        if schema is None:
            raise InvalidRequestError(
                f"table {table.name} needs a declared schema to be read from delimited text"
            )
        return read_delimited(spark, location, schema, dialect)
    if input_format == "json":
        if infer_json or schema is None:
            schema = _with_partition_key(infer_json_schema(spark, location), table)
        df = read_json_lines(spark, location, schema)
    elif input_format == "catalog":
        df = _restore_partition_key(spark.table(location), table)
    else:
        reader = spark.read.format(get_source_name(input_format))
        if input_format in FILE_FORMATS:
            reader = reader.schema(infer_merged_schema(spark, [location], input_format))
        df = _restore_partition_key(load_folder(spark, reader, location), table)
    return cast_decimals_to_doubles(df) if doubles else df


def _with_partition_key(inferred_schema: StructType, table: TableSpec) -> StructType:
    """Ensure the inferred schema has the table's partition key, if any, and at least one other column.

    JSON omits null fields, so a valid delivery may lack the partition key or contain nothing else.
    """
    fields = list(inferred_schema)
    if all(field.name == table.partition_key for field in fields):
        fields.append(StructField(CORRUPT_RECORD_COLUMN, StringType()))
    if table.partition_key not in (None, *inferred_schema.names):
        fields.append(StructField(table.partition_key, LongType()))
    return StructType(fields)


def cast_decimals_to_doubles(df: DataFrame) -> DataFrame:
    """Cast all decimal columns, including nested fields, to double."""
    return df.select(
        *[
            F.col(quoted(field.name)).cast(field.dataType)
            for field in decimals_as_doubles(df.schema)
        ]
    )


def _restore_partition_key(df: DataFrame, table: TableSpec) -> DataFrame:
    """Restore the partition key's declared position and type. Partition discovery puts it last and infers its type."""
    key = table.partition_key
    if (
        table.schema is None
        or df.columns[-1:] != [key]
        or set(df.columns) != set(table.schema.names)
    ):
        return df
    typed_df = df.withColumn(key, F.col(quoted(key)).cast(table.schema[key].dataType))
    return typed_df.select(*map(quoted, table.schema.names))
