"""Read delimited text with a declared schema, using the parsing rules in :mod:`loadbay.functions.delimited`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructType

from loadbay.frames import quoted
from loadbay.functions.delimited import (
    RAW_TEXT,
    Dialect,
    is_blank,
    is_floating_point,
    parse_floating_point,
    parse_record,
)
from loadbay.functions.escaping import unescape_text
from loadbay.operators.encoding import decode_lines

# Unicode noncharacters, which are reserved and should never occur in text.
_NO_DELIMITER = "\uffff\ufdd0\ufffe\ufdef"


def read_delimited(
    spark: SparkSession, path: str, schema: StructType, dialect: Dialect = RAW_TEXT
) -> DataFrame:
    """Read a directory of delimited text, skipping blank lines. Malformed fields become null instead of failing."""
    return load_delimited(spark.read, path, schema, dialect)


def load_delimited(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    schema: StructType,
    dialect: Dialect,
) -> DataFrame:
    """Load and parse delimited text with a batch or streaming reader."""
    if dialect.fallback_encoding:
        lines_df = decode_lines(reader.text(path), "value", dialect.fallback_encoding)
    elif dialect.header or dialect.encoding.upper() != "UTF-8":
        # Only the CSV reader handles headers and encodings. A delimiter that never occurs makes it return whole lines.
        options = {
            **dialect.file_options,
            "sep": _NO_DELIMITER,
            "quote": "",
            "nullValue": "",
        }
        lines_df = reader.schema("line string").options(**options).csv(path)
    else:
        lines_df = reader.text(path).withColumnRenamed("value", "line")
    partition_columns = tuple(
        name
        for name in lines_df.columns
        if name in schema.names and name not in ("line", "was_utf8")
    )
    if not partition_columns:
        return parse_lines(lines_df, schema, dialect)
    data_schema = StructType(
        [field for field in schema if field.name not in partition_columns]
    )
    parsed_df = parse_lines(lines_df, data_schema, dialect, keep=partition_columns)
    return parsed_df.select(
        *[F.col(quoted(field.name)).cast(field.dataType) for field in schema]
    )


def parse_lines(
    lines_df: DataFrame,
    schema: StructType,
    dialect: Dialect = RAW_TEXT,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Parse each non-blank ``line`` into a typed row, with the ``keep`` columns first."""
    line = F.col("line")
    parsed_df = lines_df.filter(~is_blank(line)).select(
        *keep, parse_record(line, schema, dialect).alias("_record")
    )
    return select_declared_columns(
        parsed_df.select(*keep, "_record.*"), schema, dialect, keep
    )


def select_declared_columns(
    df: DataFrame, schema: StructType, dialect: Dialect, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Select the ``keep`` columns, then the schema's columns, parsing floating-point values and unescaping strings."""
    selected_df = df.selectExpr(*map(quoted, [*keep, *schema.names]))
    conversions = {}
    for field in schema:
        if is_floating_point(field.dataType):
            conversions[field.name] = parse_floating_point(
                F.col(quoted(field.name)), field.dataType
            )
        elif dialect.escaped and isinstance(field.dataType, StringType):
            conversions[field.name] = unescape_text(
                F.col(quoted(field.name)), dialect.delimiter
            )
    return selected_df.withColumns(conversions) if conversions else selected_df
