"""Export a typed table as delimited text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from loadbay.formats import SAVE_MODES, validate_choice, get_write_options
from loadbay.frames import quoted
from loadbay.functions.delimited import RAW_TEXT, Dialect
from loadbay.functions.escaping import escape_text


def write_delimited(
    df: DataFrame,
    path: str,
    dialect: Dialect = RAW_TEXT,
    *,
    mode: str = "errorifexists",
    codec: str | None = None,
) -> None:
    """Write one line per row without a shuffle. ``read_delimited`` can read the output using the same dialect.

    The raw dialect does not distinguish null from the empty string and cannot represent line breaks: the job
    fails on a line break rather than splitting the record. An ``escaped`` dialect preserves any string.
    """
    validate_choice("save mode", mode, SAVE_MODES)
    columns = [
        _serialize_field(field, dialect).alias(field.name) for field in df.schema
    ]
    if dialect.closed:
        columns.append(F.lit("").alias(""))
    options = {
        **dialect.file_options,
        **get_write_options("csv", codec),
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    df.select(*columns).write.mode(mode).options(**options).csv(path)


def _serialize_field(field: StructField, dialect: Dialect) -> Column:
    value = F.col(quoted(field.name))
    if not isinstance(field.dataType, StringType):
        return value
    if dialect.escaped:
        return escape_text(value, dialect.delimiter)
    line_break_error = F.raise_error(
        F.lit(
            f"column {field.name} holds a line break; export it with an escaped dialect"
        )
    )
    return F.when(
        value.contains("\n") | value.contains("\r"), line_break_error
    ).otherwise(value)
