"""Column expressions for parsing and validating individual lines of delimited text.

Fields map to columns by position and are never trimmed. A double-quoted field may contain the delimiter,
and ``\\"`` inside it is an escaped quote. Empty and missing fields parse as null, as do *bad* fields, which
cannot be converted to their type. A record is *valid* if it has exactly one field per column and no bad fields.

Values are parsed by Spark's CSV parser, and the file readers use these same expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from loadbay.errors import InvalidRequestError
from loadbay.functions.escaping import NULL_MARKER

# Spark's parser fails on a line with 20,480 fields. Lines up to this size cannot reach that limit.
_MAX_SAFE_PARSE_BYTES = 20_000
# Stricter than Spark's parser, which also accepts Java floating-point literals such as 12d or 0x1p3.
_FLOATING_POINT_PATTERN = r"\A(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN|[+-]?Inf(?:inity)?)\z"
_EXTRA_FIELD_COLUMN = "_after_last_field"
_CORRUPT_RECORD_COLUMN = "_unparsed"


@dataclass(frozen=True)
class Dialect:
    """Delimited text format settings. Defaults to the raw bulk load format: ``1|one|``.

    ``closed`` means that each line has a trailing delimiter. ``escaped`` enables the lossless encoding in
    :mod:`loadbay.functions.escaping`, which can represent any string. If ``fallback_encoding`` is set, it is
    used to decode lines that are not valid UTF-8.
    """

    delimiter: str = "|"
    header: bool = False
    closed: bool = True
    encoding: str = "UTF-8"
    escaped: bool = False
    fallback_encoding: str | None = None

    def __post_init__(self) -> None:
        reserved_pattern = r'[\r\n"\\%0-9A-Z]' if self.escaped else r'[\r\n"\\]'
        if not self.delimiter or re.search(reserved_pattern, self.delimiter):
            raise InvalidRequestError(f"{self.delimiter!r} cannot be the delimiter")
        if self.fallback_encoding and (self.header or self.encoding.upper() != "UTF-8"):
            raise InvalidRequestError(
                "a fallback encoding is for headerless text that should have been UTF-8"
            )

    @property
    def field_options(self) -> dict[str, str]:
        """CSV options for parsing a single line."""
        return {"sep": self.delimiter, "nullValue": NULL_MARKER if self.escaped else ""}

    @property
    def file_options(self) -> dict[str, str]:
        """CSV options for reading or writing whole files."""
        return {
            **self.field_options,
            "header": str(self.header).lower(),
            "encoding": self.encoding,
        }

    def check_fits_single_lines(self) -> None:
        """Reject options that need a file-level reader, to avoid loading header rows or incorrectly decoded text."""
        if self.header or self.encoding.upper() != "UTF-8" or self.fallback_encoding:
            raise InvalidRequestError(
                "this job judges each line on its own, and needs headerless UTF-8 text"
            )

    def line_schema(self, schema: StructType) -> StructType:
        """Return the schema used to parse a full line.

        A trailing delimiter parses as an extra field. Without a column for it, the parser would treat
        every line as malformed and take its slow path.
        """
        trailing_fields = (
            [StructField(_EXTRA_FIELD_COLUMN, StringType())] if self.closed else []
        )
        return StructType([*schema.fields, *trailing_fields])


RAW_TEXT = Dialect()
LOSSLESS_TEXT = Dialect(escaped=True)


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces and tabs. Blank lines are not records."""
    return F.btrim(line, F.lit(" \t")) == ""


def is_floating_point(data_type: DataType) -> bool:
    return isinstance(data_type, (DoubleType, FloatType))


def _floating_point_as_text(schema: StructType) -> StructType:
    return StructType(
        [
            (
                StructField(field.name, StringType())
                if is_floating_point(field.dataType)
                else field
            )
            for field in schema
        ]
    )


def parse_record(
    line: Column, schema: StructType, dialect: Dialect = RAW_TEXT
) -> Column:
    """Parse a line into a struct of typed values. Bad and missing fields become null.

    Floating-point columns remain strings; convert them with :func:`parse_floating_point`.
    """
    line_schema = dialect.line_schema(_floating_point_as_text(schema))
    return F.from_csv(
        _truncate_extra_fields(line, schema, dialect),
        line_schema.toDDL(),
        dialect.field_options,
    )


def parse_floating_point(text: Column, data_type: DataType) -> Column:
    """Parse a field as a floating-point number, returning null if it is malformed."""
    return F.when(text.rlike(_FLOATING_POINT_PATTERN), text.try_cast(data_type))


def _truncate_extra_fields(
    line: Column, schema: StructType, dialect: Dialect
) -> Column:
    """Truncate a long line after its first extra field, which is enough to detect that it has too many fields."""
    pattern = (
        rf"(?s)\A((?>{_terminated_field_pattern(dialect)}){{{len(schema) + 1}}}).*+"
    )
    return F.when(
        F.octet_length(line) > _MAX_SAFE_PARSE_BYTES,
        F.regexp_replace(line, pattern, "$1"),
    ).otherwise(line)


def _terminated_field_pattern(dialect: Dialect) -> str:
    return rf'("(?:[^"\\]++|\\.)*+"|.*?){re.escape(dialect.delimiter)}'


def split_fields(line: Column, dialect: Dialect = RAW_TEXT) -> Column:
    """Split a line on unquoted delimiters, preserving the raw text of each field."""
    delimiter = re.escape(dialect.delimiter)
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, F.lit(dialect.delimiter)),
        F.lit(f"(?s){_terminated_field_pattern(dialect)}"),
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(
        F.split(line, delimiter)
    )


def parse_with_validation(
    line: Column, schema: StructType, dialect: Dialect = RAW_TEXT
) -> Column:
    """Parse like :func:`parse_record`, adding a corrupt record field for :func:`is_valid_parsed_record`."""
    validation_schema = dialect.line_schema(_floating_point_as_text(schema)).add(
        _CORRUPT_RECORD_COLUMN, StringType()
    )
    options = {
        **dialect.field_options,
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    return F.from_csv(
        _truncate_extra_fields(line, schema, dialect),
        validation_schema.toDDL(),
        options,
    )


def is_valid_parsed_record(
    line: Column, record: Column, schema: StructType, dialect: Dialect = RAW_TEXT
) -> Column:
    """Check whether a line is valid, given its record from :func:`parse_with_validation`."""
    has_valid_ending = (
        line.endswith(dialect.delimiter) if dialect.closed else F.lit(True)
    )
    is_valid = has_valid_ending & record[_CORRUPT_RECORD_COLUMN].isNull()
    float_cols = [
        record[field.name] for field in schema if is_floating_point(field.dataType)
    ]
    if not float_cols:
        return is_valid
    return is_valid & F.forall(
        F.array(*float_cols),
        lambda text: text.isNull() | text.rlike(_FLOATING_POINT_PATTERN),
    )


def is_valid_record(
    line: Column, schema: StructType, dialect: Dialect = RAW_TEXT
) -> Column:
    """Check whether a record has exactly one field per column and no bad fields.

    A single regex validates typical lines at less than half the cost of parsing; only the rest are parsed.
    """
    record = parse_with_validation(line, schema, dialect)
    return matches_fast_path(line, schema, dialect) | is_valid_parsed_record(
        line, record, schema, dialect
    )


def is_empty_field(text: Column, dialect: Dialect = RAW_TEXT) -> Column:
    """Check whether a raw field from :func:`split_fields` represents null."""
    return text.isin("", '""', dialect.field_options["nullValue"])


def classify_field_loss(
    text: Column, data_type: DataType, dialect: Dialect = RAW_TEXT
) -> Column:
    """Classify the data loss when loading a field from :func:`split_fields`: 'bad', 'rounded', or null if lossless."""
    is_fast_path_match = text.rlike(
        rf"\A{_fast_path_field_pattern(data_type, re.escape(dialect.delimiter))}\z"
    )
    if is_floating_point(data_type):
        value = parse_floating_point(
            F.from_csv(text, "value string", dialect.field_options)["value"], data_type
        )
    else:
        value = F.from_csv(
            text, f"value {data_type.simpleString()}", dialect.field_options
        )["value"]
    loss = F.when(is_fast_path_match | is_empty_field(text, dialect), None).when(
        value.isNull(), "bad"
    )
    if isinstance(data_type, DecimalType):
        return loss.when(text.rlike(rf"\.[0-9]{{{data_type.scale}}}0*[1-9]"), "rounded")
    return loss


def matches_fast_path(
    line: Column, schema: StructType, dialect: Dialect = RAW_TEXT
) -> Column:
    """Check by regex that a record is valid and loads without rounding. Non-matching records may still be valid."""
    delimiter = re.escape(dialect.delimiter)
    fields_pattern = delimiter.join(
        _fast_path_field_pattern(field.dataType, delimiter) for field in schema
    )
    return line.rlike(rf"\A{fields_pattern}{delimiter if dialect.closed else ''}\z")


def _fast_path_field_pattern(data_type: DataType, delimiter: str) -> str:
    """Return a regex for fields guaranteed to be valid for the type. An empty field is valid for every type."""
    match data_type:
        case StringType():
            return f'[^"{delimiter}]*+'
        case IntegerType():
            return "[0-9]{0,9}+"
        case LongType():
            return "[0-9]{0,18}+"
        case DoubleType() | FloatType():
            return r"(?:-?[0-9]++(?:\.[0-9]++)?|)"
        case DecimalType(precision=precision, scale=scale) if 0 < scale < precision:
            return rf"(?:-?[0-9]{{1,{precision - scale}}}+\.[0-9]{{{scale}}}|)"
    return ""
