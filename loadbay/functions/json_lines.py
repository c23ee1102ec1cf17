"""Strict validation and type inference for JSON Lines records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Maps variant type name prefixes to JSON types. Numeric types other than BIGINT are handled separately.
_JSON_TYPES_BY_PREFIX = {
    "VOI": "null",
    "BOO": "boolean",
    "BIG": "integer",
    "STR": "string",
    "ARR": "array",
    "OBJ": "object",
}


def is_json_object(line: Column) -> Column:
    """Check whether the entire line is a single valid JSON object.

    Spark's parsers stop after the first value and ignore trailing content, such as a second concatenated
    record. To detect this, the line is parsed as the start of an array whose second element must be a
    sentinel. The sentinel is the line's own hash, which the line cannot contain. No values are converted.
    """
    sentinel = F.xxhash64(line).cast("string")
    array_json = F.concat(
        F.lit("["), line, F.lit(',{"_end_mark":'), sentinel, F.lit("}]")
    )
    # The record may have its own _end_mark field, so use the string type, which accepts any value.
    elements = F.from_json(
        array_json, "array<struct<_end_mark:string>>", _STRICT_JSON_OPTIONS
    )
    is_sentinel = F.transform(
        elements,
        lambda item: F.when(item.isNotNull(), item["_end_mark"].eqNullSafe(sentinel)),
    )
    return is_sentinel.eqNullSafe(F.lit([False, True]))


def infer_json_type(value: Column, raw_text: Column) -> Column:
    """Infer a variant's JSON type: 'null', 'boolean', 'integer', 'float', 'string', 'array' or 'object'.

    A float is a number written with a fraction or exponent. Variants lose this distinction beyond
    64 bits, so ``raw_text``, the value's source text, is checked only for those numbers.
    """
    type_prefix = F.coalesce(
        F.substring(F.schema_of_variant(value), 1, 3), F.lit("VOI")
    )
    mapped_type = F.try_element_at(
        F.map_from_arrays(
            F.lit(list(_JSON_TYPES_BY_PREFIX)),
            F.lit(list(_JSON_TYPES_BY_PREFIX.values())),
        ),
        type_prefix,
    )
    is_large_integer = (
        F.abs(value.try_cast("double")) >= float(2**63)
    ) & raw_text.rlike(r"\A-?[0-9]+\z")
    return F.coalesce(
        mapped_type, F.when(is_large_integer, "integer").otherwise("float")
    )
