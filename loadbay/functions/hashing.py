"""Null-aware row hashing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructField, StructType, VariantType

from loadbay.formats import MICROSECOND_TIMESTAMPS
from loadbay.frames import quoted, to_sql_literal

_JSON_OPTIONS = ", ".join(
    to_sql_literal(text) for option in MICROSECOND_TIMESTAMPS.items() for text in option
)


def row_hash(schema: StructType) -> Column:
    """Compute a 64-bit hash over the value and null flag of every column in the schema.

    Spark's built-in hash skips nulls, so it cannot distinguish ``(1, null)`` from ``(null, 1)``. It also
    rejects maps, so nested values are serialized to JSON before hashing.
    """
    return F.expr(f"xxhash64({', '.join(map(_hash_inputs_sql, schema))})")


def _hash_inputs_sql(field: StructField) -> str:
    column = quoted(field.name)
    is_nested = isinstance(
        field.dataType, (ArrayType, MapType, StructType, VariantType)
    )
    value_sql = f"to_json({column}, map({_JSON_OPTIONS}))" if is_nested else column
    return f"{value_sql}, {column} IS NULL"
