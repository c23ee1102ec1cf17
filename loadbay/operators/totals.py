"""Control totals: exact aggregates for detecting values lost or altered during a conversion.

Totals are independent of row order and file layout. Sums over a large table overflow 64 bits, and wide
decimals are slow, so each task computes partial sums in native integers and only those sums are widened.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from loadbay.frames import prepend_literal_columns, quoted, to_sql_literal, union_all

_PARTITION_ID_SQL = "spark_partition_id()"
_FILE_ID_SQL = "xxhash64(_metadata.file_path)"


def is_exact_number(field: StructField) -> bool:
    return isinstance(field.dataType, (IntegralType, DecimalType))


def get_total_type(schema: StructType) -> str:
    """Return the decimal type for sums of the schema's integers and decimals. The scale is at least 2, as for money."""
    scales = [
        field.dataType.scale
        for field in schema
        if isinstance(field.dataType, DecimalType)
    ]
    return f"decimal(38,{max([2, *scales])})"


def compute_control_totals(
    df: DataFrame, group_by: Sequence[str] = (), schema: StructType | None = None
) -> DataFrame:
    """Compute ``n_rows``, ``n_nulls``, ``total`` of all integers and decimals, and ``n_chars`` of all strings, per group.

    If ``schema`` is given, only its columns are included.
    """
    key_exprs = {key: quoted(key) for key in group_by}
    return _merge_partial_totals(
        _compute_partial_totals(df, schema or df.schema, key_exprs, _PARTITION_ID_SQL),
        list(key_exprs),
    )


def compute_table_totals(
    tables: Mapping[str, DataFrame],
    date_keys: Mapping[str, str | None] | None = None,
    count_files: bool = False,
) -> DataFrame:
    """Compute control totals for several tables in one job, per ``table_name`` and, if keys are given, ``date_key``.

    ``count_files`` adds ``n_files`` and requires tables read directly from a file scan. Empty tables produce no rows.
    """

    def compute_table_partials(name: str, df: DataFrame) -> DataFrame:
        date_key = (date_keys or {}).get(name)
        key_exprs = {
            "table_name": to_sql_literal(name),
            "date_key": f"bigint({quoted(date_key) if date_key else 'NULL'})",
        }
        return _compute_partial_totals(
            df, df.schema, key_exprs, _FILE_ID_SQL if count_files else _PARTITION_ID_SQL
        )

    partial_totals_df = union_all(
        compute_table_partials(name, df) for name, df in tables.items()
    )
    group_by = ["table_name"] if date_keys is None else ["table_name", "date_key"]
    return _merge_partial_totals(
        partial_totals_df, group_by, *(["count(*) AS n_files"] if count_files else [])
    )


def compute_column_totals(df: DataFrame) -> DataFrame:
    """Return ``column_name``, ``position``, ``data_type``, ``n_rows``, ``n_filled`` and ``total`` for each column.

    The total is the sum for integers and decimals, the code point count for strings, and 0 for other types.
    An empty table produces no rows.
    """
    total_type = get_total_type(df.schema)
    column_structs_sql = ", ".join(
        f"named_struct('column_name', {to_sql_literal(field.name)}, 'position', {position}, "
        f"'data_type', {to_sql_literal(field.dataType.simpleString())}, "
        f"'n_filled', count({quoted(field.name)}), 'total', CAST({_partial_sum_sql(field)} AS {total_type}))"
        for position, field in enumerate(df.schema, start=1)
    )
    return (
        df.groupBy(F.expr(_PARTITION_ID_SQL))
        .agg(
            F.count("*").alias("n_rows"),
            F.expr(f"array({column_structs_sql}) AS columns"),
        )
        .select("n_rows", F.inline("columns"))
        .groupBy("column_name", "position", "data_type")
        .agg(*[F.sum(name).alias(name) for name in ("n_rows", "n_filled", "total")])
    )


def money_sum(column: str) -> Column:
    """Return the exact sum of a money column, or null if it has no values. Cannot overflow at realistic row counts."""
    return F.sum(F.col(column).cast("decimal(18,2)")).cast("decimal(38,2)")


def union_with_table_name(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-table results that share a schema, adding ``table_name`` as the first column."""
    return union_all(
        prepend_literal_columns(result_df, table_name=name)
        for name, result_df in tables.items()
    )


def _compute_partial_totals(
    df: DataFrame, schema: StructType, key_exprs: Mapping[str, str], part_id_sql: str
) -> DataFrame:
    """Compute control totals per grouping key and per partition or file, as identified by ``part_id_sql``.

    ``key_exprs`` maps grouping column names to SQL expressions.
    """
    non_null_count_sql = " + ".join(f"count({quoted(field.name)})" for field in schema)
    total_sql = " + ".join(
        _partial_sum_sql(field) for field in schema if is_exact_number(field)
    )
    char_count_sql = " + ".join(
        _partial_sum_sql(field)
        for field in schema
        if isinstance(field.dataType, StringType)
    )
    group_exprs = [
        F.expr(f"{sql} AS {quoted(name)}")
        for name, sql in {**key_exprs, "_part": part_id_sql}.items()
    ]
    return df.groupBy(*group_exprs).agg(
        F.expr("count(*) AS n_rows"),
        F.expr(f"count(*) * {len(schema)} - ({non_null_count_sql}) AS n_nulls"),
        F.expr(f"CAST({total_sql or 0} AS {get_total_type(schema)}) AS total"),
        F.expr(f"bigint({char_count_sql or 0}) AS n_chars"),
    )


def _partial_sum_sql(field: StructField) -> str:
    """Build SQL for a column's total over up to two billion rows. A 64-bit column is summed as two 32-bit halves."""
    column = quoted(field.name)
    if isinstance(field.dataType, LongType):
        high_sum_sql = f"sum(shiftright({column}, 32))"
        low_sum_sql = f"sum({column} & {2**32 - 1})"
        return f"coalesce({high_sum_sql} * {2**32}BD + {low_sum_sql}, 0)"
    if is_exact_number(field):
        return f"coalesce(sum({column}), 0)"
    return (
        f"coalesce(sum(length({column})), 0)"
        if isinstance(field.dataType, StringType)
        else "0"
    )


def _merge_partial_totals(
    partial_totals_df: DataFrame, group_by: Sequence[str], *extra_exprs: str
) -> DataFrame:
    sum_exprs = [
        f"coalesce(sum({name}), 0) AS {name}"
        for name in ("n_rows", "n_nulls", "total", "n_chars")
    ]
    return partial_totals_df.groupBy(*map(quoted, group_by)).agg(
        *map(F.expr, [*sum_exprs, *extra_exprs])
    )
