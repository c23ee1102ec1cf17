"""Shared DuckDB SQL fragments for the jobs' expected results. They reimplement text parsing independently of Spark."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    DoubleType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
)

from loadbay.tables import TableSpec

SALES_UPDATES_SQL = (
    "(SELECT * EXCLUDE (change_seq, batch_no, changed_at) FROM store_sales_updates)"
)
LATEST_VERSIONS_SQL = """(
    SELECT * EXCLUDE (batch_no, changed_at) FROM store_sales_updates
    QUALIFY row_number() OVER (PARTITION BY ss_ticket_number, ss_item_sk ORDER BY change_seq DESC) = 1)"""
LATEST_SALES_SQL = f"(SELECT * EXCLUDE (change_seq) FROM {LATEST_VERSIONS_SQL})"
SALES_TOTALS_SQL = "count(*) AS n_rows, sum(ss_net_paid) AS net_paid"
IS_RECORD_SQL = r"NOT regexp_full_match(line, '[ \t]*')"


def union_all_sql(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def split_lines_sql(relation: str, delimiter: str = "|") -> str:
    """Build a subquery that splits non-blank lines into raw tokens (``pieces``) and unquoted values (``fields``)."""
    return rf"""(
        SELECT *, [nullif(CASE WHEN p LIKE '"%"' THEN replace(p[2:-2], '\"', '"') ELSE p END, '') FOR p IN pieces]
                  AS fields
        FROM (SELECT *, regexp_extract_all(line || '{delimiter}',
                                           '("(?:[^"\\]|\\.)*"|[^{delimiter}]*)[{delimiter}]', 1) AS pieces
              FROM {relation} WHERE {IS_RECORD_SQL}))"""


def records_sql(table: TableSpec, archive: str = "raw_base_lines") -> str:
    return split_lines_sql(
        f"(SELECT * FROM {archive} WHERE table_name = '{table.name}')"
    )


def value_sql(position: int, field: StructField) -> str:
    """Build an expression that casts the field at a 1-based position to its schema type."""
    field_expr = f"fields[{position}]"
    if isinstance(field.dataType, StringType):
        return field_expr
    pattern = (
        "[+-]?[0-9]+"
        if isinstance(field.dataType, IntegralType)
        else r"[+-]?[0-9]+(\.[0-9]+)?"
    )
    if not isinstance(field.dataType, (IntegralType, DoubleType)):
        field_expr = f"TRY_CAST({field_expr} AS DECIMAL(38,2))"
    cast_expr = f"TRY_CAST({field_expr} AS {field.dataType.simpleString()})"
    return f"CASE WHEN regexp_full_match(fields[{position}], '{pattern}') THEN {cast_expr} END"


def values_sql(table: TableSpec) -> str:
    return ", ".join(
        f"{value_sql(position, field)} AS {field.name}"
        for position, field in enumerate(table.schema, 1)
    )


def typed_sql(table: TableSpec, archive: str = "raw_base_lines", keep: str = "") -> str:
    """Build a subquery that parses a raw table like the lenient load does, reading malformed values as null."""
    return f"(SELECT {keep} {values_sql(table)} FROM {records_sql(table, archive)})"


def totals_sql(
    numeric_columns: Iterable[str],
    string_columns: Iterable[str] = (),
    other_columns: Iterable[str] = (),
) -> str:
    """Build the aggregate expressions for the four control totals over the given columns."""
    null_count_expr = " + ".join(
        f"count(*) - count({name})"
        for name in [*numeric_columns, *string_columns, *other_columns]
    )
    total_expr = " + ".join(
        f"coalesce(sum({name}::DECIMAL(38,2)), 0)" for name in numeric_columns
    )
    char_count_expr = " + ".join(
        f"coalesce(sum(length({name})), 0)" for name in string_columns
    )
    return (
        f"count(*) AS n_rows, {null_count_expr} AS n_nulls, ({total_expr or 0})::DECIMAL(38,2) AS total, "
        f"({char_count_expr or 0})::BIGINT AS n_chars"
    )


def table_totals_sql(table: TableSpec) -> str:
    numeric_columns = [
        field.name for field in table.schema if isinstance(field.dataType, NumericType)
    ]
    return totals_sql(
        numeric_columns,
        [name for name in table.schema.names if name not in numeric_columns],
    )
