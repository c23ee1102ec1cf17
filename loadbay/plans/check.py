"""Validate loaded tables against their declared primary and foreign keys, which are not enforced on load."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.errors import InvalidRequestError
from loadbay.frames import create_local_dataframe, quoted
from loadbay.operators.integrity import find_duplicate_keys, find_orphan_keys
from loadbay.operators.totals import union_with_table_name
from loadbay.session import run_concurrently
from loadbay.tables import TableSet

_DUPLICATES_SCHEMA = (
    "table_name string, key_text string, n_rows bigint, n_versions bigint"
)
_ORPHANS_SCHEMA = (
    "table_name string, column_name string, missing_key bigint, n_rows bigint"
)


def find_duplicates(tables: TableSet, loaded_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the duplicate keys in each loaded table as ``key_text``, with ``n_rows`` and ``n_versions``.

    One version means the rows are exact duplicates; more than one means they conflict.
    """

    def find_table_duplicates(name: str) -> DataFrame:
        key_columns = tables[name].key
        key_values = F.array(
            *[F.col(quoted(column)).cast("string") for column in key_columns]
        )
        key_text = F.array_join(key_values, "|", null_replacement="").alias("key_text")
        return find_duplicate_keys(loaded_dfs[name], key_columns).select(
            key_text, "n_rows", "n_versions"
        )

    return _run_table_checks(
        loaded_dfs,
        [name for name in loaded_dfs if tables[name].key],
        find_table_duplicates,
        _DUPLICATES_SCHEMA,
    )


def find_orphans(tables: TableSet, loaded_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return foreign key values with no matching dimension row, as ``column_name``, ``missing_key`` and ``n_rows``.

    References to tables that are not in ``loaded_dfs`` are not checked.
    """

    def get_dimension_keys(dimension: str) -> DataFrame:
        if len(tables[dimension].key) != 1:
            raise InvalidRequestError(
                f"table {dimension} needs a key of one column to be referred to"
            )
        return loaded_dfs[dimension].select(*map(quoted, tables[dimension].key))

    def find_table_orphans(name: str) -> DataFrame:
        foreign_keys = tables[name].references.items()
        return find_orphan_keys(
            loaded_dfs[name],
            {
                column: get_dimension_keys(dimension)
                for column, dimension in foreign_keys
                if dimension in loaded_dfs
            },
        )

    referencing_tables = [
        name
        for name in loaded_dfs
        if loaded_dfs.keys() & tables[name].references.values()
    ]
    return _run_table_checks(
        loaded_dfs, referencing_tables, find_table_orphans, _ORPHANS_SCHEMA
    )


def _run_table_checks(
    loaded_dfs: Mapping[str, DataFrame],
    table_names: Sequence[str],
    check: Callable[[str], DataFrame],
    result_schema: str,
) -> DataFrame:
    """Run ``check`` on the named tables concurrently and union the results into one DataFrame with ``result_schema``."""
    spark = next(iter(loaded_dfs.values())).sparkSession
    if not table_names:
        return create_local_dataframe(spark, [], result_schema)
    return union_with_table_name(
        dict(zip(table_names, run_concurrently(spark, check, table_names), strict=True))
    )
