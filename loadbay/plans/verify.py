"""Verify that a load did not lose or alter any data before its input is retired."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadbay.operators.integrity import compare_fingerprints
from loadbay.operators.totals import union_with_table_name
from loadbay.plans.request import LoadRequest
from loadbay.session import run_concurrently
from loadbay.tables import TableSpec


def verify_load(spark: SparkSession, request: LoadRequest) -> DataFrame:
    """Reconcile each target of a request with its input, which is reread with the same options.

    Returns one row per ``table_name`` and ``partition``, with ``n_source``, ``n_target`` and a ``matches``
    flag. A target that also contains other batches does not match.
    """

    def reconcile_table(table: TableSpec) -> DataFrame:
        source_df = request.read(spark, table)
        return compare_fingerprints(
            source_df,
            request.target(spark, table, source_df.schema).read(),
            table.partition_key,
        )

    tables = request.chosen_tables
    return union_with_table_name(
        dict(
            zip(
                tables.names,
                run_concurrently(spark, reconcile_table, tables),
                strict=True,
            )
        )
    )
