"""Jobs that write updates to an existing fact table with each save mode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadbay.errors import TargetExistsError
from loadbay.frames import prepend_literal_columns, create_local_dataframe, union_all
from loadbay.queries.extract import (
    SALE_DATE_LAYOUT,
    SALE_DATE_KEY,
    read_sales_updates,
    create_sales_table,
    read_input,
    aggregate_sales_totals,
)
from loadbay.queries.sql_parts import SALES_UPDATES_SQL, SALES_TOTALS_SQL
from loadbay.sinks import FileTable, Target
from loadbay.storage import new_work_path


def is_write_rejected(target: Target, rows: DataFrame, **mode: str) -> bool:
    """Attempt a write and return whether it was rejected because the target already exists."""
    try:
        target.write(rows, **mode)
    except TargetExistsError:
        return True
    return False


def mode_overwrite(spark: SparkSession, extract: str) -> DataFrame:
    """Overwrite the whole fact table, including partitions absent from the updates. Return totals per date key."""
    target = create_sales_table(spark, extract)
    target.write(read_sales_updates(spark, extract), "overwrite")
    return aggregate_sales_totals(target.read(), SALE_DATE_KEY)


UPDATES_BY_DATE_SQL = (
    f"SELECT ss_sold_date_sk, {SALES_TOTALS_SQL} FROM store_sales_updates GROUP BY ALL"
)


def mode_append(spark: SparkSession, extract: str) -> DataFrame:
    """Append the updates to the fact table without deduplicating or upserting. Return totals per date key."""
    target = create_sales_table(spark, extract)
    target.write(read_sales_updates(spark, extract), "append")
    return aggregate_sales_totals(target.read(), SALE_DATE_KEY)


SALES_AND_UPDATES_BY_DATE_SQL = f"""
    SELECT ss_sold_date_sk, {SALES_TOTALS_SQL} FROM (FROM store_sales UNION ALL FROM {SALES_UPDATES_SQL}) GROUP BY ALL"""


def mode_ignore(spark: SparkSession, extract: str) -> DataFrame:
    """Write updates in ignore mode, which skips an existing target and populates a new one. Return totals for both."""
    updates_df = read_sales_updates(spark, extract)
    targets = {
        "existing": create_sales_table(spark, extract),
        "fresh": FileTable(
            spark,
            new_work_path(spark, "store_sales"),
            updates_df.schema,
            SALE_DATE_LAYOUT,
        ),
    }
    for target in targets.values():
        target.write(updates_df, "ignore")
    return union_all(
        prepend_literal_columns(
            aggregate_sales_totals(target.read(), SALE_DATE_KEY), target=name
        )
        for name, target in targets.items()
    )


EXISTING_AND_FRESH_BY_DATE_SQL = f"""
    SELECT 'existing' AS target, ss_sold_date_sk, {SALES_TOTALS_SQL} FROM store_sales GROUP BY ALL
    UNION ALL
    SELECT 'fresh', ss_sold_date_sk, {SALES_TOTALS_SQL} FROM store_sales_updates GROUP BY ALL"""


def mode_error_if_exists(spark: SparkSession, extract: str) -> DataFrame:
    """Load a new target, then attempt writes that the default, ``error`` and ``errorifexists`` modes should reject.

    Returns whether each attempt was rejected, and the target's totals after it.
    """
    sales_df = read_input(spark, extract, "store_sales")
    updates_df = read_sales_updates(spark, extract)
    target = FileTable(
        spark, new_work_path(spark, "store_sales"), sales_df.schema, SALE_DATE_LAYOUT
    )
    attempts = [
        (sales_df, {}),
        (updates_df, {}),
        (updates_df, {"mode": "error"}),
        (updates_df, {"mode": "errorifexists"}),
    ]
    results = [
        (
            attempt,
            is_write_rejected(target, df, **write_options),
            *aggregate_sales_totals(target.read()).first(),
        )
        for attempt, (df, write_options) in enumerate(attempts, start=1)
    ]
    return create_local_dataframe(
        spark,
        results,
        "attempt int, refused boolean, n_rows bigint, net_paid decimal(38,2)",
    )


REJECTED_ATTEMPTS_SQL = f"""
    SELECT attempt, attempt > 1 AS refused, n_rows, net_paid
    FROM (SELECT unnest([1, 2, 3, 4]) AS attempt, * FROM (SELECT {SALES_TOTALS_SQL} FROM store_sales))"""
