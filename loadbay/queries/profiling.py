"""Read-only data quality checks and profiling jobs for fact tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from loadbay.operators.integrity import reconcile
from loadbay.operators.sketches import (
    estimate_distinct_counts,
    find_hot_keys,
    estimate_range_bounds,
)
from loadbay.operators.statistics import compute_exact_column_statistics
from loadbay.operators.totals import union_with_table_name
from loadbay.plans.check import find_duplicates, find_orphans
from loadbay.queries.extract import (
    RAW_BASE_TABLES,
    SALE_DATE_KEY,
    TYPED_TABLES,
    read_latest_sales_updates,
    read_input,
)
from loadbay.queries.sql_parts import LATEST_SALES_SQL, union_all_sql

_FACTS = TYPED_TABLES.select(["store_sales", "inventory"])


def _read_inputs(
    spark: SparkSession, extract: str, table_names: Iterable[str]
) -> dict[str, DataFrame]:
    return {name: read_input(spark, extract, name) for name in table_names}


def reconcile_partitions(spark: SparkSession, extract: str) -> DataFrame:
    """Reconcile store sales with the latest updates, row by row, to find date partitions that need reloading."""
    return reconcile(
        read_latest_sales_updates(spark, extract),
        read_input(spark, extract, "store_sales"),
        SALE_DATE_KEY,
    )


UNMATCHED_ROWS_BY_DATE_SQL = f"""
    WITH source AS {LATEST_SALES_SQL},
    sides AS (
        SELECT ss_sold_date_sk, 'source' AS side FROM source
        UNION ALL SELECT ss_sold_date_sk, 'target' FROM store_sales
        UNION ALL SELECT ss_sold_date_sk, 'only_source' FROM (FROM source EXCEPT ALL FROM store_sales)
        UNION ALL SELECT ss_sold_date_sk, 'only_target' FROM (FROM store_sales EXCEPT ALL FROM source))
    SELECT ss_sold_date_sk,
           count(*) FILTER (side = 'source') AS n_source, count(*) FILTER (side = 'target') AS n_target,
           count(*) FILTER (side = 'only_source') AS n_only_source,
           count(*) FILTER (side = 'only_target') AS n_only_target,
           CASE WHEN n_target = 0 THEN 'source_only' WHEN n_source = 0 THEN 'target_only'
                WHEN n_only_source + n_only_target = 0 THEN 'match' ELSE 'differs' END AS status
    FROM sides GROUP BY ss_sold_date_sk"""


def duplicate_key_check(spark: SparkSession, extract: str) -> DataFrame:
    """Find duplicate keys in the fact tables. A key with more than one version has conflicting rows."""
    return find_duplicates(_FACTS, _read_inputs(spark, extract, _FACTS.names))


DUPLICATE_KEYS_SQL = union_all_sql(
    f"""SELECT '{fact.name}' AS table_name, concat_ws('|', {", ".join(fact.key)}) AS key_text,
               count(*) AS n_rows, count(DISTINCT fact) AS n_versions
        FROM {fact.name} AS fact GROUP BY key_text HAVING n_rows > 1"""
    for fact in _FACTS
)


def orphan_key_check(spark: SparkSession, extract: str) -> DataFrame:
    """Find date, item and warehouse foreign keys missing from their dimensions, and count the affected fact rows."""
    return find_orphans(TYPED_TABLES, _read_inputs(spark, extract, TYPED_TABLES.names))


ORPHAN_KEYS_SQL = union_all_sql(
    f"""SELECT '{fact.name}' AS table_name, '{column}' AS column_name, {column} AS missing_key, count(*) AS n_rows
        FROM {fact.name} ANTI JOIN {dimension} ON {column} = {TYPED_TABLES[dimension].key[0]}
        WHERE {column} IS NOT NULL GROUP BY {column}"""
    for fact in _FACTS
    for column, dimension in fact.references.items()
)


def column_statistics(spark: SparkSession, extract: str) -> DataFrame:
    """Compute exact column statistics for both fact tables, as a baseline for validating later conversions."""
    return union_with_table_name(
        {
            fact: compute_exact_column_statistics(read_input(spark, extract, fact))
            for fact in _FACTS.names
        }
    )


COLUMN_STATISTICS_SQL = union_all_sql(
    f"""SELECT '{fact}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
               count(*) - count({column}) AS n_nulls, count(DISTINCT {column}) AS n_distinct,
               min({column})::DECIMAL(38,2) AS min_value, max({column})::DECIMAL(38,2) AS max_value,
               sum({column})::DECIMAL(38,2) AS total
        FROM {fact}"""
    for fact in _FACTS.names
    for column in RAW_BASE_TABLES[fact].schema.names
)


def approx_distinct_profile(spark: SparkSession, extract: str) -> DataFrame:
    """Estimate distinct item, customer and ticket counts per date key (``scope`` 'date') and overall ('all')."""
    sales_df = read_input(spark, extract, "store_sales")
    profile_df = estimate_distinct_counts(
        sales_df, SALE_DATE_KEY, ["ss_item_sk", "ss_customer_sk", "ss_ticket_number"]
    )
    return profile_df.selectExpr(
        "IF(whole_table, 'all', 'date') AS scope", *profile_df.columns[1:]
    )


def approx_range_bounds(spark: SparkSession, extract: str) -> DataFrame:
    """Estimate the date, item and ticket bounds that split store sales into 16 even ranges, for export planning."""
    return estimate_range_bounds(
        read_input(spark, extract, "store_sales"),
        [SALE_DATE_KEY, "ss_item_sk", "ss_ticket_number"],
        16,
    )


def approx_hot_keys(spark: SparkSession, extract: str) -> DataFrame:
    """Find date, item, customer and store keys in at least 2% of sales rows, which would skew partitions or files."""
    columns = [SALE_DATE_KEY, "ss_item_sk", "ss_customer_sk", "ss_store_sk"]
    return find_hot_keys(
        read_input(spark, extract, "store_sales"), columns, min_share=0.02
    )
