"""Jobs that partition, cluster and compact a fact table, then measure the written output."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.operators.file_layout import build_clustering_report, count_rows_per_file
from loadbay.operators.keys import join_on_keys, filter_by_keys
from loadbay.operators.layout import NO_SPLIT_BYTES, Layout
from loadbay.operators.totals import money_sum
from loadbay.plans.compaction import compact_table
from loadbay.queries.extract import (
    SALE_DATE_LAYOUT,
    SALE_DATE_KEY,
    STORE_SALES,
    create_sales_table,
    create_file_table,
    read_input,
    aggregate_sales_totals,
)
from loadbay.queries.sql_parts import SALES_TOTALS_SQL
from loadbay.sinks import FileTable
from loadbay.storage import new_work_path


def _file_stats_by_date(table: FileTable) -> DataFrame:
    """Compute ``n_rows``, ``net_paid``, ``n_files`` and ``max_file_rows`` per date key."""
    return (
        count_rows_per_file(
            table.read(), SALE_DATE_KEY, money_sum("ss_net_paid").alias("net_paid")
        )
        .groupBy(SALE_DATE_KEY)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("net_paid").alias("net_paid"),
            F.count("*").alias("n_files"),
            F.max("n_rows").alias("max_file_rows"),
        )
    )


def cluster_by_date_key(
    spark: SparkSession, extract: str, task_bytes: int | None = None
) -> DataFrame:
    """Write an unpartitioned sales table, clustered by date and sorted within files. Return the clustering report.

    Each date is written to a single file unless it exceeds the optional ``task_bytes`` limit.
    """
    layout = Layout(
        cluster_by=(SALE_DATE_KEY,), task_bytes=task_bytes or NO_SPLIT_BYTES
    )
    table = create_file_table(
        read_input(spark, extract, "store_sales"), "store_sales", layout
    )
    return build_clustering_report(table.read(), SALE_DATE_KEY)


CLUSTERED_DATES_SQL = """
    SELECT ss_sold_date_sk, count(*) AS n_rows, 1::BIGINT AS n_files, 0::BIGINT AS n_out_of_order
    FROM store_sales GROUP BY ss_sold_date_sk"""


def split_hot_partitions(
    spark: SparkSession, extract: str, max_file_rows: int | None = None
) -> DataFrame:
    """Split skewed date partitions across multiple files. Return totals and file statistics per date key.

    Small partitions keep a single file. Files are capped at ``max_file_rows`` rows, by default 1/30 of the table.
    """
    sales_df = read_input(spark, extract, "store_sales")
    if max_file_rows is None:
        max_file_rows = max(math.ceil(sales_df.count() / 30), 1)
    return _file_stats_by_date(
        create_file_table(
            sales_df,
            "store_sales",
            Layout((SALE_DATE_KEY,), max_file_rows=max_file_rows),
        )
    )


def compact_small_files(
    spark: SparkSession,
    extract: str,
    small_file_bytes: int | None = None,
    task_bytes: int | None = None,
) -> DataFrame:
    """Append each batch as separate files, then compact. Return totals and before/after file counts per date.

    Each partition ends up as one file, unless ``small_file_bytes`` excludes larger files or ``task_bytes`` splits it.
    """
    updates_df = read_input(spark, extract, "store_sales_updates").drop(
        "change_seq", "changed_at"
    )
    table = FileTable(
        spark, new_work_path(spark, "store_sales"), STORE_SALES.schema, SALE_DATE_LAYOUT
    )
    table.append_by_delivery(updates_df, "batch_no")
    file_stats_df = compact_table(table, small_file_bytes, task_bytes or NO_SPLIT_BYTES)
    before_df = file_stats_df.selectExpr(SALE_DATE_KEY, "n_files AS n_files_before")
    return join_on_keys(
        _file_stats_by_date(table), before_df, [SALE_DATE_KEY], "left"
    ).selectExpr(
        SALE_DATE_KEY,
        "n_rows",
        "net_paid",
        "n_files_before",
        "n_files AS n_files_after",
    )


def relayout_by_month(spark: SparkSession, extract: str) -> DataFrame:
    """Write store sales partitioned by month and sorted by date within files. Return totals per month.

    Rows with a null or unmatched date key are kept in the null partition.
    """
    months_df = read_input(spark, extract, "date_dim").selectExpr(
        f"d_date_sk AS {SALE_DATE_KEY}", "d_year", "d_moy"
    )
    sales_df = read_input(spark, extract, "store_sales").join(
        months_df, SALE_DATE_KEY, "left"
    )
    table = create_file_table(
        sales_df,
        "store_sales",
        Layout(partition_by=("d_year", "d_moy"), sort_by=(SALE_DATE_KEY,)),
    )
    return (
        table.read()
        .groupBy("d_year", "d_moy")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(SALE_DATE_KEY).alias("n_date_keys"),
            money_sum("ss_net_paid").alias("net_paid"),
        )
    )


SALES_BY_MONTH_SQL = """
    SELECT d_year, d_moy, count(*) AS n_rows, count(DISTINCT ss_sold_date_sk) AS n_date_keys,
           sum(ss_net_paid) AS net_paid
    FROM store_sales LEFT JOIN date_dim ON d_date_sk = ss_sold_date_sk GROUP BY ALL"""


def pruned_sales_report(spark: SparkSession, extract: str) -> DataFrame:
    """Report January 1998 weekend sales by day and category, using partition pruning on the fact table."""
    weekends_df = read_input(spark, extract, "date_dim").filter(
        "d_year = 1998 AND d_moy = 1 AND d_day_name IN ('Saturday', 'Sunday')"
    )
    return sales_by_day_and_category(
        create_sales_table(spark, extract).read(),
        weekends_df,
        read_input(spark, extract, "item"),
    )


def sales_by_day_and_category(
    sales_df: DataFrame, dates_df: DataFrame, item_df: DataFrame
) -> DataFrame:
    """Aggregate sales on the given dates by day and category. Unmatched items get a null category.

    Sales are pre-aggregated by day and item before the item join, so a hot item key contributes one row per day.
    """
    dates_df = dates_df.selectExpr(f"d_date_sk AS {SALE_DATE_KEY}", "d_date")
    return (
        aggregate_sales_totals(
            filter_by_keys(sales_df, dates_df.select(SALE_DATE_KEY)),
            SALE_DATE_KEY,
            "ss_item_sk",
        )
        .join(dates_df, SALE_DATE_KEY)
        .join(item_df, F.col("ss_item_sk") == F.col("i_item_sk"), "left")
        .groupBy("d_date", "i_category")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("net_paid").alias("net_paid"))
    )


WEEKEND_SALES_SQL = f"""
    SELECT d_date, i_category, {SALES_TOTALS_SQL}
    FROM store_sales JOIN date_dim ON d_date_sk = ss_sold_date_sk LEFT JOIN item ON i_item_sk = ss_item_sk
    WHERE d_year = 1998 AND d_moy = 1 AND d_day_name IN ('Saturday', 'Sunday') GROUP BY ALL"""
