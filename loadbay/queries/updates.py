"""Jobs that apply incremental updates to loaded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.operators.keys import join_on_keys, filter_by_keys
from loadbay.operators.refresh import SALE_KEY
from loadbay.operators.totals import compute_control_totals, union_with_table_name
from loadbay.plans.incremental import FileLedger, load_new_files
from loadbay.plans.merge import merge_rows
from loadbay.plans.refresh import append_purchases, refresh_inventory
from loadbay.plans.reload import reload_partitions
from loadbay.plans.removal import delete_date_ranges, remove_doubled_rows
from loadbay.queries.extract import (
    INVENTORY_DATE_LAYOUT,
    RAW_DELETE_TABLES,
    RAW_REFRESH_TABLES,
    SALE_DATE_KEY,
    read_latest_sales_updates,
    create_sales_table,
    create_file_table,
    raw_folders,
    read_input,
    aggregate_sales_totals,
)
from loadbay.queries.sql_parts import (
    LATEST_SALES_SQL,
    IS_RECORD_SQL,
    SALES_TOTALS_SQL,
    table_totals_sql,
    typed_sql,
    union_all_sql,
)
from loadbay.sinks import FileTable
from loadbay.sources import read_delimited
from loadbay.storage import join_path, materialize, shared_scratch, new_work_path
from loadbay.tables import BASE_TABLES

_DELETE_TABLES = {"store_sales": "delete", "inventory": "inventory_delete"}
_FIRST_RUN_AT = "1998-02-10 12:00:00"
_ORDER_BY_LATEST_SQL = "ORDER BY batch_no DESC, file_name DESC, line_no DESC"
_CURRENT_ITEMS_SQL = (
    "(SELECT i_item_id, max(i_item_sk) AS i_item_sk FROM item GROUP BY i_item_id)"
)


def _staged_sql(table_name: str) -> str:
    return typed_sql(
        RAW_REFRESH_TABLES[table_name],
        "raw_refresh_lines",
        keep="batch_no, file_name, line_no,",
    )


def overwrite_delivered_partitions(spark: SparkSession, extract_path: str) -> DataFrame:
    """Overwrite only the date partitions in the updates. Returns totals per date key with a ``delivered`` flag."""
    target = create_sales_table(spark, extract_path)
    updates = read_latest_sales_updates(spark, extract_path)
    target.overwrite_partitions(updates)
    updated_dates = updates.selectExpr(SALE_DATE_KEY, "true AS delivered").distinct()
    return join_on_keys(
        aggregate_sales_totals(target.read(), SALE_DATE_KEY),
        updated_dates,
        [SALE_DATE_KEY],
        "left",
    ).selectExpr(
        SALE_DATE_KEY, "delivered IS NOT NULL AS delivered", "n_rows", "net_paid"
    )


RELOADED_DATES_SQL = f"""
    SELECT ss_sold_date_sk, true AS delivered, {SALES_TOTALS_SQL} FROM {LATEST_SALES_SQL} GROUP BY ss_sold_date_sk
    UNION ALL
    SELECT ss_sold_date_sk, false, {SALES_TOTALS_SQL}
    FROM store_sales AS s ANTI JOIN {LATEST_SALES_SQL} AS d ON s.ss_sold_date_sk IS NOT DISTINCT FROM d.ss_sold_date_sk
    GROUP BY ss_sold_date_sk"""


def reload_changed_dates(spark: SparkSession, extract_path: str) -> DataFrame:
    """Reload the restated date partitions, skipping unchanged ones. Returns their totals with a ``rewritten`` flag."""
    target = create_sales_table(spark, extract_path)
    with shared_scratch(spark, "delivery") as scratch_path:
        reload_status = reload_partitions(
            target,
            materialize(
                read_latest_sales_updates(spark, extract_path),
                join_path(scratch_path, "sales"),
            ),
        )
    totals = aggregate_sales_totals(
        filter_by_keys(target.read(), reload_status.select(SALE_DATE_KEY)),
        SALE_DATE_KEY,
    )
    return join_on_keys(reload_status, totals, [SALE_DATE_KEY])


CHANGED_DATES_SQL = f"""
    WITH delivery AS {LATEST_SALES_SQL},
    unpaired AS ((FROM delivery EXCEPT ALL FROM store_sales) UNION ALL (FROM store_sales EXCEPT ALL FROM delivery))
    SELECT ss_sold_date_sk,
           EXISTS (FROM unpaired WHERE ss_sold_date_sk IS NOT DISTINCT FROM dates.ss_sold_date_sk) AS rewritten,
           n_rows, net_paid
    FROM (SELECT ss_sold_date_sk, {SALES_TOTALS_SQL} FROM delivery GROUP BY ALL) AS dates"""


def merge_sales_updates(spark: SparkSession, extract_path: str) -> DataFrame:
    """Upsert late and corrected sales, some of which change date partition, and return the updated fact table."""
    target = create_sales_table(spark, extract_path)
    merge_rows(
        target,
        read_input(spark, extract_path, "store_sales_updates"),
        SALE_KEY,
        ["change_seq"],
    )
    return target.read()


MERGED_SALES_SQL = f"""
    SELECT * FROM store_sales ANTI JOIN store_sales_updates USING (ss_ticket_number, ss_item_sk)
    UNION ALL SELECT * FROM {LATEST_SALES_SQL}"""


def refresh_inventory_upsert(spark: SparkSession, extract_path: str) -> DataFrame:
    """Upsert the refresh set's stock counts into the inventory table and return the updated table."""
    inventory = create_file_table(
        read_input(spark, extract_path, "inventory"), "inventory", INVENTORY_DATE_LAYOUT
    )
    refresh_inventory(
        inventory,
        read_input(spark, extract_path, "raw_refresh_lines"),
        date_dim=read_input(spark, extract_path, "date_dim"),
        item=read_input(spark, extract_path, "item"),
        warehouse=read_input(spark, extract_path, "warehouse_dim"),
        rejects_location=new_work_path(spark, "rejected_counts"),
    )
    return inventory.read()


REFRESHED_INVENTORY_SQL = f"""
    WITH counts AS (
        SELECT d_date_sk AS inv_date_sk, i_item_sk AS inv_item_sk, w_warehouse_sk AS inv_warehouse_sk, invn_qty_on_hand
        FROM {_staged_sql("s_inventory")}
        JOIN date_dim ON strftime(d_date, '%Y-%m-%d') = invn_date
        JOIN {_CURRENT_ITEMS_SQL} ON i_item_id = invn_item_id
        JOIN warehouse_dim ON w_warehouse_id = invn_warehouse_id
        QUALIFY row_number() OVER (PARTITION BY d_date_sk, i_item_sk, w_warehouse_sk {_ORDER_BY_LATEST_SQL}) = 1)
    SELECT * FROM inventory ANTI JOIN counts USING (inv_date_sk, inv_item_sk, inv_warehouse_sk)
    UNION ALL SELECT * FROM counts"""


def refresh_purchases_append(spark: SparkSession, extract_path: str) -> DataFrame:
    """Convert the refresh set's purchases to store sales, append them to the fact table and return the new rows."""
    return append_purchases(
        create_sales_table(spark, extract_path),
        read_input(spark, extract_path, "raw_refresh_lines"),
        date_dim=read_input(spark, extract_path, "date_dim"),
        item=read_input(spark, extract_path, "item"),
        run_location=new_work_path(spark, "purchase_run"),
    )


NEW_PURCHASE_SALES_SQL = f"""
    WITH purchases AS (
        SELECT * FROM {_staged_sql("s_purchase")}
        QUALIFY row_number() OVER (PARTITION BY purc_purchase_id {_ORDER_BY_LATEST_SQL}) = 1),
    line_items AS (
        SELECT * FROM {_staged_sql("s_purchase_lineitem")} WHERE plin_line_number IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY plin_purchase_id, plin_line_number {_ORDER_BY_LATEST_SQL}) = 1),
    sales AS (
        SELECT d_date_sk AS ss_sold_date_sk, purc_purchase_time::BIGINT AS ss_sold_time_sk, i_item_sk AS ss_item_sk,
               purc_purchase_id AS ss_ticket_number, plin_quantity AS ss_quantity, plin_sale_price AS ss_sales_price,
               TRY_CAST(plin_quantity * plin_sale_price::DECIMAL(20,2) AS DECIMAL(7,2)) AS ss_ext_sales_price,
               plin_coupon_amt AS ss_coupon_amt
        FROM line_items JOIN purchases ON plin_purchase_id = purc_purchase_id
        JOIN {_CURRENT_ITEMS_SQL} ON i_item_id = plin_item_id
        LEFT JOIN date_dim ON strftime(d_date, '%Y-%m-%d') = purc_purchase_date)
    SELECT * FROM sales ANTI JOIN store_sales USING (ss_ticket_number, ss_item_sk)"""


def incremental_file_load(spark: SparkSession, extract_path: str) -> DataFrame:
    """Run an incremental append three times: once while refresh files are still arriving, and twice afterwards.

    Returns the file ledger, which shows that each file was loaded exactly once.
    """
    lines = read_input(spark, extract_path, "raw_refresh_lines")
    files = lines.groupBy("table_name", "file_name").agg(
        F.max("arrived_at").alias("landed_at")
    )
    output_prefix = new_work_path(spark, "tables")
    ledger_path = new_work_path(spark, "ledger")
    for available_files in (
        files.filter(f"landed_at < TIMESTAMP_NTZ '{_FIRST_RUN_AT}'"),
        files,
        files,
    ):
        load_new_files(
            available_files, lines, RAW_REFRESH_TABLES, output_prefix, ledger_path
        )
    return FileLedger(spark, ledger_path).entries()


FILES_PER_RUN_SQL = f"""
    SELECT table_name, file_name, CASE WHEN max(arrived_at) < '{_FIRST_RUN_AT}' THEN 1 ELSE 2 END AS run_no,
           count(*) FILTER ({IS_RECORD_SQL}) AS n_rows
    FROM raw_refresh_lines WHERE table_name IN {tuple(RAW_REFRESH_TABLES.names)} GROUP BY table_name, file_name"""


def _create_fact_tables(spark: SparkSession, extract_path: str) -> dict[str, FileTable]:
    inventory = create_file_table(
        read_input(spark, extract_path, "inventory"), "inventory", INVENTORY_DATE_LAYOUT
    )
    return {
        "store_sales": create_sales_table(spark, extract_path),
        "inventory": inventory,
    }


def _totals_after(removed_counts: DataFrame, fact: FileTable) -> DataFrame:
    """Return removed row counts and remaining control totals for each ``date_key`` that has or had rows."""
    (partition_key,) = fact.layout.partition_by
    combined = compute_control_totals(fact.read(), [partition_key]).unionByName(
        removed_counts, allowMissingColumns=True
    )
    agg_exprs = [
        F.coalesce(F.max(name), F.lit(0)).alias(name)
        for name in combined.drop(partition_key).columns
    ]
    return combined.groupBy(F.col(partition_key).alias("date_key")).agg(*agg_exprs)


def refresh_delete_ranges(spark: SparkSession, extract_path: str) -> DataFrame:
    """Delete the refresh's date ranges from sales and inventory. Returns deleted counts and remaining totals by date."""
    facts = _create_fact_tables(spark, extract_path)
    totals_by_table = {}
    with raw_folders(spark, extract_path, RAW_DELETE_TABLES) as prefix:
        for fact_name, ranges_name in _DELETE_TABLES.items():
            date_ranges = read_delimited(
                spark,
                join_path(prefix, ranges_name),
                RAW_DELETE_TABLES[ranges_name].schema,
            )
            removed_counts = delete_date_ranges(
                facts[fact_name],
                date_ranges,
                read_input(spark, extract_path, "date_dim"),
            )
            totals_by_table[fact_name] = _totals_after(removed_counts, facts[fact_name])
    return union_with_table_name(totals_by_table).select(
        "table_name", "date_key", "n_deleted", "n_rows", "total"
    )


DATES_AFTER_DELETION_SQL = union_all_sql(
    f"""WITH doomed AS (
            SELECT DISTINCT d_date_sk AS date_key, true AS gone
            FROM date_dim JOIN {typed_sql(RAW_DELETE_TABLES[_DELETE_TABLES[fact.name]], "raw_delete_lines")}
              ON d_date::VARCHAR BETWEEN date1 AND date2
            WHERE TRY_CAST(date1 AS DATE)::VARCHAR = date1 AND TRY_CAST(date2 AS DATE)::VARCHAR = date2)
        SELECT '{fact.name}' AS table_name, date_key, if(gone, n_rows, 0) AS n_deleted,
               if(gone, 0, n_rows) AS n_rows, if(gone, 0, total) AS total
        FROM (SELECT {fact.partition_key} AS date_key, {table_totals_sql(fact)} FROM {fact.name} GROUP BY 1)
        LEFT JOIN doomed USING (date_key)"""
    for fact in BASE_TABLES.select(_DELETE_TABLES)
)


def repair_doubled_rows(spark: SparkSession, extract_path: str) -> DataFrame:
    """Load sales and inventory, deduplicate them in place and return the resulting totals per date."""
    facts = _create_fact_tables(spark, extract_path)
    totals = union_with_table_name(
        {
            name: _totals_after(remove_doubled_rows(fact), fact)
            for name, fact in facts.items()
        }
    )
    return totals.select(
        "table_name", "date_key", "n_removed", "n_rows", "n_nulls", "total"
    )


DEDUPLICATED_TOTALS_BY_DATE_SQL = union_all_sql(
    f"""SELECT '{fact.name}' AS table_name, * EXCLUDE (n_chars) FROM (
            SELECT {fact.partition_key} AS date_key, sum(copies - 1)::BIGINT AS n_removed, {table_totals_sql(fact)}
            FROM (SELECT *, count(*) AS copies FROM {fact.name} GROUP BY ALL) GROUP BY 1)"""
    for fact in BASE_TABLES.select(["store_sales", "inventory"])
)
