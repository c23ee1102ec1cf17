"""Transform staging records from the refresh set into fact rows.

Staging records use business keys and date strings, which are resolved to surrogate keys by exact string
match. The input is a line archive with a ``batch_no``. When several records share a key, the most recently
delivered one takes precedence.

Lookups deliberately have no broadcast hints. Spark broadcasts those that are small enough, and otherwise
splits the skewed join partitions caused by a best-selling item or a very large purchase.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.operators.versions import get_latest_rows
from loadbay.sources.lines import parse_table_records
from loadbay.tables import BASE_TABLES, REFRESH_TABLES

DELIVERY_ORDER = ("batch_no", "file_name", "line_no")
INVENTORY_KEY = BASE_TABLES["inventory"].key
SALE_KEY = BASE_TABLES["store_sales"].key


def parse_staged_records(lines_df: DataFrame, table_name: str) -> DataFrame:
    """Parse a refresh table's lines into typed records, keeping the delivery order columns."""
    return parse_table_records(
        lines_df, REFRESH_TABLES[table_name], keep=DELIVERY_ORDER
    )


def resolve_inventory_keys(
    inventory_df: DataFrame,
    date_dim: DataFrame,
    item_dim: DataFrame,
    warehouse_dim: DataFrame,
) -> DataFrame:
    """Add the three surrogate keys to each ``s_inventory`` record, with a ``reject_reason`` if a lookup fails."""
    warehouse_keys_df = warehouse_dim.selectExpr(
        "w_warehouse_id AS invn_warehouse_id", "w_warehouse_sk AS inv_warehouse_sk"
    )
    reject_reason = (
        F.when(F.col("inv_date_sk").isNull(), "unknown_date")
        .when(F.col("inv_item_sk").isNull(), "unknown_item")
        .when(F.col("inv_warehouse_sk").isNull(), "unknown_warehouse")
    )
    return (
        inventory_df.join(
            _get_date_keys(date_dim).toDF("invn_date", "inv_date_sk"),
            "invn_date",
            "left",
        )
        .join(warehouse_keys_df, "invn_warehouse_id", "left")
        .join(
            _get_current_item_keys(item_dim).toDF("invn_item_id", "inv_item_sk"),
            "invn_item_id",
            "left",
        )
        .select(
            *inventory_df.columns, *INVENTORY_KEY, reject_reason.alias("reject_reason")
        )
    )


def convert_purchases_to_sales(
    purchases_df: DataFrame,
    line_items_df: DataFrame,
    date_dim: DataFrame,
    item_dim: DataFrame,
) -> DataFrame:
    """Build one store sale per line item with a matching purchase and item. Unmatched dates get a null date key."""
    latest_purchases_df = _get_latest_records(
        purchases_df, ["purc_purchase_id"], ["purc_purchase_date", "purc_purchase_time"]
    )
    latest_line_items_df = _get_latest_records(
        line_items_df,
        ["plin_purchase_id", "plin_line_number"],
        ["plin_item_id", "plin_quantity", "plin_sale_price", "plin_coupon_amt"],
    )
    dated_purchases_df = latest_purchases_df.join(
        _get_date_keys(date_dim),
        F.col("purc_purchase_date") == F.col("date_text"),
        "left",
    )
    return (
        latest_line_items_df.join(
            dated_purchases_df, F.col("plin_purchase_id") == F.col("purc_purchase_id")
        )
        .join(
            _get_current_item_keys(item_dim),
            F.col("plin_item_id") == F.col("i_item_id"),
        )
        .selectExpr(
            "d_date_sk AS ss_sold_date_sk",
            "CAST(purc_purchase_time AS bigint) AS ss_sold_time_sk",
            "i_item_sk AS ss_item_sk",
            "plin_purchase_id AS ss_ticket_number",
            "plin_quantity AS ss_quantity",
            "plin_sale_price AS ss_sales_price",
            "try_cast(plin_quantity * plin_sale_price AS decimal(7,2)) AS ss_ext_sales_price",
            "plin_coupon_amt AS ss_coupon_amt",
        )
    )


def _get_latest_records(
    df: DataFrame, key_columns: list[str], value_columns: list[str]
) -> DataFrame:
    return get_latest_rows(
        df.select(*key_columns, *value_columns, *DELIVERY_ORDER),
        key_columns,
        DELIVERY_ORDER,
    ).dropna(subset=key_columns)


def _get_date_keys(date_dim: DataFrame) -> DataFrame:
    return date_dim.selectExpr("CAST(d_date AS string) AS date_text", "d_date_sk")


def _get_current_item_keys(item_dim: DataFrame) -> DataFrame:
    """Return the keys of each item's latest revision, which is the one with the highest surrogate key."""
    return get_latest_rows(
        item_dim.select("i_item_id", "i_item_sk"), ["i_item_id"], ["i_item_sk"]
    )
