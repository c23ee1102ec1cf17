"""Jobs that read raw text files with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadbay.functions.delimited import Dialect
from loadbay.queries.extract import (
    RAW_BASE_TABLES,
    STORE_SALES,
    WEB_ORDER_SCHEMA,
    read_input,
)
from loadbay.queries.sql_parts import (
    IS_RECORD_SQL,
    split_lines_sql,
    typed_sql,
    values_sql,
)
from loadbay.sources import read_delimited, read_json_lines
from loadbay.sources.lines import restore_files, restore_table_folders
from loadbay.storage import join_path, new_work_path
from loadbay.tables import BASE_TABLES


def scan_csv(spark: SparkSession, extract: str) -> DataFrame:
    """Read store sales from headerless, pipe-delimited text. Malformed fields become null; other fields are kept."""
    prefix = new_work_path(spark, "raw")
    restore_table_folders(
        read_input(spark, extract, "raw_base_lines"),
        RAW_BASE_TABLES.select(["store_sales"]),
        prefix,
    )
    return read_delimited(spark, join_path(prefix, "store_sales"), STORE_SALES.schema)


RAW_SALES_SQL = f"SELECT * FROM {typed_sql(STORE_SALES)}"


def scan_csv_dialect(spark: SparkSession, extract: str) -> DataFrame:
    """Read catalog pages from comma-separated files, each with a header row."""
    input_dir = new_work_path(spark, "catalog_page")
    restore_files(
        read_input(spark, extract, "raw_catalog_page_csv"), input_dir, header=True
    )
    dialect = Dialect(delimiter=",", header=True, closed=False)
    return read_delimited(spark, input_dir, BASE_TABLES["catalog_page"].schema, dialect)


CATALOG_PAGES_SQL = f"""
    SELECT {values_sql(BASE_TABLES["catalog_page"])} FROM {split_lines_sql("raw_catalog_page_csv", ",")}
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name)"""


def scan_json_declared(spark: SparkSession, extract: str) -> DataFrame:
    """Read web sales from JSON Lines. The explicit schema keeps decimals exact and reads missing fields as null."""
    input_dir = new_work_path(spark, "web_sales")
    read_input(spark, extract, "raw_web_sales_json").select("line").write.text(
        input_dir
    )
    return read_json_lines(spark, input_dir, StructType.fromDDL(WEB_ORDER_SCHEMA))


def _json_integer_sql(name: str, data_type: str = "BIGINT") -> str:
    return f"CASE WHEN json_type(j, '{name}') LIKE '%BIGINT' THEN TRY_CAST(j ->> '{name}' AS {data_type}) END AS {name}"


def _json_money_sql(name: str) -> str:
    return (
        f"TRY_CAST(TRY_CAST(j ->> '{name}' AS DECIMAL(38,2)) AS DECIMAL(7,2)) AS {name}"
    )


WEB_SALES_SQL = f"""
    SELECT {_json_integer_sql("ws_sold_date_sk")}, {_json_integer_sql("ws_item_sk")},
           {_json_integer_sql("ws_bill_customer_sk")}, {_json_integer_sql("ws_promo_sk")},
           {_json_integer_sql("ws_order_number")}, {_json_integer_sql("ws_quantity", "INTEGER")},
           {_json_money_sql("ws_sales_price")}, {_json_money_sql("ws_net_paid")},
           CASE WHEN json_type(j, 'ws_ship') = 'OBJECT'
                THEN struct_pack(mode := j ->> '$.ws_ship.mode', zip := j ->> '$.ws_ship.zip') END AS ws_ship,
           CASE WHEN json_type(j, 'ws_is_gift') = 'BOOLEAN' THEN (j ->> 'ws_is_gift') = 'true' END AS ws_is_gift,
           CASE WHEN json_type(j, 'ws_coupon_codes') = 'ARRAY' THEN j ->> '$.ws_coupon_codes[*]' END AS ws_coupon_codes,
           j ->> 'ws_gift_note' AS ws_gift_note
    FROM (SELECT CASE WHEN json_valid(line) THEN line END AS j FROM raw_web_sales_json WHERE {IS_RECORD_SQL})"""
