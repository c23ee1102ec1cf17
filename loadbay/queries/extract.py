"""Table definitions and shared job helpers for the retail extract.

Raw text is stored in line archives: ``raw_base_lines``, ``raw_refresh_lines``, ``raw_delete_lines``,
``raw_catalog_page_csv``, ``raw_web_sales_json`` and ``raw_address_bytes``.

Typed tables are ``store_sales``, its incremental batches in
``store_sales_updates``, ``inventory``, ``item``, ``date_dim``, ``warehouse_dim``, ``events``, ``embeddings``
and ``load_reports``.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.operators.layout import Layout
from loadbay.operators.refresh import INVENTORY_KEY, SALE_KEY
from loadbay.operators.totals import money_sum
from loadbay.operators.versions import get_latest_rows
from loadbay.plans.load import load_dataset
from loadbay.plans.report import LoadReport
from loadbay.plans.request import LoadRequest
from loadbay.sinks import FileTable
from loadbay.sources.lines import restore_table_folders
from loadbay.storage import join_path, shared_scratch, new_work_path
from loadbay.tables import BASE_TABLES, REFRESH_TABLES, TableSet, TableSpec

RAW_BASE_TABLES = BASE_TABLES.select(
    [
        "store_sales",
        "catalog_returns",
        "inventory",
        "customer_address",
        "income_band",
        "reason",
    ]
)
RAW_REFRESH_TABLES = REFRESH_TABLES.select(
    ["s_purchase_lineitem", "s_inventory", "s_purchase"]
)
RAW_DELETE_TABLES = TableSet(
    "delete", tuple(REFRESH_TABLES.select(["delete", "inventory_delete"]))
)

STORE_SALES = BASE_TABLES["store_sales"]
SALE_DATE_KEY = STORE_SALES.partition_key
SALE_DATE_LAYOUT = Layout(partition_by=(SALE_DATE_KEY,))
INVENTORY_DATE_LAYOUT = Layout(partition_by=BASE_TABLES["inventory"].partition_by)

# Tables that carry their own schema in the extract. The dimension tables include only their main columns.
TYPED_TABLES = TableSet(
    "typed",
    (
        TableSpec(
            "store_sales",
            partition_key=SALE_DATE_KEY,
            key=SALE_KEY,
            references={SALE_DATE_KEY: "date_dim", "ss_item_sk": "item"},
        ),
        TableSpec(
            "inventory",
            partition_key="inv_date_sk",
            key=INVENTORY_KEY,
            references={
                "inv_date_sk": "date_dim",
                "inv_item_sk": "item",
                "inv_warehouse_sk": "warehouse_dim",
            },
        ),
        TableSpec("item", key=("i_item_sk",)),
        TableSpec("date_dim", key=("d_date_sk",)),
        TableSpec("warehouse_dim", key=("w_warehouse_sk",)),
    ),
)

WEB_ORDER_SCHEMA = (
    "ws_sold_date_sk bigint, ws_item_sk bigint, ws_bill_customer_sk bigint, ws_promo_sk bigint, "
    "ws_order_number bigint, ws_quantity int, ws_sales_price decimal(7,2), ws_net_paid decimal(7,2), "
    "ws_ship struct<mode:string,zip:string>, ws_is_gift boolean, ws_coupon_codes array<string>, ws_gift_note string"
)


def read_input(spark: SparkSession, extract: str, table_name: str) -> DataFrame:
    return spark.read.parquet(join_path(extract, f"{table_name}.parquet"))


@contextmanager
def raw_folders(spark: SparkSession, extract: str, tables: TableSet) -> Iterator[str]:
    """Restore each table's archived lines to a directory of text files and yield the temporary input prefix."""
    with shared_scratch(spark, "raw") as prefix:
        restore_table_folders(
            read_input(spark, extract, f"raw_{tables.name}_lines"), tables, prefix
        )
        yield prefix


def build_load_request(
    spark: SparkSession, input_prefix: str, table_set: TableSet, **options
) -> LoadRequest:
    """Build a request that loads all tables concurrently and writes them and the report to a new directory.

    The request is balanced for performance unless ``task_bytes`` is set in the options.
    """
    output_dir = new_work_path(spark, "load")
    options = {"table_set": table_set, "concurrency": len(table_set), **options}
    request = LoadRequest(
        input_prefix,
        join_path(output_dir, "tables"),
        join_path(output_dir, "report.txt"),
        **options,
    )
    return request if "task_bytes" in options else request.balanced(spark)


def load_raw(
    spark: SparkSession, extract: str, tables: TableSet, **options
) -> LoadReport:
    """Load the extract's raw tables from text files. Options are passed to :func:`build_load_request`."""
    with raw_folders(spark, extract, tables) as input_prefix:
        return load_dataset(
            spark, build_load_request(spark, input_prefix, tables, **options)
        )


def create_file_table(
    df: DataFrame, table_name: str, layout: Layout, **options
) -> FileTable:
    """Write ``df`` as the table ``table_name`` in a new directory. Options are passed to :class:`FileTable`."""
    spark = df.sparkSession
    table = FileTable(
        spark,
        join_path(new_work_path(spark, "tables"), table_name),
        df.schema,
        layout,
        **options,
    )
    table.write(df)
    return table


def create_sales_table(spark: SparkSession, extract: str) -> FileTable:
    """Write all of ``store_sales`` to a new table partitioned by date key."""
    return create_file_table(
        read_input(spark, extract, "store_sales"), "store_sales", SALE_DATE_LAYOUT
    )


def read_sales_updates(spark: SparkSession, extract: str) -> DataFrame:
    """Read the sales columns from all update batches, including duplicates and superseded versions."""
    return read_input(spark, extract, "store_sales_updates").selectExpr(
        *STORE_SALES.schema.names
    )


def read_latest_sales_updates(spark: SparkSession, extract: str) -> DataFrame:
    """Read the latest version of each sale from the update batches."""
    updates_df = read_input(spark, extract, "store_sales_updates")
    return get_latest_rows(updates_df, SALE_KEY, ["change_seq"]).selectExpr(
        *STORE_SALES.schema.names
    )


def aggregate_sales_totals(sales_df: DataFrame, *group_by: str) -> DataFrame:
    """Compute ``n_rows`` and the exact ``net_paid`` sum per group."""
    return sales_df.groupBy(*group_by).agg(
        F.count("*").alias("n_rows"), money_sum("ss_net_paid").alias("net_paid")
    )
