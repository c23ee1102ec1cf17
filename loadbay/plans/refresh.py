"""Apply the refresh set to loaded fact tables. Applying a batch is idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.operators.keys import find_common_keys
from loadbay.operators.layout import PASSTHROUGH_LAYOUT
from loadbay.operators.refresh import (
    DELIVERY_ORDER,
    INVENTORY_KEY,
    SALE_KEY,
    resolve_inventory_keys,
    convert_purchases_to_sales,
    parse_staged_records,
)
from loadbay.plans.merge import merge_rows
from loadbay.sinks import FileTable
from loadbay.sources.lines import read_line_archive
from loadbay.storage import Storage, join_path, materialize, shared_scratch, unique_name
from loadbay.tables import BASE_TABLES, REFRESH_TABLES

_APPLIED_TABLES = REFRESH_TABLES.select(
    ["s_inventory", "s_purchase", "s_purchase_lineitem"]
)


def apply_refresh(
    spark: SparkSession,
    input_prefix: str,
    warehouse_prefix: str,
    run_location: str,
    stored_format: str = "parquet",
) -> DataFrame:
    """Apply one batch of inventory counts and purchases, read from text directories, to a loaded base set.

    Returns the new sales. ``run_location`` must be a directory unique to this batch. The ``rejects``
    table is written there, and passing the same location again resumes an interrupted run.
    """

    def get_base_table(name: str) -> FileTable:
        return FileTable.under(
            spark, warehouse_prefix, BASE_TABLES[name], format=stored_format
        )

    dimensions = {name: get_base_table(name).read() for name in ("date_dim", "item")}
    rejects_location = join_path(run_location, "rejects")
    warehouse = get_base_table("warehouse").read()
    with shared_scratch(spark, "lines") as scratch_dir:
        archive = read_line_archive(
            spark, input_prefix, _APPLIED_TABLES, scratch_dir
        ).withColumn("batch_no", F.lit(1))
        refresh_inventory(
            get_base_table("inventory"),
            archive,
            **dimensions,
            warehouse=warehouse,
            rejects_location=rejects_location,
        )
        return append_purchases(
            get_base_table("store_sales"),
            archive,
            **dimensions,
            run_location=run_location,
        )


def refresh_inventory(
    inventory: FileTable,
    archive: DataFrame,
    *,
    date_dim: DataFrame,
    item: DataFrame,
    warehouse: DataFrame,
    rejects_location: str,
) -> None:
    """Upsert inventory counts from a line archive of the refresh set into the inventory table.

    Records with an unknown date, item or warehouse are appended to the Parquet table at ``rejects_location``,
    with their source and reject reason, unless they are already there.
    """
    spark = inventory.spark
    resolved_df = resolve_inventory_keys(
        parse_staged_records(archive, "s_inventory"), date_dim, item, warehouse
    )
    with shared_scratch(spark, "stock_counts") as scratch_dir:
        counts_df = materialize(resolved_df, join_path(scratch_dir, "keyed"))
        rejects_table = FileTable(
            spark, rejects_location, counts_df.schema, PASSTHROUGH_LAYOUT
        )
        rejected_df = counts_df.filter("reject_reason IS NOT NULL")
        if rejects_table.has_data():
            rejected_df = rejected_df.join(
                rejects_table.read(), list(DELIVERY_ORDER), "left_anti"
            )
        rejects_table.write(rejected_df, "append")
        valid_df = counts_df.filter("reject_reason IS NULL").select(
            *INVENTORY_KEY,
            F.col("invn_qty_on_hand").alias("inv_quantity_on_hand"),
            *DELIVERY_ORDER,
        )
        merge_rows(inventory, valid_df, INVENTORY_KEY, DELIVERY_ORDER)


def append_purchases(
    store_sales: FileTable,
    archive: DataFrame,
    *,
    date_dim: DataFrame,
    item: DataFrame,
    run_location: str,
) -> DataFrame:
    """Append purchases from a line archive of the refresh set to ``store_sales``, and return the new sales.

    Sales whose ticket and item already exist in the fact table are skipped, and columns missing from the
    purchase data are null. Each run needs a unique ``run_location``, where its new sales are staged.
    Passing the location of an interrupted run resumes it.
    """
    spark = store_sales.spark
    storage = Storage(store_sales.spark)
    sales_df = convert_purchases_to_sales(
        parse_staged_records(archive, "s_purchase"),
        parse_staged_records(archive, "s_purchase_lineitem"),
        date_dim,
        item,
    )
    manifest_path = join_path(run_location, "chosen.json")
    commit_marker_path = join_path(run_location, "receipt.json")
    if not storage.read_note(commit_marker_path):
        staging_dir = join_path(run_location, unique_name("sales"))
        with shared_scratch(spark, "purchases") as scratch_dir:
            candidates_df = materialize(sales_df, join_path(scratch_dir, "candidates"))
            existing_keys_df = materialize(
                find_common_keys(store_sales.read(), candidates_df, SALE_KEY),
                join_path(scratch_dir, "known"),
            )
            candidates_df.join(
                existing_keys_df, list(SALE_KEY), "left_anti"
            ).write.parquet(staging_dir)
        storage.write_note(manifest_path, {"sales": staging_dir})

    new_sales_df = spark.read.schema(sales_df.schema).parquet(
        storage.read_note(manifest_path)["sales"]
    )
    missing_cols = {
        f.name: F.lit(None).cast(f.dataType)
        for f in store_sales.schema
        if f.name not in sales_df.columns
    }
    store_sales.append_once(new_sales_df.withColumns(missing_cols), commit_marker_path)
    return new_sales_df
