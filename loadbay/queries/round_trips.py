"""Format conversions and exports that must round-trip without changing the data."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.formats import FILE_FORMATS
from loadbay.frames import prepend_literal_columns, create_local_dataframe, union_all
from loadbay.functions.delimited import LOSSLESS_TEXT
from loadbay.jvm import estimate_input_bytes
from loadbay.operators.layout import PASSTHROUGH_LAYOUT, Layout
from loadbay.operators.totals import compute_control_totals
from loadbay.queries.extract import (
    INVENTORY_DATE_LAYOUT,
    RAW_BASE_TABLES,
    STORE_SALES,
    create_file_table,
    raw_folders,
    read_input,
)
from loadbay.queries.sql_parts import table_totals_sql, typed_sql
from loadbay.session import run_concurrently
from loadbay.sinks import FileTable, write_delimited
from loadbay.sources import read_delimited, read_table
from loadbay.storage import join_path, new_work_path

_COMPARED_CODECS = [
    ("parquet", "uncompressed"),
    ("parquet", "zstd"),
    ("orc", "zlib"),
    ("avro", "deflate"),
    ("json", "gzip"),
]


def format_matrix(spark: SparkSession, extract: str) -> DataFrame:
    """Convert customer addresses from five input formats to four output formats. Return control totals per pair.

    The four outputs converted from CSV are reused as the other four inputs.
    """
    tables = RAW_BASE_TABLES.select(["customer_address"])
    (table,) = tables
    outputs: dict[tuple[str, str], FileTable] = {}

    with raw_folders(spark, extract, tables) as raw_prefix:

        def convert(format_pair: tuple[str, str]) -> DataFrame:
            input_format, output_format = format_pair
            location = (
                join_path(raw_prefix, table.name)
                if input_format == "csv"
                else outputs["csv", input_format].location
            )
            source_df = read_table(spark, location, table, input_format)
            outputs[format_pair] = create_file_table(
                source_df, table.name, PASSTHROUGH_LAYOUT, format=output_format
            )
            return prepend_literal_columns(
                outputs[format_pair].read(),
                input_format=input_format,
                output_format=output_format,
            )

        converted_dfs = run_concurrently(spark, convert, product(["csv"], FILE_FORMATS))
        converted_dfs += run_concurrently(
            spark, convert, product(FILE_FORMATS, FILE_FORMATS)
        )

    pairs_df = create_local_dataframe(
        spark, outputs, "input_format string, output_format string"
    )
    totals_df = compute_control_totals(
        union_all(converted_dfs), pairs_df.columns, table.schema
    )
    return pairs_df.join(totals_df, pairs_df.columns, "left").fillna(0)


TOTALS_PER_FORMAT_PAIR_SQL = f"""
    SELECT input_format, unnest(['parquet', 'orc', 'avro', 'json']) AS output_format, * EXCLUDE (input_format)
    FROM (SELECT unnest(['csv', 'parquet', 'orc', 'avro', 'json']) AS input_format, *
          FROM (SELECT {table_totals_sql(RAW_BASE_TABLES["customer_address"])}
                FROM {typed_sql(RAW_BASE_TABLES["customer_address"])}))"""


def sink_compressed(spark: SparkSession, extract: str) -> DataFrame:
    """Write inventory with five format and codec combinations. Return each output's totals and size."""
    inventory_df = read_input(spark, extract, "inventory")

    def write_and_measure(format_and_codec: tuple[str, str]) -> DataFrame:
        file_format, codec = format_and_codec
        written_df = create_file_table(
            inventory_df,
            "inventory",
            INVENTORY_DATE_LAYOUT,
            format=file_format,
            codec=codec,
        ).read()
        metrics_df = written_df.selectExpr(
            "count(*) AS n_rows",
            "count(inv_quantity_on_hand) AS n_filled",
            "coalesce(sum(inv_quantity_on_hand), 0) AS quantity",
            f"{estimate_input_bytes(written_df)}L AS n_bytes",
        )
        return prepend_literal_columns(metrics_df, file_format=file_format, codec=codec)

    return union_all(run_concurrently(spark, write_and_measure, _COMPARED_CODECS))


def export_delimited(spark: SparkSession, extract: str) -> DataFrame:
    """Export store sales in the loader's default delimited format. Return the lines of the output files."""
    export_dir = join_path(new_work_path(spark, "export"), "store_sales")
    write_delimited(read_input(spark, extract, "store_sales"), export_dir)
    return spark.read.text(export_dir).toDF("line")


SALES_LINES_SQL = f"""
    SELECT concat({", ".join(f"{name}, '|'" for name in STORE_SALES.schema.names)}) AS line FROM store_sales"""


def export_reload_lossless(spark: SparkSession, extract: str) -> DataFrame:
    """Export items to delimited files and return the reloaded rows, preserving special characters in descriptions."""
    item_df = read_input(spark, extract, "item")
    export_dir = join_path(new_work_path(spark, "export"), "item")
    write_delimited(item_df, export_dir, LOSSLESS_TEXT)
    return read_delimited(spark, export_dir, item_df.schema, LOSSLESS_TEXT)


ALL_ITEMS_SQL = "SELECT * FROM item"


def timestamp_round_trip(spark: SparkSession, extract: str) -> DataFrame:
    """Convert events to JSON Lines, then to date-partitioned Parquet, preserving microseconds. Return the rows."""
    json_table = create_file_table(
        read_input(spark, extract, "events"),
        "events",
        PASSTHROUGH_LAYOUT,
        format="json",
    )
    events_df = json_table.read().withColumn("event_date", F.col("ts").cast("date"))
    return create_file_table(
        events_df, "events", Layout(partition_by=("event_date",))
    ).read()


DATED_EVENTS_SQL = "SELECT *, ts::DATE AS event_date FROM events"


def array_round_trip(spark: SparkSession, extract: str) -> DataFrame:
    """Round-trip a table with an array column through ORC, Avro and JSON. Return the rows read back from each."""
    embeddings_df = read_input(spark, extract, "embeddings")

    def write_and_read_back(file_format: str) -> DataFrame:
        table = create_file_table(
            embeddings_df, "embeddings", PASSTHROUGH_LAYOUT, format=file_format
        )
        return prepend_literal_columns(table.read(), file_format=file_format)

    return union_all(
        run_concurrently(spark, write_and_read_back, ["orc", "avro", "json"])
    )


EMBEDDINGS_PER_FORMAT_SQL = (
    "SELECT unnest(['orc', 'avro', 'json']) AS file_format, * FROM embeddings"
)
