"""Jobs that load tables into the session catalog. Each job creates its own database.

The Iceberg and Delta jobs fail fast if their connectors are missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.formats import require_connector
from loadbay.frames import create_local_dataframe, union_all
from loadbay.operators.totals import compute_table_totals
from loadbay.plans.report import LoadedTable
from loadbay.queries.extract import (
    SALE_DATE_LAYOUT,
    INVENTORY_DATE_LAYOUT,
    RAW_BASE_TABLES,
    SALE_DATE_KEY,
    read_sales_updates,
    load_raw,
    create_sales_table,
    create_file_table,
    read_input,
    aggregate_sales_totals,
)
from loadbay.queries.save_modes import is_write_rejected
from loadbay.queries.sql_parts import (
    SALES_TOTALS_SQL,
    table_totals_sql,
    typed_sql,
    union_all_sql,
)
from loadbay.sinks import ManagedTable
from loadbay.sinks.catalog import (
    create_database,
    create_view,
    describe_table,
    register_external_table,
    table_identifier,
)
from loadbay.storage import materialize, unique_name, new_work_path


def create_temp_database(spark: SparkSession) -> str:
    """Create an empty database in a new warehouse directory and return its name."""
    database = unique_name("retail")
    create_database(spark, database, new_work_path(spark, "warehouse"))
    return database


def load_into_database(spark: SparkSession, extract: str) -> DataFrame:
    """Load the raw base tables as external tables. Return their catalog metadata and totals, queried by table name."""

    def build_catalog_row(table: LoadedTable) -> tuple:
        metadata = describe_table(spark, table.target.location)
        n_partitions = (
            spark.sql(f"SHOW PARTITIONS {table.target.location}").count()
            if metadata.partition_by
            else 0
        )
        return (
            table.name,
            metadata.table_type,
            next(iter(metadata.partition_by), None),
            n_partitions,
        )

    report = load_raw(
        spark,
        extract,
        RAW_BASE_TABLES,
        target_kind="external",
        database=unique_name("retail"),
    )
    schema_ddl = "table_name string, table_type string, partition_column string, n_partitions bigint"
    metadata_df = create_local_dataframe(
        spark, map(build_catalog_row, report.tables), schema_ddl
    )
    return metadata_df.join(
        compute_table_totals(report.read_back()).select(
            "table_name", "n_rows", "total"
        ),
        "table_name",
    )


EXTERNAL_TABLES_SQL = union_all_sql(
    f"""SELECT '{table.name}' AS table_name, 'EXTERNAL' AS table_type,
               nullif('{table.partition_key or ""}', '') AS partition_column, n_partitions, n_rows, total
        FROM (SELECT count(DISTINCT {f"[{table.partition_key}]" if table.partition_key else "NULL"}) AS n_partitions,
                     {table_totals_sql(table)}
              FROM {typed_sql(table)})
        WHERE n_rows > 0""" for table in RAW_BASE_TABLES
)


def select_through_view(sales_df: DataFrame) -> DataFrame:
    """Select all sales columns through a temporary view that applies the sale date layout."""
    view_name = unique_name("laid_out_sales")
    create_view(sales_df, view_name, SALE_DATE_LAYOUT)
    try:
        return sales_df.sparkSession.sql(f"SELECT * FROM {view_name}")
    finally:
        sales_df.sparkSession.catalog.dropTempView(view_name)


def ctas_create_or_replace(spark: SparkSession, extract: str) -> DataFrame:
    """Create a managed table with CTAS, attempt a second create that should be rejected, then replace the table.

    Returns the table type, partition count and totals after each attempt.
    """
    sales_df = select_through_view(read_input(spark, extract, "store_sales"))
    updates_df = select_through_view(read_sales_updates(spark, extract))
    table = ManagedTable(
        spark,
        table_identifier(create_temp_database(spark), "store_sales"),
        sales_df.schema,
        SALE_DATE_LAYOUT,
    )
    results = [
        (
            attempt,
            is_write_rejected(table, df, **write_options),
            describe_table(spark, table.location).table_type,
            spark.sql(f"SHOW PARTITIONS {table.location}").count(),
            *aggregate_sales_totals(table.read()).first(),
        )
        for attempt, (df, write_options) in enumerate(
            [(sales_df, {}), (updates_df, {}), (updates_df, {"mode": "overwrite"})], 1
        )
    ]
    schema_ddl = "attempt int, refused boolean, table_type string, n_partitions bigint, n_rows bigint"
    return create_local_dataframe(
        spark, results, f"{schema_ddl}, net_paid decimal(38,2)"
    )


CREATE_AND_REPLACE_ATTEMPTS_SQL = union_all_sql(
    f"""SELECT {attempt} AS attempt, {attempt} = 2 AS refused, 'MANAGED' AS table_type,
               count(DISTINCT [ss_sold_date_sk]) AS n_partitions, {SALES_TOTALS_SQL} FROM {source_table}"""
    for attempt, source_table in enumerate(
        ["store_sales", "store_sales", "store_sales_updates"], 1
    )
)


def register_existing_folders(spark: SparkSession, extract: str) -> DataFrame:
    """Register a directory as an external table, append files without updating the catalog, then re-register it.

    Returns row counts per date key, queried by table name after each registration.
    """
    file_table = create_sales_table(spark, extract)
    identifier = table_identifier(create_temp_database(spark), "store_sales")
    register_external_table(file_table, identifier)
    before_df = materialize(
        spark.table(identifier).groupBy(SALE_DATE_KEY).count(),
        new_work_path(spark, "registered"),
    )

    file_table.write(read_sales_updates(spark, extract), "append")
    register_external_table(file_table, identifier)
    after_df = spark.table(identifier).selectExpr(
        SALE_DATE_KEY, "0 AS n_before", "1 AS n_after"
    )
    return (
        after_df.unionByName(
            before_df.selectExpr(SALE_DATE_KEY, "count AS n_before", "0 AS n_after")
        )
        .groupBy(SALE_DATE_KEY)
        .agg(F.sum("n_before").alias("n_before"), F.sum("n_after").alias("n_after"))
    )


ROWS_BEFORE_AND_AFTER_SQL = """
    SELECT ss_sold_date_sk, count(*) FILTER (first_load) AS n_before, count(*) AS n_after
    FROM (SELECT ss_sold_date_sk, true AS first_load FROM store_sales
          UNION ALL SELECT ss_sold_date_sk, false FROM store_sales_updates)
    GROUP BY ALL"""


def ctas_iceberg(spark: SparkSession, extract: str) -> DataFrame:
    """Load the raw base tables as managed Iceberg tables. Return each one's provider, partition count and row count."""
    return load_managed(spark, extract, "iceberg")


def ctas_delta(spark: SparkSession, extract: str) -> DataFrame:
    """Load the raw base tables as managed Delta tables. Return each one's provider, partition count and row count."""
    return load_managed(spark, extract, "delta")


def load_managed(spark: SparkSession, extract: str, output_format: str) -> DataFrame:
    """Load the raw base tables as managed tables. Return each one's provider, partition count and row count."""

    def summarize_table(table: LoadedTable) -> DataFrame:
        metadata = describe_table(spark, table.target.location)
        return (
            table.target.read()
            .groupBy(*metadata.partition_by)
            .count()
            .select(
                F.lit(table.name).alias("table_name"),
                F.lit(metadata.provider).alias("provider"),
                F.lit(next(iter(metadata.partition_by), None))
                .cast("string")
                .alias("partition_column"),
                F.count_if(F.lit(bool(metadata.partition_by))).alias("n_partitions"),
                F.sum("count").alias("n_rows"),
            )
        )

    require_connector(spark, output_format)
    target_options = {"target_kind": "managed", "database": unique_name("retail")}
    report = load_raw(
        spark, extract, RAW_BASE_TABLES, output_format=output_format, **target_options
    )
    return union_all(map(summarize_table, report.tables)).filter("n_rows > 0")


def _managed_tables_sql(provider: str) -> str:
    return f"""SELECT table_name, '{provider}' AS provider, partition_column, n_partitions, n_rows
               FROM ({EXTERNAL_TABLES_SQL})"""


ICEBERG_TABLES_SQL = _managed_tables_sql("iceberg")
DELTA_TABLES_SQL = _managed_tables_sql("delta")


def iceberg_write_properties(spark: SparkSession, extract: str) -> DataFrame:
    """Load inventory into Iceberg tables in three file formats. Return their write properties and row counts."""
    require_connector(spark, "iceberg")
    inventory_df = read_input(spark, extract, "inventory")
    database = create_temp_database(spark)
    results = []
    for file_format, codec in [("parquet", "zstd"), ("avro", "gzip"), ("orc", None)]:
        identifier = table_identifier(database, f"inventory_{file_format}")
        options = {
            "format": "iceberg",
            "iceberg_file_format": file_format,
            "codec": codec,
        }
        table = ManagedTable(
            spark, identifier, inventory_df.schema, INVENTORY_DATE_LAYOUT, **options
        )
        table.write(inventory_df)
        properties = dict(spark.sql(f"SHOW TBLPROPERTIES {identifier}").collect())
        stored_format = properties["write.format.default"]
        stored_codec = properties.get(f"write.{stored_format}.compression-codec")
        results.append((stored_format, stored_codec, table.read().count()))
    return create_local_dataframe(
        spark, results, "file_format string, codec string, n_rows bigint"
    )


ICEBERG_PROPERTIES_SQL = """
    SELECT *, (SELECT count(*) FROM inventory) AS n_rows
    FROM (VALUES ('parquet', 'zstd'), ('avro', 'gzip'), ('orc', NULL)) AS chosen(file_format, codec)"""


def sink_delta_path(spark: SparkSession, extract: str) -> DataFrame:
    """Write store sales to a path-based Delta table and append the updates. Return totals per date key."""
    target = create_file_table(
        read_input(spark, extract, "store_sales"),
        "store_sales",
        SALE_DATE_LAYOUT,
        format="delta",
    )
    target.write(read_sales_updates(spark, extract), "append")
    return aggregate_sales_totals(target.read(), SALE_DATE_KEY)
