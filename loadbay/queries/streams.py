"""Streaming jobs that replay the extract's batches. Each job runs until all available input is processed."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.operators.layout import Layout
from loadbay.operators.refresh import SALE_KEY
from loadbay.operators.totals import compute_control_totals
from loadbay.queries.extract import (
    SALE_DATE_LAYOUT,
    SALE_DATE_KEY,
    STORE_SALES,
    create_file_table,
    read_input,
)
from loadbay.queries.sql_parts import LATEST_VERSIONS_SQL, table_totals_sql, typed_sql
from loadbay.sinks import FileTable
from loadbay.storage import Storage, join_path, shared_scratch, new_work_path
from loadbay.streaming import (
    ArrivalAudit,
    append_stream,
    stream_delimited,
    stream_parquet,
    upsert_stream,
)

_MICRO_BATCHES = 3


def stream_load_raw(spark: SparkSession, extract_path: str) -> DataFrame:
    """Stream raw store sales in two halves, restarting from the checkpoint between them.

    Returns control totals per date key, which match those of a batch load.
    """
    lines = read_input(spark, extract_path, "raw_base_lines").filter(
        F.col("table_name") == STORE_SALES.name
    )
    target = FileTable(
        spark, new_work_path(spark, "store_sales"), STORE_SALES.schema, SALE_DATE_LAYOUT
    )
    checkpoint_path = new_work_path(spark, "progress")
    storage = Storage(spark)

    with shared_scratch(spark, "raw") as scratch_path:
        staging_path = join_path(scratch_path, "waiting")
        landing_path = join_path(scratch_path, "landing")
        split_id = F.when(F.xxhash64("file_name", "line_no") < 0, 1).otherwise(2)
        lines.select(split_id.alias("wave"), "line").write.partitionBy("wave").text(
            staging_path
        )
        for partition_dir in ("wave=1", "wave=2"):
            storage.make_folder(join_path(staging_path, partition_dir))
            storage.move(
                join_path(staging_path, partition_dir),
                join_path(landing_path, partition_dir),
            )
            append_stream(
                stream_delimited(spark, landing_path, STORE_SALES.schema),
                target,
                checkpoint_path,
            ).awaitTermination()
    return compute_control_totals(target.read(), [SALE_DATE_KEY]).drop("n_chars")


RAW_SALES_TOTALS_BY_DATE_SQL = f"""
    SELECT * EXCLUDE (n_chars)
    FROM (SELECT ss_sold_date_sk, {table_totals_sql(STORE_SALES)} FROM {typed_sql(STORE_SALES)} GROUP BY 1)"""


def _update_stream(spark: SparkSession, extract_path: str) -> DataFrame:
    """Return the sales updates as a file stream split into a few micro-batches, regardless of input size."""
    updates = read_input(spark, extract_path, "store_sales_updates")
    batch_layout = Layout(partition_by=("delivery",), gather=False)
    source_table = create_file_table(
        updates.withColumn("delivery", F.col("batch_no")), "deliveries", batch_layout
    )
    files_per_batch = max(
        math.ceil(source_table.list_files().count() / _MICRO_BATCHES), 1
    )
    return stream_parquet(spark, source_table.location, updates.schema, files_per_batch)


def stream_upsert_sales(spark: SparkSession, extract_path: str) -> DataFrame:
    """Upsert a stream of late, duplicate and corrected rows, and return the latest version of each sale."""
    changes = _update_stream(spark, extract_path).drop("batch_no", "changed_at")
    target = FileTable(
        spark, new_work_path(spark, "current_sales"), changes.schema, SALE_DATE_LAYOUT
    )
    upsert_stream(
        changes, target, SALE_KEY, "change_seq", new_work_path(spark, "progress")
    ).awaitTermination()
    return target.read()


UPSERTED_SALES_SQL = f"SELECT * FROM {LATEST_VERSIONS_SQL}"


def stream_arrival_audit(spark: SparkSession, extract_path: str) -> DataFrame:
    """Maintain hourly control totals for the update stream and return the final totals."""
    audit = ArrivalAudit(spark, new_work_path(spark, "arrivals"))
    audit.start(_update_stream(spark, extract_path)).awaitTermination()
    return audit.totals().withColumnRenamed("amount", "net_paid")


HOURLY_ARRIVALS_SQL = """
    SELECT date_trunc('hour', changed_at) AS hour_start, sum(copies)::BIGINT AS n_received, count(*) AS n_changes,
           max(batch_no) AS last_batch, sum(ss_net_paid) AS net_paid
    FROM (SELECT change_seq, changed_at, batch_no, ss_net_paid, count(*) AS copies
          FROM store_sales_updates GROUP BY ALL)
    GROUP BY hour_start"""
