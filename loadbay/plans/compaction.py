"""Compact the small files left by repeated appends into fewer, larger files."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from loadbay.frames import create_local_dataframe, quoted
from loadbay.operators.layout import BULK_TASK_BYTES, MIB
from loadbay.sinks import FileTable

SMALL_FILE_BYTES = 64 * MIB
# Large enough for a few thousand concurrent write tasks.
_COMPACTION_BATCH_BYTES = 4096 * BULK_TASK_BYTES


def get_partition_file_stats(
    table: FileTable, small_file_bytes: int | None = SMALL_FILE_BYTES
) -> DataFrame:
    """Return ``n_files``, ``n_bytes`` and a ``fragmented`` flag per partition, using only the file listing.

    A partition is fragmented if it has multiple files averaging less than ``small_file_bytes``. A few small
    files do not justify rewriting many large ones. If ``small_file_bytes`` is None, every file counts as small.
    """
    has_small_files = (
        F.lit(True)
        if small_file_bytes is None
        else F.col("n_bytes") < F.col("n_files") * small_file_bytes
    )
    return (
        table.list_files()
        .groupBy(*map(quoted, table.layout.partition_by))
        .agg(F.count("*").alias("n_files"), F.sum("n_bytes").alias("n_bytes"))
        .withColumn("fragmented", (F.col("n_files") > 1) & has_small_files)
    )


def compact_table(
    table: FileTable,
    small_file_bytes: int | None = SMALL_FILE_BYTES,
    task_bytes: int = BULK_TASK_BYTES,
    step_bytes: int = _COMPACTION_BATCH_BYTES,
) -> DataFrame:
    """Rewrite fragmented partitions in place and return the pre-compaction :func:`get_partition_file_stats`.

    Each fragmented partition is rewritten as one file per ``task_bytes``. Other partitions are neither read
    nor modified, and row contents are unchanged. Rerun an interrupted compaction to complete it.

    Partitions are processed in batches of about ``step_bytes``. This limits both the size of the staged
    files and the work lost to an interruption.
    """
    table.finish_rewrite()
    stats_df = get_partition_file_stats(table, small_file_bytes)
    # Safe to collect: one row per partition is smaller than the file listing Spark holds for any read of the table.
    partitions = stats_df.collect()
    if fragmented := [partition for partition in partitions if partition["fragmented"]]:
        table_df = table.read()
        n_partition_columns = len(table.layout.partition_by)
        target = replace(
            table, layout=replace(table.layout, gather=True, task_bytes=task_bytes)
        )
        for batch in _batch_partitions(fragmented, step_bytes):
            target.rewrite_partitions(
                table_df.filter(
                    table.in_partitions(
                        partition[:n_partition_columns] for partition in batch
                    )
                )
            )
    return create_local_dataframe(table.spark, partitions, stats_df.schema.toDDL())


def _batch_partitions(
    partitions: Iterable[Row], step_bytes: int
) -> Iterable[list[Row]]:
    batches, cumulative_bytes = defaultdict(list), 0
    for partition in partitions:
        batches[cumulative_bytes // step_bytes].append(partition)
        cumulative_bytes += partition["n_bytes"]
    return batches.values()
