"""Measure how rows are distributed across files. Input DataFrames must come directly from a file scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadbay.frames import quoted


def count_rows_per_file(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Compute ``n_rows`` and any additional aggregates per key and ``file``."""
    file_path = F.col("_metadata.file_path").alias("file")
    return df.groupBy(quoted(key), file_path).agg(
        F.count("*").alias("n_rows"), *aggregates
    )


def build_clustering_report(
    df: DataFrame, key: str, rows_per_chunk: int = 100_000
) -> DataFrame:
    """Report ``n_rows``, ``n_files`` and ``n_out_of_order`` for each key of a Parquet table.

    A row is out of order if the previous row in its file has a greater key; nulls sort first.
    Files are checked in chunks that overlap by one row, so no task has to process an entire file.
    """
    chunk_id_expr = f"position div {rows_per_chunk}"
    chunked_df = df.selectExpr(
        f"{quoted(key)} AS key",
        "xxhash64(_metadata.file_path) AS file",
        "_metadata.row_index AS position",
    ).selectExpr(
        "*",
        f"explode(sequence({chunk_id_expr}, (position + 1) div {rows_per_chunk})) AS stretch",
    )
    previous_key = F.lag("key").over(
        Window.partitionBy("file", "stretch").orderBy("position")
    )
    return (
        chunked_df.withColumn("previous", previous_key)
        .filter(f"stretch = {chunk_id_expr}")
        .groupBy(F.col("key").alias(key))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("file").alias("n_files"),
            F.expr(
                "count_if(previous > key OR (key IS NULL AND previous IS NOT NULL))"
            ).alias("n_out_of_order"),
        )
    )
