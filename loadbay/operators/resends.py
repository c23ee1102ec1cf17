"""Detect duplicate records resent under a different file name, which the name-based file ledger cannot catch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.functions.delimited import is_blank


def count_resent_records(lines_df: DataFrame) -> DataFrame:
    """Count each file's records (``n_records``) and those first delivered in another file (``n_resent``).

    ``lines_df`` is a line archive with ``arrived_at``. Within a table, each distinct line is attributed to
    the earliest file containing it, with ties broken by file name. Duplicates within that file are not
    resends. Files with no records are omitted.

    Resends are computed as total records minus originals. This avoids joining lines to their duplicates,
    however many there are.
    """
    line_counts_df = (
        lines_df.filter(~is_blank(F.col("line")))
        .groupBy("table_name", "line", "file_name")
        .agg(F.min("arrived_at").alias("arrived_at"), F.count("*").alias("n"))
    )
    originals_df = (
        line_counts_df.groupBy(F.xxhash64("line"), "table_name", "line")
        .agg(F.min(F.struct("arrived_at", "file_name", "n")).alias("first"))
        .selectExpr(
            "table_name", "first.file_name", "0 AS n_records", "first.n AS n_original"
        )
    )
    records_df = lines_df.filter(~is_blank(F.col("line"))).selectExpr(
        "table_name", "file_name", "1 AS n_records", "0 AS n_original"
    )
    return (
        records_df.unionByName(originals_df)
        .groupBy("table_name", "file_name")
        .agg(
            F.sum("n_records").alias("n_records"),
            F.expr("sum(n_records - n_original)").alias("n_resent"),
        )
    )
