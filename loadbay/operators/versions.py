"""Deduplicate rows by key, keeping the latest version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadbay.frames import quoted


def get_latest_rows(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``, with all its columns.

    Spark applies the one-row window limit within each task before the shuffle, so a hot key costs no more
    to shuffle than any other. Columns that the caller drops are pruned from the scan.

    The window is also partitioned by a hash of the key. The hash resolves most sort comparisons and forces
    a separate shuffle for a later join on the key, which Spark needs to split skewed partitions on the other side.
    """
    quoted_keys = [quoted(name) for name in key_columns]
    latest_first_window = Window.partitionBy(
        F.xxhash64(*quoted_keys), *quoted_keys
    ).orderBy(*[F.desc(quoted(name)) for name in order_by])
    return (
        df.withColumn("_age", F.row_number().over(latest_first_window))
        .filter("_age = 1")
        .drop("_age")
    )
