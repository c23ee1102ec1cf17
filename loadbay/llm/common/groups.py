"""Per-row group aggregates and running totals for skewed data, where one group may hold a third of a table."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadbay.frames import create_local_dataframe
from loadbay.llm.common.staging import staged

# Maximum number of salted subgroups per group.
N_SALTS = 256


def deterministic_salt(*columns: Column | str) -> Column:
    """Return a salt derived only from the row's values, so that a retried task partitions its rows the same way."""
    return F.pmod(F.xxhash64(*columns), F.lit(N_SALTS))


def with_group_summary(df: DataFrame, key_col: str, member_col: str) -> DataFrame:
    """Add the row count (``group_size``) and minimum ``member_col`` (``group_least``) of each ``key_col`` group.

    A window over the key would put a whole group in one task. Instead, salted subgroups are aggregated first,
    the window runs over one row per subgroup, and the result is joined back on key and salt. Keys must not be null.
    """
    salted_df = df.withColumn("_salt", deterministic_salt(member_col))
    group_window = Window.partitionBy(key_col)
    partial_agg_df = salted_df.groupBy(key_col, "_salt").agg(
        F.count("*").alias("size"), F.min(member_col).alias("least")
    )
    summary_df = partial_agg_df.select(
        key_col,
        "_salt",
        F.sum("size").over(group_window).alias("group_size"),
        F.min("least").over(group_window).alias("group_least"),
    )
    return salted_df.join(summary_df, [key_col, "_salt"]).drop("_salt")


def filter_multi_family_buckets(entries: DataFrame, scratch_dir: str) -> DataFrame:
    """Keep the entries whose ``bucket`` contains more than one ``family``.

    Members of a family are already known to match and need no comparison. Adds ``bucket_size``, the bucket's
    largest family as ``main_family``, and its size as ``main_size``. The join reads a staged table, so Spark can
    split a skewed bucket.
    """
    family_sizes = entries.groupBy("bucket", "family").agg(F.count("*").alias("size"))
    bucket_stats = (
        family_sizes.groupBy("bucket")
        .agg(F.sum("size"), F.max_by("family", "size"), F.max("size"))
        .toDF("bucket", "bucket_size", "main_family", "main_size")
        .filter("main_size < bucket_size")
    )
    return entries.join(staged(bucket_stats, scratch_dir), "bucket")


def compute_partition_offsets(
    df: DataFrame, partition_col: str, amount: Column | str
) -> list[tuple[int, int]]:
    """Return each partition id in ``partition_col`` with the sum of ``amount`` over all preceding partitions."""
    totals = sorted(df.groupBy(partition_col).agg(F.sum(amount)).collect())
    return list(
        zip(
            [partition_id for partition_id, _ in totals],
            accumulate([total for _, total in totals], initial=0),
        )
    )


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], scratch_dir: str, **amounts: Column
) -> DataFrame:
    """Add a column per keyword with the running total of that integer amount, including the current row.

    Rows are range-partitioned on ``order_by`` and staged to keep the ranges stable. Each partition adds the total of
    the preceding partitions to its local running total, so only one row per partition is collected or broadcast.
    """
    spark = df.sparkSession
    partitioned_df = staged(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id()),
        scratch_dir,
    )
    offsets_by_name = {
        name: compute_partition_offsets(partitioned_df, "_range", amount)
        for name, amount in amounts.items()
    }
    n_partitions = max(
        (
            partition_id + 1
            for offsets in offsets_by_name.values()
            for partition_id, _ in offsets
        ),
        default=1,
    )

    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals_df = partitioned_df.repartitionById(n_partitions, "_range")
    totals_df = totals_df.withColumns(
        {name: F.sum(amount).over(running_window) for name, amount in amounts.items()}
    )
    for name, offsets in offsets_by_name.items():
        offsets_df = F.broadcast(
            create_local_dataframe(spark, offsets, "_range int, _before long")
        )
        totals_df = (
            totals_df.join(offsets_df, "_range")
            .withColumn(name, F.col(name) + F.col("_before"))
            .drop("_before")
        )
    return totals_df.drop("_range")
