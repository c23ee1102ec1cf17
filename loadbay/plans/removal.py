"""Delete rows from a loaded table in place: drop date partitions, or remove duplicates left by a repeated batch."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.errors import InvalidRequestError
from loadbay.frames import create_local_dataframe, quoted
from loadbay.operators.integrity import find_duplicate_keys
from loadbay.operators.keys import filter_by_keys
from loadbay.sinks import FileTable


def delete_date_ranges(
    table: FileTable, ranges_df: DataFrame, date_dim: DataFrame
) -> DataFrame:
    """Drop a fact table's partitions in the given date ranges. Returns ``n_deleted`` per date key that had rows.

    A range runs from ``date1`` to ``date2`` inclusive. It is ignored unless both are valid dates in strict yyyy-mm-dd
    format and ``date1 <= date2``. Rows whose date key is null or not in ``date_dim`` are retained. No rows are
    rewritten and other partitions are untouched, so the job is safe to interrupt and rerun.
    """
    if len(table.layout.partition_by) != 1:
        raise InvalidRequestError(
            f"{table.location} must be partitioned by its date key to have dates removed"
        )
    (partition_key,) = table.layout.partition_by
    table.finish_rewrite()
    to_delete_df = filter_by_keys(
        table.read(),
        _dates_in_ranges(ranges_df, date_dim).select(
            F.col("d_date_sk").alias(partition_key)
        ),
    )
    counts_df = to_delete_df.groupBy(quoted(partition_key)).agg(
        F.count("*").alias("n_deleted")
    )
    # Collects only one row per dropped partition.
    deleted_counts = counts_df.collect()
    table.drop_partitions([row[:1] for row in deleted_counts])
    return create_local_dataframe(table.spark, deleted_counts, counts_df.schema.toDDL())


def _dates_in_ranges(ranges_df: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Filter ``date_dim`` to the ranges, clipping them to its bounds and exploding them into days for an equi-join."""
    min_date, max_date = (
        F.lit(day).cast("date")
        for day in date_dim.agg(F.min("d_date"), F.max("d_date")).first()
    )
    parsed_df = ranges_df.select(
        _parse_iso_date("date1"), _parse_iso_date("date2")
    ).dropna()
    clipped_df = parsed_df.select(
        F.greatest("date1", min_date).alias("start"),
        F.least("date2", max_date).alias("stop"),
    )
    days_df = (
        clipped_df.filter("start <= stop")
        .distinct()
        .select(F.explode(F.sequence("start", "stop")).alias("d_date"))
    )
    return date_dim.join(days_df.distinct(), "d_date", "left_semi")


def _parse_iso_date(column: str) -> Column:
    text = F.col(column)
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    ).alias(column)


def remove_doubled_rows(table: FileTable) -> DataFrame:
    """Deduplicate the table on all columns. Returns ``n_removed`` per partition that had duplicates.

    Affected partitions are found from row hashes, and only their rows are fully shuffled and rewritten. The layout
    is given the deduplicated row counts, so it does not deduplicate again just to size the partitions. Rerun an
    interrupted job to complete it.
    """
    table.finish_rewrite()
    existing_df = table.read()
    partition_keys = table.layout.partition_by
    duplicate_stats_df = find_duplicate_keys(existing_df, partition_keys).selectExpr(
        *map(quoted, partition_keys),
        "n_rows - n_versions AS n_removed",
        "n_versions AS _n_rows",
    )
    # Collects only one row per affected partition.
    counts_df = table.spark.createDataFrame(
        duplicate_stats_df.filter("n_removed > 0").toArrow(), duplicate_stats_df.schema
    )
    removed_counts_df = counts_df.drop("_n_rows")
    if affected_partitions := removed_counts_df.collect():
        if table.layout.keys == partition_keys:
            table = replace(table, layout=replace(table.layout, key_counts=counts_df))
        table.rewrite_partitions(
            existing_df.filter(
                table.in_partitions(row[:-1] for row in affected_partitions)
            ).distinct()
        )
    return create_local_dataframe(
        table.spark, affected_partitions, removed_counts_df.schema.toDDL()
    )
