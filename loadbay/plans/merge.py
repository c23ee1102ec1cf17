"""Upsert rows into a file-based table, rewriting as few partitions as possible."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.errors import InvalidRequestError
from loadbay.frames import prepend_literal_columns, quoted
from loadbay.jvm import estimate_input_bytes
from loadbay.operators.keys import join_on_keys, filter_to_key_range
from loadbay.operators.versions import get_latest_rows
from loadbay.plans.compaction import SMALL_FILE_BYTES, get_partition_file_stats
from loadbay.sinks import FileTable
from loadbay.storage import join_path, materialize, shared_scratch


def merge_rows(
    table: FileTable,
    changes: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    small_partition_bytes: int = SMALL_FILE_BYTES,
) -> None:
    """Upsert the latest change for each key, by ``order_by``, replacing all existing rows with that key.

    Keys are matched across partitions, so a row can move to another partition. If the table also stores
    the ``order_by`` columns, a change only replaces an older row, so late, duplicate and out-of-order
    batches are safe to merge. The merge is idempotent, and an interrupted merge must be completed by
    rerunning it with the same changes.

    Finding matches takes one scan of the key columns. The changes are materialized first so that Spark knows
    their size: it broadcasts the keys of a small batch, and otherwise shuffles and splits skewed keys.
    An insert-only partition is rewritten if it is small; otherwise new files are appended to it.
    """
    if not key or not order_by:
        raise InvalidRequestError(
            f"a merge into {table.location} needs a key, and columns that order the changes"
        )
    table.finish_rewrite()
    latest_df = get_latest_rows(table.as_stored(changes), key, order_by).selectExpr(
        *map(quoted, table.schema.names)
    )
    if not table.has_data():
        table.write(latest_df, "append")
        return

    target_df = table.read()
    with shared_scratch(table.spark, "merge") as scratch_dir:
        source_df = materialize(latest_df, join_path(scratch_dir, "incoming"))
        candidates_df = filter_to_key_range(target_df, source_df, key)
        key_and_partition_cols = [
            quoted(column)
            for column in dict.fromkeys([*key, *table.layout.partition_by])
        ]
        if set(order_by) <= set(table.schema.names):
            matched_df = _compare_versions(
                candidates_df, source_df, key, order_by
            ).select(*key_and_partition_cols, "_outdated")
            matched_df = materialize(matched_df, join_path(scratch_dir, "matches"))
            source_df = join_on_keys(
                source_df, matched_df.filter("NOT _outdated"), key, "left_anti"
            )
            outdated_df = matched_df.filter("_outdated")
        else:
            # Spark joins first if it can broadcast. Otherwise, duplicates are dropped before the shuffle.
            outdated_df = join_on_keys(
                candidates_df.select(*key_and_partition_cols).distinct(),
                source_df,
                key,
                "left_semi",
            )
        _replace_rows(
            table, target_df, outdated_df, source_df, key, small_partition_bytes
        )


def _compare_versions(
    target_df: DataFrame,
    source_df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the target rows that match a source key, flagged ``_outdated`` if the source row is newer."""
    version = F.struct(*map(quoted, order_by))
    source_versions_df = source_df.select(*map(quoted, key), version.alias("_offered"))
    return join_on_keys(target_df, source_versions_df, key).withColumn(
        "_outdated", version < F.col("_offered")
    )


def _replace_rows(
    table: FileTable,
    target_df: DataFrame,
    outdated_df: DataFrame,
    source_df: DataFrame,
    key: Sequence[str],
    small_partition_bytes: int,
) -> None:
    """Delete the outdated rows and write the source rows to their partitions."""
    delete_partitions, insert_partitions = _collect_partitions(
        outdated_df, source_df, table.layout.partition_by
    )
    append_partitions = set()
    if (
        insert_partitions - delete_partitions
        and estimate_input_bytes(target_df) >= small_partition_bytes
    ):
        append_partitions = _find_large_partitions(table, small_partition_bytes) & (
            insert_partitions - delete_partitions
        )
    if (
        rewrite_partitions := (delete_partitions | insert_partitions)
        - append_partitions
    ):
        rewrite_filter = table.in_partitions(rewrite_partitions)
        unchanged_df = join_on_keys(
            target_df.filter(rewrite_filter), source_df, key, "left_anti"
        )
        table.rewrite_partitions(
            unchanged_df.unionByName(source_df.filter(rewrite_filter)),
            may_vacate=delete_partitions - insert_partitions,
        )
    # Append last: if a failure left both the old and new versions of a row, a retry would treat it as already merged.
    if append_partitions:
        table.write(source_df.filter(table.in_partitions(append_partitions)), "append")


def _collect_partitions(
    left_df: DataFrame, right_df: DataFrame, partition_by: Sequence[str]
) -> tuple[set[tuple], set[tuple]]:
    """Collect the distinct partition values of each DataFrame, at most one entry per partition directory."""
    partition_cols = [quoted(column) for column in partition_by]
    union_df = prepend_literal_columns(
        left_df.select(*partition_cols), _side=0
    ).unionByName(prepend_literal_columns(right_df.select(*partition_cols), _side=1))
    partitions = (set(), set())
    for side, *partition in union_df.distinct().collect():
        partitions[side].add(tuple(partition))
    return partitions


def _find_large_partitions(table: FileTable, min_bytes: int) -> set[tuple]:
    large_partitions_df = get_partition_file_stats(table).filter(
        F.col("n_bytes") >= min_bytes
    )
    return set(
        map(
            tuple,
            large_partitions_df.select(
                *map(quoted, table.layout.partition_by)
            ).collect(),
        )
    )
