"""Reload the partitions in a batch, overwriting only those whose data has changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.errors import InvalidRequestError
from loadbay.frames import create_local_dataframe, quoted
from loadbay.operators.integrity import compare_fingerprints
from loadbay.operators.keys import filter_by_keys
from loadbay.sinks import FileTable


def reload_partitions(table: FileTable, source_df: DataFrame) -> DataFrame:
    """Overwrite the partitions that ``source_df`` changes, and return a ``rewritten`` flag per source partition.

    Sources often resend weeks of data to correct one day. Comparing fingerprints first scans both sides but
    shuffles no rows, and unchanged partitions keep their files. The source is read up to three times, so
    materialize it first if it is expensive to compute. Rerun an interrupted reload to complete it.
    """
    if len(table.layout.partition_by) != 1:
        raise InvalidRequestError(
            f"{table.location} must have one partition column to be reloaded by partition"
        )
    (partition_key,) = table.layout.partition_by
    table.finish_rewrite()
    source_df = table.as_stored(table.conform(source_df))

    target_df = filter_by_keys(table.read(), source_df.select(quoted(partition_key)))
    comparison_df = compare_fingerprints(source_df, target_df, partition_key).select(
        F.col("partition")
        .cast(table.schema[partition_key].dataType)
        .alias(partition_key),
        (~F.col("matches")).alias("rewritten"),
    )
    # Collects only one row per source partition.
    partitions = comparison_df.collect()
    if changed_partitions := [(value,) for value, rewritten in partitions if rewritten]:
        table.overwrite_partitions(
            source_df.filter(table.in_partitions(changed_partitions))
        )
    return create_local_dataframe(table.spark, partitions, comparison_df.schema.toDDL())
