"""Cross-row and cross-table integrity checks that row-level validation during a load cannot cover.

Each check pre-aggregates identical rows or keys within each task, so heavily duplicated values are reduced
to one row per task before any shuffle or join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadbay.frames import prepend_literal_columns, quoted, union_all
from loadbay.functions.hashing import row_hash
from loadbay.operators.keys import has_key_in, collect_distinct_keys
from loadbay.operators.totals import compute_control_totals


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return duplicate keys with ``n_rows`` and ``n_versions``, which is 1 if the rows are exact duplicates.

    The table is scanned once, and only its keys and a 128-bit hash of each row are shuffled.
    """
    hashes = [row_hash(df.schema), row_hash(StructType(df.schema.fields[::-1]))]
    return (
        df.groupBy(*map(quoted, key_columns), *hashes)
        .agg(F.count("*").alias("_copies"))
        .groupBy(*map(quoted, key_columns))
        .agg(F.sum("_copies").alias("n_rows"), F.count("*").alias("n_versions"))
        .filter(F.col("n_rows") > 1)
    )


def find_orphan_keys(
    fact_df: DataFrame, dimension_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Return foreign keys missing from their dimensions, as ``column_name``, ``missing_key`` and ``n_rows``.

    ``dimension_keys`` maps each fact column to a single-column DataFrame of valid keys. Nulls are ignored.
    The fact table is scanned once, regardless of how many columns are checked.
    """
    foreign_key_counts = (
        fact_df.unpivot(
            [],
            [quoted(column) for column in dimension_keys],
            "column_name",
            "missing_key",
        )
        .filter(F.col("missing_key").isNotNull())
        .groupBy("column_name", "missing_key")
        .agg(F.count("*").alias("n_rows"))
    )
    valid_keys = union_all(
        prepend_literal_columns(keys_df.toDF("missing_key"), column_name=column)
        for column, keys_df in dimension_keys.items()
    )
    return foreign_key_counts.join(
        valid_keys, ["column_name", "missing_key"], "left_anti"
    )


def reconcile(source: DataFrame, target: DataFrame, partition_key: str) -> DataFrame:
    """Compare two tables row by row and summarize the differences per partition.

    Rows are compared on all columns with null-safe equality, and duplicates are matched one to one.
    The result has ``n_source``, ``n_target``, the unmatched counts ``n_only_source`` and ``n_only_target``, and a
    ``status``: 'source_only', 'target_only', 'match' or 'differs'.

    The source is usually a small incoming batch. Target partitions absent from it are only counted,
    without reading their other columns.
    """
    key = quoted(partition_key)
    source_partitions = collect_distinct_keys(source.select(key))
    partition_filter = (
        F.lit(True)
        if source_partitions is None
        else has_key_in([source.schema[partition_key]], source_partitions)
    )

    combined_df = prepend_literal_columns(source, _source=1, _target=0).unionByName(
        prepend_literal_columns(target.filter(partition_filter), _source=0, _target=1)
    )
    compared_df = (
        combined_df.groupBy(*map(quoted, source.columns))
        .agg(F.sum("_source").alias("_source"), F.sum("_target").alias("_target"))
        .select(key, "_source", "_target")
    )
    target_only_df = prepend_literal_columns(
        target.filter(~partition_filter).select(key), _source=0, _target=1
    )
    n_matched = F.least("_source", "_target")
    status = (
        F.when(F.col("n_target") == 0, "source_only")
        .when(F.col("n_source") == 0, "target_only")
        .when(F.col("n_only_source") + F.col("n_only_target") == 0, "match")
        .otherwise("differs")
    )
    return (
        compared_df.unionByName(target_only_df)
        .groupBy(key)
        .agg(
            F.sum("_source").alias("n_source"),
            F.sum("_target").alias("n_target"),
            F.sum(F.col("_source") - n_matched).alias("n_only_source"),
            F.sum(F.col("_target") - n_matched).alias("n_only_target"),
        )
        .withColumn("status", status)
    )


def compare_fingerprints(
    source: DataFrame, target: DataFrame, partition_key: str | None = None
) -> DataFrame:
    """Compare the row counts and fingerprints of two tables per partition.

    The result has ``partition`` (the key as a string), ``n_source``, ``n_target`` and a ``matches`` flag.

    A fingerprint is the exact sum of the row hashes. It is order-independent, counts duplicates, and has a
    collision probability of 1 in 2**64. Unlike :func:`reconcile`, this shuffles only aggregates, so it suits
    full-table comparisons. It shows which partitions differ, but not by how much.
    """
    partition = F.lit(None) if partition_key is None else F.col(quoted(partition_key))
    projection = [partition.alias("partition"), row_hash(source.schema).alias("hash")]
    combined_df = prepend_literal_columns(
        source.select(*projection), side=1
    ).unionByName(prepend_literal_columns(target.select(*projection), side=-1))
    return (
        compute_control_totals(
            combined_df, ["partition", "side"], combined_df.select("hash").schema
        )
        .groupBy(F.col("partition").cast("string"))
        .agg(
            F.expr("sum(IF(side = 1, n_rows, 0))").alias("n_source"),
            F.expr("sum(IF(side = 1, 0, n_rows))").alias("n_target"),
            F.expr("sum(side * n_rows) = 0 AND sum(side * total) = 0").alias("matches"),
        )
    )
