"""Staging tables on shared storage. They truncate lineage, survive executor loss and give Spark accurate sizes."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadbay.frames import to_sql_literal
from loadbay.session import scoped_settings
from loadbay.storage import Storage, join_path, unique_name, new_work_path

# Delete a step's shuffle files as soon as its table is written, instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Without this, Spark shuffles a bucketed table that is grouped by other columns in addition to its bucket column.
PRESERVE_BUCKETING_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
_UNLIMITED_BUCKETS_CONF = {"spark.sql.sources.bucketing.maxBuckets": str(2**31 - 1)}
# Spark sorts a task's rows by bucket only once this many files are open, so single-bucket tasks skip the sort.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "2"}

# For tables with multi-megabyte values. By default, Parquet buffers 100 rows before its first size check.
LARGE_BINARY_WRITE_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.check.estimate": "false",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.compression.codec.zstd.level": "1",
}


def write_table(
    df: DataFrame,
    path: str,
    options: Mapping[str, str] | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. The path must not already exist."""
    spark = df.sparkSession
    writer = df.write.options(**{"compression": "zstd", **(options or {})})
    with scoped_settings(spark, _SHUFFLE_CLEANUP_CONF):
        writer.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(path)


def staged(
    df: DataFrame,
    scratch_dir: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Materialize a DataFrame in ``scratch_dir`` and read it back. Defaults to a persistent result directory."""
    path = (
        join_path(scratch_dir, unique_name("step"))
        if scratch_dir
        else new_work_path(df.sparkSession, "result")
    )
    return write_table(df, path, options)


def find_bucket_labels(spark: SparkSession, n_buckets: int) -> list[int]:
    """Return a ``long`` value that Spark hashes to each bucket, in bucket order."""
    by_bucket = (
        spark.range(64 * n_buckets)
        .groupBy(F.pmod(F.hash("id"), F.lit(n_buckets)))
        .agg(F.min("id"))
    )
    return [label for _, label in sorted(by_bucket.collect())]


def append_to_buckets(
    df: DataFrame, path: str, n_buckets: int, options: Mapping[str, str] | None = None
) -> None:
    """Append rows to the Parquet dataset at ``path``, bucketed by the ``bucket`` column."""
    spark = df.sparkSession
    options = {"compression": "zstd", **(options or {})}
    with (
        scoped_settings(spark, _SHUFFLE_CLEANUP_CONF | _CONCURRENT_WRITERS_CONF),
        _temporary_external_table(
            spark, path, df.schema, n_buckets, options
        ) as table_name,
    ):
        df.write.insertInto(table_name)


def read_buckets(spark: SparkSession, path: str, ddl: str, n_buckets: int) -> DataFrame:
    """Read the ``ddl`` columns and ``bucket``. ``PRESERVE_BUCKETING_CONF`` avoids shuffling groups within a bucket."""
    with _temporary_external_table(
        spark, path, StructType.fromDDL(f"{ddl}, bucket long"), n_buckets, {}
    ) as table_name:
        return spark.table(table_name)


@contextmanager
def _temporary_external_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    n_buckets: int,
    options: Mapping[str, str],
) -> Iterator[str]:
    """Temporarily register ``path`` as an external table, as Spark reads bucketing metadata only from its catalog."""
    table_name, options = unique_name("buckets"), {
        **options,
        "path": Storage(spark).qualified(path),
    }
    options_sql = ", ".join(
        f"{to_sql_literal(key)} = {to_sql_literal(value)}"
        for key, value in options.items()
    )
    with scoped_settings(spark, _UNLIMITED_BUCKETS_CONF):
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet OPTIONS ({options_sql}) "
            f"CLUSTERED BY (bucket) INTO {n_buckets} BUCKETS"
        )
        try:
            yield table_name
        finally:
            spark.sql(f"DROP TABLE {table_name}")
