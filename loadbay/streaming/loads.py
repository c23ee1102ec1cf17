"""Stream files from a landing directory into a table, by appending or upserting.

Every micro-batch goes through the same writers as a batch load. The target is therefore a regular
table with the standard layout, skewed keys are split, and late-arriving rows are never dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from loadbay.errors import InvalidRequestError
from loadbay.functions.delimited import RAW_TEXT, Dialect
from loadbay.plans.merge import merge_rows
from loadbay.session import scoped_settings
from loadbay.sinks import FileTable
from loadbay.sources.delimited import load_delimited
from loadbay.storage import join_path


def stream_delimited(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    dialect: Dialect = RAW_TEXT,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream delimited files from a directory recursively, using the same parsing rules as a batch read."""
    return load_delimited(
        _build_stream_reader(spark, files_per_batch), source_dir, schema, dialect
    )


def stream_parquet(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory recursively."""
    return (
        _build_stream_reader(spark, files_per_batch).schema(schema).parquet(source_dir)
    )


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("recursiveFileLookup", True)
    # By default Spark ignores files modified over a week before the newest one, which could skip a copied backlog.
    reader = reader.option("maxFileAge", "36500d")
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )


def append_stream(
    df: DataFrame, table: FileTable, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream to a table with exactly-once semantics.

    See :func:`start_foreach_batch` for ``checkpoint_dir`` and ``interval``.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        receipt_path = join_path(checkpoint_dir, "receipts", f"{batch_id}.json")
        replace(table, spark=batch_df.sparkSession).append_once(batch_df, receipt_path)

    table.create_if_absent()
    return start_foreach_batch(df, append_batch, checkpoint_dir, interval)


def upsert_stream(
    changes_df: DataFrame,
    table: FileTable,
    key_columns: Sequence[str],
    version_column: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert a stream into a table, keeping the row with the highest ``version_column`` value for each key.

    The target table holds the state, so no watermark is needed: duplicates, late-arriving older versions
    and replayed batches all match a row with an equal or higher version and leave the table unchanged.
    """
    if version_column not in table.schema.names:
        raise InvalidRequestError(
            f"{table.location} must store {version_column} to recognize old versions"
        )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        merge_rows(
            replace(table, spark=batch_df.sparkSession),
            batch_df,
            key_columns,
            [version_column],
        )

    table.create_if_absent()
    return start_foreach_batch(changes_df, upsert_batch, checkpoint_dir, interval)


def start_foreach_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to ``process_batch``, which must be idempotent.

    ``checkpoint_dir`` must be on durable storage; restarting with the same directory resumes the query.
    With a trigger ``interval`` such as '1 minute', the query runs until it is stopped. Without one, it
    processes the available data and terminates.
    """

    def process_batch_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        with scoped_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            process_batch(batch_df, batch_id)

    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    writer = df.writeStream.foreachBatch(process_batch_with_aqe).trigger(**trigger)
    return writer.option(
        "checkpointLocation", join_path(checkpoint_dir, "checkpoint")
    ).start()


def await_streams(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all streaming queries to terminate. As soon as one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()
