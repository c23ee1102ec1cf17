"""Run NumPy and Arrow code inside Spark tasks, on batches of bounded byte size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import loadbay
from loadbay.storage import Storage, new_work_path

# The intermediate arrays for a batch of text take about 30 times its size in memory.
BATCH_BYTES = 4 << 20

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, whether or not it is installed there."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(loadbay.__file__).parent
    archive = io.BytesIO()
    with zipfile.ZipFile(
        archive, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as zip_file:
        for source in package_dir.rglob("*.py"):
            zip_file.write(source, source.relative_to(package_dir.parent))
    path = new_work_path(spark, package_dir.name) + ".zip"
    Storage(spark).write_bytes(path, archive.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.Table]:
    """Rebatch rows into tables, preserving order. Each table ends with the row that brings it to ``target_bytes``."""
    buffered, remaining_bytes = [], target_bytes
    for batch in batches:
        offsets = np.append(0, np.cumsum(_estimate_row_bytes(batch)))
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            buffered.append(batch.slice(start, stop - start))
            remaining_bytes = remaining_bytes - (offsets[stop] - offsets[start])
            start = stop
            if remaining_bytes <= 0:
                yield pa.Table.from_batches(buffered)
                buffered, remaining_bytes = [], target_bytes
    if buffered:
        yield pa.Table.from_batches(buffered)


def _estimate_row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    sizes = np.full(len(batch), 16, np.int64)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
        else:
            sizes += column.nbytes // max(len(batch), 1)
    return sizes


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.Table]], Iterable[pa.Table]],
    ddl: str,
    target_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``transform`` to each partition's batches from :func:`rebatch_by_size`. ``ddl`` is the output schema."""
    ship_library(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in transform(rebatch_by_size(batches, target_bytes)):
            yield from table.to_batches()

    return df.mapInArrow(process_partition, ddl)


def map_values(
    spark: SparkSession,
    column: Column,
    transform: Callable[[pa.Array], pa.Array],
    ddl: str,
) -> Column:
    """Transform a column to type ``ddl`` in batches from :func:`rebatch_by_size`. Only that column leaves the JVM."""
    ship_library(spark)

    def process_partition(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in rebatch_by_size(
            pa.record_batch({"value": array}) for array in arrays
        ):
            yield transform(batch["value"].combine_chunks())

    return F.arrow_udf(process_partition, ddl)(column)
