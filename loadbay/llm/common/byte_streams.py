"""Read binary files in chunks inside Spark tasks, and access a stream of chunks by byte offset."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.llm.common.tasks import BATCH_BYTES, map_batches

# Spark's binaryFile reader loads each file as a single value, which is copied several times before reaching Python.
WHOLE_FILE_BYTES = 64 << 20


def map_files(
    spark: SparkSession,
    files: str,
    transform: Callable[[str, Iterable[bytes]], Iterable[pa.Table]],
    ddl: str,
    whole_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Apply ``transform`` to the path and byte chunks of each non-empty file matching a path or glob.

    Files larger than ``whole_bytes`` are streamed through Arrow, which supports mounted disks, HDFS and common object
    stores. Spark loads smaller files in full, as well as all files in a store Arrow cannot open, up to 2 GB each.
    """

    def process_partition(batches: Iterator[pa.Table]) -> Iterator[pa.Table]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            yield from transform(
                file["path"],
                _chunks(file["uri"]) if file["content"] is None else [file["content"]],
            )

    files_df = spark.read.format("binaryFile").load(files, recursiveFileLookup=True)
    files_df = files_df.selectExpr(
        "path", "_metadata.file_path AS uri", "length", "content"
    )
    large_files_df = files_df.filter(F.col("length") > whole_bytes).withColumn(
        "content", F.lit(None).cast("binary")
    )
    sample_uri = large_files_df.agg(F.min("uri")).first()[0]
    if sample_uri and _can_stream(sample_uri):
        files_df = large_files_df.union(files_df.filter(F.col("length") <= whole_bytes))
    return map_batches(files_df, process_partition, ddl)


def _open_raw_stream(uri: str) -> pa.NativeFile:
    """Open a file without decompression, whatever its extension. Hadoop's ``s3a`` scheme maps to Arrow's ``s3``."""
    file_system, path = FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
    return file_system.open_input_stream(path, compression=None)


def _can_stream(uri: str) -> bool:
    try:
        _open_raw_stream(uri).close()
    except (OSError, pa.ArrowException):
        return False
    return True


def _chunks(uri: str) -> Iterator[bytes]:
    with _open_raw_stream(uri) as file:
        while chunk := file.read(BATCH_BYTES):
            yield chunk


class ByteStream:
    """A stream of byte chunks addressed by absolute offset. Fetched bytes stay buffered until they are released."""

    def __init__(self, chunks: Iterable[bytes]):
        self._chunks = iter(chunks)
        self._held = bytearray()
        self._offset = 0

    def read(self, start: int, n_bytes: int) -> bytes:
        """Read ``n_bytes`` from offset ``start``, returning fewer only at the end of the stream."""
        while self._end < start + n_bytes and self._fetch():
            pass
        return bytes(self._held[start - self._offset : start - self._offset + n_bytes])

    def release(self, position: int) -> None:
        """Discard buffered bytes before ``position``. The stream must already have been read up to that offset."""
        del self._held[: position - self._offset]
        self._offset = position

    def skip_to(
        self, pattern: re.Pattern[bytes], start: int, max_match_bytes: int
    ) -> int:
        """Return the offset of the next match of at most ``max_match_bytes``, or of EOF. Skipped bytes are released."""
        self.release(max(start, self._offset))
        while (match := pattern.search(self._held)) is None:
            self.release(max(self._end - max_match_bytes, self._offset))
            if not self._fetch():
                return self._end
        return self._offset + match.start()

    @property
    def _end(self) -> int:
        return self._offset + len(self._held)

    def _fetch(self) -> bool:
        chunk = next(self._chunks, None)
        self._held += chunk or b""
        return chunk is not None
