"""Utilities for directories and small control files on any Hadoop file system (HDFS, object stores, local disk)."""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import batched
from typing import TypeVar
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from loadbay.errors import InvalidRequestError
from loadbay.jvm import get_hadoop_path_class, get_hadoop_conf
from loadbay.session import scoped_settings

Header = TypeVar("Header")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# An autoscaling cluster may have very few cores when the first directory listing runs.
_MIN_PARALLEL_CALLS = 8
_MAX_BUFFERED_HEADERS = 1_000


def join_path(base_path: str, *parts: str) -> str:
    """Join parts of a path or URI with forward slashes."""
    return "/".join([base_path.rstrip("/"), *parts])


def unique_name(label: str) -> str:
    """Generate a name that is unique across runs, for use as a directory, view or database name."""
    return f"{label}_{uuid.uuid4().hex}"


def literal_path(uri: str) -> str:
    """Decode a ``_metadata.file_path`` URI and escape glob characters so that a reader matches only that file."""
    return re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", unquote(uri))


class Storage:
    """Hadoop file system client that uses the session's configuration and credentials."""

    def __init__(self, spark: SparkSession):
        self._path_class = get_hadoop_path_class(spark)
        self._settings = get_hadoop_conf(spark)
        self._context = spark.sparkContext

    def _resolve(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, with scheme and authority, so that equivalent paths compare equal."""
        file_system, hadoop_path = self._resolve(path)
        return file_system.makeQualified(hadoop_path).toString()

    def lies_in(self, path: str, directory: str) -> bool:
        """Return whether ``path`` is ``directory`` or one of its descendants. Neither has to exist."""
        return join_path(self.qualified(path), "").startswith(
            join_path(self.qualified(directory), "")
        )

    def uri(self, path: str) -> str:
        """Return the qualified path as a percent-encoded URI, matching the format of ``_metadata.file_path``."""
        return self._path_class(self.qualified(path)).toUri().toString()

    def exists(self, path: str) -> bool:
        file_system, hadoop_path = self._resolve(path)
        return file_system.exists(hadoop_path)

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under a path."""
        file_system, hadoop_path = self._resolve(path)
        return file_system.getContentSummary(hadoop_path).getLength()

    def make_folder(self, path: str) -> None:
        file_system, hadoop_path = self._resolve(path)
        file_system.mkdirs(hadoop_path)

    def children(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's immediate children, or an empty list if it does not exist."""
        file_system, hadoop_path = self._resolve(directory)
        if not file_system.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(hadoop_path)
        )

    def move(self, source: str, destination: str) -> None:
        """Rename a file or directory. The destination must not already exist."""
        file_system, source_path = self._resolve(source)
        destination_path = self._path_class(destination)
        if file_system.exists(destination_path):
            raise FileExistsError(destination)
        file_system.mkdirs(destination_path.getParent())
        if not file_system.rename(source_path, destination_path):
            raise OSError(f"could not move {source} to {destination}")

    def move_all(self, destinations: Mapping[str, str]) -> None:
        """Move each source to its destination concurrently, using a thread pool sized to the cluster's parallelism.

        On an object store a move is a server-side copy, so the threads spend most of their time waiting.
        """
        with ThreadPoolExecutor(
            max(self._context.defaultParallelism, _MIN_PARALLEL_CALLS)
        ) as pool:
            list(pool.map(self.move, destinations, destinations.values()))

    def read_headers(
        self, uris: Iterable[str], parse: Callable[[JavaObject], Header]
    ) -> Iterator[tuple[str, Header]]:
        """Read file headers concurrently with ``parse``, yielding ``(uri, header)`` for each URI from a scan."""

        def read_header(uri: str) -> tuple[str, Header]:
            file_system, hadoop_path = self._resolve(unquote(uri))
            stream = file_system.open(hadoop_path)
            try:
                return uri, parse(stream)
            finally:
                stream.close()

        with ThreadPoolExecutor(
            max(self._context.defaultParallelism, _MIN_PARALLEL_CALLS)
        ) as pool:
            for uri_batch in batched(uris, _MAX_BUFFERED_HEADERS):
                yield from pool.map(read_header, uri_batch)

    def write_bytes(self, path: str, content: bytes) -> None:
        file_system, hadoop_path = self._resolve(path)
        stream = file_system.create(hadoop_path, True)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode("utf-8"))

    def write_note(self, path: str, state: dict) -> None:
        """Write job state to a small JSON control file."""
        self.write_text(path, json.dumps(state))

    def read_note(self, path: str) -> dict | None:
        """Read a JSON control file, returning None if it is missing or was only partially written."""
        file_system, hadoop_path = self._resolve(path)
        if not file_system.exists(hadoop_path):
            return None
        stream = file_system.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()

    @contextmanager
    def scratch_folder(self, parent_dir: str, label: str) -> Iterator[str]:
        """Create a scratch directory under ``parent_dir`` and delete it when the block succeeds.

        The directory is kept on failure, because a restart may need its contents to finish the job.
        """
        scratch_dir = join_path(parent_dir, unique_name(label))
        file_system, hadoop_path = self._resolve(scratch_dir)
        file_system.mkdirs(hadoop_path)
        yield scratch_dir
        file_system.delete(hadoop_path, True)


def shared_root(spark: SparkSession) -> str:
    """Return the shared storage root, which is accessible to all executors and survives executor loss."""
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise InvalidRequestError(
            f"set {SHARED_FOLDER_SETTING} to a folder on storage that the cluster shares"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="loadbay-"))
    return spark.sparkContext.getCheckpointDir()


def new_work_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage for intermediate output that backs a returned DataFrame."""
    return join_path(shared_root(spark), unique_name(label))


@contextmanager
def shared_scratch(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a scratch directory on shared storage for data that is only needed inside the block."""
    with Storage(spark).scratch_folder(shared_root(spark), label) as scratch_dir:
        yield scratch_dir


def load_folder(
    spark: SparkSession, reader: DataFrameReader, path: str | list[str]
) -> DataFrame:
    """Load a directory with one file listing task per core, instead of Spark's default of one per subdirectory."""
    n_tasks = max(spark.sparkContext.defaultParallelism, _MIN_PARALLEL_CALLS)
    with scoped_settings(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(n_tasks)},
    ):
        return reader.load(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new path as Parquet and read it back.

    The result is computed once and survives executor loss, and Spark has accurate size statistics
    when it decides whether to broadcast it.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
