"""File-based table sink with crash-safe append and partition rewrite operations.

A plain directory has no transactions. These methods use a hidden staging directory and a small
manifest instead, so a job interrupted at any point can be rerun. They assume a single writer per
table at a time. Existing files are only ever replaced through Spark's own overwrite.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from loadbay.errors import InvalidRequestError, PendingRewriteError
from loadbay.formats import (
    FILE_FORMATS,
    validate_choice,
    validate_output_format,
    get_source_name,
)
from loadbay.frames import create_local_dataframe, quoted
from loadbay.operators.keys import has_key_in
from loadbay.operators.layout import Layout
from loadbay.session import run_concurrently
from loadbay.sinks.target import Target
from loadbay.sources.schemas import find_dropped_columns, infer_merged_schema
from loadbay.storage import Storage, join_path, literal_path, load_folder
from loadbay.tables import TableSpec

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class FileTable(Target):
    """A path-based Parquet, ORC, Avro, JSON or Delta table with no catalog entry."""

    def __post_init__(self) -> None:
        validate_choice(
            "format for a plain path", self.format, (*FILE_FORMATS, "delta")
        )
        validate_output_format(self.format, self.codec)

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        prefix: str,
        table: TableSpec,
        schema: StructType | None = None,
        **options,
    ) -> FileTable:
        """Return the table at ``<prefix>/<name>`` with its default layout and, unless overridden, declared schema."""
        return cls(
            spark,
            join_path(prefix, table.name),
            schema or table.schema,
            Layout(table.partition_by),
            **options,
        )

    def exists(self) -> bool:
        return Storage(self.spark).exists(self.location)

    def create_if_absent(self) -> None:
        """Create the table directory so it can be read as an empty table before the first write."""
        Storage(self.spark).make_folder(self.location)

    def has_data(self) -> bool:
        """Return whether the table has at least one data file."""
        return any(_iter_data_files(Storage(self.spark), self.location))

    def _scan(self) -> DataFrame:
        reader = self.spark.read.format(get_source_name(self.format))
        if self.format == "json":
            # Fail on malformed lines so they are not read, and later rewritten, as all-null rows.
            reader = reader.option("mode", "FAILFAST")
        # An explicit schema skips inference, preserves the partition key type, and allows reading an empty table.
        return load_folder(
            self.spark,
            reader if self.format == "delta" else reader.schema(self.schema),
            self.location,
        )

    def _save(self, prepared_df: DataFrame, mode: str) -> None:
        if mode == "append":
            self._check_can_change()
        elif (storage := Storage(self.spark)).read_note(self._rewrite_note):
            # Clear the interrupted rewrite's manifest so recovery cannot restore the rows being replaced.
            storage.write_note(self._rewrite_note, {})
        self._writer(prepared_df, mode).save(self.location)

    def in_partitions(self, partitions: Iterable[tuple]) -> Column:
        """Return a predicate matching table rows, or :meth:`list_files` rows, in the given partitions."""
        return has_key_in(
            [self.schema[key] for key in self.layout.partition_by], partitions
        )

    def as_stored(self, rows: DataFrame) -> DataFrame:
        """Convert empty partition values to null, as they will read back. Partition paths do not distinguish them."""
        string_keys = [
            key
            for key in self.layout.partition_by
            if isinstance(self.schema[key].dataType, StringType)
        ]
        return (
            rows.withColumns(
                {key: F.nullif(F.col(quoted(key)), F.lit("")) for key in string_keys}
            )
            if string_keys
            else rows
        )

    def list_files(self) -> DataFrame:
        """Return the partition columns, ``path`` and ``n_bytes`` of each data file without opening it."""
        self._require_plain_files()
        keys = self.layout.partition_by
        schema = StructType(
            [
                *StructType.fromDDL(_FILE_LISTING_SCHEMA),
                *[self.schema[key] for key in keys],
            ]
        )
        if self.has_data():
            files_df = load_folder(
                self.spark,
                self.spark.read.format("binaryFile").schema(schema),
                self.location,
            )
        else:
            files_df = create_local_dataframe(self.spark, [], schema.toDDL())
        return files_df.selectExpr(*map(quoted, keys), "path", "length AS n_bytes")

    def overwrite_partitions(self, rows: DataFrame) -> int:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

        ``rows`` must not be derived from this table; use :meth:`rewrite_partitions` in that case.
        """

        def save(prepared_df: DataFrame) -> None:
            self._writer(prepared_df, "overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).save(self.location)

        self._check_can_change()
        return self._lay_out_and_count(rows, save)

    def drop_partitions(self, partitions: Collection[tuple]) -> None:
        """Truncate the given partitions, leaving the files of all other partitions untouched."""
        self._check_can_change()
        self._empty_folders(self._folders_of(partitions))

    def rewrite_partitions(
        self, rows: DataFrame, may_vacate: Collection[tuple] = ()
    ) -> None:
        """Replace partitions with rows derived from those same partitions.

        The new files are written once, in their final layout, to a hidden staging directory next to the table
        and recorded in a manifest. Only then are the old partitions truncated and the new files moved in. After
        an interruption, :meth:`finish_rewrite` resumes from the manifest. ``may_vacate`` lists partitions to
        leave empty unless they appear in ``rows``. If any file to be removed has a column missing from this
        table's schema, the rewrite fails without changing anything.
        """
        self._require_plain_files()
        self._check_can_change()
        storage = Storage(self.spark)
        with storage.scratch_folder(
            posixpath.dirname(storage.qualified(self.location)), "_rewriting"
        ) as scratch_dir:
            staging_dir = join_path(scratch_dir, "files")
            replace(self, location=staging_dir).write(rows)
            staged_folders = {
                "/".join(path_parts[:-1])
                for path_parts in _iter_data_files(storage, staging_dir)
            }
            folders = sorted(staged_folders | self._folders_of(may_vacate))
            folders = [
                folder
                for folder in folders
                if any(_iter_data_files(storage, join_path(self.location, folder)))
            ]
            if not (dropped_columns := self._columns_beyond_schema(folders)):
                storage.write_note(
                    self._rewrite_note, {"files": staging_dir, "to_empty": folders}
                )
                self.finish_rewrite()
        if dropped_columns:
            raise InvalidRequestError(
                f"rewriting {self.location} would lose the columns {dropped_columns}"
            )

    def finish_rewrite(self) -> None:
        """Complete the pending rewrite recorded in the manifest, if any."""
        self._require_plain_files()
        storage = Storage(self.spark)
        manifest = storage.read_note(self._rewrite_note)
        if not manifest:
            return
        if manifest["to_empty"] and not storage.exists(manifest["files"]):
            raise PendingRewriteError(
                f"the new files of {self.location} are missing from {manifest['files']}"
            )
        # Track this step with a separate marker: an interrupted update would leave the manifest unreadable.
        truncation_marker = join_path(manifest["files"], "_emptied")
        if not storage.exists(truncation_marker):
            self._empty_folders(manifest["to_empty"])
            storage.make_folder(truncation_marker)
        self.adopt_files(manifest["files"])
        storage.write_note(self._rewrite_note, {})

    def append_once(self, rows: DataFrame, receipt: str) -> int:
        """Append rows exactly once across retries that use the same ``receipt`` path.

        The files are staged in a hidden directory inside the table and moved into place only after a manifest
        is written to ``receipt``. A retry that finds the manifest just moves any remaining staged files.
        """
        self._require_plain_files()
        self._check_can_change()
        if (n_rows := self.finish_append(receipt)) is not None:
            return n_rows
        storage = Storage(self.spark)
        with storage.scratch_folder(self.location, "_incoming") as scratch_dir:
            staging_dir = join_path(scratch_dir, "files")
            n_rows = replace(self, location=staging_dir).write(rows)
            storage.write_note(receipt, {"files": staging_dir, "n_rows": n_rows})
            self.adopt_files(staging_dir)
        return n_rows

    def finish_append(self, receipt: str) -> int | None:
        """Complete the append recorded at ``receipt`` and return its row count, or None if there is no manifest."""
        if manifest := Storage(self.spark).read_note(receipt):
            self.adopt_files(manifest["files"])
            return manifest["n_rows"]
        return None

    def append_by_delivery(self, rows: DataFrame, delivery_column: str) -> int:
        """Append multiple deliveries in one pass, each to separate files. ``delivery_column`` is not stored."""
        self._require_plain_files()
        self._check_can_change()
        self.conform(rows.drop(delivery_column))
        storage = Storage(self.spark)
        staging_layout = replace(
            self.layout, partition_by=(delivery_column, *self.layout.partition_by)
        )
        with storage.scratch_folder(self.location, "_incoming") as scratch_dir:
            staging_dir = join_path(scratch_dir, "files")
            n_rows = replace(
                self, location=staging_dir, schema=rows.schema, layout=staging_layout
            ).write(rows)
            for index, folder in enumerate(
                name for name in storage.children(staging_dir) if "=" in name
            ):
                self.adopt_files(
                    join_path(staging_dir, folder), name_prefix=f"delivery-{index}-"
                )
        return n_rows

    def adopt_files(self, staging_dir: str, name_prefix: str = "") -> None:
        """Move staged data files with the same layout into this table. New partition directories are moved whole."""
        storage = Storage(self.spark)
        existing_entries = set(storage.children(self.location))
        moves = {}
        for *folders, name in _iter_data_files(storage, staging_dir):
            if folders and folders[0] not in existing_entries and not name_prefix:
                moves[join_path(staging_dir, folders[0])] = join_path(
                    self.location, folders[0]
                )
            else:
                moves[join_path(staging_dir, *folders, name)] = join_path(
                    self.location, *folders, name_prefix + name
                )
        storage.move_all(moves)

    @property
    def _rewrite_note(self) -> str:
        """Rewrite manifest path, next to the table because Spark clears an unpartitioned table's whole directory."""
        parent, name = posixpath.split(self.location.rstrip("/"))
        return posixpath.join(parent, f"_{name}.rewrite.json")

    def _folders_of(self, partitions: Collection[tuple]) -> set[str]:
        """Return the directories containing files of the given partitions, relative to the table root."""
        if not partitions:
            return set()
        files_df = self.list_files().filter(self.in_partitions(partitions))
        depth = len(self.layout.partition_by)
        folders_df = files_df.select(
            F.slice(F.split("path", "/"), -depth - 1, depth)
        ).distinct()
        return {"/".join(path_parts) for (path_parts,) in folders_df.collect()}

    def _empty_folders(self, folders: Iterable[str]) -> None:
        """Truncate directories by overwriting with no rows. Partitioning the write avoids leaving an empty file."""
        empty_df = self.spark.sql("SELECT 0 AS value, 0 AS folder LIMIT 0")

        def truncate_folder(folder: str) -> None:
            writer = empty_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "static"
            )
            writer.partitionBy("folder").parquet(join_path(self.location, folder))

        run_concurrently(
            self.spark,
            truncate_folder,
            folders,
            self.spark.sparkContext.defaultParallelism,
        )

    def _columns_beyond_schema(self, folders: Collection[str]) -> list[str]:
        if not folders:
            return []
        storage = Storage(self.spark)
        paths = [
            literal_path(storage.uri(join_path(self.location, folder)))
            for folder in folders
        ]
        return list(
            find_dropped_columns(
                infer_merged_schema(self.spark, paths, self.format), self.schema
            )
        )

    def _check_can_change(self) -> None:
        """Raise if a rewrite is pending or the stored partitioning, format or schema does not match this table.

        Spark does not validate writes to a plain directory, so incompatible files would only fail on a later read.
        """
        storage = Storage(self.spark)
        if storage.read_note(self._rewrite_note):
            raise PendingRewriteError(
                f"{self.location} has an unfinished merge or compaction; run it again first"
            )
        if self.format != "delta" and (
            sample_file := next(_iter_data_files(storage, self.location), None)
        ):
            self._check_fits(sample_file)

    def _check_fits(self, path_parts: tuple[str, ...]) -> None:
        *folders, name = path_parts
        keys = tuple(unquote(folder.partition("=")[0]) for folder in folders)
        path = join_path(self.location, *path_parts)
        if keys != self.layout.partition_by:
            raise InvalidRequestError(
                f"{self.location} is partitioned by {keys}, not by {self.layout.partition_by}"
            )
        if other_formats := set(name.split(".")[1:]) & set(FILE_FORMATS) - {
            self.format
        }:
            raise InvalidRequestError(
                f"{self.location} holds {other_formats.pop()} files, not {self.format}"
            )
        if self.format == "json":
            # JSON has no types to compare, but every line of a table includes all of its column names.
            line = self.spark.read.text(path).first()
            if line and (
                unknown_columns := sorted(
                    json.loads(line.value).keys() - set(self.schema.names)
                )
            ):
                raise InvalidRequestError(
                    f"the rows do not have the columns of {self.location}: {unknown_columns}"
                )
        else:
            stored_df = self.spark.read.format(get_source_name(self.format)).load(path)
            if {*stored_df.columns, *keys} < set(self.schema.names):
                # This file may predate some of the table's columns.
                merged_schema = infer_merged_schema(
                    self.spark, [self.location], self.format
                )
                stored_df = create_local_dataframe(
                    self.spark, [], merged_schema.toDDL()
                )
            self.conform(
                stored_df.withColumns(
                    {key: F.lit(None).cast(self.schema[key].dataType) for key in keys}
                )
            )

    def _require_plain_files(self) -> None:
        if self.format not in FILE_FORMATS:
            raise InvalidRequestError(
                f"the files of a {self.format} table belong to its connector"
            )


def _iter_data_files(storage: Storage, folder: str) -> Iterator[tuple[str, ...]]:
    """Yield each data file as a tuple of its partition directories and file name, listing directories lazily."""
    for name in storage.children(folder):
        if "=" in name:
            yield from (
                (name, *rest)
                for rest in _iter_data_files(storage, join_path(folder, name))
            )
        elif not name.startswith(("_", ".")):
            yield (name,)
