"""Exact deduplication of a document stream against its entire history.

Spark's keyed state, stored in RocksDB with no TTL, holds one entry per digest: the id and *locator* (file path
and row index) of the first document with that digest. The state holds no text. When a later document matches an
entry, both texts are loaded by locator and compared in full, so hash collisions cannot affect the result.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loadbay.frames import create_local_dataframe
from loadbay.llm.common.columns import document_id, document_text
from loadbay.llm.common.groups import deterministic_salt, with_group_summary
from loadbay.llm.common.staging import staged, write_table
from loadbay.session import scoped_settings
from loadbay.storage import Storage, join_path, literal_path, new_work_path

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    # With fallocate, each partition's state store preallocates megabytes of local disk, even when nearly empty.
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
}
# Field order defines precedence: earliest micro-batch first, then smallest id.
_DOCUMENT_DDL = "struct<arrived: timestamp, unnumbered: boolean, doc_id: long, file: string, row: long>"
_DEDUP_RESULT_DDL = f"digest string, document {_DOCUMENT_DDL}, keeper {_DOCUMENT_DDL}"
# Lookups of up to this many rows prefilter the scan with a broadcast semi join, at 8 bytes per locator.
_MAX_BROADCAST_LOCATORS = 2_000_000


def normalised_text() -> Column:
    """Collapse each run of ASCII whitespace in ``text`` to one space. The regex skips existing single spaces."""
    return F.regexp_replace(
        document_text(), r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " "
    )


def sha256_hex(text: Column) -> Column:
    return F.sha2(text, 256)


@dataclass(frozen=True)
class StreamingDedup:
    """Resumable streaming deduplication that persists its checkpoint and results in the ``store`` directory.

    Texts are compared by :func:`normalised_text`, with null treated as empty. The canonical document (``keeper``)
    of a duplicate group comes from the earliest micro-batch and never changes. Ties within a batch are broken by
    smallest ``doc_id`` (nulls last), then by locator, so exactly one of several identical rows is kept. Other
    columns are ignored. Input files must not be moved or deleted, because locators reference them.
    """

    spark: SparkSession
    store: str
    digest: Callable[[Column], Column] = sha256_hex

    def start(
        self,
        source_path: str,
        *,
        schema: StructType | None = None,
        files_per_batch: int | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start streaming the Parquet files at ``source_path``.

        ``interval`` sets a processing-time trigger. By default, only the currently available files are processed.
        """
        schema = schema or self.spark.read.parquet(source_path).schema
        reader = self.spark.readStream.schema(schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source rejects a single file path, but accepts a glob that matches it.
        source_df = reader.parquet(
            re.sub(r"([^/]+)/*$", r"{\1}", source_path), recursiveFileLookup=True
        )

        arrived_at = F.current_timestamp().alias("arrived")
        is_null_id = F.col("doc_id").isNull().alias("unnumbered")
        document = F.struct(
            arrived_at, is_null_id, document_id(), *_row_locator_columns(source_df)
        ).alias("document")
        # Both branches reuse this shuffle, so each text is hashed once. Duplicates are pre-aggregated before
        # they reach the state store.
        hashed = source_df.select(
            self.digest(normalised_text()).alias("digest"), document
        ).repartition("document")
        canonical = hashed.groupBy("digest").agg(F.min("document").alias("document"))
        combined = hashed.withColumn("from_state", F.lit(False)).union(
            canonical.withColumn("from_state", F.lit(True))
        )

        writer = combined.writeStream.outputMode("update").option(
            "checkpointLocation", join_path(self.store, "state")
        )
        writer = writer.foreachBatch(
            lambda batch_df, batch_id: self._judge(batch_df, batch_id, schema)
        )
        with scoped_settings(self.spark, _ROCKSDB_STATE_CONF):
            return (
                writer.trigger(processingTime=interval)
                if interval
                else writer.trigger(availableNow=True)
            ).start()

    def verdicts(self) -> DataFrame:
        """Return each processed document's ``digest``, with ``document`` and ``keeper`` as id and locator structs."""
        return self._published("verdicts", _DEDUP_RESULT_DDL)

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each processed document.

        Unlike :meth:`verdicts`, this view keeps the smallest id in each group regardless of arrival order.
        """
        member = F.struct(
            "document.unnumbered", "document.doc_id", "document.file", "document.row"
        )
        members = self.verdicts().select("digest", "keeper", member.alias("member"))
        return with_group_summary(members, "keeper", "member").selectExpr(
            "member.doc_id",
            "group_least.doc_id AS keep_id",
            "group_size",
            "member = group_least AS kept",
            "digest",
        )

    def _published(self, table: str, ddl: str) -> DataFrame:
        if not Storage(self.spark).children(join_path(self.store, "batches")):
            return create_local_dataframe(self.spark, [], ddl)
        return self.spark.read.schema(ddl).parquet(
            join_path(self.store, "batches", "*", table)
        )

    def _judge(self, batch_df: DataFrame, batch_id: int, schema: StructType) -> None:
        """Deduplicate a micro-batch and commit its results with a single rename.

        A replayed batch is still executed, so that the state store is restored.
        """
        storage = Storage(self.spark)
        commit_path = join_path(self.store, "batches", str(batch_id))
        with storage.scratch_folder(self.store, "judging") as scratch_dir:
            # Write and re-read the batch: the streaming session disables AQE, so it would not split a skewed digest.
            write_table(batch_df, join_path(scratch_dir, "batch"))
            rows = self.spark.read.schema(batch_df.schema).parquet(
                join_path(scratch_dir, "batch")
            )
            if storage.exists(commit_path):
                return
            canonical = rows.filter("from_state").selectExpr(
                "digest", "document AS keeper"
            )
            matches = staged(
                rows.filter("NOT from_state")
                .drop("from_state")
                .join(canonical, "digest"),
                scratch_dir,
            )

            staging_path = join_path(scratch_dir, "outcome")
            false_matches = self._refuted(
                matches.filter("document != keeper"), schema, scratch_dir
            )
            collisions = write_table(
                false_matches, join_path(staging_path, "collisions")
            )
            if collisions.count():
                matches = self._with_true_keepers(matches, collisions)
            write_table(
                matches.select("digest", "document", "keeper"),
                join_path(staging_path, "verdicts"),
            )
            storage.move(staging_path, commit_path)

    def _refuted(
        self, matches: DataFrame, schema: StructType, scratch_dir: str
    ) -> DataFrame:
        """Return the ``document`` and ``text`` of hash collisions: matches that differ from the canonical text.

        The join is salted to spread out skewed digests, with the canonical text replicated for each salt value.
        """
        salted = matches.withColumn(
            "piece", deterministic_salt("document.file", "document.row")
        )
        candidates = salted.selectExpr(
            "digest", "piece", "document", "false AS is_keeper"
        )
        canonical = salted.selectExpr(
            "digest", "piece", "keeper AS document", "true AS is_keeper"
        ).distinct()
        texts = staged(
            self._with_texts(staged(candidates.union(canonical), scratch_dir), schema),
            scratch_dir,
        )
        expected = texts.filter("is_keeper").selectExpr(
            "digest", "piece", "text AS expected"
        )
        text_pairs = texts.filter("NOT is_keeper").join(
            expected.hint("merge"), ["digest", "piece"]
        )
        return text_pairs.filter("text != expected").select("document", "text")

    def _with_texts(self, lookups: DataFrame, schema: StructType) -> DataFrame:
        """Add the normalised ``text`` of each ``document``, reading only the referenced files."""
        rows_per_file = dict(lookups.groupBy("document.file").count().collect())
        if not rows_per_file:
            return lookups.withColumn("text", F.lit(""))
        source_df = self.spark.read.schema(schema).parquet(
            *map(literal_path, rows_per_file)
        )
        texts = source_df.select(*_row_locator_columns(source_df), "text")
        if sum(rows_per_file.values()) <= _MAX_BROADCAST_LOCATORS:
            locator_hashes = F.broadcast(
                lookups.select(
                    F.xxhash64("document.file", "document.row").alias("place")
                )
            )
            texts = texts.join(
                locator_hashes, F.xxhash64("file", "row") == F.col("place"), "left_semi"
            )
        joined = lookups.hint("merge").join(
            texts, F.expr("document.file = file AND document.row = row")
        )
        return joined.select(*lookups.columns, normalised_text().alias("text"))

    def _with_true_keepers(
        self, matches: DataFrame, collisions: DataFrame
    ) -> DataFrame:
        """Reassign ``keeper`` for hash collisions by grouping on the full text across all batches."""
        all_collisions = collisions.union(
            self._published("collisions", f"document {_DOCUMENT_DDL}, text string")
        )
        canonical = all_collisions.groupBy("text").agg(F.min("document").alias("first"))
        corrected = matches.join(
            collisions.join(canonical, "text").drop("text"), "document", "left"
        )
        return corrected.withColumn("keeper", F.coalesce("first", "keeper"))


def _row_locator_columns(df: DataFrame) -> list[Column]:
    metadata = df.metadataColumn("_metadata")
    return [metadata["file_path"].alias("file"), metadata["row_index"].alias("row")]


def deduplicate_files(spark: SparkSession, source_path: str) -> StreamingDedup:
    """Run a new :class:`StreamingDedup` over all Parquet files at ``source_path`` and return it once finished."""
    dedup = StreamingDedup(spark, new_work_path(spark, "dedup"))
    dedup.start(source_path).awaitTermination()
    return dedup


def drop_exact_copies(documents: DataFrame) -> DataFrame:
    """Drop exact duplicates using the rules of :class:`StreamingDedup`, preserving all columns.

    Rows are first staged to shared storage to give each one a locator. Empty input returns an empty DataFrame.
    """
    spark = documents.sparkSession
    staging_path = new_work_path(documents.sparkSession, "landed")
    # Use placeholder names so other columns cannot clash with the reader's columns or be rejected by Parquet.
    safe_names = [
        name if name in ("doc_id", "text") else f"other_{i}"
        for i, name in enumerate(documents.columns)
    ]
    staged_df = write_table(documents.toDF(*safe_names), staging_path)
    duplicates = (
        deduplicate_files(spark, staging_path).verdicts().filter("document != keeper")
    )
    rows_to_drop = staged(duplicates.select("document.file", "document.row"))
    deduped = staged_df.select("*", *_row_locator_columns(staged_df)).join(
        rows_to_drop, ["file", "row"], "left_anti"
    )
    return deduped.select(*safe_names).toDF(*documents.columns)
