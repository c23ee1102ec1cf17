"""Lookup tables with 64-bit keys, aggregated from and queried by the blocks of a corpus.

A table is split into the shards that blocks route their keys to. Each shard is one row holding a small Parquet
file as a binary value. Its keys are sorted and delta-encoded, and it stays compressed during a shuffle.
Shards are processed one *shard range* at a time, so shuffle files only hold the keys of a single range.
Each range is stored as a bucketed table, so lookups shuffle only the requested keys and not the shards.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from loadbay.llm.common.arrays import (
    unique_hashes,
    find_hashes,
    flatten_binary_array,
    count_values,
)
from loadbay.llm.common.blocks import (
    KEYS_PER_SHARD,
    DocumentBlock,
    BlockStore,
    build_message_ddl,
    route_to_blocks,
    route_to_shards,
    decode_message_values,
)
from loadbay.llm.common.staging import find_bucket_labels
from loadbay.llm.common.tasks import map_batches
from loadbay.llm.common.words import HashedTokens

SHARD_DDL = "table int, shard long, entries binary"
# Starting a Python task costs about as much as processing one shard.
_SHARDS_PER_TASK = 3

ColumnArrays = dict[str, np.ndarray]
# Yields a block's entries for a shard range, per table: (table id, ascending distinct keys, values by column name).
EntryEmitter = Callable[[HashedTokens], Iterator[tuple[int, np.ndarray, ColumnArrays]]]


@dataclass(frozen=True)
class ShardRange:
    """A contiguous range of ``shards``, out of ``n_shards``, across tables numbered from 1.

    Shards are assigned round-robin to the ``buckets`` from :func:`plan_buckets`, if any.
    """

    shards: range
    n_shards: int
    buckets: tuple[int, ...] = ()

    @classmethod
    def cut(
        cls, n_shards: int, n_parts: int, buckets: Sequence[int] = ()
    ) -> list[ShardRange]:
        """Split the shards into evenly sized ranges that cover every key exactly once."""
        boundaries = sorted({n_shards * i // n_parts for i in range(n_parts + 1)})
        return [
            cls(range(start, stop), n_shards, tuple(buckets))
            for start, stop in pairwise(boundaries)
        ]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the indexes of the keys that fall in this range."""
        low, high = (
            -(-(shard << 32) // self.n_shards) << 32
            for shard in (self.shards.start, self.shards.stop)
        )
        return np.flatnonzero((keys >= np.uint64(low)) & (keys <= np.uint64(high - 1)))

    def sum_up(
        self,
        blocks: BlockStore,
        emit_entries: EntryEmitter,
        value_dtypes: Mapping[str, type],
        finalize: Callable[..., ColumnArrays] = dict,
    ) -> DataFrame:
        """Sum the blocks' emitted values by key and return this range's shards, each with its ``bucket``.

        ``finalize`` converts the sums into the columns to store.
        """

        def aggregate_shard(messages: pa.Table) -> pa.Table:
            keys = unique_hashes(flatten_binary_array(messages["keys"], np.uint64))
            sums = {
                name: np.bincount(
                    keys.inverse, decode_message_values(messages, name, dtype)
                ).astype(dtype)
                for name, dtype in value_dtypes.items()
            }
            entries = _serialize_entries(keys.values, finalize(**sums))
            return pa.table(
                {
                    "table": messages["table"][:1],
                    "shard": messages["shard"][:1],
                    "entries": [entries],
                }
            )

        by_shard = self._by_shard(
            self._send(blocks, emit_entries, *value_dtypes),
            F.lit(0),
            1,
            len(self.buckets),
        )
        return self._with_bucket(by_shard.applyInArrow(aggregate_shard, SHARD_DDL))

    def look_up(
        self,
        shards: DataFrame,
        blocks: BlockStore,
        extract_keys: Callable[[HashedTokens], list[np.ndarray]],
        *names: str,
    ) -> DataFrame:
        """Return responses with the named values of each distinct key in this range, defaulting to 0 if missing.

        ``extract_keys`` returns the keys for each table, at most one per token. If the requests exceed what a shard
        should hold in memory, they are spread across replicas of it. Otherwise a bucketed table is not shuffled.
        """
        n_replicas = max(
            math.ceil(blocks.n_tokens / (self.n_shards * KEYS_PER_SHARD)), 1
        )

        def emit_lookup_keys(
            tokens: HashedTokens,
        ) -> Iterator[tuple[int, np.ndarray, ColumnArrays]]:
            for table_id, keys in enumerate(extract_keys(tokens), 1):
                yield table_id, count_values(keys.take(self.find(keys)))[0], {}

        def build_responses(requests: pa.Table, shard_rows: pa.Table) -> pa.Table:
            requested_keys = flatten_binary_array(requests["keys"], np.uint64)
            values = dict.fromkeys(names, np.zeros(len(requested_keys), np.uint8))
            if len(requests) and len(shard_rows):
                entries = _deserialize_entries(shard_rows["entries"][0])
                keys = entries["key"].to_numpy().view(np.uint64)
                positions = find_hashes(keys, requested_keys)
                found = keys.take(positions) == requested_keys
                for name in values.keys() & entries.column_names:
                    values[name] = (
                        entries[name].take(positions).fill_null(0).to_numpy() * found
                    )
            return route_to_blocks(requests, **values).append_column(
                "table", requests["table"]
            )

        requests_df = self._send(blocks, emit_lookup_keys)
        if self.buckets and n_replicas == 1:
            grouped_requests = self._with_bucket(requests_df).groupBy(
                "bucket", "shard", "table"
            )
            grouped_shards = shards.groupBy("bucket", "shard", "table")
        else:
            grouped_requests = self._by_shard(
                requests_df, F.pmod(F.xxhash64("block"), n_replicas), n_replicas
            )
            grouped_shards = self._by_shard(
                shards,
                F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))),
                n_replicas,
            )
        return grouped_requests.cogroup(grouped_shards).applyInArrow(
            build_responses, build_message_ddl(*names) + ", table int"
        )

    def _send(
        self, blocks: BlockStore, emit_entries: EntryEmitter, *names: str
    ) -> DataFrame:
        def build_messages(block: DocumentBlock) -> pa.Table:
            messages = []
            for table_id, keys, values in emit_entries(block.words):
                rows = route_to_shards(block.number, keys, self.n_shards, **values)
                messages.append(
                    rows.append_column(
                        "table", pa.array(np.full(len(rows), table_id, np.int32))
                    )
                )
            return pa.concat_tables(messages)

        # Each block emits only the keys in this range, so a task can process proportionally more blocks.
        n_keys = blocks.n_tokens * len(self.shards) // self.n_shards
        coalesced_blocks = replace(
            blocks,
            frame=blocks.frame.coalesce(
                _choose_task_count(blocks.frame, n_keys / KEYS_PER_SHARD)
            ),
        )
        return coalesced_blocks.map(
            build_messages, build_message_ddl(*names) + ", keys binary, table int"
        )

    def _by_shard(
        self,
        rows: DataFrame,
        replica_id: Column,
        n_replicas: int,
        n_tasks: int | None = None,
    ) -> GroupedData:
        """Group by shard replica and table, partitioning round-robin because hashing would load tasks unevenly."""
        slot_id = (
            (F.col("shard") - self.shards.start) * n_replicas + F.col("copy")
        ).cast("int")
        assigned_df = rows.withColumn("copy", replica_id).withColumn("turn", slot_id)
        n_slots = len(self.shards) * n_replicas
        return assigned_df.repartitionById(
            min(n_slots, n_tasks or _choose_task_count(rows, n_slots)), "turn"
        ).groupBy("turn", "table")

    def _with_bucket(self, rows: DataFrame) -> DataFrame:
        labels = F.expr(f"array({', '.join(f'{label}L' for label in self.buckets)})")
        return rows.withColumn(
            "bucket", labels[(F.col("shard") - self.shards.start) % len(self.buckets)]
        )


def plan_buckets(blocks: BlockStore, n_shards: int, n_parts: int) -> list[int]:
    """Return the bucket labels for a shard range, one per aggregation task."""
    shards_per_range = math.ceil(n_shards / n_parts)
    return find_bucket_labels(
        blocks.frame.sparkSession,
        min(shards_per_range, _choose_task_count(blocks.frame, shards_per_range)),
    )


def _choose_task_count(rows: DataFrame, n_shards: float) -> int:
    """Return the number of tasks needed for ``n_shards`` shards, rounded up to a multiple of the core count."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(n_shards / (_SHARDS_PER_TASK * n_cores)), 1) * n_cores


def explode_entries(shards: DataFrame, name: str, data_type: str) -> DataFrame:
    """Explode shards into rows of ``key``, the named value and ``table``, skipping entries without that value."""

    def unpack_shards(batches: Iterator[pa.Table]) -> Iterator[pa.Table]:
        for batch in batches:
            for table_id, payload in zip(batch["table"], batch["entries"], strict=True):
                if name in (entries := _deserialize_entries(payload)).column_names:
                    non_null_entries = entries.select(["key", name]).drop_null()
                    yield non_null_entries.append_column(
                        "table", pa.repeat(table_id, len(non_null_entries))
                    )

    return map_batches(
        shards, unpack_shards, f"key long, {name} {data_type}, table int"
    )


def _serialize_entries(keys: np.ndarray, values: ColumnArrays) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(
        pa.table({"key": keys.view(np.int64), **values}),
        sink,
        column_encoding={"key": "DELTA_BINARY_PACKED"},
        use_dictionary=list(values),
        dictionary_pagesize_limit=keys.nbytes,
        compression="zstd",
        write_statistics=False,
    )
    return sink.getvalue().to_pybytes()


def _deserialize_entries(payload: pa.Scalar) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(payload.as_buffer())).read(use_threads=False)
