"""Count and look up n-grams across a corpus without creating a Spark row per n-gram.

The corpus is stored once as *blocks* of a few megabytes of words. Each block sorts its distinct 64-bit keys and
sends one binary request to each *shard*, a key range. The shard returns one binary response in the same order,
so document ids are never shuffled and responses can omit the keys. Keys are deduplicated within each block,
which limits skew: even the most frequent word adds at most one entry per block to its shard.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.llm.common.arrays import (
    to_binary_array,
    unique_hashes,
    flatten_binary_array,
    find_run_starts,
    count_values,
)
from loadbay.llm.common.staging import LARGE_BINARY_WRITE_OPTIONS, staged
from loadbay.llm.common.tasks import map_batches
from loadbay.llm.common.words import HashedTokens, TokenizedTexts

# Maximum number of keys that one shard holds in memory, subject to random variation.
KEYS_PER_SHARD = 1_500_000
_OVERFLOW_MARKER = 255


@dataclass(frozen=True)
class DocumentBlock:
    """A batch of documents, with their lower-cased tokens in ``words`` and their other columns in ``rows``."""

    number: int
    rows: pa.Table
    words: TokenizedTexts | HashedTokens

    def pack(self) -> bytes:
        return zstandard.compress(pickle.dumps(self, pickle.HIGHEST_PROTOCOL), 1)

    @staticmethod
    def unpack(payload: pa.Scalar) -> DocumentBlock:
        return pickle.loads(zstandard.decompress(payload.as_buffer()))


@dataclass(frozen=True)
class BlockStore:
    """A corpus stored as blocks. ``n_tokens`` is the word count plus one per document."""

    frame: DataFrame
    n_tokens: int

    @classmethod
    def store(
        cls,
        documents: DataFrame,
        scratch_dir: str,
        tokens_cls: type[TokenizedTexts | HashedTokens] = TokenizedTexts,
    ) -> BlockStore:
        """Tokenize documents and stage them as blocks in ``scratch_dir``. ``text`` must not be null."""

        def pack_blocks(batches: Iterator[pa.Table]) -> Iterator[pa.Table]:
            for batch_index, batch in enumerate(batches):
                words = tokens_cls.of(pc.ascii_lower(batch["text"].combine_chunks()))
                # Copy the rows, because pickling a slice would include its entire parent batch.
                rows = batch.drop_columns("text").take(np.arange(len(batch)))
                block = DocumentBlock(
                    TaskContext.get().partitionId() << 32 | batch_index, rows, words
                )
                yield pa.table(
                    {
                        "block": [block.number],
                        "n_tokens": [words.n_tokens],
                        "content": [block.pack()],
                    }
                )

        packed_df = map_batches(
            documents, pack_blocks, "block long, n_tokens long, content binary"
        )
        staged_df = staged(packed_df, scratch_dir, LARGE_BINARY_WRITE_OPTIONS)
        return cls(
            staged_df.drop("n_tokens"), staged_df.agg(F.sum("n_tokens")).first()[0] or 0
        )

    def count(
        self, extract_keys: Callable[[TokenizedTexts | HashedTokens], np.ndarray]
    ) -> DataFrame:
        """Return responses with the corpus-wide ``count`` of each key. Expects at most one key per token.

        If a key occurs more than once, ``owned`` is true for exactly one of the blocks that contain it.
        """
        n_shards = _choose_shard_count(self.frame, self.n_tokens)

        def build_requests(block: DocumentBlock) -> pa.Table:
            keys, counts = count_values(extract_keys(block.words))
            return route_to_shards(block.number, keys, n_shards, count=counts)

        def aggregate_counts(requests: pa.Table) -> pa.Table:
            keys = unique_hashes(flatten_binary_array(requests["keys"], np.uint64))
            totals = np.bincount(
                keys.inverse, decode_message_values(requests, "count")
            ).astype(np.int64)
            owned = np.zeros(len(keys.inverse), bool)
            owned[keys.first[totals > 1]] = True
            return route_to_blocks(requests, count=totals[keys.inverse], owned=owned)

        requests_df = self.map(
            build_requests, build_message_ddl("count") + ", keys binary"
        )
        return requests_df.groupBy("shard").applyInArrow(
            aggregate_counts, build_message_ddl("count", "owned")
        )

    def with_answers(
        self,
        responses_df: DataFrame,
        transform: Callable[[DocumentBlock, pa.Table], pa.Table],
        ddl: str,
    ) -> DataFrame:
        """Apply ``transform`` to each block and its responses, whose values align with its sorted distinct keys."""

        def process_block(block_rows: pa.Table, responses: pa.Table) -> pa.Table:
            return transform(
                DocumentBlock.unpack(block_rows["content"][0]),
                responses.sort_by("shard"),
            )

        return (
            self.frame.groupBy("block")
            .cogroup(responses_df.groupBy("block"))
            .applyInArrow(process_block, ddl)
        )

    def annotated(
        self,
        responses_df: DataFrame,
        annotate: Callable[[HashedTokens, pa.Table], HashedTokens],
        scratch_dir: str,
    ) -> BlockStore:
        """Annotate the blocks with their responses and stage them again, so that later passes need no shuffle."""

        def annotate_block(block: DocumentBlock, responses: pa.Table) -> pa.Table:
            content = replace(block, words=annotate(block.words, responses)).pack()
            return pa.table({"block": [block.number], "content": [content]})

        packed_df = self.with_answers(
            responses_df, annotate_block, "block long, content binary"
        )
        return replace(
            self, frame=staged(packed_df, scratch_dir, LARGE_BINARY_WRITE_OPTIONS)
        )

    def map(
        self, transform: Callable[[DocumentBlock], pa.Table], ddl: str
    ) -> DataFrame:
        """Apply ``transform`` to each block independently."""

        def process_partition(batches: Iterator[pa.Table]) -> Iterator[pa.Table]:
            return (
                transform(DocumentBlock.unpack(payload))
                for batch in batches
                for payload in batch["content"]
            )

        return map_batches(self.frame, process_partition, ddl)


def _choose_shard_count(df: DataFrame, n_keys: int) -> int:
    """Return a shard count that bounds the shard size and gives each core several shards."""
    return max(
        math.ceil(n_keys / KEYS_PER_SHARD),
        4 * df.sparkSession.sparkContext.defaultParallelism,
    )


def decode_message_values(
    messages: pa.Table, name: str, dtype: type = np.int64
) -> np.ndarray:
    """Decode the named column of all messages into one flat array."""
    byte_values = flatten_binary_array(messages[name], np.uint8)
    values = byte_values.astype(dtype)
    values[np.flatnonzero(byte_values == _OVERFLOW_MARKER)] = flatten_binary_array(
        messages[f"large_{name}"], dtype
    )
    return values


def _encode_message_values(
    lengths: np.ndarray, columns: dict[str, np.ndarray]
) -> dict[str, pa.Array]:
    """Encode small integers, the common case, as one byte. Mark other values and put them in an overflow column."""
    encoded = {}
    for name, values in columns.items():
        byte_values = np.clip(values, 0, _OVERFLOW_MARKER - 1).astype(np.uint8)
        overflow_indexes = np.flatnonzero(byte_values != values)
        byte_values[overflow_indexes] = _OVERFLOW_MARKER
        encoded[name] = to_binary_array(byte_values, lengths)
        encoded[f"large_{name}"] = to_binary_array(
            values[overflow_indexes],
            np.diff(np.searchsorted(overflow_indexes, np.cumsum(lengths)), prepend=0),
        )
    return encoded


def build_message_ddl(*names: str) -> str:
    return ", ".join(
        [
            "shard long",
            "block long",
            *[f"{name} binary, large_{name} binary" for name in names],
        ]
    )


def route_to_shards(
    block_id: int, keys: np.ndarray, n_shards: int, **values: np.ndarray
) -> pa.Table:
    """Partition ascending keys and their values into one message row per shard."""
    shards = ((keys >> 32) * np.uint64(n_shards) >> 32).view(np.int64)
    starts = find_run_starts(shards)
    lengths = np.diff(starts, append=len(keys))
    routing_columns = {"shard": shards[starts], "block": np.full(len(starts), block_id)}
    return pa.table(
        {
            **routing_columns,
            **_encode_message_values(lengths, values),
            "keys": to_binary_array(keys, lengths),
        }
    )


def route_to_blocks(requests: pa.Table, **values: np.ndarray) -> pa.Table:
    """Build one response row per request from values aligned with the shard's requested keys."""
    lengths = pc.binary_length(requests["keys"]).to_numpy() // 8
    return pa.table(
        {
            "shard": requests["shard"],
            "block": requests["block"],
            **_encode_message_values(lengths, values),
        }
    )
