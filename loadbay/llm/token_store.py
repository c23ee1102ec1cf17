"""Store token ids in Parquet list columns, optimised for reading a few documents or only their lengths.

The store is a single token sequence: documents in ascending ``doc_id`` order, each followed by an end token. Row
groups and pages have a configured size, and the Parquet page index covers each page's document ids and offsets.
Filtering on either skips files, row groups and pages, and queries that do not use ``ids`` never read that column.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loadbay.errors import InvalidRequestError
from loadbay.formats import validate_choice
from loadbay.frames import create_local_dataframe
from loadbay.llm.common.arrays import to_list_array, run_sums
from loadbay.llm.common.columns import document_id, document_text
from loadbay.llm.common.groups import compute_partition_offsets
from loadbay.llm.common.staging import write_table
from loadbay.llm.common.tasks import map_batches
from loadbay.llm.common.words import TokenizedTexts
from loadbay.storage import Storage, join_path

# ``offset`` is a document's token offset within its ``part``, the range partition written by one task.
_TOKEN_STORE_DDL = "doc_id long, part int, offset long, n_tokens long, ids array<int>"
_MANIFEST_FILE = "_manifest.json"
# Size limit of each Python worker's word-to-token-ids cache. It fits about two million words.
_MAX_CACHE_BYTES = 80 << 20
_TEXTS_PER_CALL = 256


@dataclass(frozen=True)
class ParquetLayout:
    """Parquet writer settings. Use 'dictionary' encoding for natural text and 'delta' for numerically close ids."""

    encoding: str = "dictionary"
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    codec: str = "snappy"

    def options(self) -> dict[str, str]:
        validate_choice("token encoding", self.encoding, ("dictionary", "delta"))
        return {
            "compression": self.codec,
            # Version 2 delta-encodes every integer column that has no dictionary.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#ids.list.element": str(
                self.encoding == "dictionary"
            ).lower(),
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            # Limit rows per page so that each index entry of a narrow column maps to only a few pages of ``ids``.
            "parquet.page.row.count.limit": "64",
            "parquet.page.size.row.check.min": "1",
            "parquet.page.size.row.check.max": "64",
        }


@dataclass(frozen=True)
class TokenStore:
    """A persisted token store. ``part_starts`` pairs each partition id with its global token offset."""

    spark: SparkSession
    location: str
    part_starts: list[tuple[int, int]]

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        location: str,
        tokenizer_path: str,
        *,
        end_id: int,
        word_by_word: bool = False,
        layout: ParquetLayout = ParquetLayout(),
    ) -> TokenStore:
        """Encode each ``text`` in full with a Hugging Face tokenizer file, and write the token ids to a new directory.

        ``word_by_word`` encodes each distinct word once, which is several times faster. The ids are the same
        if the tokenizer drops whitespace; ``InvalidRequestError`` is raised if a sample text shows that it does not.

        Null text is treated as empty and produces only ``end_id``. Null document ids sort first, ties are broken by
        text hash, and duplicate rows are kept. Other columns are ignored. Empty input produces an empty store.
        """
        spark = documents.sparkSession
        options = layout.options()
        definition = Path(tokenizer_path).read_text(encoding="utf-8")
        if word_by_word and not _get_encoder(definition).drops_white_space():
            raise InvalidRequestError(
                f"{tokenizer_path} encodes white space, and cannot be applied word by word"
            )

        def encode_partition(batches: Iterator[pa.Table]) -> Iterator[pa.Table]:
            encoder, offset = _get_encoder(definition), 0
            for batch in batches:
                texts = batch["text"].combine_chunks()
                ids, lengths = (
                    encoder.encode_by_word(texts)
                    if word_by_word
                    else encoder.encode(texts)
                )
                ids = np.insert(ids, np.cumsum(lengths), end_id)
                lengths = lengths + 1
                yield pa.table(
                    {
                        "doc_id": batch["doc_id"],
                        "part": np.full(
                            len(batch), TaskContext.get().partitionId(), np.int32
                        ),
                        "offset": offset + np.cumsum(lengths) - lengths,
                        "n_tokens": lengths,
                        "ids": to_list_array(ids, lengths),
                    }
                )
                offset += len(ids)

        # Sort before encoding, because range partitioning evaluates its input a second time to sample the boundaries.
        sort_keys = ["doc_id", F.xxhash64("text")]
        sorted_df = (
            documents.select(document_id(), "text")
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        encoded_df = map_batches(
            sorted_df.withColumn("text", document_text()),
            encode_partition,
            _TOKEN_STORE_DDL,
        )
        part_starts = compute_partition_offsets(
            write_table(encoded_df, location, options), "part", "n_tokens"
        )
        Storage(spark).write_note(
            join_path(location, _MANIFEST_FILE), {"part_starts": part_starts}
        )
        return cls(spark, location, part_starts)

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> TokenStore:
        manifest = Storage(spark).read_note(join_path(location, _MANIFEST_FILE))
        if manifest is None:
            raise InvalidRequestError(f"{location} holds no finished token store")
        return cls(
            spark, location, [(part, start) for part, start in manifest["part_starts"]]
        )

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids`` for every document."""
        return self._with_starts(self._files())

    def span(self, start: int, stop: int) -> DataFrame:
        """Return the :meth:`documents` that overlap the token range ``[start, stop)``, trimmed to that range."""
        candidates = [
            (part, part_start)
            for part, part_start in self.part_starts
            if part_start < stop
        ]
        if not candidates or start >= stop:
            return self.documents().limit(0)
        first_part, first_start = max(
            [
                candidates[0],
                *[
                    (part, part_start)
                    for part, part_start in candidates
                    if part_start <= start
                ],
            ]
        )
        last_part, last_start = candidates[-1]

        df = self._files()
        part = F.col("part")
        offset = F.col("offset")
        first_offset = (
            df.filter((part == first_part) & (offset <= start - first_start))
            .agg(F.max(offset))
            .first()[0]
            or 0
        )
        df = df.filter(
            (part > first_part) | (part == first_part) & (offset >= first_offset)
        )
        df = df.filter(
            (part < last_part) | (part == last_part) & (offset < stop - last_start)
        )

        slice_start = F.greatest("start", F.lit(start))
        length = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop)) - slice_start
        ids = F.slice(
            "ids", (slice_start - F.col("start") + 1).cast("int"), length.cast("int")
        )
        return (
            self._with_starts(df)
            .filter(length > 0)
            .withColumns({"start": slice_start, "n_tokens": length, "ids": ids})
        )

    def _files(self) -> DataFrame:
        return self.spark.read.schema(_TOKEN_STORE_DDL).parquet(self.location)

    def _with_starts(self, df: DataFrame) -> DataFrame:
        offsets_df = F.broadcast(
            create_local_dataframe(
                self.spark, self.part_starts, "part int, part_start long"
            )
        )
        return df.join(offsets_df, "part").selectExpr(
            "doc_id", "part_start + offset AS start", "n_tokens", "ids"
        )


class _CachingEncoder:
    """A tokenizer with a per-word cache. Encoding returns the flattened token ids and the token count per text."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def drops_white_space(self) -> bool:
        sample = pa.array([" One two,  three\tfour.\n\nFive "])
        return np.array_equal(self.encode(sample)[0], self.encode_by_word(sample)[0])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.empty(0, np.int32)], []
        for batch in batched(texts.to_numpy(zero_copy_only=False), _TEXTS_PER_CALL):
            encoded = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(encoded), np.int32))
            lengths += map(len, encoded)
        return np.concatenate(ids), np.array(lengths, np.int64)

    def encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = TokenizedTexts.of(texts)
        ids_per_word = self._ids_of(words.vocabulary).take(words.codes)
        return ids_per_word.flatten().to_numpy(), run_sums(
            ids_per_word.value_lengths().to_numpy(), words.lengths
        )

    def _ids_of(self, vocabulary: pa.Array) -> pa.ListArray:
        vocab_indexes = (
            pc.index_in(self._words, value_set=vocabulary).fill_null(-1).to_numpy()
        )
        cache_indexes = np.full(len(vocabulary), -1)
        cache_indexes[vocab_indexes[vocab_indexes >= 0]] = np.flatnonzero(
            vocab_indexes >= 0
        )
        new_words = vocabulary.filter(cache_indexes < 0)
        cache_indexes[cache_indexes < 0] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._ids, to_list_array(*self.encode(new_words))])
        if self._words.nbytes + new_words.nbytes + ids.nbytes <= _MAX_CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indexes)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    return _CachingEncoder(definition)
