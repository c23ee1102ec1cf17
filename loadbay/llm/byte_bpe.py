"""Byte-level BPE using tiktoken and a local rank file. Encodes text to token ids and decodes ids to raw bytes."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.llm.common.arrays import to_list_array
from loadbay.llm.common.columns import document_text
from loadbay.llm.common.tasks import map_values

# The GPT-2 pre-tokenization pattern. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Boundaries that no SPLIT_PATTERN match or lookahead crosses: the start of whitespace, and between a letter or
# digit and punctuation. The latter supports scripts that are written without spaces.
_SAFE_BOUNDARY_PATTERN = re.compile(
    r"(?<=\S)(?=[ \t\r\n])|(?<=[^\W_])(?=[!,.:;?、。，])"
)
_MATCH_ALL_PATTERN = r"(?s:.+)"


@dataclass(frozen=True)
class ByteBpe:
    """A BPE tokenizer without special tokens. ``ranks`` holds the rank file contents and is serialized with the tasks.

    Long texts are encoded in chunks of about ``chunk_chars``, split only where the token ids are unaffected.
    """

    ranks: bytes = field(repr=False)
    chunk_chars: int = 32_768

    @classmethod
    def from_file(cls, rank_file: str, **options) -> ByteBpe:
        """Load a rank file with one base64 token and its rank per line."""
        return cls(Path(rank_file).read_bytes(), **options)

    def encode(self, documents: DataFrame) -> DataFrame:
        """Add a ``token_ids`` column that encodes the full ``text`` of each document.

        Rows are encoded independently, without a shuffle. Null or empty text yields no ids, and special token
        strings are treated as ordinary text. Existing ``token_ids`` are replaced; other columns pass through.
        """
        ids = map_values(
            documents.sparkSession, document_text(), self._encode_all, "array<int>"
        )
        return documents.withColumn("token_ids", ids)

    def decode(self, df: DataFrame) -> DataFrame:
        """Add a ``decoded`` column with the raw bytes of ``token_ids``, which may contain incomplete characters.

        The result is null if the array is null, or contains a null or an out-of-vocabulary id.
        """
        return df.withColumn(
            "decoded",
            map_values(df.sparkSession, F.col("token_ids"), self._decode_all, "binary"),
        )

    def encode_and_decode(self, documents: DataFrame) -> DataFrame:
        """Apply :meth:`encode` followed by :meth:`decode` in a single round trip to the Python worker."""

        def round_trip(texts: pa.Array) -> pa.Array:
            ids = self._encode_all(texts)
            return pa.StructArray.from_arrays(
                [ids, self._decode_all(ids)], ["token_ids", "decoded"]
            )

        result = map_values(
            documents.sparkSession,
            document_text(),
            round_trip,
            "token_ids array<int>, decoded binary",
        )
        return documents.withColumns(
            {"token_ids": result["token_ids"], "decoded": result["decoded"]}
        )

    def encode_texts(self, texts: list[str]) -> list[np.ndarray]:
        encoding = _build_encoding(self.ranks, SPLIT_PATTERN)
        empty_ids = np.empty(0, np.uint32)
        return [
            np.concatenate([empty_ids, *self._encode_chunks(text, encoding)]).view(
                np.int32
            )
            for text in texts
        ]

    def _encode_chunks(
        self, text: str, encoding: tiktoken.Encoding
    ) -> Iterator[np.ndarray]:
        for chunk in split_at_safe_boundaries(text, self.chunk_chars):
            if len(chunk) <= 2 * self.chunk_chars:
                yield encoding.encode_to_numpy(chunk, disallowed_special=())
            else:
                # tiktoken's regex engine overflows its stack on very long runs of whitespace.
                no_split_encoding = _build_encoding(self.ranks, _MATCH_ALL_PATTERN)
                matches = regex.finditer(SPLIT_PATTERN, chunk)
                yield np.fromiter(
                    (
                        token
                        for match in matches
                        for token in no_split_encoding.encode_ordinary(match[0])
                    ),
                    np.uint32,
                )

    def _encode_all(self, texts: pa.Array) -> pa.Array:
        ids = self.encode_texts(texts.to_pylist())
        return to_list_array(np.concatenate(ids), [len(token_ids) for token_ids in ids])

    def _decode_all(self, id_lists: pa.Array) -> pa.Array:
        encoding = _build_encoding(self.ranks, SPLIT_PATTERN)

        def decode(ids: pa.Array | None) -> bytes | None:
            if ids is None or ids.null_count:
                return None
            try:
                return encoding.decode_bytes(ids.to_numpy().tolist())
            except (KeyError, OverflowError):
                return None

        return pa.array(
            [decode(ids.values if ids.is_valid else None) for ids in id_lists],
            pa.binary(),
        )


def split_at_safe_boundaries(text: str, n_chars: int) -> Iterator[str]:
    """Split text into chunks that each end at the first safe boundary after ``n_chars`` characters."""
    start = 0
    while start < len(text):
        boundary = _SAFE_BOUNDARY_PATTERN.search(text, start + n_chars)
        end = boundary.start() if boundary else len(text)
        yield text[start:end]
        start = end


@lru_cache(maxsize=2)
def _build_encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    lines = (line.split() for line in ranks.splitlines() if line)
    token_ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "local", pat_str=pattern, mergeable_ranks=token_ranks, special_tokens={}
    )
