"""Vectorized tokenization of text batches into flat arrays, with 64-bit n-gram hashing."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadbay.llm.common.arrays import (
    to_list_array,
    to_byte_planes,
    from_byte_planes,
    flatten_binary_array,
    run_positions,
    run_sums,
    mix64,
)

# Arbitrary sentinel hash that marks the start and end of a text.
BOUNDARY_KEY = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts split on ASCII whitespace and dictionary-encoded.

    ``codes`` holds each word's index in ``vocabulary``, and ``lengths`` holds the word count of each text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = codes != encoded.dictionary.index("").as_py()
        return cls(
            encoded.dictionary,
            codes[is_word],
            run_sums(is_word, tokens.value_lengths().to_numpy()),
        )

    @property
    def n_tokens(self) -> int:
        """Total word count, plus one end-of-text token per text."""
        return len(self.codes) + len(self.lengths)

    def keys(self) -> np.ndarray:
        """Return the 64-bit hash of each word."""
        return _hash_strings(self.vocabulary).take(self.codes)

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Join each text's words with single spaces. Texts not selected by ``mask`` become empty strings."""
        words = self.vocabulary.take(self.codes[np.repeat(mask, self.lengths)])
        return pc.binary_join(to_list_array(words, self.lengths * mask), " ")


@dataclass(frozen=True)
class HashedTokens:
    """Compact, hash-only tokens for processing that does not need the original strings.

    Each text's words are followed by an end-of-text token. ``vocabulary`` holds the token hashes, ``planes`` each
    token's vocabulary index as byte planes, and ``lengths`` the token count of each text.
    """

    vocabulary: np.ndarray
    planes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> HashedTokens:
        words = TokenizedTexts.of(texts)
        keys = _hash_strings(words.vocabulary)
        end_code = words.vocabulary.index("").as_py()
        # Words are never empty, so the end-of-text token can reuse the empty string's code.
        if end_code < 0:
            keys, end_code = np.append(keys, BOUNDARY_KEY), len(keys)
        keys[end_code] = BOUNDARY_KEY
        return cls(
            keys,
            to_byte_planes(np.insert(words.codes, np.cumsum(words.lengths), end_code)),
            words.lengths + 1,
        )

    @property
    def n_tokens(self) -> int:
        return self.planes.shape[1]

    def codes(self) -> np.ndarray:
        return from_byte_planes(self.planes)

    def ngrams(self, max_order: int) -> list[np.ndarray]:
        """Return the hash of the n-gram ending at each token, for n from 1 to ``max_order``."""
        return ngram_keys(
            self.vocabulary.take(self.codes()), run_positions(self.lengths), max_order
        )

    def longest(self) -> np.ndarray:
        """Return each token's maximum n-gram order. The start boundary counts, so a text's first token has order 2."""
        return run_positions(self.lengths) + 2


def _hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string in 8-byte lanes, ending the last lane with a set bit and mixing each lane with its position."""
    lengths = pc.binary_length(strings).to_numpy().astype(np.int64)
    padded_bytes = np.append(
        flatten_binary_array(strings, np.uint8), np.zeros(8, np.uint8)
    )
    n_lanes = lengths // 8 + 1
    positions = run_positions(n_lanes)
    last_lane = np.cumsum(n_lanes) - 1
    sliding_windows = np.ndarray(
        len(padded_bytes) - 7, "<u8", padded_bytes, strides=(1,)
    )
    lanes = sliding_windows[
        np.repeat(np.cumsum(lengths) - lengths, n_lanes) + 8 * positions
    ]
    terminator_bit = (1 << 8 * (lengths % 8)).view(np.uint64)
    lanes[last_lane] = lanes[last_lane] & (terminator_bit - 1) | terminator_bit
    return mix64(
        np.add.reduceat(
            mix64(lanes + mix64(positions.view(np.uint64) + 1)), last_lane + 1 - n_lanes
        )
    )


def ngram_keys(
    word_keys: np.ndarray, positions: np.ndarray, max_order: int
) -> list[np.ndarray]:
    """Return the hash of the n-gram ending at each word, for n from 1 to ``max_order``.

    ``positions`` holds each word's index within its text. An n-gram that would start before its text is
    truncated at the boundary.
    """
    keys = [word_keys]
    text_starts = np.flatnonzero(positions == 0)
    while len(keys) < max_order:
        context_keys = np.roll(keys[-1], 1)
        context_keys[text_starts] = BOUNDARY_KEY
        keys.append(mix64(context_keys) + word_keys)
    return keys
