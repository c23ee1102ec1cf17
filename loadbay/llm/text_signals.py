"""Inputs to the quality classifier: heuristic labelling function votes and hashed text features.

Both are based on word shape and repetition, so they need no language-specific word lists.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadbay.llm.common.arrays import (
    unique_hashes,
    flatten_binary_array,
    run_ids,
    run_positions,
    run_sums,
    mix64,
    count_values,
)
from loadbay.llm.common.words import TokenizedTexts, ngram_keys

GOOD, ABSTAIN, BAD = 1, 0, -1

_LOWER, _UPPER, _DIGIT, _PUNCTUATION, _EXCLAMATION, _SYMBOL, _NOTHING = range(7)
# Added to the word count when computing frequencies, so that one unusual word cannot get a short text rejected.
_SMOOTHING_WORDS = 10


class LabellingFunction(NamedTuple):
    """A threshold rule that votes ``GOOD`` at or beyond ``good_at`` and ``BAD`` at or beyond ``bad_at``.

    Abstains between the thresholds and on texts with fewer than ``min_words`` words.
    """

    measure: str
    good_at: float
    bad_at: float
    min_words: int


# Each kind of low-quality text triggers several rules, so their accuracies can be estimated from their agreement.
LABELLING_FUNCTIONS = (
    LabellingFunction("symbol_share", 0.03, 0.08, 1),
    LabellingFunction("capital_share", 0.25, 0.6, 3),
    LabellingFunction("exclaimed_word_share", 0.05, 0.3, 3),
    LabellingFunction("plain_word_share", 0.85, 0.65, 3),
    LabellingFunction("letter_share", 0.9, 0.75, 10),
    LabellingFunction("commonest_word_share", 0.15, 0.25, 30),
    LabellingFunction("stutter_share", 0.1, 0.4, 6),
    LabellingFunction("repeated_phrase_share", 0.2, 0.6, 15),
    LabellingFunction("vocabulary_growth", 0.85, 0.65, 15),
)


class SparseFeatures(NamedTuple):
    """A sparse feature matrix: flattened ``indexes`` and ``values``, with each text's entry count in ``lengths``."""

    indexes: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return run_sums(weights[self.indexes] * self.values, self.lengths)


def apply_labelling_functions(texts: pa.Array) -> np.ndarray:
    """Return a matrix of votes with one row per text and one column per labelling function."""
    words = TokenizedTexts.of(texts)
    metrics = _compute_text_metrics(words)
    columns = []
    for rule in LABELLING_FUNCTIONS:
        severity = (metrics[rule.measure] - rule.good_at) / (rule.bad_at - rule.good_at)
        votes = np.select([severity <= 0, severity >= 1], [GOOD, BAD], ABSTAIN)
        columns.append(np.where(words.lengths >= rule.min_words, votes, ABSTAIN))
    return np.stack(columns, axis=1).astype(np.int8)


def extract_hashed_features(texts: pa.Array, n_bits: int) -> SparseFeatures:
    """Hash each text's words, word shapes and repetition types to ``n_bits``-bit feature indexes.

    Feature values are the square roots of the smoothed relative frequencies.
    """
    words = TokenizedTexts.of(texts)
    keys = words.keys()
    text_ids = run_ids(words.lengths)
    dup_words, dup_trigrams = _detect_repetition(keys, words.lengths)
    feature_groups = [
        keys,
        _WordCharClasses.of(words.vocabulary).shapes()[words.codes],
        (dup_words + 2 * dup_trigrams).astype(np.uint64),
    ]
    buckets = [
        mix64(group + np.uint64(n << 32)) >> (64 - n_bits)
        for n, group in enumerate(feature_groups)
    ]
    entry_keys, counts = count_values(
        np.concatenate(
            [text_ids << n_bits | bucket.view(np.int64) for bucket in buckets]
        )
    )
    rows = entry_keys >> n_bits
    values = np.sqrt(counts / (words.lengths[rows] + _SMOOTHING_WORDS)).astype(
        np.float32
    )
    return SparseFeatures(
        (entry_keys - (rows << n_bits)).astype(np.int32),
        values,
        np.bincount(rows, minlength=len(texts)),
    )


@dataclass(frozen=True)
class _WordCharClasses:
    """Flattened character ``classes`` of a vocabulary, with each word's character count in ``lengths``."""

    classes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, vocabulary: pa.Array) -> _WordCharClasses:
        utf8_bytes = flatten_binary_array(vocabulary, np.uint8)
        lead_bytes = utf8_bytes[(utf8_bytes & 0xC0) != 0x80]
        return cls(
            _build_char_class_table()[lead_bytes],
            pc.utf8_length(vocabulary).to_numpy().astype(np.int64),
        )

    def count(self, char_class: int) -> np.ndarray:
        return run_sums(self.classes == char_class, self.lengths)

    def at(self, position: int) -> np.ndarray:
        """Return the character class at ``position`` in each word. Negative positions count from the end."""
        indexes = np.cumsum(self.lengths) + (
            position if position < 0 else position - self.lengths
        )
        in_bounds = self.lengths >= (-position if position < 0 else position + 1)
        return np.append(self.classes, np.uint8(_NOTHING))[
            np.where(in_bounds, indexes, -1)
        ]

    def shapes(self) -> np.ndarray:
        """Pack the classes of each word's first character and last three characters into an integer."""
        return sum(
            self.at(position).astype(np.uint64) << 3 * n
            for n, position in enumerate((0, -3, -2, -1))
        )


def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from UTF-8 lead byte to character class.

    Non-ASCII characters count as letters, except for the typographic punctuation and emoji ranges.
    """
    classes = np.full(256, _SYMBOL, np.uint8)
    classes[0xC3:0xF0] = _LOWER
    classes[[0xC2, 0xE2]] = _PUNCTUATION
    ascii_classes = {
        string.ascii_lowercase: _LOWER,
        string.ascii_uppercase: _UPPER,
        string.digits: _DIGIT,
        "\"'(),-.:;?": _PUNCTUATION,
        "!": _EXCLAMATION,
    }
    for characters, char_class in ascii_classes.items():
        classes[list(characters.encode())] = char_class
    return classes


def _detect_repetition(
    keys: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: words equal to the previous word, and words that end a trigram seen earlier in their text."""
    positions = run_positions(lengths)
    trigrams = unique_hashes(
        mix64(ngram_keys(keys, positions, 3)[-1] + run_ids(lengths).view(np.uint64))
    )
    dup_trigrams = np.ones(len(keys), bool)
    dup_trigrams[trigrams.first] = False
    return (keys == np.roll(keys, 1)) & (positions > 0), dup_trigrams


def _compute_text_metrics(words: TokenizedTexts) -> dict[str, np.ndarray]:
    char_classes = _WordCharClasses.of(words.vocabulary)
    n_words = np.maximum(words.lengths, 1)

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return run_sums(word_values[words.codes], words.lengths)

    upper_counts = char_classes.count(_UPPER)
    symbol_counts = char_classes.count(_SYMBOL)
    letter_counts = upper_counts + char_classes.count(_LOWER)
    is_plain = (
        (letter_counts > 0)
        & (symbol_counts == 0)
        & (char_classes.count(_EXCLAMATION) < 2)
    )
    n_characters = np.maximum(sum_per_text(char_classes.lengths), 1)
    n_letters = sum_per_text(letter_counts)
    dup_words, dup_trigrams = _detect_repetition(
        mix64(words.codes.astype(np.uint64) + 1), words.lengths
    )
    text_word_keys, counts = count_values(run_ids(words.lengths) << 32 | words.codes)
    top_word_counts = np.zeros(len(n_words), np.int64)
    np.maximum.at(top_word_counts, text_word_keys >> 32, counts)
    return {
        "symbol_share": sum_per_text(symbol_counts) / n_characters,
        "capital_share": sum_per_text(upper_counts) / np.maximum(n_letters, 1),
        "exclaimed_word_share": sum_per_text(char_classes.at(-1) == _EXCLAMATION)
        / n_words,
        "plain_word_share": sum_per_text(is_plain) / n_words,
        "letter_share": n_letters / n_characters,
        "commonest_word_share": top_word_counts / n_words,
        "stutter_share": run_sums(dup_words, words.lengths) / n_words,
        "repeated_phrase_share": run_sums(dup_trigrams, words.lengths) / n_words,
        "vocabulary_growth": np.log1p(
            np.bincount(text_word_keys >> 32, minlength=len(n_words))
        )
        / np.log1p(n_words),
    }
