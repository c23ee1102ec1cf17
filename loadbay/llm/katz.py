"""Distributed training and scoring for an n-gram language model with Katz backoff (Katz, 1987).

A text is tokenized into words, with A-Z lowercased, followed by one end-of-text token. For a context h, where h'
is h without its first word::

    P(w | h) = discounted(c(h w)) / c(h)    if the n-gram is stored
             = backoff(h) * P(w | h')       otherwise

The backoff weight normalizes the probabilities given h to sum to exactly 1. At the unigram level, the probability
mass removed by discounting goes to a single *unknown* word. Every n-gram in the training texts is stored,
including singletons. N-grams are identified by 64-bit keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.errors import InvalidRequestError
from loadbay.frames import prepend_literal_columns, union_all
from loadbay.jvm import estimate_input_bytes
from loadbay.llm.common.arrays import (
    to_byte_planes,
    unique_hashes,
    from_byte_planes,
    run_sums,
    count_values,
)
from loadbay.llm.common.blocks import (
    KEYS_PER_SHARD,
    DocumentBlock,
    BlockStore,
    decode_message_values,
)
from loadbay.llm.common.columns import document_id, document_text
from loadbay.llm.common.key_tables import (
    SHARD_DDL,
    ColumnArrays,
    ShardRange,
    explode_entries,
    plan_buckets,
)
from loadbay.llm.common.staging import (
    PRESERVE_BUCKETING_CONF,
    LARGE_BINARY_WRITE_OPTIONS,
    append_to_buckets,
    read_buckets,
    staged,
)
from loadbay.llm.common.tasks import map_batches
from loadbay.llm.common.words import HashedTokens
from loadbay.session import scoped_settings
from loadbay.storage import Storage, join_path, shared_scratch

# Counts up to this value get a Good-Turing discount.
MAX_DISCOUNTED_COUNT = 5
# Higher counts are reliable. Discount them just enough that every context reserves some mass for unseen words.
MINIMAL_DISCOUNT = 0.1
# Discount for a low count when the counts of counts are too irregular for a Good-Turing estimate.
FALLBACK_DISCOUNT = 0.5

_STORED_VALUES = ("count", "log_backoff")
_CONTEXT_TERM_DTYPES = {"count": np.int64, "kept": np.float64, "below": np.float64}
# The keys that blocks emit are several times larger than their text. To limit peak disk usage, the model is
# processed in multiple passes, as is the input during scoring.
_MAX_PARTS = 3
_MIN_PART_TOKENS = 8_000_000
_MAX_PASSES = 4
_MIN_PASS_BYTES = 16 << 20


@dataclass(frozen=True)
class DiscountParams:
    """A model's discounts and corpus statistics, stored separately from its n-gram tables.

    ``deductions[n - 1][r - 1]`` is the discount for an n-gram that occurs r times; the last entry applies to all
    higher counts. ``unknown_count`` is the total discount over the ``n_words`` distinct tokens, and
    ``n_ngrams`` counts the stored n-grams of all orders.
    """

    n_tokens: int
    n_words: int
    n_ngrams: int
    unknown_count: float
    deductions: list[list[float]]

    @property
    def order(self) -> int:
        return len(self.deductions)

    def apply(self, n: int, counts: np.ndarray) -> np.ndarray:
        return (
            counts
            - np.array([0, *self.deductions[n - 1]])[
                np.minimum(counts, MAX_DISCOUNTED_COUNT + 1)
            ]
        )

    def column(self, n: Column, count: Column) -> Column:
        discounts_by_order = F.array(*map(F.lit, self.deductions))
        return (
            count
            - discounts_by_order[n - 1][
                F.least(count, F.lit(MAX_DISCOUNTED_COUNT + 1)) - 1
            ]
        )


def compute_good_turing_discounts(counts_of_counts: dict[int, int]) -> list[float]:
    """Return the discounts for counts 1 to ``MAX_DISCOUNTED_COUNT``, followed by one for all higher counts."""
    mass = {
        count: count * counts_of_counts.get(count, 0)
        for count in range(1, MAX_DISCOUNTED_COUNT + 2)
    }
    cutoff_ratio = mass[MAX_DISCOUNTED_COUNT + 1] / mass[1] if mass[1] else 1

    def compute_discount(count: int) -> float:
        if not mass[count] or cutoff_ratio >= 1:
            return FALLBACK_DISCOUNT
        ratio = (mass[count + 1] / mass[count] - cutoff_ratio) / (1 - cutoff_ratio)
        return count * (1 - ratio) if 0 < ratio < 1 else FALLBACK_DISCOUNT

    return [
        *map(compute_discount, range(1, MAX_DISCOUNTED_COUNT + 1)),
        MINIMAL_DISCOUNT,
    ]


@dataclass(frozen=True)
class KatzModel:
    """A model stored at ``location``: one n-gram table per order, with a subdirectory for each of ``parts``.

    The subdirectories are bucketed. Reading or writing one temporarily registers it as an external table in the
    current database.
    """

    spark: SparkSession
    location: str
    discounting: DiscountParams
    parts: list[ShardRange]

    @classmethod
    def train(cls, documents: DataFrame, location: str, order: int = 3) -> KatzModel:
        """Count all n-grams in the ``text`` column and write the model to a new directory.

        Null text is treated as empty and has only the end-of-text token. Duplicate rows are all counted, and other
        columns are ignored. If the input is empty, every token maps to the unknown word and has probability 1.
        """
        if order < 1:
            raise InvalidRequestError("the order of a model must be at least 1")
        spark = documents.sparkSession
        storage = Storage(documents.sparkSession)
        if storage.exists(join_path(location, "ngrams")):
            raise InvalidRequestError(
                f"{location} already holds n-grams; a model needs a new folder"
            )
        n_cores = spark.sparkContext.defaultParallelism
        with shared_scratch(spark, "ngrams") as scratch_dir:
            counted_blocks, discounting = _count_ngrams(
                documents.select(document_text().alias("text")), order, scratch_dir
            )
            n_parts = min(
                max(math.ceil(counted_blocks.n_tokens / _MIN_PART_TOKENS), 1),
                _MAX_PARTS,
            )
            # Larger shards compress better, so a small model gets just one per core in each part.
            n_shards = max(
                math.ceil(counted_blocks.n_tokens / KEYS_PER_SHARD), n_parts * n_cores
            )
            layout = {
                "n_shards": n_shards,
                "n_parts": n_parts,
                "buckets": plan_buckets(counted_blocks, n_shards, n_parts),
            }
            model = cls(spark, location, discounting, ShardRange.cut(**layout))
            for part in model.parts if order > 1 else []:
                emit_terms = partial(_emit_context_terms, discounting, part)
                model._write(
                    part,
                    part.sum_up(
                        counted_blocks, emit_terms, _CONTEXT_TERM_DTYPES, _with_backoff
                    ),
                )
            # Write the highest-order n-grams last, as they need the least disk space on top of the model.
            for part in model.parts:
                model._write(
                    part,
                    part.sum_up(
                        counted_blocks,
                        partial(_emit_highest_order_terms, part),
                        {"count": np.int64},
                    ),
                )
        storage.write_note(
            join_path(location, "model.json"), {**vars(discounting), "layout": layout}
        )
        return model

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> KatzModel:
        metadata = Storage(spark).read_note(join_path(location, "model.json"))
        if metadata is None:
            raise InvalidRequestError(f"{location} holds no finished model")
        if (layout := metadata.pop("layout", None)) is None:
            raise InvalidRequestError(
                f"the model in {location} has an earlier format, and must be trained again"
            )
        return cls(
            spark, location, DiscountParams(**metadata), ShardRange.cut(**layout)
        )

    def ngrams(self) -> DataFrame:
        """Return the ``key``, ``count``, ``order`` and ``discounted`` count of every stored n-gram."""
        ngrams_df = explode_entries(
            self._shards(*self.parts), "count", "long"
        ).withColumnRenamed("table", "order")
        return ngrams_df.withColumn(
            "discounted", self.discounting.column(F.col("order"), F.col("count"))
        )

    def backoffs(self) -> DataFrame:
        """Return ``key``, ``log_backoff`` and ``order`` for each context of a stored n-gram. Others have weight 1."""
        return explode_entries(
            self._shards(*self.parts), "log_backoff", "double"
        ).withColumnRenamed("table", "order")

    def score(self, documents: DataFrame, base_smoothing: float = 0.1) -> DataFrame:
        """Return one row per document with ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

        ``score`` is the log10 probability of the whole text. ``base_score`` is the same under a unigram model with
        additive smoothing of ``base_smoothing``. Null text is treated as empty and has only the end-of-text token.
        IDs may be null or duplicated, other columns are ignored, and empty input gives an empty result. No part
        of the model is broadcast.
        """
        texts_df = documents.select(document_id(), document_text().alias("text"))
        get_keys = partial(_get_lookup_keys, self.discounting.order)
        score_block = partial(_score_block, self.discounting, base_smoothing)
        n_passes = min(
            max(math.ceil(estimate_input_bytes(texts_df) / _MIN_PASS_BYTES), 1),
            _MAX_PASSES,
        )

        def score_pass(pass_index: int) -> DataFrame:
            with shared_scratch(self.spark, "scoring") as scratch_dir, scoped_settings(
                self.spark, PRESERVE_BUCKETING_CONF
            ):
                pass_df = texts_df.filter(
                    F.pmod(F.xxhash64("doc_id"), F.lit(n_passes)) == pass_index
                )
                blocks = BlockStore.store(pass_df, scratch_dir, HashedTokens)
                lookup_results_df = union_all(
                    staged(
                        part.look_up(
                            self._shards(part), blocks, get_keys, *_STORED_VALUES
                        ),
                        scratch_dir,
                        LARGE_BINARY_WRITE_OPTIONS,
                    )
                    for part in self.parts
                )
                output_schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
                return staged(
                    blocks.with_answers(lookup_results_df, score_block, output_schema)
                )

        return union_all(map(score_pass, range(n_passes)))

    def _folder(self, part: ShardRange) -> str:
        return join_path(self.location, "ngrams", f"from_shard_{part.shards.start}")

    def _write(self, part: ShardRange, shards_df: DataFrame) -> None:
        append_to_buckets(
            shards_df, self._folder(part), len(part.buckets), LARGE_BINARY_WRITE_OPTIONS
        )

    def _shards(self, *parts: ShardRange) -> DataFrame:
        paths = map(self._folder, parts)
        n_buckets = len(parts[0].buckets)
        if not n_buckets:
            # Legacy unbucketed format, which shuffles the shards on every lookup.
            return self.spark.read.schema(SHARD_DDL).parquet(
                *paths, recursiveFileLookup=True
            )
        return union_all(
            read_buckets(self.spark, path, SHARD_DDL, n_buckets) for path in paths
        )


@dataclass(frozen=True)
class _CountedTokens(HashedTokens):
    """Tokens annotated with the corpus counts of the n-grams ending at each position.

    ``count_planes`` holds the counts per order, indexed by vocabulary entry for unigrams and by token otherwise.
    ``owned_bits`` flags, per order, each n-gram's single representative occurrence in the corpus. The block that
    contains this occurrence owns the n-gram.
    """

    count_planes: list[np.ndarray]
    owned_bits: list[np.ndarray]

    def counts(self, n: int, positions: np.ndarray) -> np.ndarray:
        entry_indexes = (
            positions
            if n > 1
            else from_byte_planes(self.planes.take(positions, axis=1))
        )
        return from_byte_planes(self.count_planes[n - 1].take(entry_indexes, axis=1))

    def owned(self, n: int) -> np.ndarray:
        return np.unpackbits(self.owned_bits[n - 1], count=self.n_tokens).view(bool)


def _get_ngram_keys(n: int, tokens: HashedTokens) -> np.ndarray:
    return tokens.ngrams(n)[-1][tokens.longest() >= n]


def _get_lookup_keys(order: int, tokens: HashedTokens) -> list[np.ndarray]:
    return [tokens.vocabulary, *tokens.ngrams(order)[1:]]


def _filter_by_order(n: int, answers: pa.Table) -> pa.Table:
    return answers.filter(pc.equal(answers["table"], n))


def _count_ngrams(
    texts_df: DataFrame, order: int, scratch_dir: str
) -> tuple[BlockStore, DiscountParams]:
    with shared_scratch(texts_df.sparkSession, "counting") as counting_dir:
        blocks = BlockStore.store(texts_df, counting_dir, HashedTokens)
        counts_df = union_all(
            prepend_literal_columns(
                staged(
                    blocks.count(partial(_get_ngram_keys, n)),
                    counting_dir,
                    LARGE_BINARY_WRITE_OPTIONS,
                ),
                table=n,
            )
            for n in range(order, 0, -1)
        )
        discounting = _fit_discounting(counts_df, order, blocks.n_tokens)
        return (
            blocks.annotated(counts_df, partial(_with_counts, order), scratch_dir),
            discounting,
        )


def _with_counts(order: int, tokens: HashedTokens, answers: pa.Table) -> _CountedTokens:
    max_orders = tokens.longest()
    count_planes = []
    owned_bits = []
    for n, keys in enumerate(_get_lookup_keys(order, tokens), 1):
        entry_indexes = (
            np.flatnonzero(max_orders >= n) if n > 1 else np.arange(len(keys))
        )
        ngrams, (corpus_counts, owns_ngram) = unique_hashes(
            keys.take(entry_indexes)
        ), _decode_counts_and_ownership(_filter_by_order(n, answers))
        counts = np.zeros(len(keys), np.int64)
        is_owned = np.zeros(tokens.n_tokens, bool)
        counts[entry_indexes] = corpus_counts.take(ngrams.inverse)
        if n == 1:
            # Any occurrence of a vocabulary entry can be its representative.
            entry_indexes[tokens.codes()] = np.arange(tokens.n_tokens)
        is_owned[entry_indexes.take(ngrams.first)] = owns_ngram
        count_planes.append(to_byte_planes(counts))
        owned_bits.append(np.packbits(is_owned))
    return _CountedTokens(
        tokens.vocabulary, tokens.planes, tokens.lengths, count_planes, owned_bits
    )


def _decode_counts_and_ownership(answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return each lookup result's corpus count and whether that result is the n-gram's single owner."""
    counts = decode_message_values(answers, "count")
    return counts, decode_message_values(answers, "owned", bool) | (counts == 1)


def _fit_discounting(answers: DataFrame, order: int, n_tokens: int) -> DiscountParams:
    def build_count_histograms(batches: Iterator[pa.Table]) -> Iterator[pa.Table]:
        for batch in batches:
            for n in range(1, order + 1):
                counts, is_owned = _decode_counts_and_ownership(
                    _filter_by_order(n, batch)
                )
                bins, frequencies = count_values(
                    np.minimum(counts[is_owned], MAX_DISCOUNTED_COUNT + 2)
                )
                yield pa.table(
                    {"n": np.full(len(bins), n), "count": bins, "size": frequencies}
                )

    histogram = map_batches(
        answers, build_count_histograms, "n long, count long, size long"
    )
    histogram = histogram.groupBy("n", "count").sum("size").collect()
    counts_of_counts = [
        {count: total for n, count, total in histogram if n == ngram_order}
        for ngram_order in range(1, order + 1)
    ]
    discounts = [compute_good_turing_discounts(counts) for counts in counts_of_counts]
    reserved_mass = [
        total * discounts[0][min(count, MAX_DISCOUNTED_COUNT + 1) - 1]
        for count, total in counts_of_counts[0].items()
    ]
    return DiscountParams(
        n_tokens=n_tokens,
        n_words=sum(counts_of_counts[0].values()),
        n_ngrams=sum(total for _, _, total in histogram),
        unknown_count=math.fsum(reserved_mass),
        deductions=discounts,
    )


def _emit_highest_order_terms(
    part: ShardRange, tokens: _CountedTokens
) -> Iterator[tuple[int, np.ndarray, ColumnArrays]]:
    """Yield the highest-order n-grams that a block owns, with their counts."""
    order = len(tokens.owned_bits)
    keys = tokens.ngrams(order)[-1]
    positions = part.find(keys)
    positions = positions.compress(tokens.owned(order).take(positions))
    ngrams = unique_hashes(keys.take(positions))
    yield order, ngrams.values, {
        "count": tokens.counts(order, positions.take(ngrams.first))
    }


def _emit_context_terms(
    model: DiscountParams, part: ShardRange, tokens: _CountedTokens
) -> Iterator[tuple[int, np.ndarray, ColumnArrays]]:
    """For each lower order, yield partial sums for the n-grams that a block owns and for their contexts.

    Each n-gram adds its discounted count (``kept``) and its last word's probability at the next lower order
    (``below``) to its context. The block already has the corpus counts of the adjacent n-grams, so no join across
    orders is needed. The previous text's end-of-text token also serves as the start token, wrapping around to
    the block's last text.
    """
    for n, keys in enumerate(tokens.ngrams(model.order - 1), 1):
        positions = part.find(keys)
        is_owned = tokens.owned(n)
        is_context = np.roll(tokens.owned(n + 1), -1)
        positions = positions.compress((is_owned | is_context).take(positions))
        ngrams = unique_hashes(keys.take(positions))
        context_indexes = np.flatnonzero(is_context.take(positions))
        next_positions = positions.take(context_indexes) + 1
        next_positions[next_positions == tokens.n_tokens] = 0
        suffix_context_counts = (
            tokens.counts(n - 1, positions.take(context_indexes))
            if n > 1
            else model.n_tokens
        )
        sum_by_context = partial(
            np.bincount,
            ngrams.inverse.take(context_indexes),
            minlength=len(ngrams.values),
        )
        terms = {
            "count": np.bincount(
                ngrams.inverse, tokens.counts(n, positions) * is_owned.take(positions)
            ).astype(np.int64),
            "kept": sum_by_context(
                model.apply(n + 1, tokens.counts(n + 1, next_positions))
            ),
            "below": sum_by_context(
                model.apply(n, tokens.counts(n, next_positions)) / suffix_context_counts
            ),
        }
        yield n, ngrams.values, terms


def _with_backoff(
    count: np.ndarray, kept: np.ndarray, below: np.ndarray
) -> ColumnArrays:
    """Add each context's log10 backoff weight: its leftover probability mass over that of the next lower order."""
    return {
        "count": count,
        "log_backoff": np.ma.array(
            np.log10((1 - kept / count) / (1 - below)), mask=kept == 0
        ),
    }


@dataclass(frozen=True)
class _NgramStats:
    """Model statistics for the n-gram ending at each token of a block, per order."""

    model: DiscountParams
    counts: list[np.ndarray]
    log_backoffs: list[np.ndarray]
    longest: np.ndarray

    def log_probability(self, n: int, tokens: np.ndarray) -> np.ndarray:
        """Return log10 P(token | previous n - 1 tokens) for the given token positions in the block."""
        model = self.model
        count = self.counts[n - 1][tokens]
        if n == 1:
            discounted_counts = np.where(
                count > 0, model.apply(1, count), model.unknown_count
            )
            return (
                np.log10(discounted_counts / model.n_tokens)
                if model.n_tokens
                else np.zeros(len(tokens))
            )
        has_context = self.longest[tokens] >= n
        is_stored = has_context & (count > 0)
        context_positions = tokens - 1
        log_probs = self.log_backoffs[n - 2][context_positions] * has_context
        log_probs[~is_stored] += self.log_probability(n - 1, tokens[~is_stored])
        log_probs[is_stored] = np.log10(
            model.apply(n, count[is_stored])
            / self.counts[n - 2][context_positions[is_stored]]
        )
        return log_probs


def _score_block(
    model: DiscountParams, smoothing: float, block: DocumentBlock, answers: pa.Table
) -> pa.Table:
    tokens, counts, log_backoffs = block.words, [], []
    for n, keys in enumerate(_get_lookup_keys(model.order, tokens), 1):
        lookup_results = _filter_by_order(n, answers)
        entry_indexes = unique_hashes(keys).inverse
        entry_indexes = entry_indexes if n > 1 else entry_indexes.take(tokens.codes())
        counts.append(
            decode_message_values(lookup_results, "count").take(entry_indexes)
        )
        if n < model.order:
            log_backoffs.append(
                decode_message_values(lookup_results, "log_backoff", np.float64).take(
                    entry_indexes
                )
            )
    ngram_stats = _NgramStats(model, counts, log_backoffs, tokens.longest())

    lengths = tokens.lengths
    unigram_log_probs = np.log10(
        (counts[0] + smoothing) / (model.n_tokens + smoothing * (model.n_words + 1))
    )
    return pa.table(
        {
            "doc_id": block.rows["doc_id"],
            "n_tokens": lengths,
            "n_known": run_sums(counts[0] > 0, lengths),
            "base_score": run_sums(unigram_log_probs, lengths),
            "score": run_sums(
                ngram_stats.log_probability(model.order, np.arange(tokens.n_tokens)),
                lengths,
            ),
        }
    )
