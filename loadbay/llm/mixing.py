"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of documents, reshuffled every epoch. A document's *virtual finish time* is its queue's
cumulative word count, including that document, divided by the source's weight. The queues are merged by finish
time and truncated at the budget. As a result, every prefix of the mix has the target proportions, and the share
of an exhausted source is redistributed to the others by weight.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.errors import InvalidRequestError
from loadbay.llm.common.columns import (
    WORD_PATTERN,
    digest_columns,
    document_id,
    document_text,
)
from loadbay.llm.common.groups import with_running_totals
from loadbay.llm.common.staging import staged
from loadbay.operators.keys import join_on_keys
from loadbay.storage import shared_scratch

# Maps a source's name and rank to its weight. The rank is its zero-based index in code point order, nulls last.
WeightFunction = Callable[[Column, Column], Column]


def named_weights(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> WeightFunction:
    """Weight sources by name, using ``default_weight`` for unlisted sources, including null."""
    names = list(weights)
    values = [float(weight) for weight in weights.values()]
    return lambda source, _: F.coalesce(
        F.map_from_arrays(F.lit(names), F.lit(values))[source], F.lit(default_weight)
    )


def repeating_weights(pattern: Sequence[float]) -> WeightFunction:
    """Assign the weights in ``pattern`` to sources round-robin, in rank order."""
    return lambda _, rank: F.lit([float(weight) for weight in pattern])[
        rank % len(pattern)
    ]


@dataclass(frozen=True)
class Mix:
    """A sampling plan. A sampling *unit* is one or more rows with the same ``doc_id``, ``source`` and ``text``.

    Attributes:
        sources: ``source``, ``rank``, ``weight``, and the word counts ``source_size`` and ``target``.
        units: ``unit``, ``doc_id``, the ``rank`` of its source, its ``size`` in words and its ``n_rows``.
        draws: ``unit``, ``repeat`` (the one-based row number within the unit), ``epoch`` and ``position`` (the
            cumulative word count of the mix, including this draw).
    """

    sources: DataFrame
    units: DataFrame
    draws: DataFrame

    def allocation(self) -> DataFrame:
        """Return the allocation for each input row.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and ``n_copies``.
        """
        copy_counts_df = self.draws.groupBy("unit", "repeat").agg(
            F.count("*").alias("n_copies")
        )
        allocation_df = (
            _explode_repeats(self.units)
            .join(copy_counts_df, ["unit", "repeat"], "left")
            .fillna(0, "n_copies")
        )
        return allocation_df.join(self.sources, "rank").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * n_copies AS taken",
            "source",
            "n_copies",
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return the sampled documents with all their columns, one row per draw, in sampling order."""
        keyed_df = documents.select(
            _sampling_unit_key().alias("unit"), F.struct("*").alias("document")
        )
        numbered_df = keyed_df.withColumn("repeat", F.lit(1))
        duplicate_units_df = self.units.filter("n_rows > 1").select("unit", "n_rows")
        if not duplicate_units_df.isEmpty():
            numbered_df = numbered_df.join(
                duplicate_units_df, "unit", "left_anti"
            ).unionByName(_number_duplicates(keyed_df.join(duplicate_units_df, "unit")))
        return (
            numbered_df.join(self.draws, ["unit", "repeat"])
            .orderBy("position")
            .select("document.*")
        )


def plan_mix(
    documents: DataFrame,
    weights: WeightFunction,
    *,
    budget_share: float = 1.0,
    budget_words: int | None = None,
    max_epochs: int = 1,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``budget_words`` (default: ``budget_share`` of all words) over at most ``max_epochs`` epochs.

    Documents are never split and the budget is never exceeded. The mix is deterministic for the same rows and seed
    regardless of partitioning: ties in finish time are broken by source rank. Only sizes are shuffled, not texts.

    A null ``source`` is treated as a regular source. Documents without words (including null text) and sources
    without a positive weight are never sampled. IDs may be null. Duplicate rows are counted and sampled
    individually. Other columns are ignored, and empty input gives an empty mix.
    """
    if max_epochs < 1 or budget_share < 0 or (budget_words or 0) < 0:
        raise InvalidRequestError(
            "a mix needs at least one epoch, and a budget that is not negative"
        )
    word_count = F.regexp_count(document_text(), F.lit(WORD_PATTERN)).cast("long")
    sizes_df = documents.select(
        _sampling_unit_key().alias("unit"),
        document_id(),
        F.col("source").cast("string"),
        word_count.alias("size"),
    )

    with shared_scratch(documents.sparkSession, "mixing") as scratch_dir:
        sizes_df = staged(
            sizes_df.groupBy(*sizes_df.columns).agg(F.count("*").alias("n_rows")),
            scratch_dir,
        )
        sources_df = staged(
            _compute_source_weights(sizes_df, weights, scratch_dir), scratch_dir
        )
        if budget_words is None:
            budget_words = budget_share * (
                sources_df.agg(F.sum("source_size")).first()[0] or 0
            )
        units_df = staged(
            join_on_keys(
                sizes_df, sources_df.select("source", "rank"), ["source"]
            ).drop("source")
        )
        draws_df = _build_sampling_order(
            units_df, sources_df, max_epochs, seed, scratch_dir
        ).filter(F.col("position") <= budget_words)
        target_words = _target_word_count(sources_df, budget_words, max_epochs)
        return Mix(
            staged(sources_df.drop("words_before").withColumn("target", target_words)),
            units_df,
            staged(draws_df),
        )


def _sampling_unit_key() -> Column:
    return digest_columns(document_id(), "source", F.xxhash64(document_text()))


def _explode_repeats(units_df: DataFrame) -> DataFrame:
    """Explode each unit into one row per input row, numbered from 1 in ``repeat``."""
    return units_df.withColumn("repeat", F.explode(F.sequence(F.lit(1), "n_rows")))


def _number_duplicates(df: DataFrame) -> DataFrame:
    """Assign a distinct ``repeat`` to each ``document`` in a unit.

    Duplicates may differ in other columns, so they are ordered by a hash of all columns. Rows are numbered
    globally over range partitions, which spreads a large unit across many tasks. Any ``n_rows`` consecutive row
    numbers are distinct modulo ``n_rows``.
    """
    sort_keys = {
        "content": F.sha2(F.to_json("document"), 256),
        "tie": F.monotonically_increasing_id(),
    }
    with shared_scratch(df.sparkSession, "repeats") as scratch_dir:
        df = with_running_totals(
            staged(df.withColumns(sort_keys), scratch_dir),
            ["unit", *sort_keys],
            scratch_dir,
            number=F.lit(1),
        )
        return staged(
            df.selectExpr("unit", "document", "number % n_rows + 1 AS repeat")
        )


def _compute_source_weights(
    sizes_df: DataFrame, weights: WeightFunction, scratch_dir: str
) -> DataFrame:
    """Compute each source's size, rank and weight without collecting, as there may be one source per web host."""
    totals_df = sizes_df.groupBy("source").agg(
        F.sum(F.col("size") * F.col("n_rows")).alias("source_size")
    )
    sort_keys = [F.col("source").asc_nulls_last()]
    ranked_df = with_running_totals(
        totals_df, sort_keys, scratch_dir, number=F.lit(1), words=F.col("source_size")
    )
    ranked_df = ranked_df.selectExpr(
        "source",
        "number - 1 AS rank",
        "source_size",
        "words - source_size AS words_before",
    )
    return ranked_df.withColumn(
        "weight",
        F.greatest(weights(F.col("source"), F.col("rank")).cast("double"), F.lit(0.0)),
    )


def _build_sampling_order(
    units_df: DataFrame,
    sources_df: DataFrame,
    max_epochs: int,
    seed: int,
    scratch_dir: str,
) -> DataFrame:
    """Return every candidate draw with its ``position`` in the mix.

    One running total is computed across all queues over range partitions, which spreads a large source across
    many tasks. Subtracting the word count of the preceding queues gives each source's own running total.
    """
    epoch = F.explode(F.sequence(F.lit(1), F.lit(max_epochs))).alias("epoch")
    candidates_df = _explode_repeats(units_df.filter("size > 0")).select(
        "unit", "repeat", "rank", F.col("size").alias("words"), epoch
    )
    # xxhash64 skips nulls, so ``repeat`` does not affect the random sort key of a unit's first row.
    candidates_df = candidates_df.withColumn(
        "lot", F.xxhash64(F.lit(seed), "epoch", "unit", F.nullif("repeat", F.lit(1)))
    )
    sort_keys = ["rank", "epoch", "lot", "unit", "repeat"]
    candidates_df = with_running_totals(
        candidates_df, sort_keys, scratch_dir, in_all_queues=F.col("words")
    )

    finish_time = (
        (F.col("in_all_queues") - max_epochs * F.col("words_before")) / F.col("weight")
    ).alias("finish")
    finish_times_df = candidates_df.join(
        sources_df.filter("weight > 0"), "rank"
    ).select("unit", "repeat", "epoch", "rank", "words", finish_time)
    merged_df = with_running_totals(
        staged(finish_times_df, scratch_dir),
        ["finish", "rank"],
        scratch_dir,
        position=F.col("words"),
    )
    return merged_df.select("unit", "repeat", "epoch", "position")


def _target_word_count(sources_df: DataFrame, budget: float, max_epochs: int) -> Column:
    """Return each source's weighted share of the word budget, redistributing what exhausted sources cannot fill."""
    capacity = (F.col("source_size") * max_epochs).cast("double")
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_exhausted = (weight > 0) & (capacity <= weight * words_per_weight)
        # Sum weights as decimals to avoid floating-point rounding that depends on row order.
        active_weight_sum = F.sum(F.when(~is_exhausted, weight.cast("decimal(38, 18)")))
        allocated_words, remaining_weight = sources_df.agg(
            F.sum(F.when(is_exhausted, capacity)), active_weight_sum
        ).first()
        next_words_per_weight = (
            (budget - (allocated_words or 0)) / float(remaining_weight)
            if remaining_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            return F.least(weight * words_per_weight, capacity)
        words_per_weight = next_words_per_weight
