"""Tests for the Katz backoff model, using a dictionary-based implementation as the reference."""

import json
import math
from collections import Counter
from functools import cache

import pytest

from loadbay.errors import InvalidRequestError
from loadbay.llm import KatzModel, katz
from loadbay.llm.common import key_tables
from loadbay.llm.common.staging import staged
from loadbay.llm.katz import FALLBACK_DISCOUNT, compute_good_turing_discounts
from tests.llm.support import (
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_multiset, executed_plan

START, END = "<start >", "<end >"


class ReferenceKatz:
    def __init__(self, texts, order):
        self.order, self.followers = order, {}
        for text in texts:
            for context, word in self.events(text):
                for start in range(len(context) + 1):
                    self.followers.setdefault(context[start:], Counter())[word] += 1
        counts = [
            (len(context), n)
            for context, word_counts in self.followers.items()
            for n in word_counts.values()
        ]
        self.deductions = [
            compute_good_turing_discounts(Counter(n for k, n in counts if k == size))
            for size in range(order)
        ]
        self.stored = cache(self.stored)

    def events(self, text):
        tokens = [START, *words_of(text), END]
        return [
            (tuple(tokens[max(n - self.order + 1, 0) : n]), tokens[n])
            for n in range(1, len(tokens))
        ]

    def stored(self, context):
        word_counts = self.followers.get(context, Counter())
        discounts = self.deductions[len(context)]
        total = word_counts.total()
        return {
            word: (n - discounts[min(n, 6) - 1]) / total
            for word, n in word_counts.items()
        }

    def probability(self, context, word):
        seen_probs = self.stored(context)
        if word in seen_probs or not context:
            return (
                seen_probs[word] if word in seen_probs else 1 - sum(seen_probs.values())
            )
        backoff_weight = (1 - sum(seen_probs.values())) / (
            1
            - sum(self.probability(context[1:], seen_word) for seen_word in seen_probs)
        )
        return backoff_weight * self.probability(context[1:], word)

    def figures(self, text):
        ngrams = self.events(text)
        unigram_counts = self.followers[()]
        total = unigram_counts.total() + 0.1 * (len(unigram_counts) + 1)
        unigram_log_prob = sum(
            math.log10((unigram_counts[word] + 0.1) / total) for _, word in ngrams
        )
        log_prob = sum(math.log10(self.probability(*ngram)) for ngram in ngrams)
        return (
            len(ngrams),
            sum(word in unigram_counts for _, word in ngrams),
            unigram_log_prob,
            log_prob,
        )


TRAINING_TEXTS = [
    *[generate_text(seed, 5 * seed, vocabulary=150) for seed in range(50)],
    None,
    " \n",
    *["Ä b\tB"] * 7,
]


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    model_path = str(tmp_path_factory.mktemp("katz") / "model")
    KatzModel.train(
        with_conflicting_columns(documents(spark, TRAINING_TEXTS)), model_path
    )
    return KatzModel.load(spark, model_path)


def test_good_turing_total_discount_equals_singleton_count():
    counts_of_counts = {1: 1000, 2: 300, 3: 150, 4: 90, 5: 60, 6: 43}

    discounts = compute_good_turing_discounts(counts_of_counts)

    assert sum(
        discounts[count - 1] * counts_of_counts[count] for count in range(1, 6)
    ) == pytest.approx(1000)
    assert 1 - discounts[0] == pytest.approx((0.6 - 0.258) / (1 - 0.258))
    assert compute_good_turing_discounts({2: 5})[:5] == [FALLBACK_DISCOUNT] * 5


def test_singleton_ngrams_are_stored_with_discounted_counts(model):
    reference = ReferenceKatz(TRAINING_TEXTS, 3)
    counts = Counter(
        (len(context) + 1, n)
        for context, word_counts in reference.followers.items()
        for n in word_counts.values()
    )

    ngram_rows = model.ngrams().collect()

    assert Counter((row.order, row["count"]) for row in ngram_rows) == counts
    assert model.discounting.n_ngrams == counts.total()
    singletons = {row.order: row.discounted for row in ngram_rows if row["count"] == 1}
    assert singletons == pytest.approx(
        {n: 1 - reference.deductions[n - 1][0] for n in (1, 2, 3)}
    )
    assert model.backoffs().count() == len(reference.followers) - 1


def test_multi_pass_scores_match_reference(spark, model, monkeypatch):
    monkeypatch.setattr(katz, "_MIN_PASS_BYTES", 1)
    texts = [
        *TRAINING_TEXTS,
        generate_text(99, 30_000, vocabulary=170),
        "ä b never",
        "",
    ]
    reference = ReferenceKatz(TRAINING_TEXTS, 3)

    scores = collect_by_id(
        model.score(with_conflicting_columns(documents(spark, texts)))
    )

    assert scores == {
        n: pytest.approx(reference.figures(text), rel=1e-9)
        for n, text in enumerate(texts)
    }


def test_partitioned_model_with_replicated_shards_matches_reference(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(katz, "_MIN_PART_TOKENS", 1)
    monkeypatch.setattr(key_tables, "KEYS_PER_SHARD", 100)
    texts = [*TRAINING_TEXTS, generate_text(99, 2_000, vocabulary=170)]
    reference = ReferenceKatz(TRAINING_TEXTS, 3)
    KatzModel.train(documents(spark, TRAINING_TEXTS), str(tmp_path / "model"))

    partitioned_model = KatzModel.load(spark, str(tmp_path / "model"))
    scores = collect_by_id(partitioned_model.score(documents(spark, texts)))

    assert len(partitioned_model.parts) > 1
    assert partitioned_model.ngrams().count() == sum(
        map(len, reference.followers.values())
    )
    assert scores == {
        n: pytest.approx(reference.figures(text), rel=1e-9)
        for n, text in enumerate(texts)
    }


def test_scoring_shuffles_lookup_keys_but_not_model(spark, model, monkeypatch):
    plans = []

    def capture_plan_and_stage(df, *args):
        if "table" in df.columns:
            plans.append(executed_plan(df))
        return staged(df, *args)

    monkeypatch.setattr(katz, "staged", capture_plan_and_stage)
    model.score(documents(spark, TRAINING_TEXTS))

    assert [plan.count("Exchange") for plan in plans] == [1] * len(model.parts)
    assert all("Bucketed: true" in plan and "Broadcast" not in plan for plan in plans)


def test_larger_model_uses_more_bounded_size_buckets_and_leaves_catalog_unchanged(
    spark, tmp_path, monkeypatch
):
    reference = ReferenceKatz(TRAINING_TEXTS, 3)
    tables_before = spark.catalog.listTables()
    n_cores = spark.sparkContext.defaultParallelism
    model_path = str(tmp_path / "it's 100% a model")
    monkeypatch.setattr(
        katz, "KEYS_PER_SHARD", reference.followers[()].total() // (5 * n_cores)
    )

    large_model = KatzModel.train(documents(spark, TRAINING_TEXTS), model_path)
    scores = collect_by_id(
        KatzModel.load(spark, model_path).score(documents(spark, TRAINING_TEXTS))
    )

    file_shards_df = spark.read.parquet(
        f"{model_path}/ngrams", recursiveFileLookup=True
    ).select("_metadata.file_name", "shard")
    assert (
        max(Counter(name for name, _ in file_shards_df.distinct().collect()).values())
        <= 3
    )
    assert len(large_model.parts[0].buckets) > n_cores
    assert scores == {
        n: pytest.approx(reference.figures(text), rel=1e-9)
        for n, text in enumerate(TRAINING_TEXTS)
    }
    assert spark.catalog.listTables() == tables_before


def test_unbucketed_model_scores_edge_case_rows_identically(spark, model, tmp_path):
    (part,) = model.parts
    shards_df = spark.read.parquet(
        f"{model.location}/ngrams", recursiveFileLookup=True
    ).drop("bucket")
    shards_df.write.parquet(str(tmp_path / "ngrams/from_shard_0/all"))
    layout = {"n_shards": part.n_shards, "n_parts": 1}
    (tmp_path / "model.json").write_text(
        json.dumps({**vars(model.discounting), "layout": layout})
    )
    df = documents(
        spark,
        [
            (None, "ba"),
            (None, None),
            (1, ""),
            (1, "ba never"),
            *[(2, generate_text(3, 200))] * 2,
        ],
    )

    scores = collect_multiset(model.score(df))

    assert scores.total() == 6
    assert collect_multiset(KatzModel.load(spark, str(tmp_path)).score(df)) == scores


def test_stored_model_uses_fewer_bytes_per_ngram_than_a_64_bit_key(spark, tmp_path):
    texts = [generate_text(seed, 5_000, vocabulary=5_000) for seed in range(60)]

    trained_model = KatzModel.train(documents(spark, texts), str(tmp_path / "model"))

    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < 8 * trained_model.discounting.n_ngrams
    )


def test_train_refuses_to_overwrite_existing_model(spark, model):
    with pytest.raises(InvalidRequestError, match="new folder"):
        KatzModel.train(documents(spark, ["ba"]), model.location)


@pytest.mark.parametrize(
    "context",
    [(), (START,), ("ba",), (START, "ba"), ("ba", "de"), ("Ä", "b"), ("never", "ba")],
)
def test_conditional_probabilities_sum_to_one(context):
    reference = ReferenceKatz(TRAINING_TEXTS, 3)

    assert sum(
        reference.probability(context, word)
        for word in [*reference.followers[()], "never"]
    ) == pytest.approx(1, 1e-12)


@pytest.mark.parametrize("order", [1, 4])
def test_scores_match_reference_for_other_ngram_orders(spark, tmp_path, order):
    df = documents(spark, TRAINING_TEXTS)
    reference = ReferenceKatz(TRAINING_TEXTS, order)

    scores = collect_by_id(
        KatzModel.train(df, str(tmp_path / "model"), order).score(df)
    )

    assert scores == {
        n: pytest.approx(reference.figures(text), rel=1e-9)
        for n, text in enumerate(TRAINING_TEXTS)
    }


def test_rows_with_null_or_duplicate_ids_are_scored_independently(spark, model):
    scores = model.score(
        documents(spark, [(None, "ba"), (1, "ba"), (1, "ba"), (1, "ba de")])
    ).collect()

    assert Counter((row.doc_id, row.n_tokens) for row in scores) == {
        (None, 2): 1,
        (1, 2): 2,
        (1, 3): 1,
    }
    assert model.score(documents(spark, [])).count() == 0


def test_model_trained_on_empty_input_treats_all_words_as_unknown(spark, tmp_path):
    empty_model = KatzModel.train(documents(spark, []), str(tmp_path / "model"))

    assert collect_by_id(empty_model.score(documents(spark, ["ba de"]))) == {
        0: (3, 0, 0.0, 0.0)
    }
