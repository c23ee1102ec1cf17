"""Tests for source mixing with weighted fair queueing."""

import random
from collections import Counter
from itertools import accumulate

import pytest

from loadbay.frames import create_local_dataframe
from loadbay.llm import named_weights, plan_mix
from loadbay.llm.queries import build_standard_mix
from tests.llm.support import DOCUMENT_SCHEMA, documents, with_conflicting_columns
from tests.support import collect_multiset

# Sources sorted by code point, nulls last, are assigned weights 5, 2, 1 and 5.
WEIGHTS = {"Z": 5, "a": 2, "é": 1, None: 5}
MAX_LENGTH = 20


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    sources = ["Z"] * 30 + ["a"] * 300 + ["é"] * 200 + [None] * 400
    return documents(
        spark,
        [
            (n, "w\n" * rng.randint(1, MAX_LENGTH), source)
            for n, source in enumerate(sources)
        ],
    )


@pytest.fixture(scope="module")
def mix(corpus):
    return build_standard_mix(corpus)


def test_allocations_approximate_targets_after_redistributing_excess(mix):
    rows = mix.allocation().collect()
    sizes, allocated = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        allocated[row.source] += row.taken

    remaining = 1.5 * sizes.total() - 2 * sizes["Z"] - 2 * sizes[None]
    targets = {
        "Z": 2 * sizes["Z"],
        None: 2 * sizes[None],
        "a": remaining * 2 / 3,
        "é": remaining / 3,
    }
    assert all(
        (row.source_size, row.target)
        == (sizes[row.source], pytest.approx(targets[row.source]))
        for row in rows
    )
    assert all(
        abs(allocated[source] - target) <= MAX_LENGTH
        for source, target in targets.items()
    )
    assert 0 <= 1.5 * sizes.total() - allocated.total() < MAX_LENGTH
    copy_counts = {
        source: {row.n_copies for row in rows if row.source == source}
        for source in WEIGHTS
    }
    assert copy_counts == {"Z": {2}, None: {2}, "a": {1, 2}, "é": {0, 1}}


def test_mix_orders_by_virtual_finish_time_and_shuffles_each_epoch(corpus, mix):
    mixed = mix.apply(corpus).collect()
    word_counts = Counter()
    finish_times = []
    for row in mixed:
        word_counts[row.source] += len(row.text.split())
        finish_times.append(word_counts[row.source] / WEIGHTS[row.source])

    assert finish_times == sorted(finish_times)
    assert sorted(row.position for row in mix.draws.collect()) == list(
        accumulate(len(r.text.split()) for r in mixed)
    )
    doc_ids = [row.doc_id for row in mixed if row.source == "Z"]
    assert (
        sorted(doc_ids[:30])
        == sorted(doc_ids[30:])
        == list(range(30))
        != doc_ids[:30]
        != doc_ids[30:]
    )


def test_mix_is_independent_of_partitioning(corpus, mix):
    assert collect_multiset(
        build_standard_mix(corpus.repartition(7)).draws
    ) == collect_multiset(mix.draws)


def test_handles_edge_case_rows_and_zero_weight_sources(spark):
    sampled = [
        (1, "a b", "web"),
        (1, "a b", "web"),
        (1, "c d", "web"),
        (None, "e", "web"),
        (2, "w " * 300_000, "web"),
    ]
    excluded = [(3, None, "web"), (4, " ", "empty"), (5, "f", "spam"), (6, "g", None)]
    df = with_conflicting_columns(documents(spark, sampled + excluded))

    mix = plan_mix(
        df, named_weights({"web": 0.3, "empty": 0.7}), budget_words=10**7, max_epochs=3
    )

    assert collect_multiset(mix.apply(df)) == collect_multiset(
        with_conflicting_columns(documents(spark, sampled * 3))
    )
    sizes = [(1, 2)] * 3 + [(None, 1), (2, 300_000), (3, 0)]
    expected = [(n, size, 900_021, 3 * size) for n, size in sizes] + [
        (4, 0, 0, 0),
        (5, 1, 0, 0),
        (6, 1, 0, 0),
    ]
    assert collect_multiset(
        mix.allocation().select("doc_id", "size", "target", "taken")
    ) == Counter(expected)


def test_budget_cutoff_can_fall_between_duplicate_rows(spark):
    df = documents(spark, [(1, "a b c", "web")] * 300)

    mix = build_standard_mix(df)

    assert Counter(row.taken for row in mix.allocation().collect()) == {3: 150, 6: 150}
    assert sorted(row.position for row in mix.draws.collect()) == list(
        range(3, 1351, 3)
    )
    assert mix.apply(df).count() == 450


def test_duplicates_differing_in_extra_column_are_each_sampled_deterministically(spark):
    duplicates = [(n % 2, "a b", "web", n) for n in range(19)]
    df = create_local_dataframe(
        spark, [*duplicates, (2, "c d", "web", 19)], f"{DOCUMENT_SCHEMA}, tag long"
    )
    mix = build_standard_mix(df)

    tags = [row.tag for row in mix.apply(df).collect()]

    assert sorted(tags[:20]) == list(range(20))
    assert len(tags[20:]) == len(set(tags[20:])) == 10
    assert [row.tag for row in mix.apply(df.repartition(7)).collect()] == tags


def test_empty_input_produces_empty_mix(spark):
    mix = build_standard_mix(documents(spark, []))

    assert mix.allocation().count() == mix.apply(documents(spark, [])).count() == 0
