"""Tests for the Jaccard similarity join, using a brute-force all-pairs comparison as the reference."""

import random
from collections import Counter
from itertools import combinations

import pytest

from loadbay.frames import create_local_dataframe
from loadbay.llm import (
    Similarity,
    drop_near_copies,
    find_similar_pairs,
    jaccard_join,
    link_similar_documents,
)
from loadbay.llm.jaccard_join import choose_size_threshold
from tests.llm.support import (
    collect_by_id,
    find_connected_components,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_multiset


def shingle_sets(texts, similarity):
    n, sets = similarity.shingle_words, []
    for words in map(words_of, texts):
        sets.append(
            {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))}
            if words
            else set()
        )
    return sets


def all_pairs_result(texts, similarity):
    sets = shingle_sets(texts, similarity)
    components = find_connected_components(
        sets, lambda a, b: a and 100 * len(a & b) >= similarity.percent * len(a | b)
    )
    return {
        doc_id: (len(sets[doc_id]), component)
        for doc_id, component in enumerate(components)
    }


def make_edge_case_texts():
    """Build pairs of many sizes around the threshold, a chain, a near-duplicate cluster and texts sharing a passage."""
    texts = [
        None,
        "",
        " ",
        "One",
        "one ",
        "a b c",
        "A  b\nC",
        "a b c d",
        "É",
        "é",
        "x " * 9,
        "x " * 7,
    ]
    for size in [*range(1, 14), 40, 100, 200]:
        words = [f"w{size}-{n}" for n in range(size + 4)]
        texts += [" ".join(words), " ".join(words[size // 4 :])]
        texts += [
            " ".join(word + "!" for word in part)
            for part in (words, words[size // 4 + 1 :])
        ]
    chain = generate_text(1, 300).split()
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 200, 12)]
    texts += [
        replace_random_words(generate_text(2, 120), seed % 5, seed)
        for seed in range(50)
    ]
    texts += [
        f"{generate_text(3, 60)} {generate_text(seed, seed - 99)}"
        for seed in range(100, 140)
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "largest_light",
    [None, 0, 80, 10**6],
    ids=["by cost", "all heavy", "mixed", "all light"],
)
def test_components_match_brute_force_for_any_size_threshold(spark, largest_light):
    result_df = link_similar_documents(
        documents(spark, make_edge_case_texts()), largest_light=largest_light
    )

    assert collect_by_id(result_df) == all_pairs_result(
        make_edge_case_texts(), Similarity()
    )


@pytest.mark.parametrize(
    ("similarity", "n_words"), [(Similarity(1, 50), 150), (Similarity(2, 70), 6)]
)
def test_custom_similarity_matches_brute_force_on_small_random_sets(
    spark, similarity, n_words
):
    rng = random.Random(1)
    texts = [
        " ".join(map(str, rng.choices(range(n_words), k=rng.randint(1, 9))))
        for _ in range(400)
    ]

    result_df = link_similar_documents(
        documents(spark, texts), similarity, largest_light=4
    )

    assert collect_by_id(result_df) == all_pairs_result(texts, similarity)


@pytest.mark.parametrize("largest_light", [None, 80], ids=["by cost", "mixed"])
def test_finds_all_similar_pairs_including_within_dense_clusters(spark, largest_light):
    texts = make_edge_case_texts()
    expected = Counter()
    indexed_sets = sorted(
        zip(map(texts.index, texts), shingle_sets(texts, Similarity()), strict=True)
    )
    for (left_id, left_set), (right_id, right_set) in combinations(indexed_sets, 2):
        if left_set and 100 * len(left_set & right_set) >= 75 * len(
            left_set | right_set
        ):
            expected[left_id, right_id] += 1

    pairs_df = find_similar_pairs(
        with_conflicting_columns(documents(spark, texts)), largest_light=largest_light
    )

    assert collect_multiset(pairs_df) == Counter(
        (*pair, n_links) for pair, n_links in expected.items()
    )


def test_find_similar_pairs_handles_null_ids_and_duplicate_rows(spark):
    df = documents(
        spark, [(None, "a"), (4, "A"), (4, "A"), (None, "b"), (5, None), (6, None)]
    )

    assert collect_multiset(find_similar_pairs(df)) == Counter(
        [(4, None, 2), (4, 4, 1)]
    )


def test_candidate_count_scales_linearly_with_near_duplicate_cluster_size(
    spark, monkeypatch
):
    original_verify = jaccard_join._verified
    candidate_counts = []

    def count_and_verify(pairs_df, *args):
        candidate_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    near_duplicates = [
        replace_random_words(generate_text(0, 150), 1, seed) for seed in range(1000)
    ] + [generate_text(0, 150)] * 1000
    shared_passage_texts = [
        f"{generate_text(1, 80)} {generate_text(seed, 60)}" for seed in range(2, 500)
    ]

    result_df = link_similar_documents(
        documents(spark, near_duplicates + shared_passage_texts)
    )

    assert Counter(row.component_id for row in result_df.collect()) == {
        0: 2000,
        **dict.fromkeys(range(2000, 2498), 1),
    }
    assert sum(candidate_counts) < 5000


def test_size_threshold_is_cost_crossover_of_subset_enumeration_and_scans(spark):
    def make_postings(set_stats):
        rows = [
            (size, size, size, bucket_size, -1, 1)
            for size, bucket_size in set_stats
            for _ in range(size // 4)
        ]
        schema = "node long, family long, size long, bucket_size long, main_family long, main_size long"
        return create_local_dataframe(spark, rows, schema)

    assert (
        choose_size_threshold(make_postings([(20, 50), (100, 50), (1000, 50)])) == 100
    )
    assert choose_size_threshold(make_postings([(20, 2), (100, 2), (1000, 2)])) == 0


def test_near_dedup_keeps_one_complete_row_per_component_for_edge_cases(spark):
    long_text = generate_text(0, 150_000)
    short_text = generate_text(1, 50)
    expected_rows = [
        (1, long_text, None),
        (3, short_text, "a"),
        (3, "other", "a"),
        (None, "alone", "a"),
        (5, None, "a"),
        (5, None, "a"),
    ]
    duplicate_rows = [
        (2, replace_random_words(long_text, 900, 0), "a"),
        (3, short_text, "a"),
        (None, short_text.upper(), "a"),
    ]

    result_df = drop_near_copies(
        with_conflicting_columns(documents(spark, duplicate_rows + expected_rows))
    )

    assert collect_multiset(result_df) == collect_multiset(
        with_conflicting_columns(documents(spark, expected_rows))
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        (
            [(None, "a"), (4, "A"), (4, "A"), (None, "b")],
            [(None, 1, 4), (4, 1, 4), (4, 1, 4), (None, 1, None)],
        ),
    ],
)
def test_linking_handles_empty_input_null_ids_and_duplicate_rows(spark, rows, expected):
    assert collect_multiset(
        link_similar_documents(with_conflicting_columns(documents(spark, rows)))
    ) == Counter(expected)
