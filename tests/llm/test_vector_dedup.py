"""Tests for near-duplicate embedding detection, compared with a brute-force pairwise search."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from loadbay import InvalidRequestError
from loadbay.frames import create_local_dataframe
from loadbay.llm import StableHashing, link_near_vectors
from tests.llm.support import (
    collect_by_id,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support import collect_multiset

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


@pytest.mark.parametrize("n_vectors", [100, 10_000_000])
def test_lsh_has_high_recall_at_threshold_and_few_false_positives_at_any_scale(
    n_vectors,
):
    rng = np.random.default_rng(0)
    lsh = StableHashing.tuned(0.93, n_vectors)
    anchors, negatives = l2_normalize(rng.normal(size=(2, 3000, 64)))
    positives = 0.93 * anchors + math.sqrt(1 - 0.93**2) * l2_normalize(
        negatives - anchors * (anchors * negatives).sum(1, keepdims=True)
    )

    codes = lsh.codes(pa.array([*anchors, *positives, *negatives]))

    anchor_codes, positive_codes, negative_codes = np.split(
        np.array(codes.to_pylist()), 3
    )
    assert (anchor_codes == positive_codes).any(axis=1).mean() > 0.995
    assert (anchor_codes == negative_codes).mean() * n_vectors < 400


def test_hash_codes_are_independent_of_batching_and_table_selection():
    lsh = StableHashing(6, 9, width=1e-13)
    vectors = pa.array(list(np.random.default_rng(2).normal(size=(50, 300))))

    batch_codes = lsh.codes(vectors).to_pylist()

    assert [
        lsh.codes(vectors.slice(n, 1), slice(4, 99))[0].as_py() for n in range(50)
    ] == [c[4:] for c in batch_codes]


@pytest.mark.parametrize(
    "values_per_pass", [10**9, 200_000], ids=["one pass", "three passes"]
)
def test_link_counts_and_components_match_brute_force(spark, values_per_pass):
    rng = np.random.default_rng(1)
    centres = l2_normalize(rng.normal(size=(4, 24)))
    tight_cluster, loose_cluster = (
        centre + rng.normal(size=(150, 24)) * stddev
        for centre, stddev in zip(centres, (0.03, 0.06))
    )
    chain = [
        math.cos(0.3 * step) * centres[2] + math.sin(0.3 * step) * centres[3]
        for step in range(8)
    ]
    vectors = np.concatenate(
        [
            tight_cluster,
            loose_cluster,
            chain,
            loose_cluster[:20],
            3 * tight_cluster[:5],
            rng.normal(size=(100, 24)),
        ]
    )
    labels = np.where(np.arange(len(vectors)) % 50 == 49, 2, 1)
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    lsh = StableHashing.tuned(0.93, len(rows), miss_rate=1e-9)

    embeddings_df = create_local_dataframe(spark, rows, EMBEDDING_SCHEMA)
    result = collect_by_id(
        link_near_vectors(
            embeddings_df, hashing=lsh, tile_rows=16, values_per_pass=values_per_pass
        )
    )

    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    components = find_connected_components(
        range(len(rows)), lambda i, j: adjacency[i, j]
    )
    assert result == {
        n: (adjacency[n].sum() - 1, root, root == n)
        for n, root in enumerate(components)
    }


def test_invalid_or_incomparable_vectors_are_isolated_and_ids_do_not_affect_links(
    spark,
):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    isolated = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    isolated += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0, 0.0, 0.0], 1),
    ]
    linked = [
        (31, [1.0, 0.0], 1),
        (31, [1.0, -0.0], 1),
        (None, [1e300, 0.0], 1),
        (30, [1e-300, 1e-301], 1),
    ]

    result_df = link_near_vectors(
        with_conflicting_columns(
            create_local_dataframe(spark, isolated + linked, EMBEDDING_SCHEMA)
        )
    )

    expected = [(n, 0, n, True) for n, _, _ in isolated] + [
        (n, 3, 30, n == 30) for n, _, _ in linked
    ]
    assert collect_multiset(result_df) == Counter(expected)


def test_empty_input_returns_no_rows_and_invalid_threshold_raises(spark):
    assert (
        link_near_vectors(create_local_dataframe(spark, [], EMBEDDING_SCHEMA)).count()
        == 0
    )
    with pytest.raises(InvalidRequestError):
        link_near_vectors(
            create_local_dataframe(spark, [], EMBEDDING_SCHEMA), threshold=1.5
        )
