"""Tests for the built-in queries on the sample corpus, compared with SQL or Python reference implementations."""

import hashlib
import os
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from loadbay.llm import queries
from tests.llm.support import collect_by_id, find_connected_components, words_of
from tests.llm.test_byte_bpe import library
from tests.llm.test_personal_data import REFERENCE_RULES, find_reference_spans
from tests.llm.test_token_store import expected_rows
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def corpus():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def read_rows(corpus, table):
    return pq.read_table(os.path.join(corpus, f"{table}.parquet")).to_pylist()


@pytest.fixture(scope="module")
def texts(corpus):
    return dict(
        sorted(
            (row["doc_id"], row["text"] or "") for row in read_rows(corpus, "documents")
        )
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


EXPECTED_SQL = {
    queries.warc_round_trip: queries.ARCHIVED_PAGES_SQL,
    queries.exact_copies: queries.EXACT_DUPLICATES_SQL,
    queries.near_copies: queries.NEAR_DUPLICATES_SQL,
}


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, corpus, query):
    assert_matches_sql(query(spark, corpus), corpus, EXPECTED_SQL[query])


def test_embedding_deduplication_matches_brute_force(spark, corpus):
    rows = sorted(read_rows(corpus, "embeddings"), key=lambda row: row["vec_id"])
    ids = [row["vec_id"] for row in rows]
    labels = np.array([row["label"] for row in rows])
    unit_vectors = np.array(
        [row["embedding"] / np.linalg.norm(row["embedding"]) for row in rows]
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)

    components = find_connected_components(
        range(len(rows)), lambda i, j: adjacency[i, j]
    )

    expected = {
        ids[n]: (adjacency[n].sum() - 1, ids[root], root == n)
        for n, root in enumerate(components)
    }
    assert collect_by_id(queries.deduplicate_embeddings(spark, corpus)) == expected


def test_trigram_model_outperforms_unigram_baseline_on_held_out_texts(
    spark, corpus, texts
):
    rows = queries.compute_katz_scores(spark, corpus).collect()

    held_out = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    n_tokens = {doc_id: len(words_of(text)) + 1 for doc_id, text in texts.items()}
    n_train_tokens = sum(n for doc_id, n in n_tokens.items() if doc_id not in held_out)
    actual = sorted(
        (row.doc_id, row.held_out, row.n_tokens, row.train_tokens) for row in rows
    )
    assert actual == [
        (doc_id, doc_id in held_out, n, n_train_tokens)
        for doc_id, n in n_tokens.items()
    ]
    assert (
        sum(row.base_score for row in rows if row.held_out)
        < sum(row.score for row in rows if row.held_out)
        < 0
    )


def test_stored_token_checksums_match_tokenizer_output(
    spark, corpus, texts, tokenizer_dir
):
    encoded = expected_rows(
        os.path.join(tokenizer_dir, "word_bpe_49k.json"), texts.values()
    )

    expected = [
        (start, n, zlib.crc32(np.array(ids, "<u4"))) for _, start, n, ids in encoded
    ]
    assert collect_by_id(queries.export_and_summarise_tokens(spark, corpus)) == dict(
        zip(texts, expected, strict=True)
    )


def test_pii_report_starts_with_reference_spans(spark, corpus, texts):
    report = collect_by_id(queries.report_pii_spans(spark, corpus))

    for doc_id, text in texts.items():
        spans = find_reference_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert report[doc_id][:5] == (
            *[sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES],
            sha256(serialized),
        )
        assert report[doc_id][5].startswith(serialized)


def test_byte_bpe_matches_reference_ids_and_round_trips(spark, corpus, texts):
    ids = {doc_id: library().encode_ordinary(text) for doc_id, text in texts.items()}

    expected = {
        n: (len(ids[n]), sha256(" ".join(map(str, ids[n]))), sha256(text))
        for n, text in texts.items()
    }
    assert collect_by_id(queries.byte_bpe_round_trip(spark, corpus)) == expected


def test_source_mix_meets_word_budget_and_source_targets(spark, corpus, texts):
    rows = queries.report_source_mix(spark, corpus).collect()
    sizes = {n: len(words_of(text)) for n, text in texts.items()}

    assert sorted((row.doc_id, row.size) for row in rows) == list(sizes.items())
    assert (
        0
        <= 1.5 * sum(sizes.values()) - sum(row.taken for row in rows)
        < max(sizes.values())
    )
    for source, target in {(row.source, row.target) for row in rows}:
        assert abs(
            sum(row.taken for row in rows if row.source == source) - target
        ) <= max(sizes.values())


def test_quality_predictions_match_held_out_labels(spark, corpus):
    predictions = collect_by_id(queries.compute_quality_scores(spark, corpus))
    labels = read_rows(corpus, "labels")

    assert (
        np.mean(
            [predictions[row["doc_id"]][1] for row in labels if row["quality"] == 1]
        )
        > 0.99
    )
    assert (
        np.mean(
            [predictions[row["doc_id"]][1] for row in labels if row["quality"] == 0]
        )
        < 0.1
    )
