"""Tests for the utilities shared by the corpus operators."""

import random
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F

from loadbay.frames import create_local_dataframe
from loadbay.llm.common.arrays import (
    to_byte_planes,
    unique_hashes,
    find_hashes,
    from_byte_planes,
)
from loadbay.llm.common.blocks import BlockStore, route_to_shards, decode_message_values
from loadbay.llm.common.components import connected_components
from loadbay.llm.common.groups import with_group_summary, with_running_totals
from loadbay.llm.common.key_tables import ShardRange
from loadbay.llm.common.staging import staged
from loadbay.llm.common.tasks import rebatch_by_size
from loadbay.llm.common.words import TokenizedTexts
from loadbay.session import scoped_settings
from tests.llm.support import documents, generate_text, words_of
from tests.support import collect_multiset


@settings(deadline=None)
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)))
def test_unique_hashes_matches_numpy(values):
    hashes = np.array(values, np.uint64)

    for actual, expected in zip(
        unique_hashes(hashes), np.unique(hashes, True, True), strict=True
    ):
        assert actual.tolist() == expected.tolist()


@settings(deadline=None)
@given(st.lists(st.text("ab é\t\n\x0b\x0c\r\x1c\x85\xa0\0"), min_size=1))
def test_tokenization_splits_on_ascii_whitespace_only(texts):
    tokenized = TokenizedTexts.of(pa.array(texts))

    assert tokenized.lengths.tolist() == [len(words_of(text)) for text in texts]
    assert tokenized.joined(np.ones(len(texts), bool)).to_pylist() == [
        " ".join(words_of(text)) for text in texts
    ]


@settings(deadline=None)
@given(st.lists(st.text("ab\0", min_size=1, max_size=20), min_size=1))
def test_word_hash_uses_all_bytes_and_is_context_independent(words):
    keys = TokenizedTexts.of(pa.array([" ".join(words)])).keys().tolist()

    assert keys == [TokenizedTexts.of(pa.array([word])).keys()[0] for word in words]
    assert len(set(keys)) == len(set(words))


@settings(deadline=None)
@given(st.lists(st.lists(st.none() | st.text("x", max_size=80))))
def test_rebatching_preserves_rows_and_exceeds_size_limit_by_at_most_one_row(batches):
    tables = list(
        rebatch_by_size(
            [
                pa.record_batch({"text": pa.array(texts, pa.string())})
                for texts in batches
            ],
            100,
        )
    )

    assert [text for table in tables for text in table["text"].to_pylist()] == sum(
        batches, []
    )
    assert all(
        sum(len(text or "") for text in table["text"].to_pylist()[:-1]) < 100
        for table in tables
    )


def test_group_summary_spreads_skewed_key_across_partitions(spark):
    df = spark.range(30_000).selectExpr("IF(id % 10 = 0, id, -1) AS key", "id")

    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        rows = (
            with_group_summary(df, "key", "id")
            .withColumn("task", F.spark_partition_id())
            .collect()
        )

    assert {(row.group_size, row.group_least) for row in rows if row.key == -1} == {
        (27_000, 1)
    }
    assert all(
        (row.group_size, row.group_least) == (1, row.id)
        for row in rows
        if row.key != -1
    )
    assert max(Counter(row.task for row in rows).values()) < 30_000 / 4


def test_running_totals_continue_across_range_partitions(spark, tmp_path):
    df = spark.range(500).selectExpr("-id AS key", "id % 7 AS amount")

    totals_df = with_running_totals(
        df, ["key"], str(tmp_path), total=F.col("amount"), number=F.lit(1)
    ).sort("key")

    expected = zip(
        accumulate(n % 7 for n in reversed(range(500))), range(1, 501), strict=True
    )
    assert [(row.total, row.number) for row in totals_df.collect()] == list(expected)


def test_connected_components_handles_shuffled_chain_star_and_cycles(spark, tmp_path):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *pairwise(chain),
        *[(199, n) for n in range(100, 199)],
        (300, 301),
        (301, 300),
        (400, 400),
    ]

    components_df = connected_components(
        create_local_dataframe(spark, edges, "a long, b long"), str(tmp_path)
    )

    assert collect_multiset(components_df) == Counter(
        (n, n // 100 * 100) for n in [*chain, *range(100, 200), 300, 301]
    )


def test_blocks_receive_exact_corpus_counts_after_task_retries(spark, tmp_path):
    texts = [generate_text(seed, 900) for seed in range(30)]
    blocks = BlockStore.store(
        documents(spark, texts).select("doc_id", "text"), str(tmp_path)
    )

    def get_keys_failing_once(words):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor was lost")
        return words.keys()

    def build_word_counts(block, responses):
        keys = unique_hashes(block.words.keys())
        words = block.words.vocabulary.take(block.words.codes[keys.first])
        counts = decode_message_values(responses, "count")
        owned = decode_message_values(responses, "owned", bool)
        return pa.table({"word": words, "n": counts, "owned": owned})

    responses_df = staged(blocks.count(get_keys_failing_once), str(tmp_path))
    rows = blocks.with_answers(
        responses_df, build_word_counts, "word string, n long, owned boolean"
    ).collect()

    expected = Counter(word for text in texts for word in words_of(text))
    assert blocks.frame.count() > 1
    assert {(row.word, row.n) for row in rows} == set(expected.items())
    assert sorted(row.word for row in rows if row.owned) == sorted(
        word for word, n in expected.items() if n > 1
    )


@settings(deadline=None, database=None)
@given(
    st.sets(st.integers(0, 2**64 - 1), min_size=1), st.lists(st.integers(0, 2**64 - 1))
)
def test_find_hashes_matches_exactly_the_known_hashes(known_hashes, other_hashes):
    sorted_hashes = np.array(sorted(known_hashes), np.uint64)
    query_hashes = np.array([*other_hashes, *known_hashes], np.uint64)

    found = sorted_hashes[find_hashes(sorted_hashes, query_hashes)] == query_hashes

    assert found.tolist() == [key in known_hashes for key in query_hashes.tolist()]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**63 - 1)))
def test_byte_planes_round_trip(values):
    assert (
        from_byte_planes(to_byte_planes(np.array(values, np.int64))).tolist() == values
    )


def test_shard_range_finds_its_keys_at_shard_boundaries():
    boundaries = [
        (shard << 32) // 7 + step << 32 for shard in range(1, 7) for step in (0, 1)
    ]
    keys = np.array(
        sorted([0, *boundaries, *[boundary - 1 for boundary in boundaries], 2**64 - 1]),
        np.uint64,
    )
    shard_ranges = ShardRange.cut(7, 3)

    assert np.concatenate(
        [shard_range.find(keys) for shard_range in shard_ranges]
    ).tolist() == list(range(len(keys)))
    for shard_range in shard_ranges:
        assert route_to_shards(0, keys[shard_range.find(keys)], 7)[
            "shard"
        ].to_pylist() == list(shard_range.shards)
