"""Tests for byte-level BPE, using tiktoken on unchunked texts as the reference."""

import base64
from dataclasses import replace
from functools import cache

import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadbay.frames import create_local_dataframe
from loadbay.llm.byte_bpe import SPLIT_PATTERN
from loadbay.llm.queries import standard_byte_bpe
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import executed_plan

FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0　́\0'.,!_1aé漢。🙂",
    "  ",
    "'s",
    "'ll",
    " word",
    "<|endoftext|>",
]

vocabulary = cache(standard_byte_bpe)


@cache
def library():
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary().ranks.splitlines())
    }
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS), min_size=3, max_size=30).map("".join),
    st.integers(1, 6),
)
def test_chunking_at_safe_boundaries_preserves_token_ids(text, chunk_chars):
    (token_ids,) = replace(vocabulary(), chunk_chars=chunk_chars).encode_texts([text])

    assert token_ids.tolist() == library().encode_ordinary(text)


def test_encodes_whitespace_run_too_long_for_tiktoken():
    (token_ids,) = vocabulary().encode_texts([" " * 1_200_001 + "a"])

    assert token_ids.tolist() == library().encode_ordinary(
        " "
    ) * 1_200_000 + library().encode_ordinary(" a")


def test_encode_and_decode_preserves_rows_and_adds_token_ids_and_bytes(spark):
    texts = [
        None,
        "",
        "".join(FRAGMENTS),
        "".join(FRAGMENTS),
        generate_text(0, 200_000),
        "ab" * 50_000,
    ]
    df = with_conflicting_columns(
        documents(spark, [(None, text, None) for text in texts])
    )

    round_trip_df = vocabulary().encode_and_decode(
        df.withColumn("token_ids", F.lit("earlier"))
    )

    reference_results = [
        (library().encode_ordinary(text or ""), (text or "").encode()) for text in texts
    ]
    expected = [
        (*row, *result)
        for row, result in zip(df.collect(), reference_results, strict=True)
    ]
    assert (
        round_trip_df.collect()
        == vocabulary().decode(vocabulary().encode(df)).collect()
        == expected
    )
    plan = executed_plan(round_trip_df)
    assert (
        plan.count("ArrowEvalPython") == plan.count("run(") == 1
        and "Exchange" not in plan
    )
    assert vocabulary().encode_and_decode(documents(spark, [])).collect() == []


def test_decode_returns_raw_bytes_or_null(spark):
    partial_char_ids = [library().encode_single_token(b"\xf0")]
    df = create_local_dataframe(
        spark,
        zip([partial_char_ids, [], None, [None], [-1], [999_999]]),
        "token_ids array<int>",
    )

    assert [row.decoded for row in vocabulary().decode(df).collect()] == [
        b"\xf0",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    df = spark.sql("SELECT string(X'61FF') AS text")

    assert (
        vocabulary().encode_and_decode(df).select("decoded").first()[0] == "a�".encode()
    )
