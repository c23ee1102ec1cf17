"""Tests for the Parquet token store, compared with tokenizing each full text directly."""

import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from loadbay import InvalidRequestError
from loadbay.llm import ParquetLayout, TokenStore
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import executed_plan

EDGE_CASE_TEXTS = [None, "", " \t\n", "It's 12\xa0O'CLOCK", "é ́e ΟΔΟΣ İ 漢字 🙂\0"]
EDGE_CASE_TEXTS += ["a<|endoftext|> b", "x" * 9000]
TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(0, 100_000),
    *[generate_text(seed, 40) for seed in range(600)],
]


@pytest.fixture(scope="module")
def word_tokenizer(tokenizer_dir):
    return os.path.join(tokenizer_dir, "word_bpe_49k.json")


def expected_rows(tokenizer_file, texts):
    rows = []
    offset = 0
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    for doc_id, encoding in enumerate(encodings):
        rows.append((doc_id, offset, len(encoding.ids) + 1, [*encoding.ids, 1]))
        offset += len(encoding.ids) + 1
    return rows


@pytest.fixture(scope="module")
def store(spark, word_tokenizer, tmp_path_factory):
    location = str(tmp_path_factory.mktemp("tokens") / "store")
    layout = ParquetLayout("dictionary", 64 << 10, 4 << 10)
    df = with_conflicting_columns(documents(spark, list(enumerate(TEXTS))[::-1]))
    TokenStore.write(
        df, location, word_tokenizer, end_id=1, word_by_word=True, layout=layout
    )
    return TokenStore.open(spark, location)


def row_groups(store):
    files = sorted(
        name for name in os.listdir(store.location) if name.startswith("part-")
    )
    footers = [pq.read_metadata(os.path.join(store.location, name)) for name in files]
    return [
        footer.row_group(n) for footer in footers for n in range(footer.num_row_groups)
    ]


def test_token_ids_and_offsets_round_trip(store, word_tokenizer):
    assert len(store.part_starts) > 1
    assert sorted(map(tuple, store.documents().collect())) == expected_rows(
        word_tokenizer, TEXTS
    )


def test_files_have_small_sorted_row_groups_with_dictionary_encoding_and_page_indexes(
    store,
):
    groups = row_groups(store)

    bounds = [
        bound
        for group in groups
        for bound in (group.column(0).statistics.min, group.column(0).statistics.max)
    ]
    assert bounds == sorted(bounds) and len(groups) > len(store.part_starts)
    assert all(
        group.column(0).has_column_index and group.column(4).has_offset_index
        for group in groups
    )
    assert all("DELTA_BINARY_PACKED" in group.column(0).encodings for group in groups)
    assert "RLE_DICTIONARY" in groups[0].column(4).encodings


def test_spans_return_exact_tokens_and_metadata_reads_prune_ids_column(
    store, word_tokenizer
):
    all_tokens = [
        token for row in expected_rows(word_tokenizer, TEXTS) for token in row[3]
    ]
    boundary = store.part_starts[1][1]
    end = len(all_tokens)

    for start, stop in [
        (0, 5),
        (boundary - 300, boundary + 300),
        (boundary, boundary + 1),
        (end - 3, end + 9),
        (end, end + 1),
        (7, 7),
    ]:
        span_rows = sorted(store.span(start, stop).select("start", "ids").collect())
        assert [token for _, ids in span_rows for token in ids] == all_tokens[
            start:stop
        ]
    assert (
        "ids"
        not in executed_plan(store.documents().select("doc_id", "start"))
        .split("ReadSchema")[1]
        .split("\n")[0]
    )


def test_whitespace_preserving_tokenizer_requires_full_texts_and_supports_delta_encoding(
    spark, tokenizer_dir, tmp_path
):
    tokenizer_file = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    location = str(tmp_path / "store")
    with pytest.raises(InvalidRequestError):
        TokenStore.write(
            documents(spark, EDGE_CASE_TEXTS),
            location,
            tokenizer_file,
            end_id=1,
            word_by_word=True,
        )

    store = TokenStore.write(
        documents(spark, EDGE_CASE_TEXTS),
        location,
        tokenizer_file,
        end_id=1,
        layout=ParquetLayout("delta"),
    )

    assert sorted(map(tuple, store.documents().collect())) == expected_rows(
        tokenizer_file, EDGE_CASE_TEXTS
    )
    assert all(
        "DELTA_BINARY_PACKED" in group.column(4).encodings
        for group in row_groups(store)
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        (
            [(4, "a"), (None, "a"), (4, "a"), (2, "a")],
            [(0, None), (2, 2), (4, 4), (6, 4)],
        ),
    ],
)
def test_handles_empty_input_null_ids_and_duplicate_rows(
    spark, word_tokenizer, tmp_path, rows, expected
):
    store = TokenStore.write(
        documents(spark, rows), str(tmp_path / "store"), word_tokenizer, end_id=1
    )

    assert (
        sorted(map(tuple, store.span(0, 99).select("start", "doc_id").collect()))
        == expected
    )
