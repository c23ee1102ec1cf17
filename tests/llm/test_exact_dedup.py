"""Tests for streaming and batch exact deduplication."""

from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from loadbay.llm import StreamingDedup, drop_exact_copies
from loadbay.storage import Storage
from tests.llm.support import (
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_multiset, simulate_crash_at


def write_batch(spark, source_dir, rows):
    documents(spark, rows).coalesce(1).write.mode("append").parquet(str(source_dir))
    return str(source_dir)


def collect_canonical_ids(dedup):
    return sorted(
        map(
            tuple, dedup.verdicts().select("document.doc_id", "keeper.doc_id").collect()
        )
    )


def test_restarts_preserve_state_and_canonical_documents(spark, tmp_path):
    dedup = StreamingDedup(spark, str(tmp_path / "store"))
    source = write_batch(
        spark,
        tmp_path / "100% new docs",
        [(9, "a  b"), (5, "a\tb"), (6, "A b"), (7, None)],
    )
    dedup.start(source).awaitTermination()

    write_batch(spark, source, [(1, "a \r\n b"), (2, ""), (3, " a b"), (4, "a\xa0b")])
    simulate_crash_at(
        Storage,
        "move",
        lambda: dedup.start(source).awaitTermination(),
        raised=StreamingQueryException,
    )
    query = dedup.start(source)
    query.awaitTermination()

    assert collect_canonical_ids(dedup) == [
        (1, 5),
        (2, 7),
        (3, 3),
        (4, 4),
        (5, 5),
        (6, 6),
        (7, 7),
        (9, 5),
    ]
    groups = collect_by_id(dedup.groups().drop("digest"))
    assert [groups[n] for n in (1, 5, 9, 2, 7)] == [
        (1, 3, True),
        *[(1, 3, False)] * 2,
        (2, 2, True),
        (2, 2, False),
    ]
    (state,) = query.lastProgress["stateOperators"]
    assert state["numRowsTotal"] == 5 and any(
        name.startswith("rocksdb") for name in state["customMetrics"]
    )


def test_resolves_hash_collisions_by_comparing_bytes(spark, tmp_path):
    dedup = StreamingDedup(
        spark,
        str(tmp_path / "store"),
        digest=lambda text: F.length(text).cast("string"),
    )
    source = write_batch(
        spark, tmp_path / "in", [(1, "aa"), (2, "bb"), (3, "bb"), (4, "aa")]
    )
    write_batch(spark, source, [(5, "cc"), (6, "bb"), (7, "aa"), (8, "cc")])

    dedup.start(source, files_per_batch=1).awaitTermination()

    assert collect_canonical_ids(dedup) == [
        (1, 1),
        (2, 2),
        (3, 2),
        (4, 1),
        (5, 5),
        (6, 2),
        (7, 1),
        (8, 5),
    ]


LONG_TEXT = generate_text(0, 300_000)


@pytest.mark.parametrize(
    ("kept", "dropped"),
    [
        ([], []),
        (
            [
                (1, LONG_TEXT, None),
                (2, LONG_TEXT + "!", "a"),
                (4, "x", "a"),
                (4, "y", "a"),
                (None, "z", "a"),
                (5, None, "a"),
            ],
            [
                (3, LONG_TEXT, "a"),
                (4, "x", "a"),
                (None, "x", "a"),
                (6, "", "a"),
                *[(n, "y", "a") for n in range(9, 999)],
            ],
        ),
    ],
    ids=["no rows", "odd rows"],
)
def test_exact_dedup_keeps_one_complete_row_per_text(spark, kept, dropped):
    df = with_conflicting_columns(documents(spark, dropped + kept))

    result_df = drop_exact_copies(df)

    assert result_df.dtypes == df.dtypes
    assert collect_multiset(result_df) == collect_multiset(
        with_conflicting_columns(documents(spark, kept))
    )
