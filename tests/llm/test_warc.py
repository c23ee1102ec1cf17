"""Tests for writing WARC archives and recovering their records. All pages and corruption are synthetic."""

import base64
import gzip
import hashlib
import tracemalloc
import zlib
from collections import Counter
from itertools import batched, chain, repeat

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadbay.frames import create_local_dataframe
from loadbay.llm import resolve_revisits, salvage_warc, warc_format, write_warc
from loadbay.llm.warc_format import (
    CorruptRange,
    WarcRecord,
    serialize_record,
    scan_archive,
)
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import collect_multiset

PAGE_SCHEMA = "page_id long, url string, html string"
BLOCKS = [generate_text(seed, 60).encode() for seed in range(4)]
UNCOMPRESSED_RECORDS = [
    serialize_record(
        {
            "WARC-Type": "resource",
            "WARC-Record-ID": f"<urn:test:{n}>",
            "WARC-Date": "2020-01-01",
        },
        block,
    )
    for n, block in enumerate(BLOCKS)
]
GZIP_MEMBERS = [gzip.compress(record, mtime=0) for record in UNCOMPRESSED_RECORDS]


def scan_blocks_and_gaps(data):
    items = list(scan_archive([data]))
    return [item.block for item in items if isinstance(item, WarcRecord)], [
        item for item in items if isinstance(item, CorruptRange)
    ]


def corrupt_byte(data, offset):
    return data[:offset] + bytes([data[offset] ^ 0x55]) + data[offset:][1:]


@pytest.mark.parametrize(
    "pieces",
    [
        UNCOMPRESSED_RECORDS,
        GZIP_MEMBERS,
        [gzip.compress(b"".join(UNCOMPRESSED_RECORDS))],
    ],
)
def test_valid_archive_has_no_gaps(pieces):
    assert scan_blocks_and_gaps(b"".join(pieces)) == (BLOCKS, [])


@pytest.mark.parametrize(
    ("pieces", "damaged", "fault"),
    [
        (GZIP_MEMBERS, corrupt_byte(GZIP_MEMBERS[1], 40), "corrupt member"),
        (GZIP_MEMBERS, corrupt_byte(GZIP_MEMBERS[1], -6), "corrupt member"),
        (GZIP_MEMBERS, corrupt_byte(GZIP_MEMBERS[1], 0), "bad header"),
        (GZIP_MEMBERS, gzip.compress(b"no record"), "bad header"),
        (GZIP_MEMBERS, b"\0\x1f\x8b\x08\xff WARC/1.0\r\n false starts", "bad header"),
        (
            UNCOMPRESSED_RECORDS,
            corrupt_byte(UNCOMPRESSED_RECORDS[1], -20),
            "digest mismatch",
        ),
        (UNCOMPRESSED_RECORDS, UNCOMPRESSED_RECORDS[1][:-50], "bad length"),
        (UNCOMPRESSED_RECORDS, UNCOMPRESSED_RECORDS[1][:55], "bad header"),
        (
            UNCOMPRESSED_RECORDS,
            UNCOMPRESSED_RECORDS[1].replace(b"Content-Length: ", b"Content-Length: 1"),
            "bad length",
        ),
        (
            UNCOMPRESSED_RECORDS,
            UNCOMPRESSED_RECORDS[1].replace(b"Content-Length: ", b"Content-Length: -"),
            "bad length",
        ),
        (
            UNCOMPRESSED_RECORDS,
            UNCOMPRESSED_RECORDS[1].replace(b"WARC-Type", b"WARC-Tape"),
            "bad header",
        ),
    ],
    ids=range(11),
)
def test_scan_skips_only_the_corrupt_range(pieces, damaged, fault):
    blocks, gaps = scan_blocks_and_gaps(b"".join([pieces[0], damaged, *pieces[2:]]))

    assert blocks == [BLOCKS[0], *BLOCKS[2:]]
    assert gaps == [CorruptRange(len(pieces[0]), len(pieces[0]) + len(damaged), fault)]


@settings(deadline=None)
@given(
    st.sampled_from([UNCOMPRESSED_RECORDS, GZIP_MEMBERS]),
    st.integers(0, 200),
    st.integers(1, 100),
    st.binary(max_size=30),
)
def test_records_and_gaps_cover_every_byte_once_under_arbitrary_corruption(
    pieces, start, n_removed, noise
):
    data = b"".join(
        [
            pieces[0],
            pieces[1][:start],
            noise,
            pieces[1][start + n_removed :],
            *pieces[2:],
        ]
    )

    items = list(scan_archive([data]))

    assert list(scan_archive(map(bytes, batched(data, n_removed)))) == items
    assert [item.start for item in items] + [len(data)] == [0] + [
        item.end for item in items
    ]
    assert [block for block in scan_blocks_and_gaps(data)[0] if block != BLOCKS[1]] == [
        BLOCKS[0],
        *BLOCKS[2:],
    ]


def test_recovers_records_before_truncation_in_single_member_archive():
    data = gzip.compress(b"".join(UNCOMPRESSED_RECORDS))[:-40]

    assert scan_blocks_and_gaps(data) == (
        BLOCKS[:3],
        [CorruptRange(0, len(data), "truncated member")],
    )


def test_large_gzip_member_is_read_in_bounded_memory(monkeypatch):
    monkeypatch.setattr(warc_format, "MAX_MEMBER_BYTES", 10_000)
    monkeypatch.setattr(warc_format, "_HELD_BYTES", 10_000, raising=False)
    member = gzip.compress(UNCOMPRESSED_RECORDS[0] * 10_000, compresslevel=0)
    chunks = [*map(bytes, batched(member, 50_000)), GZIP_MEMBERS[1]]
    tracemalloc.start()
    try:
        item_counts = Counter(
            (item.start, item.end, item[-1]) for item in scan_archive(chunks)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    assert item_counts == {
        (0, len(member), BLOCKS[0]): 10_000,
        (len(member), len(member + GZIP_MEMBERS[1]), BLOCKS[1]): 1,
    }
    assert peak_bytes < 1_000_000


@pytest.mark.parametrize("level", [0, 9])
@pytest.mark.parametrize("n_sound", [1, 2])
def test_records_before_corruption_in_member_are_recovered_exactly_once(level, n_sound):
    compressor = zlib.compressobj(level, wbits=31)
    valid_prefix = compressor.compress(
        b"".join(UNCOMPRESSED_RECORDS[:n_sound]) + UNCOMPRESSED_RECORDS[2][:99]
    ) + compressor.flush(zlib.Z_SYNC_FLUSH)
    corrupt_member = valid_prefix + b"\xff" * 50

    assert scan_blocks_and_gaps(corrupt_member + GZIP_MEMBERS[3]) == (
        [*BLOCKS[:n_sound], BLOCKS[3]],
        [CorruptRange(0, len(corrupt_member), "corrupt member")],
    )


def test_gzip_checksum_failure_drops_only_records_without_digest():
    record_without_digest = UNCOMPRESSED_RECORDS[1].replace(
        b"WARC-Block-Digest", b"Note"
    )
    corrupt_member = corrupt_byte(
        gzip.compress(
            UNCOMPRESSED_RECORDS[0] + record_without_digest + UNCOMPRESSED_RECORDS[2]
        ),
        -6,
    )

    assert scan_blocks_and_gaps(corrupt_member + GZIP_MEMBERS[3]) == (
        [BLOCKS[0], *BLOCKS[2:]],
        [CorruptRange(0, len(corrupt_member), "corrupt member")],
    )


def test_decompression_bomb_is_quarantined(monkeypatch):
    monkeypatch.setattr(warc_format, "MAX_MEMBER_BYTES", 10_000)

    blocks, gaps = scan_blocks_and_gaps(
        gzip.compress(bytes(100_000), mtime=0) + GZIP_MEMBERS[0]
    )

    assert (blocks, [gap.fault for gap in gaps]) == (BLOCKS[:1], ["oversized member"])


def test_parses_legacy_headers_with_folded_lines_and_base32_digests():
    base_headers = b"WARC/1.0\r\nwarc-type: metadata\r\nWARC-Record-ID: <a>\r\nWARC-Date: 2009\r\nNote: one\r\n\ttwo\r\n"
    integrity_headers = (
        b"WARC-Block-Digest: sha1:%s\r\nContent-Length: 2\r\n\r\n"
        % base64.b32encode(hashlib.sha1(b"hi").digest())
    )

    (record,) = scan_archive([base_headers, integrity_headers, b"hi\r\n\r\n"])

    assert (record.fields["note"], record.payload) == ("one two", b"hi")


def test_parses_very_long_header():
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<a>",
        "WARC-Date": "2020",
        "WARC-Target-URI": "u" * 100_000,
    }

    assert scan_blocks_and_gaps(
        serialize_record(fields, b"hi") + UNCOMPRESSED_RECORDS[0]
    ) == ([b"hi", BLOCKS[0]], [])


@pytest.mark.parametrize("n_bytes", [1, 7, 5_000])
def test_scan_resyncs_across_chunks_after_long_corrupt_range(n_bytes):
    data = bytes(40_000) + UNCOMPRESSED_RECORDS[0] + bytes(40_000) + GZIP_MEMBERS[1]

    items = list(scan_archive(map(bytes, batched(data, n_bytes))))

    assert items == list(scan_archive([data]))
    assert [type(item) for item in items] == [
        CorruptRange,
        WarcRecord,
        CorruptRange,
        WarcRecord,
    ]


def test_memory_is_bounded_regardless_of_archive_or_gap_size():
    chunks = chain(
        repeat(UNCOMPRESSED_RECORDS[0] * 50, 100),
        repeat(bytes(50_000), 1_000),
        repeat(GZIP_MEMBERS[0] * 50, 100),
    )
    tracemalloc.start()
    try:
        type_counts = Counter(type(item) for item in scan_archive(chunks))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    assert type_counts == {WarcRecord: 10_000, CorruptRange: 1}
    assert peak_bytes < 1_000_000


def round_trip(spark, tmp_path, pages, **options):
    write_warc(
        with_conflicting_columns(create_local_dataframe(spark, pages, PAGE_SCHEMA)),
        str(tmp_path / "warc"),
        **options,
    )
    return salvage_warc(spark, str(tmp_path / "warc"), str(tmp_path / "read"))


def test_edge_case_pages_round_trip_with_payloads_and_revisits(spark, tmp_path):
    large = "é" * 50
    small = "x" * 99
    huge = "<p>" * 6_000_000
    nested = UNCOMPRESSED_RECORDS[0].decode()
    pages = [
        (7, "u", large),
        (3, "u", large),
        (None, "u", large),
        (7, "u", large),
        (1, None, small),
        (2, "u", small),
    ]
    pages += [
        (4, "a\r\nWARC-Type: forged", None),
        (5, "", ""),
        (-(2**63), "u", huge),
        *[(6, "u", nested)] * 2,
    ]

    result = round_trip(spark, tmp_path, pages)

    expected = Counter()
    for page_id, _, html in pages:
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", 3) if html == large and page_id != 3 else ("response", None)
        )
        expected[
            page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref
        ] += 1
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert (
        collect_multiset(resolve_revisits(result.records).select(*columns)) == expected
    )
    assert collect_multiset(
        result.records.filter("page_id IN (3, 4)").select("url", "payload")
    ) == Counter([("u", large.encode()), ("a%0D%0AWARC-Type: forged", b"")])
    assert result.gaps.count() == 0
    decompressed = b"".join(
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "warc").glob("part*.warc.gz")
    )
    assert decompressed.count(b"msgtype=response") == len(pages)


@pytest.mark.parametrize("whole_bytes", [0, 1 << 20], ids=["streamed", "whole"])
def test_corrupt_record_is_reported_and_its_revisit_stays_unresolved(
    spark, tmp_path, whole_bytes
):
    records_df = round_trip(
        spark, tmp_path, [(n, "u", generate_text(min(n, 5), 99)) for n in range(7)]
    ).records
    target = records_df.filter("page_id = 5").first()
    (tmp_path / "damaged").mkdir()
    for file in (tmp_path / "warc").glob("part*"):
        data = (
            corrupt_byte(file.read_bytes(), target.start + 60)
            if target.archive.endswith(file.name)
            else file.read_bytes()
        )
        (tmp_path / "damaged" / file.name).write_bytes(data)

    corrupt_dir = str(tmp_path / "damaged")
    output_dir = str(tmp_path / "salvaged")
    result = salvage_warc(
        spark, corrupt_dir, output_dir, payloads=False, whole_bytes=whole_bytes
    )

    assert collect_multiset(result.gaps.drop("archive")) == Counter(
        [(target.start, target.end, "corrupt member")]
    )
    resolved_df = resolve_revisits(result.records).selectExpr(
        "page_id", "payload_bytes IS NULL"
    )
    assert collect_multiset(resolved_df) == Counter(
        (n, n == 6) for n in range(7) if n != 5
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    result = round_trip(spark, tmp_path, [])

    assert resolve_revisits(result.records).count() == result.gaps.count() == 0
