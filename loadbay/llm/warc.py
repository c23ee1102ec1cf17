"""Write web pages as WARC archives, and recover valid records from possibly corrupt archives."""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadbay.llm.common.byte_streams import WHOLE_FILE_BYTES, map_files
from loadbay.llm.common.columns import digest_columns
from loadbay.llm.common.groups import with_group_summary
from loadbay.llm.common.staging import staged, write_table
from loadbay.llm.common.tasks import map_batches
from loadbay.llm.warc_format import (
    CorruptRange,
    WarcRecord,
    serialize_record,
    scan_archive,
)
from loadbay.storage import Storage, join_path, shared_scratch

# Standard WARC profile for a revisit whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_EMPTY_GZIP_MEMBER = gzip.compress(b"", mtime=0)
_RECORDS_PER_BATCH = 256
_SCAN_DDL = (
    "archive string, start long, end long, fault string, record_id string, record_type string, url string, "
    "page_id long, refers_to_record string, payload_bytes long, payload_digest string, payload binary, kind string"
)


@dataclass(frozen=True)
class Salvage:
    """Result of scanning WARC archives. Every row has its ``archive`` and its ``start`` and ``end`` byte offsets.

    Attributes:
        records: ``record_id``, ``record_type``, ``url``, ``page_id``, ``refers_to_record``, and the stored
            ``payload`` with its ``payload_bytes`` and its ``payload_digest`` (SHA-256 in hex).
        gaps: The quarantined byte ranges, with the failure reason in ``fault``.
    """

    records: DataFrame
    gaps: DataFrame


def write_warc(
    pages: DataFrame,
    location: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    records_per_archive: int = 10_000,
) -> None:
    """Write one gzipped record per row of ``page_id``, ``url`` and ``html`` to archives in a new directory.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the smallest ``page_id`` becomes the response and the others become revisits.
    Null IDs sort last, and ties are broken by ``url``. A null ID or URL is omitted from the header. Identical
    rows produce identical records. Other columns are ignored, and an empty input produces one empty archive.
    """
    spark = pages.sparkSession
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    captures = pages.select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    ).withColumn("identity", digest_columns("page_id", "url", "digest"))

    def compress_batches(batches: Iterator[pa.Table]) -> Iterator[pa.Table]:
        for batch in batches:
            yield pa.table(
                {
                    "value": [
                        _gzip_without_last_byte(_serialize_capture(row, warc_date))
                        for row in batch.to_pylist()
                    ]
                }
            )

    with shared_scratch(spark, "revisits") as scratch_dir:
        revisits = staged(
            _find_revisits(
                captures.where(F.length("payload") >= min_revisit_bytes), scratch_dir
            ),
            scratch_dir,
        )
        members = map_batches(
            captures.join(revisits, "identity", "left"),
            compress_batches,
            "value binary",
        )
        writer = members.select(F.col("value").cast("string")).write.option(
            "maxRecordsPerFile", records_per_archive
        )
        writer.text(location, compression="none", lineSep="\0")

    storage = Storage(spark)
    part_files = [
        join_path(location, name)
        for name in storage.children(location)
        if name.startswith("part-")
    ]
    storage.move_all(
        {path: path.removesuffix(".txt") + ".warc.gz" for path in part_files}
    )


def _find_revisits(captures: DataFrame, scratch_dir: str) -> DataFrame:
    """Return ``identity`` and ``original`` for each capture with a duplicate payload. Payloads are not shuffled."""
    capture = F.struct(
        F.col("page_id").isNull().alias("unnumbered"), "page_id", "url", "identity"
    ).alias("capture")
    grouped = with_group_summary(
        staged(captures.select("digest", capture), scratch_dir), "digest", "capture"
    )
    duplicates = grouped.where("capture.identity != group_least.identity")
    return duplicates.selectExpr(
        "capture.identity", "group_least AS original"
    ).distinct()


def _serialize_capture(capture: dict, warc_date: str) -> bytes:
    original = capture["original"]
    payload = capture["payload"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(capture["identity"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": capture["url"],
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha256:{capture['digest']}",
        "Content-Type": "application/http;msgtype=response",
    }
    if original is None:
        return serialize_record(fields, _HTTP_HEADER % len(payload) + payload)
    revisit_fields = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _make_record_id(original["identity"]),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": warc_date,
    }
    return serialize_record(fields | revisit_fields, _HTTP_HEADER % len(payload))


def _make_record_id(identity: bytes) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, identity)}>"


def _gzip_without_last_byte(record: bytes) -> bytes:
    """Gzip a record and drop the trailing zero byte, which Spark's text writer adds back as the line separator.

    The text writer is used because it supports any file system and commits each task exactly once. A gzip
    member ends with the most significant byte of its uncompressed size, which is zero below 16 MiB. If that
    byte is nonzero, an empty member is appended, which readers skip.
    """
    member = gzip.compress(record, compresslevel=6, mtime=0)
    return (member + _EMPTY_GZIP_MEMBER if member[-1] else member)[:-1]


def salvage_warc(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    payloads: bool = True,
    whole_bytes: int = WHOLE_FILE_BYTES,
) -> Salvage:
    """Scan the archives at a path or glob once, and write records and gaps to the new directory ``output_path``.

    A valid record passes its gzip checksum, has a well-formed header, and matches its declared length and block
    digest. Corruption never fails the job: the bytes up to the next valid record are reported as a gap. An empty
    file produces no records or gaps, and missing fields are null. If ``payloads`` is false, only payload sizes
    and digests are stored. Archives larger than ``whole_bytes`` are streamed one record at a time where
    :func:`map_files` supports it.

    A gzip member may contain any number of records. If a multi-record member is corrupt, records with a valid
    block digest are kept. The digest does not cover their headers, so the member is also reported as a gap.
    """
    schema = to_arrow_schema(StructType.fromDDL(_SCAN_DDL))

    def scan_file(path: str, chunks: Iterable[bytes]) -> Iterator[pa.Table]:
        for batch in batched(scan_archive(chunks), _RECORDS_PER_BATCH):
            yield pa.Table.from_pylist(
                [_to_scan_row(path, item, payloads) for item in batch], schema
            )

    scan_df = write_table(
        map_files(spark, input_path, scan_file, _SCAN_DDL, whole_bytes),
        output_path,
        partition_by=["kind"],
    )
    return Salvage(
        records=scan_df.where("kind = 'record'").drop("kind", "fault"),
        gaps=scan_df.where("kind = 'gap'").select("archive", "start", "end", "fault"),
    )


def _to_scan_row(
    archive: str, item: WarcRecord | CorruptRange, include_payload: bool
) -> dict:
    location = {"archive": archive, "start": item.start, "end": item.end}
    if isinstance(item, CorruptRange):
        return {**location, "kind": "gap", "fault": item.fault}
    payload = item.payload
    page_id = item.fields.get("warc-page-id", "")
    is_int64 = (
        re.fullmatch("-?[0-9]{1,19}", page_id) and -(2**63) <= int(page_id) < 2**63
    )
    return {
        **location,
        "kind": "record",
        "record_id": item.fields["warc-record-id"],
        "record_type": item.fields["warc-type"],
        "url": item.fields.get("warc-target-uri"),
        "page_id": int(page_id) if is_int64 else None,
        "refers_to_record": item.fields.get("warc-refers-to"),
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha256(payload).hexdigest(),
        "payload": payload if include_payload else None,
    }


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload size, digest and ``refers_to`` page ID from the response it references.

    All three are null if the response is missing. Responses are staged before the join so that Spark can split
    the skewed partition when one response has many revisits.
    """
    responses = records.where("record_type = 'response'").groupBy(
        F.col("record_id").alias("refers_to_record")
    )
    originals = responses.agg(
        F.min(F.struct("page_id", "payload_bytes", "payload_digest")).alias("original")
    )
    revisits = records.where("record_type = 'revisit'").join(
        staged(originals), "refers_to_record", "left"
    )
    inherited_fields = {
        "payload_bytes": "payload_bytes",
        "payload_digest": "payload_digest",
        "refers_to": "page_id",
    }
    resolved = revisits.withColumns(
        {name: F.col("original")[field] for name, field in inherited_fields.items()}
    )
    non_revisits = records.where("record_type != 'revisit'").withColumn(
        "refers_to", F.lit(None).cast("long")
    )
    return non_revisits.unionByName(resolved.drop("original"))
