"""Tests for reading binary files in chunks."""

import random
import zlib
from collections import Counter

import pyarrow as pa

from loadbay.llm.common.byte_streams import map_files
from loadbay.llm.common.tasks import BATCH_BYTES
from loadbay.session import scoped_settings
from tests.support import collect_multiset


def describe_files(spark, input_path, **options):
    def describe_file(path, chunks):
        checksum, sizes = 0, []
        for chunk in chunks:
            checksum = zlib.crc32(chunk, checksum)
            sizes.append(len(chunk))
        yield pa.table(
            {
                "name": [path.split("/")[-1]],
                "crc": [checksum],
                "size": [sum(sizes)],
                "chunk": [max(sizes)],
            }
        )

    return map_files(
        spark,
        input_path,
        describe_file,
        "name string, crc long, size long, chunk long",
        **options
    )


def test_reads_small_files_whole_and_large_files_in_raw_chunks(spark, tmp_path):
    large = random.Random(0).randbytes(9 << 20)
    small = b"few"
    for name, content in {
        "only named 100% so.gz": large,
        "small": small,
        "empty": b"",
    }.items():
        (tmp_path / name).write_bytes(content)

    assert collect_multiset(
        describe_files(spark, str(tmp_path), whole_bytes=3)
    ) == Counter(
        [
            ("only named 100% so.gz", zlib.crc32(large), len(large), BATCH_BYTES),
            ("small", zlib.crc32(small), 3, 3),
        ]
    )


def test_reads_file_larger_than_spark_value_size_limit(spark, tmp_path):
    with open(tmp_path / "sparse", "wb") as file:
        file.truncate(2**31 + 1)

    assert collect_multiset(
        describe_files(spark, str(tmp_path)).select("size", "chunk")
    ) == Counter([(2**31 + 1, BATCH_BYTES)])


def test_reads_whole_files_from_filesystem_only_spark_can_access(spark, tmp_path):
    (tmp_path / "file").write_bytes(bytes(5 << 20))

    with scoped_settings(
        spark, {"fs.viewfs.mounttable.mounted.link./files": tmp_path.as_uri()}
    ):
        sizes = collect_multiset(
            describe_files(spark, "viewfs://mounted/files", whole_bytes=0).select(
                "size", "chunk"
            )
        )

    assert sizes == Counter([(5 << 20, 5 << 20)])
