"""Tests for save modes, compression codecs and catalog entries across all target types."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.orc
import pyarrow.parquet
import pytest

from loadbay import (
    ExternalTable,
    FileTable,
    InvalidRequestError,
    Layout,
    ManagedTable,
    TargetExistsError,
    load_dataset,
)
from loadbay.formats import FILE_FORMATS
from loadbay.frames import create_local_dataframe
from loadbay.sinks.catalog import (
    catalog_tables,
    create_database,
    describe_table,
    register_external_table,
    table_identifier,
)
from loadbay.storage import unique_name
from tests.support import (
    DAY_LAYOUT,
    SHOP_ROWS,
    collect_multiset,
    list_data_files,
    create_fact_table,
    make_fact_df,
    count_files_per_folder,
    read_loaded_rows,
)

FIRST_BATCH = [(1, 1, "a"), (None, 2, "b")]
SECOND_BATCH = [(1, 1, "a"), (3, 3, "c")]


@pytest.fixture
def database(spark, tmp_path):
    name = unique_name("shop")
    create_database(spark, name, str(tmp_path))
    return name


@pytest.fixture(params=["path", "external", "managed"])
def target(request, spark, tmp_path, database):
    """Return a target table populated with ``FIRST_BATCH`` and stored in the ``fact`` directory."""
    df = make_fact_df(spark, *FIRST_BATCH)
    path = str(tmp_path / "fact")
    table_name = table_identifier(database, "fact")
    targets_by_kind = {
        "path": FileTable(spark, path, df.schema, DAY_LAYOUT),
        "external": ExternalTable(spark, table_name, df.schema, DAY_LAYOUT, path=path),
        "managed": ManagedTable(spark, table_name, df.schema, DAY_LAYOUT),
    }
    assert targets_by_kind[request.param].write(df, "ignore") == len(FIRST_BATCH)
    return targets_by_kind[request.param]


def test_error_and_ignore_modes_leave_existing_target_unchanged(
    spark, tmp_path, target
):
    files_before = list_data_files(tmp_path)
    batch_df = make_fact_df(spark, *SECOND_BATCH)

    for mode_args in [(), ("error",), ("errorifexists",)]:
        with pytest.raises(TargetExistsError, match="fact"):
            target.write(batch_df, *mode_args)
    assert target.write(batch_df, "ignore") == 0

    assert list_data_files(tmp_path) == files_before


def test_append_adds_rows_and_preserves_existing_files(spark, tmp_path, target):
    files_before = list_data_files(tmp_path)

    target.write(
        make_fact_df(spark, *SECOND_BATCH).select("note", "id", "day"), "append"
    )

    assert collect_multiset(target.read()) == collect_multiset(
        make_fact_df(spark, *FIRST_BATCH, *SECOND_BATCH)
    )
    assert files_before.items() < list_data_files(tmp_path).items()


def test_overwrite_removes_partitions_missing_from_new_data(spark, tmp_path, target):
    target.write(make_fact_df(spark, *SECOND_BATCH), "overwrite")

    assert collect_multiset(target.read()) == collect_multiset(
        make_fact_df(spark, *SECOND_BATCH)
    )
    assert count_files_per_folder(tmp_path / "fact") == {"day=1": 1, "day=3": 1}


def test_overwrite_with_empty_dataframe_leaves_readable_empty_table(spark, target):
    assert target.write(make_fact_df(spark), "overwrite") == 0
    assert target.read().collect() == []


def test_write_rejects_schema_mismatch(spark, target):
    with pytest.raises(InvalidRequestError, match="'id', 'int'"):
        target.write(
            make_fact_df(spark, *SECOND_BATCH).selectExpr(
                "day", "int(id) AS id", "note"
            ),
            "append",
        )


def test_append_must_match_existing_schema_format_and_partitioning(spark, tmp_path):
    table = create_fact_table(spark, tmp_path / "fact", *FIRST_BATCH)
    df = make_fact_df(spark, *SECOND_BATCH)
    cast_df = df.selectExpr("day", "double(id) AS id", "note")

    with pytest.raises(InvalidRequestError, match="'id', 'double'"):
        replace(table, schema=cast_df.schema).write(cast_df, "append")
    with pytest.raises(InvalidRequestError, match="holds parquet files"):
        replace(table, format="json").write(df, "append")
    with pytest.raises(InvalidRequestError, match="partitioned by"):
        replace(table, layout=Layout()).write(df, "append")


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_data_types_round_trip_in_every_format(spark, tmp_path, file_format):
    schema = (
        "`odd name.1` int, day date, amount decimal(38,18), at timestamp_ntz, instant timestamp, text string, "
        "raw binary, flag boolean, nested array<struct<x:float,tags:array<string>>>, never string"
    )
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 179_575)
    amount = Decimal("12345678901234567890.000000000000000001")
    populated_row = (
        1,
        date(1998, 1, 1),
        amount,
        timestamp,
        timestamp,
        " é\n",
        b"\xff\0",
        True,
        [{"x": 0.1, "tags": [None]}],
        None,
    )
    df = create_local_dataframe(
        spark,
        [
            populated_row,
            (None,) * 10,
            (2, None, None, None, None, "", b"", False, [], None),
        ],
        schema,
    )
    if file_format == "avro":
        df = df.withColumnRenamed("odd name.1", "avro_allows_only_plain_names")
    table = FileTable(
        spark, str(tmp_path / "t"), df.schema, DAY_LAYOUT, format=file_format
    )

    table.write(df)

    assert sorted(map(repr, table.read().collect())) == sorted(map(repr, df.collect()))


def _detect_codec(path: Path) -> str:
    if path.suffix == ".parquet":
        return (
            pyarrow.parquet.read_metadata(path)
            .row_group(0)
            .column(0)
            .compression.lower()
        )
    if path.suffix == ".orc":
        return pyarrow.orc.ORCFile(path).compression.lower()
    if path.suffix == ".avro":
        bytes_after_key = path.read_bytes().partition(b"avro.codec")[2]
        return bytes_after_key[1 : 1 + bytes_after_key[0] // 2].decode()
    return "gzip" if path.read_bytes().startswith(b"\x1f\x8b") else "none"


@pytest.mark.parametrize(
    ("file_format", "codec", "found"),
    [
        ("parquet", None, "snappy"),
        ("parquet", "uncompressed", "uncompressed"),
        ("parquet", "ZSTD", "zstd"),
        ("orc", "zlib", "zlib"),
        ("avro", "deflate", "deflate"),
        ("json", "gzip", "gzip"),
        ("json", None, "none"),
    ],
)
def test_all_files_use_configured_codec(spark, tmp_path, file_format, codec, found):
    create_fact_table(
        spark, tmp_path / "fact", *FIRST_BATCH, format=file_format, codec=codec
    )

    assert {_detect_codec(tmp_path / name) for name in list_data_files(tmp_path)} == {
        found
    }


def test_dropping_external_table_preserves_data_files(spark, shop_load):
    report = load_dataset(
        spark, replace(shop_load, target_kind="external", output_format="avro")
    )
    table_name = report.tables[0].target.location
    files_before = list_data_files(shop_load.output_prefix)

    assert read_loaded_rows(report) == SHOP_ROWS
    assert describe_table(spark, table_name).table_type == "EXTERNAL"
    assert spark.sql(f"SHOW PARTITIONS {table_name}").count() == 3
    assert spark.catalog.currentDatabase() == "default"
    spark.sql(f"DROP TABLE {table_name}")
    assert list_data_files(shop_load.output_prefix) == files_before


def test_catalog_tables_can_be_loaded_by_name(spark, shop_load, tmp_path):
    load_dataset(spark, replace(shop_load, target_kind="managed", output_format="orc"))
    tables = catalog_tables(spark, shop_load.database, ["sale"])
    request = replace(
        shop_load,
        input_prefix=shop_load.database,
        input_format="catalog",
        table_set=tables,
    )

    report = load_dataset(
        spark, replace(request, output_prefix=str(tmp_path / "copy")).balanced(spark)
    )

    assert (
        collect_multiset(report.read_back()["sale"].select("day", "id", "paid"))
        == SHOP_ROWS["sale"]
    )
    assert count_files_per_folder(tmp_path / "copy/sale") == count_files_per_folder(
        tmp_path / "out/sale"
    )


def test_load_with_analyze_stores_column_statistics_in_catalog(spark, shop_load):
    load_dataset(
        spark, replace(shop_load, tables=["sale"], target_kind="external", analyze=True)
    )

    paid_stats = dict(
        spark.sql(f"DESCRIBE EXTENDED {shop_load.database}.sale paid").collect()
    )
    assert (paid_stats["min"], paid_stats["max"], paid_stats["num_nulls"]) == (
        "1.01",
        "2.00",
        "1",
    )


def test_managed_load_rejects_database_outside_output_prefix(spark, shop_load):
    with pytest.raises(InvalidRequestError, match="keeps its tables at"):
        load_dataset(
            spark, replace(shop_load, target_kind="managed", database="default")
        )


def test_register_external_table_preserves_files_and_rejects_name_conflict(
    spark, tmp_path, database
):
    table = create_fact_table(spark, tmp_path / "a b", *FIRST_BATCH)
    other_table = create_fact_table(spark, tmp_path / "other", *SECOND_BATCH)
    table_name = table_identifier(database, "fact")
    files_before = list_data_files(tmp_path)

    register_external_table(table, table_name)
    register_external_table(table, table_name)
    with pytest.raises(TargetExistsError):
        register_external_table(other_table, table_name)

    assert collect_multiset(
        spark.table(table_name).select("day", "id", "note")
    ) == collect_multiset(table.read())
    assert list_data_files(tmp_path) == files_before
