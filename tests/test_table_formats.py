"""Test Iceberg and Delta support. Without the connectors, check the error raised and the calls they would receive."""

import os
from dataclasses import replace
from unittest.mock import Mock, call

import pytest
from pyspark.sql import DataFrameWriterV2

from loadbay import (
    FileTable,
    InvalidRequestError,
    ManagedTable,
    MissingConnectorError,
    compact_table,
    load_dataset,
)
from loadbay.formats import SOURCE_NAMES, TABLE_FORMATS, has_connector
from loadbay.queries import catalog, save_modes
from tests.support import (
    DAY_LAYOUT,
    SHOP_ROWS,
    assert_matches_sql,
    list_data_files,
    make_fact_df,
    read_loaded_rows,
)

JOBS = [
    pytest.param(
        "iceberg",
        catalog.ctas_iceberg,
        catalog.ICEBERG_TABLES_SQL,
        id="managed iceberg",
    ),
    pytest.param(
        "iceberg",
        catalog.iceberg_write_properties,
        catalog.ICEBERG_PROPERTIES_SQL,
        id="iceberg properties",
    ),
    pytest.param(
        "delta", catalog.ctas_delta, catalog.DELTA_TABLES_SQL, id="managed delta"
    ),
    pytest.param(
        "delta",
        catalog.sink_delta_path,
        save_modes.SALES_AND_UPDATES_BY_DATE_SQL,
        id="delta at a path",
    ),
]


@pytest.fixture
def parquet_stands_in(monkeypatch):
    """Substitute Spark's Parquet data source for the table format connectors."""
    for table_format in TABLE_FORMATS:
        monkeypatch.setitem(SOURCE_NAMES, table_format, "parquet")


@pytest.mark.parametrize(("table_format", "job", "sql"), JOBS)
def test_job_matches_sql_with_real_connector(
    spark, sample_extract, table_format, job, sql
):
    if not has_connector(spark, table_format):
        pytest.skip(f"the {table_format} connector is not installed")
    assert_matches_sql(job(spark, sample_extract), sample_extract, sql)


@pytest.mark.usefixtures("parquet_stands_in")
@pytest.mark.parametrize(("table_format", "job", "sql"), JOBS)
def test_job_matches_sql_with_parquet_substitute(
    spark, awkward_extract, table_format, job, sql
):
    assert_matches_sql(
        job(spark, awkward_extract),
        awkward_extract,
        sql.replace(f"'{table_format}'", "'parquet'"),
    )


@pytest.mark.parametrize(
    ("table_format", "kind"),
    [("iceberg", "managed"), ("delta", "managed"), ("delta", "path")],
)
def test_missing_connector_fails_load_before_writing(
    spark, shop_load, monkeypatch, table_format, kind
):
    monkeypatch.setitem(SOURCE_NAMES, table_format, "no_such_connector")

    with pytest.raises(MissingConnectorError, match=table_format):
        load_dataset(
            spark, replace(shop_load, output_format=table_format, target_kind=kind)
        )

    assert not os.path.exists(shop_load.output_prefix)
    assert not spark.catalog.databaseExists(shop_load.database)


@pytest.mark.usefixtures("parquet_stands_in")
def test_delta_applies_codec_without_changing_session_config(spark, shop_load):
    request = replace(shop_load, output_format="delta", codec="gzip")
    load_dataset(spark, request)

    assert (
        read_loaded_rows(load_dataset(spark, replace(request, mode="overwrite")))
        == SHOP_ROWS
    )
    assert all(".gz." in name for name in list_data_files(shop_load.output_prefix))
    assert spark.conf.get("spark.sql.parquet.compression.codec") == "snappy"


def test_iceberg_overwrite_uses_create_or_replace_and_sets_orc_codec(spark):
    writer = Mock(DataFrameWriterV2)
    for builder_method in (
        writer.option,
        writer.using,
        writer.partitionedBy,
        writer.tableProperty,
    ):
        builder_method.return_value = writer
    options = {"format": "iceberg", "iceberg_file_format": "orc", "codec": "ZLIB"}
    table = ManagedTable(
        spark, "fact", make_fact_df(spark).schema, DAY_LAYOUT, **options
    )

    table._save(Mock(writeTo=Mock(return_value=writer)), "overwrite")

    assert writer.mock_calls[-3:] == [
        call.tableProperty("write.format.default", "orc"),
        call.tableProperty("write.orc.compression-codec", "zlib"),
        call.createOrReplace(),
    ]


def test_compaction_rejects_delta_table_to_avoid_bypassing_transaction_log(
    spark, tmp_path
):
    with pytest.raises(InvalidRequestError, match="belong to its connector"):
        compact_table(
            FileTable(
                spark,
                str(tmp_path),
                make_fact_df(spark).schema,
                DAY_LAYOUT,
                format="delta",
            )
        )
