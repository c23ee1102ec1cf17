"""Tests for table definitions."""

import pytest
from pyspark.sql.types import StructType

from loadbay import (
    BASE_TABLES,
    REFRESH_TABLES,
    InvalidRequestError,
    TableSet,
    TableSpec,
)
from tests.support import SALE_TABLE


def test_base_tables_include_seven_fact_tables_partitioned_by_first_column():
    fact_tables = [table for table in BASE_TABLES if table.partition_key]

    assert (len(BASE_TABLES), len(fact_tables)) == (25, 7)
    assert all(table.partition_key == table.schema.names[0] for table in fact_tables)
    assert not any(table.partition_key for table in REFRESH_TABLES)


def test_base_tables_column_count_matches_specification():
    columns = [name for table in BASE_TABLES for name in table.schema.names]

    assert len(columns) == len(set(columns)) == 429


def test_every_surrogate_key_is_primary_or_foreign_key():
    for table in BASE_TABLES:
        primary_key_cols = set() if table.partition_key else set(table.key)

        assert {
            name for name in table.schema.names if name.endswith("_sk")
        } == primary_key_cols | table.references.keys()
        assert all(
            len(BASE_TABLES[dimension].key) == 1
            for dimension in table.references.values()
        )


def test_with_doubles_replaces_decimals_recursively(spark):
    table = TableSpec(
        "t",
        StructType.fromDDL(
            "a decimal(7,2), b array<struct<c:map<int,decimal(5,2)>>>, d int"
        ),
    )

    assert table.with_doubles().schema == StructType.fromDDL(
        "a double, b array<struct<c:map<int,double>>>, d int"
    )


def test_table_set_builds_from_dict_definition(spark):
    definition = {
        "sale": {
            "columns": "day bigint, id bigint, paid decimal(7,2)",
            "partition_key": "day",
        },
        "bare": {},
    }

    assert TableSet.from_definition("shop", definition).tables == (
        SALE_TABLE,
        TableSpec("bare"),
    )


@pytest.mark.parametrize("name", ["", "..", "a/b", "_hidden"])
def test_table_name_must_be_single_non_hidden_directory_name(name):
    with pytest.raises(InvalidRequestError):
        TableSpec(name)


def test_partition_key_must_exist_in_schema():
    with pytest.raises(InvalidRequestError, match="no column 'week'"):
        TableSpec("sale", SALE_TABLE.schema, "week")
