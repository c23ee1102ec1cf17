"""Test reading and profiling JSON Lines. The malformed lines are synthetic."""

from collections import Counter
from dataclasses import replace
from decimal import Decimal

import pytest

from loadbay import load_dataset, read_json_lines
from loadbay.operators.json_drift import profile_json_field_types
from loadbay.sources.json_lines import CORRUPT_RECORD_COLUMN
from tests.support import SALE_TABLE, make_archive, collect_multiset, write_lines

TRAILING_CONTENT = [
    '{"day":2}',
    ',{"day":2}',
    " x",
    ',"id":2',
    "}]",
    "]",
    " ] x",
    "\t]",
    "}",
    ",2]",
]
MALFORMED_LINES = [
    '{"day":1,"id":2',
    "{'day':1}",
    "-",
    *['{"day":1}' + suffix for suffix in TRAILING_CONTENT],
]


def test_type_mismatch_yields_null_field_and_malformed_line_yields_null_row(
    spark, tmp_path
):
    lines = [
        '{"paid":1.005,"id":"2","day":1,"other":0}',
        '{"day":2.0,"id":3,"paid":100000,"ID":4}',
        " ",
        *MALFORMED_LINES,
    ]

    df = read_json_lines(
        spark, write_lines(tmp_path / "a.json", *lines), SALE_TABLE.schema
    )

    assert collect_multiset(df) == {
        (1, None, Decimal("1.01")): 1,
        (None, 3, None): 1,
        (None, None, None): len(MALFORMED_LINES),
    }


def test_schema_inference_scans_all_lines_and_preserves_values(spark, tmp_path):
    common_lines = ['{"whole":1,"number":1,"mixed":1,"blank":1,"never":null}'] * 2000
    rare_lines = [
        '{"number":1e2,"mixed":true,"blank":"","nested":{"tags":["a"]}}',
        '{"only_in_a_cut_line":1,"x',
    ]

    df = read_json_lines(
        spark, write_lines(tmp_path / "a.json", *common_lines, *rare_lines)
    )

    string_dtypes = dict.fromkeys(
        ["mixed", "blank", "never", CORRUPT_RECORD_COLUMN], "string"
    )
    other_dtypes = {
        "whole": "bigint",
        "number": "double",
        "nested": "struct<tags:array<string>>",
    }
    assert dict(df.dtypes) == string_dtypes | other_dtypes
    assert set(
        collect_multiset(
            df.filter("whole IS NULL").select("blank", CORRUPT_RECORD_COLUMN)
        )
    ) == {("", None), (None, rare_lines[1])}


@pytest.mark.parametrize(
    "lines", [[], ['{"id":1}'], ['{"day":1}'], ['{"day":null,"id":1}'], ["broken"]]
)
def test_fact_table_loads_with_missing_partition_or_data_columns(
    spark, shop_load, tmp_path, lines
):
    write_lines(tmp_path / "json/sale/a.json", *lines)
    request = replace(
        shop_load,
        input_prefix=str(tmp_path / "json"),
        tables=["sale"],
        input_format="json",
    )

    report = load_dataset(spark, replace(request, infer_json=True))

    assert len(report.read_back()["sale"].collect()) == len(lines)


JSON_VALUE_KINDS = {
    "null": "null",
    "true": "boolean",
    "-0": "integer",
    "123456789012345678901234567890": "integer",
    "1" * 50: "integer",
    "2.0": "float",
    "1e30": "float",
    '"1"': "string",
    "[]": "array",
    '{"inner":1}': "object",
}


def test_profiled_field_type_follows_json_literal_syntax(spark):
    lines = [
        f'{{"field {index}":{value}}}' for index, value in enumerate(JSON_VALUE_KINDS)
    ]

    profile_df = profile_json_field_types(
        make_archive(
            spark, {("t", "a"): [*lines, *MALFORMED_LINES, '[{"in_an_array":1}]', "7"]}
        )
    )

    expected = [
        (f"field {index}", kind) for index, kind in enumerate(JSON_VALUE_KINDS.values())
    ]
    assert collect_multiset(profile_df.select("field_name", "kind")) == Counter(
        expected
    )


def test_field_named_like_end_marker_does_not_break_parsing(spark, tmp_path):
    values = ["1", '"text"', "null", '{"a":[]}']
    input_dir = write_lines(
        tmp_path / "a.json", *[f'{{"_end_mark":{value},"id":-7}}' for value in values]
    )

    assert collect_multiset(read_json_lines(spark, input_dir).select("id")) == {
        (-7,): 4
    }
