"""Tests for reading, writing and validating delimited text. All lines, including malformed ones, are synthetic."""

import gzip
from collections import Counter
from dataclasses import replace
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadbay import (
    LOSSLESS_TEXT,
    Dialect,
    FileTable,
    InvalidRequestError,
    TargetExistsError,
    load_accepted_files,
    load_sound_records,
    read_delimited,
    write_delimited,
)
from loadbay.frames import create_local_dataframe
from loadbay.operators.encoding import decode_lines, detect_file_encodings
from loadbay.operators.resends import count_resent_records
from loadbay.operators.text_quality import (
    find_invalid_records,
    count_parse_losses,
    parse_valid_records,
)
from loadbay.operators.widening import infer_lossless_types
from loadbay.session import scoped_settings
from loadbay.sources.lines import read_line_archive, restore_files
from loadbay.streaming import stream_delimited
from loadbay.tables import TableSet
from tests.support import (
    SALE_TABLE,
    SHOP_TABLES,
    STORE_TABLE,
    make_archive,
    collect_multiset,
    write_lines,
)

# Each example is a whole table, so a few examples cover hundreds of values.
few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)

PARSING_CASES = {
    "+12|0012|7|": (12, 12, Decimal("7.00")),
    " 12|12x|1.005|": (None, None, Decimal("1.01")),
    "3.5|9223372036854775808|-1.005|": (None, None, Decimal("-1.01")),
    "1||99999.995|": (1, None, None),
    '"2"|"3|4"|1|surplus|': (2, None, Decimal("1.00")),
    "3": (3, None, None),
    "day|id|paid|": (None, None, None),
}


def test_invalid_field_becomes_null_without_affecting_other_fields(spark, tmp_path):
    input_dir = write_lines(tmp_path / "a.dat", "", " \t", *PARSING_CASES)

    assert collect_multiset(
        read_delimited(spark, input_dir, SALE_TABLE.schema)
    ) == Counter(PARSING_CASES.values())


def test_line_with_million_delimiters_is_parsed_and_quarantined_untruncated(
    spark, tmp_path
):
    line = '1|"a|b"' + "|" * 1_000_000
    expected = {(1, "a|b"): 1}
    input_dir = write_lines(tmp_path / "a/a.dat", line)
    header_input_dir = write_lines(tmp_path / "b/a.dat", line, line)
    stream_writer = (
        stream_delimited(spark, input_dir, STORE_TABLE.schema)
        .writeStream.format("memory")
        .queryName("long_line")
    )
    stream_writer.trigger(availableNow=True).start().awaitTermination()

    assert (
        collect_multiset(read_delimited(spark, input_dir, STORE_TABLE.schema))
        == collect_multiset(spark.table("long_line"))
        == expected
    )
    assert (
        collect_multiset(
            read_delimited(
                spark, header_input_dir, STORE_TABLE.schema, Dialect(header=True)
            )
        )
        == expected
    )
    invalid_df = find_invalid_records(
        make_archive(spark, {("store", "a.dat"): [line, f'2|"{"|" * 50_000}"|']}),
        SHOP_TABLES,
    )
    assert collect_multiset(invalid_df.select("line", "fault")) == {(line, "long"): 1}


def test_double_parsing_accepts_only_decimal_and_scientific_notation(spark, tmp_path):
    expected_by_text = {
        "12d": None,
        "4.5f": None,
        "0x1p3": None,
        "1.005": 1.005,
        "-7": -7.0,
        "1.0E10": 1e10,
    }
    input_dir = write_lines(
        tmp_path / "a.dat", *[f"1|1|{text}|" for text in expected_by_text]
    )

    df = read_delimited(spark, input_dir, SALE_TABLE.with_doubles().schema)

    assert [row.paid for row in df.collect()] == list(expected_by_text.values())


def test_double_validation_is_consistent_with_parsing(spark):
    valid_cases = {"1.005": 1.005, '"-7"': -7.0, "1.0E10": 1e10, "": None}
    invalid_cases = ["12d", "4.5f", "0x1p3", "word"]
    rows = [
        ("sale", "a.dat", line_no, f"1|1|{text}|")
        for line_no, text in enumerate([*invalid_cases, *valid_cases])
    ]
    archive_df = create_local_dataframe(
        spark, rows, "table_name string, file_name string, line_no long, line string"
    )
    table = SALE_TABLE.with_doubles()

    invalid_df = find_invalid_records(
        archive_df, replace(SHOP_TABLES, tables=(table,))
    ).select("line", "fault", "column_name")

    assert collect_multiset(invalid_df) == Counter(
        (f"1|1|{text}|", "bad_field", "paid") for text in invalid_cases
    )
    assert collect_multiset(
        parse_valid_records(archive_df, table).select("paid")
    ) == Counter(zip(valid_cases.values()))


def test_partition_column_is_read_from_directory_name(spark, tmp_path):
    write_lines(tmp_path / "day=3/a.dat", "10|1.50|")

    assert collect_multiset(
        read_delimited(spark, str(tmp_path), SALE_TABLE.schema)
    ) == {(3, 10, Decimal("1.50")): 1}


def test_reads_compressed_files_with_custom_delimiter_header_and_encoding(
    spark, tmp_path
):
    (tmp_path / "a.csv.gz").write_bytes(
        gzip.compress('\nID;NAME\r\n1;"Côte; \\"Sud\\""\r\n'.encode("latin-1"))
    )
    write_lines(tmp_path / "b.csv", "only;header")
    dialect = Dialect(";", header=True, closed=False, encoding="ISO-8859-1")

    assert collect_multiset(
        read_delimited(spark, str(tmp_path), STORE_TABLE.schema, dialect)
    ) == {(1, 'Côte; "Sud"'): 1}


def test_fallback_encoding_applies_per_line(spark, tmp_path):
    (tmp_path / "a.dat").write_bytes("1|5 €|\n".encode() + "2|5 €|\n".encode("cp1252"))

    df = read_delimited(
        spark,
        str(tmp_path),
        STORE_TABLE.schema,
        Dialect(fallback_encoding="windows-1252"),
    )

    assert set(collect_multiset(df)) == {(1, "5 €"), (2, "5 €")}


@pytest.mark.parametrize(
    "options",
    [
        {"delimiter": ""},
        {"delimiter": '"'},
        {"delimiter": "%", "escaped": True},
        {"header": True, "fallback_encoding": "ISO-8859-1"},
    ],
)
def test_rejects_ambiguous_dialect(options):
    with pytest.raises(InvalidRequestError):
        Dialect(**options)


edge_case_text = st.none() | st.text() | st.text('|,\t"\\%NZ25 \r\n\0﻿#')
exported_rows = st.tuples(
    edge_case_text,
    st.none() | st.decimals(-99999, 99999, places=2),
    st.none() | st.dates(),
)


@pytest.mark.parametrize(
    "dialect",
    [LOSSLESS_TEXT, replace(LOSSLESS_TEXT, delimiter="\t", header=True, closed=False)],
)
@few_examples
@given(rows=st.lists(exported_rows, min_size=60, max_size=80))
def test_escaped_export_round_trips(spark, tmp_path_factory, dialect, rows):
    df = create_local_dataframe(spark, rows, "text string, paid decimal(7,2), day date")
    output_dir = tmp_path_factory.mktemp("text")

    write_delimited(df, str(output_dir / "t"), dialect)

    assert collect_multiset(
        read_delimited(spark, str(output_dir / "t"), df.schema, dialect)
    ) == Counter(rows)


def test_unescaped_export_quotes_special_characters_and_rejects_line_breaks(
    spark, tmp_path
):
    rows = [(1, ' a|b "c" '), (2, None)]
    write_delimited(
        spark.createDataFrame(rows, STORE_TABLE.schema), str(tmp_path / "quoted")
    )
    assert collect_multiset(
        read_delimited(spark, str(tmp_path / "quoted"), STORE_TABLE.schema)
    ) == Counter(rows)

    with pytest.raises(Exception, match="name holds a line break"):
        write_delimited(spark.sql(r"SELECT 'a\nb' AS name"), str(tmp_path / "broken"))


@few_examples
@given(
    lines=st.lists(
        st.binary(max_size=5) | st.text(max_size=5).map(str.encode),
        min_size=60,
        max_size=80,
    )
)
def test_decoding_matches_python_and_is_idempotent(spark, lines):
    def decode_in_python(line):
        try:
            return True, line.decode()
        except UnicodeDecodeError:
            return False, line.decode("latin-1")

    decoded_df = decode_lines(create_local_dataframe(spark, zip(lines), "line binary"))

    assert collect_multiset(decoded_df) == Counter(map(decode_in_python, lines))
    assert collect_multiset(
        decode_lines(decoded_df).select("line")
    ) == collect_multiset(decoded_df.select("line"))


def test_detects_encoding_per_file(spark):
    files = {
        "ascii": [b"a", b""],
        "utf8": [b"a", "é".encode()],
        "legacy": [b"\xe9"],
        "mixed": [b"\xe9", "é".encode()],
    }
    rows = [(name, line) for name, lines in files.items() for line in lines]

    encodings_df = detect_file_encodings(
        create_local_dataframe(spark, rows, "file_name string, line binary")
    )

    assert set(collect_multiset(encodings_df.select("file_name", "verdict"))) == set(
        zip(files, files)
    )


def test_restore_files_repeats_header_in_every_chunk(spark, tmp_path):
    archive_df = make_archive(
        spark, {("store", "a.csv"): ["", " ", "id,name", *[f"{n},x" for n in range(7)]]}
    )

    restore_files(archive_df, str(tmp_path / "t"), header=True, lines_per_piece=2)

    restored_df = read_delimited(
        spark,
        str(tmp_path / "t"),
        STORE_TABLE.schema,
        Dialect(",", header=True, closed=False),
    )
    assert collect_multiset(restored_df) == Counter((n, "x") for n in range(7))


@pytest.mark.parametrize(
    "wanted", [None, "line = '' OR line LIKE '%1|%'"], ids=["all lines", "some lines"]
)
def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, wanted):
    files = {
        ("sale", "a.dat"): [f"{n}|" if n % 7 else "" for n in range(500)],
        ("store", "sub/b c.dat"): ["1|x|"],
    }
    for (table_name, file_name), lines in files.items():
        write_lines(tmp_path / "raw" / table_name / file_name, *lines)
    predicate = F.expr(wanted) if wanted else None

    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        archive_df = read_line_archive(
            spark,
            str(tmp_path / "raw"),
            SHOP_TABLES,
            str(tmp_path / "scratch"),
            predicate,
        )

    assert collect_multiset(archive_df) == collect_multiset(
        make_archive(spark, files).filter(wanted or "true")
    )


MALFORMED_LINE_CASES = {
    "1|2|3.00": ("short", None),
    '1|"2|3"|': ("short", None),
    "x|2|3.00||": ("long", None),
    "1|2|3.00| ": ("long", None),
    "1|x|y|": ("bad_field", "id"),
    "1|2|100000|": ("bad_field", "paid"),
}


def test_quarantines_invalid_records_with_reason_and_loads_valid_records(
    spark, tmp_path
):
    archive_df = make_archive(
        spark,
        {
            ("sale", "a"): ["|||", "1|2|1.005|", " ", *MALFORMED_LINE_CASES],
            ("store", "a"): ['1|"a|b"|'],
        },
    )
    locations = str(tmp_path / "out"), str(tmp_path / "quarantine")

    result = load_sound_records(archive_df, SHOP_TABLES, *locations)

    assert {
        row.line: (row.fault, row.column_name) for row in result.findings.collect()
    } == MALFORMED_LINE_CASES
    assert result.n_loaded == {"sale": 2, "store": 1}
    assert set(
        collect_multiset(FileTable.under(spark, locations[0], SALE_TABLE).read())
    ) == {(None,) * 3, (1, 2, Decimal("1.01"))}
    with pytest.raises(TargetExistsError):
        load_sound_records(archive_df, SHOP_TABLES, *locations)


def test_validation_rejects_dialect_with_header(spark, tmp_path):
    with pytest.raises(InvalidRequestError, match="headerless"):
        load_sound_records(
            make_archive(spark, {}),
            SHOP_TABLES,
            f"{tmp_path}/a",
            f"{tmp_path}/b",
            dialect=Dialect(header=True),
        )


fields = st.sampled_from(
    ["", "1", "-2", " 3", "x", "1.50", "1.005", '"4"', '"5|6"', '""', '"', "9" * 20]
)


@few_examples
@given(
    lines=st.lists(
        st.lists(fields, min_size=2, max_size=5).map("|".join), min_size=60, max_size=80
    )
)
def test_every_record_is_either_loaded_or_quarantined(spark, lines):
    archive_df = make_archive(
        spark,
        {("sale", "a"): lines, ("sale", "closed"): [f"{line}|" for line in lines]},
    )

    assert parse_valid_records(archive_df, SALE_TABLE).count() + find_invalid_records(
        archive_df, SHOP_TABLES
    ).count() == 2 * len(lines)


def test_loads_whole_files_within_error_rate_threshold(spark, tmp_path):
    files = {
        ("store", "at the limit"): ["1|a|"] * 7 + ["x|b|"] * 3,
        ("store", "over"): ["2|c|", "2|c|", "x"],
    }
    locations = str(tmp_path / "out"), str(tmp_path / "verdicts")

    result = load_accepted_files(
        make_archive(spark, files), SHOP_TABLES, *locations, max_unsound_share=0.3
    )

    assert set(collect_multiset(result.findings.select("file_name", "n_loaded"))) == {
        ("at the limit", 10),
        ("over", 0),
    }
    assert collect_multiset(
        FileTable.under(spark, locations[0], STORE_TABLE).read()
    ) == {(1, "a"): 7, (None, "b"): 3}


def test_widened_types_parse_all_numbers_losslessly(spark):
    lines = ["2147483648|1|1.0050|1|", '-7|"1.5"|-0123456.7|1.500|', "n/a|||"]
    archive_df = make_archive(spark, {("t", "a"): lines})
    declared_types = {"a": "int", "b": "int", "c": "decimal(7,2)", "d": "decimal(7,2)"}

    def make_table_set(column_types):
        return TableSet.from_definition(
            "set", {"t": {"columns": ", ".join(map(" ".join, column_types.items()))}}
        )

    widened_types = dict(
        infer_lossless_types(archive_df, make_table_set(declared_types))
        .select("column_name", "lossless_type")
        .collect()
    )

    assert widened_types == {"a": "bigint", "b": "decimal(11,1)", "c": "decimal(9,3)"}
    losses_df = count_parse_losses(
        archive_df, make_table_set(declared_types | widened_types)
    ).filter("n_bad + n_rounded > 0")
    assert collect_multiset(losses_df.select("column_name", "n_bad")) == {("a", 1): 1}


def test_record_counts_as_resent_only_if_seen_in_earlier_file_of_same_table(spark):
    files = {
        ("t", "2 first"): ["a", "a", "b", ""],
        ("t", "1 later"): ["a", "a", "c", ""],
        ("other", "1 later"): ["a"],
    }
    archive_df = make_archive(spark, files).selectExpr(
        "*", "timestamp_seconds(int(file_name LIKE '1%')) AS arrived_at"
    )

    assert set(collect_multiset(count_resent_records(archive_df))) == {
        ("t", "2 first", 3, 0),
        ("t", "1 later", 3, 2),
        ("other", "1 later", 1, 0),
    }
