"""Test bulk load output, request validation, reporting and resuming after a failure."""

from dataclasses import replace
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pytest

from loadbay import (
    BASE_TABLES,
    REFRESH_TABLES,
    InvalidRequestError,
    LoadReport,
    LoadRequest,
    TableSet,
    TableSpec,
    TargetExistsError,
    load_dataset,
    load_resumably,
    verify_load,
)
from loadbay.formats import FILE_FORMATS
from loadbay.plans.report import history_table
from loadbay.plans.resume import LoadJournal
from loadbay.session import scoped_settings
from loadbay.sinks import Target
from loadbay.sources.reports import parse_reports, read_report_files
from tests.support import (
    SHOP_ROWS,
    collect_multiset,
    list_data_files,
    count_files_per_folder,
    read_loaded_rows,
    simulate_crash_at,
    write_lines,
)


@pytest.mark.parametrize("output_format", FILE_FORMATS)
def test_writes_one_file_per_fact_partition_and_per_dimension(
    spark, shop_load, output_format
):
    report = load_dataset(spark, replace(shop_load, output_format=output_format))

    assert read_loaded_rows(report) == SHOP_ROWS
    expected_dirs = [
        "sale/day=1",
        "sale/day=2",
        "sale/day=__HIVE_DEFAULT_PARTITION__",
        "store",
    ]
    assert count_files_per_folder(shop_load.output_prefix) == dict.fromkeys(
        expected_dirs, 1
    )
    assert all(
        name.endswith(f".{output_format}")
        for name in list_data_files(shop_load.output_prefix)
    )


@pytest.mark.parametrize("stored_as", FILE_FORMATS)
def test_load_output_can_be_reloaded_as_input(spark, shop_load, tmp_path, stored_as):
    load_dataset(spark, replace(shop_load, output_format=stored_as))
    reload_request = replace(
        shop_load,
        input_prefix=shop_load.output_prefix,
        output_prefix=str(tmp_path / "next"),
    )

    report = load_dataset(spark, replace(reload_request, input_format=stored_as))

    assert read_loaded_rows(report) == SHOP_ROWS
    assert report.read_back()["sale"].dtypes == [
        ("day", "bigint"),
        ("id", "bigint"),
        ("paid", "decimal(7,2)"),
    ]


@pytest.mark.parametrize(
    "tables", [BASE_TABLES, REFRESH_TABLES], ids=lambda tables: tables.name
)
def test_built_in_tables_load_with_all_columns_populated(spark, tmp_path, tables):
    for table in tables:
        fields = [
            "1998-01-01" if field.dataType.typeName() == "date" else "1"
            for field in table.schema
        ]
        write_lines(tmp_path / "raw" / f"{table.name}.dat", "|".join(fields) + "|")
    request = LoadRequest(
        str(tmp_path / "raw"),
        str(tmp_path / "out"),
        table_set=tables,
        input_suffix=".dat",
    )

    rows_by_table = read_loaded_rows(
        load_dataset(spark, replace(request, concurrency=8))
    )

    assert list(rows_by_table) == tables.names
    assert all(None not in row for (row,) in rows_by_table.values())


def test_doubles_option_avoids_decimal_rounding(spark, shop_load):
    sales_df = load_dataset(spark, replace(shop_load, doubles=True)).read_back()["sale"]

    assert collect_multiset(sales_df.filter("id = 13")) == {(2, 13, 1.005): 1}


def test_requested_tables_are_loaded_once_in_order(spark, shop_load):
    report = load_dataset(spark, replace(shop_load, tables=["store", "sale", "store"]))

    assert [(table.name, table.n_rows) for table in report.tables] == [
        ("store", 2),
        ("sale", 5),
    ]


@pytest.mark.parametrize(
    ("options", "message"),
    [
        ({"tables": ["sale", "Store"]}, "no table 'Store'; it has: sale, store"),
        ({"input_format": "xml"}, "unknown input format"),
        ({"output_format": "csv"}, "unknown output format"),
        ({"mode": "replace"}, "unknown save mode"),
        ({"output_format": "orc", "codec": "gzip"}, "unknown orc codec"),
        (
            {"output_format": "iceberg", "iceberg_file_format": "json"},
            "unknown Iceberg data file format",
        ),
        ({"output_format": "iceberg", "target_kind": "path"}, "always managed"),
        ({"analyze": True}, "catalog entry"),
        ({"output_prefix": ""}, "must not be empty"),
        (
            {"table_set": TableSet("bare", (TableSpec("sale"),))},
            "needs a declared schema",
        ),
    ],
)
def test_invalid_request_is_rejected_on_construction(shop_load, options, message):
    with pytest.raises(InvalidRequestError, match=message):
        replace(shop_load, **options)


def test_load_cannot_overwrite_its_input(spark, shop_load):
    original_files = list_data_files(shop_load.input_prefix)

    with pytest.raises(InvalidRequestError, match="must differ"):
        load_dataset(
            spark,
            replace(
                shop_load,
                output_prefix=f"file:{shop_load.input_prefix}/",
                mode="overwrite",
            ),
        )

    assert list_data_files(shop_load.input_prefix) == original_files


def test_load_cannot_overwrite_parent_directory_of_input(spark, shop_load, tmp_path):
    write_lines(tmp_path / "out/store/raw/store/a.dat", "1|a|")
    request = replace(
        shop_load,
        input_prefix=str(tmp_path / "out/store/raw"),
        tables=["store"],
        mode="overwrite",
    )

    with pytest.raises(InvalidRequestError, match="must differ"):
        load_dataset(spark, request)

    assert list(list_data_files(tmp_path / "out")) == ["store/raw/store/a.dat"]


def test_seed_is_utc_end_time_truncated_to_tenths_of_a_second(spark):
    finished_at = datetime(2024, 3, 4, 7, 6, 7, 899_999, timezone(timedelta(hours=2)))

    assert (
        LoadReport(
            spark,
            "run",
            "base",
            "parquet",
            finished_at.astimezone(UTC),
            finished_at,
            (),
        ).seed
        == "03040506078"
    )


def test_text_report_round_trips_and_omits_credentials(spark, shop_load, tmp_path):
    report_path = tmp_path / "reports/run.txt"
    # Dummy credential for this test.
    with scoped_settings(spark, {"fs.s3a.secret.key": "not-a-real-key"}):
        report = load_dataset(
            spark, replace(shop_load, report_location=str(report_path))
        )

    timings_df = parse_reports(read_report_files(spark, str(report_path.parent)))
    finished_at = report.finished_at.replace(tzinfo=None)
    expected = [
        (table.name, round(table.seconds, 4), finished_at) for table in report.tables
    ]
    assert collect_multiset(
        timings_df.select("table_name", "seconds", "finished_at")
    ) == dict.fromkeys(expected, 1)
    assert "not-a-real-key" not in report_path.read_text()


def test_history_records_failed_and_successful_runs(spark, shop_load, tmp_path):
    load_dataset(spark, replace(shop_load, tables=["store"]))
    request = replace(shop_load, history_location=str(tmp_path / "history"))

    with pytest.raises(TargetExistsError):
        load_dataset(spark, request)
    load_dataset(spark, replace(request, mode="overwrite")).append_to_history(
        request.history_location
    )

    history_df = (
        history_table(spark, request.history_location)
        .read()
        .select("table_name", "n_rows", "succeeded")
    )
    assert collect_multiset(history_df) == {
        ("sale", 5, False): 1,
        ("sale", 5, True): 1,
        ("store", 2, True): 1,
    }


@pytest.mark.parametrize(
    ("owner", "step"), [(Target, "write"), (LoadJournal, "finish")]
)
def test_resume_skips_completed_tables_and_writes_no_duplicates(
    spark, shop_load, tmp_path, owner, step
):
    journal_path = str(tmp_path / "journal")
    output_dir = Path(shop_load.output_prefix)
    simulate_crash_at(
        owner,
        step,
        lambda: load_resumably(spark, shop_load, journal_path),
        calls_allowed=1,
    )
    completed_files = list_data_files(output_dir / "sale")
    write_lines(
        output_dir / "store/leftover.parquet", "half a file, made up for this test"
    )

    report = load_resumably(spark, shop_load, journal_path)

    assert read_loaded_rows(report) == SHOP_ROWS
    assert list_data_files(output_dir / "sale") == completed_files
    assert [
        LoadJournal(spark, journal_path).outcome(name)["attempt"]
        for name in ("sale", "store")
    ] == [1, 2]


def test_resume_does_not_overwrite_table_from_another_load(spark, shop_load, tmp_path):
    load_dataset(spark, replace(shop_load, tables=["store"]))

    for _ in range(2):
        with pytest.raises(TargetExistsError, match="store"):
            load_resumably(spark, shop_load, str(tmp_path / "journal"))


def test_resume_rejects_journal_from_different_request(spark, shop_load, tmp_path):
    journal_path = str(tmp_path / "journal")
    simulate_crash_at(
        Target, "write", lambda: load_resumably(spark, shop_load, journal_path)
    )

    with pytest.raises(InvalidRequestError, match="other output_format"):
        load_resumably(spark, replace(shop_load, output_format="orc"), journal_path)


@pytest.mark.parametrize(
    ("lines", "differing"),
    [
        (["1|10|1.50|", "2|13|1.01|"], set()),
        (["2|13|1.02|", "1|10|1.50|"], {("2", 1, 1)}),
        (["2|13|1.01|", "1|11||"], {("1", 3, 3)}),
        (
            ["3|13|1.01|", "1|10|1.50|", "||1|"],
            {("2", 0, 1), ("3", 1, 0), (None, 2, 1)},
        ),
    ],
    ids=["reordered", "one cent", "other row repeated", "moved and added"],
)
def test_verify_load_finds_partitions_that_differ_from_source(
    spark, shop_load, lines, differing
):
    load_dataset(spark, shop_load)
    write_lines(Path(shop_load.input_prefix) / "sale/b.dat", *lines)

    mismatches_df = verify_load(spark, shop_load).filter("NOT matches")

    assert (
        set(collect_multiset(mismatches_df.select("partition", "n_source", "n_target")))
        == differing
    )
