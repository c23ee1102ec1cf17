"""Tests for table maintenance: which files each operation modifies, and recovery by retrying after a crash at any step."""

import random
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest

from loadbay import (
    FileTable,
    Layout,
    TableSpec,
    compact_table,
    load_new_files,
    merge_rows,
    reload_partitions,
)
from loadbay.errors import InvalidRequestError, PendingRewriteError
from loadbay.formats import FILE_FORMATS, get_source_name
from loadbay.frames import create_local_dataframe
from loadbay.operators import layout as layouts
from loadbay.plans.incremental import FileLedger
from loadbay.plans.refresh import append_purchases, refresh_inventory
from loadbay.plans.removal import delete_date_ranges, remove_doubled_rows
from loadbay.queries.extract import (
    INVENTORY_DATE_LAYOUT,
    create_sales_table,
    create_file_table,
    read_input,
)
from loadbay.session import scoped_settings
from loadbay.sources import read_table, schemas
from loadbay.sources.lines import list_raw_files, read_raw_lines
from loadbay.storage import Storage
from tests.support import (
    DAY_LAYOUT,
    FACT_SCHEMA,
    SALE_TABLE,
    SHOP_TABLES,
    SHOP_ROWS,
    collect_multiset,
    list_data_files,
    create_fact_table,
    make_fact_df,
    count_files_per_folder,
    count_rows_read,
    spark_jobs,
    simulate_crash_at,
    write_lines,
)

EXISTING_ROWS = [
    (1, 1, "moves"),
    (2, 2, "old"),
    (2, 2, "old"),
    (2, 3, "stays"),
    (None, 4, "moves"),
    (5, 5, "untouched"),
]
CHANGE_ROWS = [
    (2, 1, "moved", 1),
    (2, 2, None, 3),
    (9, 2, "outdated", 2),
    (3, 4, "moved", 4),
    (3, 6, "new", 5),
]
EXPECTED_MERGED_ROWS = Counter(
    [
        (2, 1, "moved"),
        (2, 2, None),
        (2, 3, "stays"),
        (3, 4, "moved"),
        (5, 5, "untouched"),
        (3, 6, "new"),
    ]
)


def _merge(table, changes=CHANGE_ROWS, **options):
    merge_rows(
        table,
        create_local_dataframe(table.spark, changes, f"{FACT_SCHEMA}, version int"),
        ["id"],
        ["version"],
        **options,
    )


@pytest.mark.parametrize("file_format", ["parquet", "orc", "avro", "json"])
def test_merge_upserts_across_partitions_and_preserves_unaffected_partitions(
    spark, tmp_path, file_format
):
    table = create_fact_table(
        spark, tmp_path / "fact", *EXISTING_ROWS, format=file_format
    )
    unaffected_files = list_data_files(tmp_path / "fact/day=5")

    _merge(table)

    assert collect_multiset(table.read()) == EXPECTED_MERGED_ROWS
    assert list_data_files(tmp_path / "fact/day=5") == unaffected_files


def test_merge_preserves_files_of_large_insert_only_partition_across_retry(
    spark, tmp_path
):
    table = create_fact_table(spark, tmp_path / "fact", *EXISTING_ROWS)
    files_before = list_data_files(tmp_path / "fact/day=5")

    def run_merge():
        _merge(table, [(5, 6, "new", 1), (5, 3, "moved", 2)], small_partition_bytes=1)

    simulate_crash_at(FileTable, "write", run_merge)
    run_merge()

    assert files_before.items() < list_data_files(tmp_path / "fact/day=5").items()
    assert collect_multiset(table.read()) == Counter(
        [*EXISTING_ROWS, (5, 6, "new"), (5, 3, "moved")]
    ) - Counter([(2, 3, "stays")])


def test_merge_modifies_no_files_when_changes_are_not_newer(spark, tmp_path):
    table = create_fact_table(spark, tmp_path / "fact", (1, 1, "b"), (2, 2, "b"))
    files_before = list_data_files(table.location)

    merge_rows(table, make_fact_df(spark, (3, 1, "a"), (3, 2, "b")), ["id"], ["note"])

    assert list_data_files(table.location) == files_before


@pytest.mark.parametrize(
    "layout",
    [Layout(), DAY_LAYOUT, Layout(("note", "day"))],
    ids=["no folders", "by day", "two levels"],
)
def test_sequential_merges_match_dict_updates(spark, tmp_path, layout):
    rng = random.Random(7)
    table = create_fact_table(spark, tmp_path / "a fact", layout=layout)
    expected = {}
    for _ in range(4):
        column_choices = ([None, 1, 2, 3], [None, *range(5)], [None, "a/b", "c=%20 +"])
        rows = [tuple(map(rng.choice, column_choices)) for _ in range(6)]
        expected |= {row[1]: row for row in rows}

        _merge(table, [(*row, version) for version, row in enumerate(rows)])

        assert collect_multiset(table.read()) == Counter(expected.values())


@pytest.mark.parametrize(
    ("owner", "step", "calls_allowed"),
    [
        pytest.param(Storage, "write_note", 0, id="before it is noted"),
        pytest.param(FileTable, "adopt_files", 0, id="with folders emptied"),
        pytest.param(FileTable, "_empty_folders", 0, id="once it is noted"),
        pytest.param(Storage, "move", 1, id="with some files moved"),
        pytest.param(Storage, "write_note", 1, id="before it is marked done"),
    ],
)
def test_interrupted_merge_completes_on_retry(
    spark, tmp_path, owner, step, calls_allowed
):
    table = create_fact_table(spark, tmp_path / "fact", *EXISTING_ROWS)

    simulate_crash_at(owner, step, lambda: _merge(table), calls_allowed)
    _merge(table)

    assert collect_multiset(table.read()) == EXPECTED_MERGED_ROWS


def test_unpartitioned_table_recovers_from_crash_after_truncation(spark, tmp_path):
    table = create_fact_table(spark, tmp_path / "fact", *EXISTING_ROWS, layout=Layout())
    simulate_crash_at(FileTable, "adopt_files", lambda: _merge(table))
    make_fact_df(spark).write.mode("overwrite").parquet(table.location)

    _merge(table)

    assert collect_multiset(table.read()) == EXPECTED_MERGED_ROWS


def test_overwrite_discards_pending_rewrite(spark, tmp_path):
    table = create_fact_table(spark, tmp_path / "fact", *EXISTING_ROWS)
    simulate_crash_at(FileTable, "adopt_files", lambda: _merge(table))
    table.write(make_fact_df(spark, (2, 7, "reloaded")), "overwrite")

    compact_table(table)

    assert collect_multiset(table.read()) == {(2, 7, "reloaded"): 1}


def test_merge_with_empty_string_partition_value_preserves_null_partition_rows(
    spark, tmp_path
):
    table = create_fact_table(
        spark, tmp_path / "fact", (1, 1, None), layout=Layout(("note",))
    )

    _merge(table, [(2, 2, "", 1)])

    assert set(collect_multiset(table.read())) == {(1, 1, None), (2, 2, None)}


def test_merge_resolves_timestamp_ntz_partitions_in_any_time_zone(spark, tmp_path):
    def make_df(note):
        return spark.sql(
            f"SELECT TIMESTAMP_NTZ '1998-01-01 09:00' AS hour, 1 AS id, '{note}' AS note"
        )

    table = FileTable(
        spark, str(tmp_path / "fact"), make_df("a").schema, Layout(("hour",))
    )
    table.write(make_df("a"))

    merge_rows(table, make_df("b"), ["id"], ["note"])

    assert collect_multiset(table.read()) == collect_multiset(make_df("b"))


def test_append_is_rejected_while_rewrite_is_pending(spark, tmp_path):
    table = create_fact_table(spark, tmp_path / "fact", *EXISTING_ROWS)
    simulate_crash_at(FileTable, "adopt_files", lambda: _merge(table))

    with pytest.raises(PendingRewriteError):
        table.write(make_fact_df(spark, (2, 7, "would be lost")), "append")


def test_overwrite_partitions_preserves_files_in_other_partitions(spark, tmp_path):
    table = create_fact_table(spark, tmp_path / "fact", (1, 1, "a"), (None, 2, "b"))
    unaffected_files = list_data_files(tmp_path / "fact/day=1")

    table.overwrite_partitions(make_fact_df(spark, (None, 3, "c"), (4, 4, "d")))

    assert set(collect_multiset(table.read())) == {
        (1, 1, "a"),
        (None, 3, "c"),
        (4, 4, "d"),
    }
    assert list_data_files(tmp_path / "fact/day=1") == unaffected_files


def test_reload_rewrites_only_changed_incoming_partitions(spark, tmp_path):
    table = create_fact_table(spark, tmp_path / "fact", *EXISTING_ROWS)
    unaffected_files = list_data_files(tmp_path / "fact/day=1")
    incoming_rows = [
        (1, 1, "moves"),
        (2, 2, "old"),
        (2, 3, "stays"),
        (None, 4, None),
        (7, 7, "new"),
    ]

    first_result, second_result = (
        dict(reload_partitions(table, make_fact_df(spark, *incoming_rows)).collect())
        for _ in range(2)
    )

    assert (first_result, any(second_result.values())) == (
        {1: False, 2: True, None: True, 7: True},
        False,
    )
    assert collect_multiset(table.read()) == Counter(
        [*incoming_rows, (5, 5, "untouched")]
    )
    assert list_data_files(tmp_path / "fact/day=1") == unaffected_files


@pytest.fixture
def fragmented(spark, tmp_path):
    table = create_fact_table(spark, tmp_path / "fact", *EXISTING_ROWS)
    table.write(make_fact_df(spark, (2, 2, "old"), (None, 8, "late")), "append")
    return table


def test_compaction_rewrites_only_fragmented_partitions(fragmented, tmp_path):
    rows_before = collect_multiset(fragmented.read())
    unaffected_files = list_data_files(tmp_path / "fact/day=5")

    partition_stats_df = compact_table(fragmented)

    assert {row.day for row in partition_stats_df.filter("fragmented").collect()} == {
        2,
        None,
    }
    assert set(count_files_per_folder(fragmented.location).values()) == {1}
    assert (
        collect_multiset(fragmented.read()),
        list_data_files(tmp_path / "fact/day=5"),
    ) == (rows_before, unaffected_files)


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_rewrite_and_append_reject_schema_missing_existing_column(
    spark, tmp_path, file_format
):
    table = create_fact_table(
        spark, tmp_path / "fact", *EXISTING_ROWS, format=file_format
    )
    table.write(make_fact_df(spark, *EXISTING_ROWS), "append")
    files_before = list_data_files(tmp_path)
    projected_df = make_fact_df(spark, *EXISTING_ROWS).drop("note")
    projected_table = replace(table, schema=projected_df.schema)

    with pytest.raises(InvalidRequestError, match="note"):
        compact_table(projected_table)
    with pytest.raises(InvalidRequestError, match="note"):
        projected_table.append_once(projected_df, str(tmp_path / "receipt.json"))

    assert list_data_files(tmp_path) == files_before


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_rewrite_after_schema_evolution_preserves_new_column_or_is_rejected(
    spark, tmp_path, file_format
):
    original_table = create_fact_table(
        spark, tmp_path / "fact", *EXISTING_ROWS, format=file_format
    )
    writer = spark.sql("SELECT 9L AS id, 'kept' AS extra").write.format(
        get_source_name(file_format)
    )
    writer.mode("append").save(f"{original_table.location}/day=2")
    files_before = list_data_files(tmp_path)

    for rewrite in (compact_table, _merge, remove_doubled_rows):
        with pytest.raises(InvalidRequestError, match="extra"):
            rewrite(original_table)
    assert list_data_files(tmp_path) == files_before

    evolved_table = replace(
        original_table,
        schema=read_table(
            spark, original_table.location, TableSpec("fact"), file_format
        ).schema,
    )
    compact_table(evolved_table)
    assert collect_multiset(
        evolved_table.read().filter("day = 2").select("id", "extra")
    ) == {(2, None): 2, (3, None): 1, (9, "kept"): 1}
    assert count_files_per_folder(evolved_table.location)["day=2"] == 1


@pytest.mark.parametrize("file_format", ["parquet", "orc", "avro"])
def test_read_rejects_files_with_conflicting_column_types(spark, tmp_path, file_format):
    for value in ("1L", "1.5D"):
        spark.sql(f"SELECT {value} AS id").write.format(
            get_source_name(file_format)
        ).mode("append").save(str(tmp_path))

    with pytest.raises(InvalidRequestError, match="disagree"):
        read_table(spark, str(tmp_path), TableSpec("fact"), file_format)


def _build_avro_bytes(spark, output_dir, sql):
    spark.sql(sql).coalesce(1).write.format(get_source_name("avro")).save(
        str(output_dir)
    )
    return next(output_dir.glob("*.avro")).read_bytes()


@pytest.mark.parametrize(
    ("n_files", "n_rows", "scanned"),
    [(2, 1, False), (40, 200_000, False), (40, 1, True)],
    ids=["few", "large", "tiny"],
)
def test_avro_schema_inference_scans_rows_only_for_many_small_files(
    spark, tmp_path, n_files, n_rows, scanned
):
    old_schema_avro = _build_avro_bytes(
        spark,
        tmp_path / "older",
        f"SELECT xxhash64(id) AS id, 1 AS lost FROM range({n_rows})",
    )
    _build_avro_bytes(spark, tmp_path / "fact", "SELECT 'new' AS gained, 1L AS id")
    for file_index in range(n_files):
        (tmp_path / f"fact/{file_index}.avro").write_bytes(old_schema_avro)

    with spark_jobs(spark) as jobs:
        df = read_table(spark, str(tmp_path / "fact"), TableSpec("fact"), "avro")

    assert (df.columns, bool(jobs)) == (["gained", "id", "lost"], scanned)


@pytest.mark.parametrize("few_files", [0, 32], ids=["scan", "headers"])
# The corrupt files are synthetic: an empty file, plain text, and a truncated Avro header.
@pytest.mark.parametrize(
    "stray",
    [b"", b"no table at all", b"Obj\x01\x04\x16avro"],
    ids=["empty", "text", "cut"],
)
def test_avro_read_preserves_columns_and_rows_with_empty_or_corrupt_files(
    spark, tmp_path, monkeypatch, few_files, stray
):
    monkeypatch.setattr(schemas, "_FEW_FILES", few_files)
    _build_avro_bytes(
        spark, tmp_path / "fact", "SELECT explode(array(1L, 1L, NULL)) AS id"
    )
    header_only_avro = _build_avro_bytes(
        spark, tmp_path / "later", "SELECT 'new' AS extra WHERE false"
    )
    (tmp_path / "fact/no rows%20[1]+é").write_bytes(header_only_avro)
    (tmp_path / "fact/stray.avro").write_bytes(stray)

    with scoped_settings(spark, {"spark.sql.files.ignoreCorruptFiles": "true"}):
        df = read_table(spark, str(tmp_path / "fact"), TableSpec("fact"), "avro")
        assert (df.columns, collect_multiset(df)) == (
            ["extra", "id"],
            {(None, 1): 2, (None, None): 1},
        )


def test_interrupted_deduplication_completes_on_retry_and_preserves_other_partitions(
    spark, tmp_path
):
    table = create_fact_table(spark, tmp_path / "fact", *EXISTING_ROWS)
    unaffected_files = list_data_files(tmp_path / "fact/day=5")

    simulate_crash_at(FileTable, "adopt_files", lambda: remove_doubled_rows(table))

    assert remove_doubled_rows(table).count() == 0
    assert (
        collect_multiset(table.read()),
        list_data_files(tmp_path / "fact/day=5"),
    ) == (Counter(set(EXISTING_ROWS)), unaffected_files)


@pytest.mark.parametrize("placed_keys", [2, 20_000])
@pytest.mark.parametrize(
    "limit", [{"task_bytes": 1_000}, {"max_file_rows": 125}], ids=["bytes", "rows"]
)
def test_deduplication_rereads_affected_partitions_once_and_splits_skewed_partition(
    spark, tmp_path, monkeypatch, limit, placed_keys
):
    monkeypatch.setattr(layouts, "_MAX_PLACED_KEYS", placed_keys)
    skewed_rows = [(None, n % 500) for n in range(600)]
    identical_rows = [(1, None)] * 400
    stored_rows = [*skewed_rows, *identical_rows, (5, 5)]
    df = create_local_dataframe(spark, stored_rows, "day bigint, id bigint")
    table = FileTable(
        spark, str(tmp_path / "fact"), df.schema, replace(DAY_LAYOUT, **limit)
    )
    table.write(df)

    with spark_jobs(spark) as jobs:
        removed_counts_df = remove_doubled_rows(table)

    file_counts = count_files_per_folder(table.location)
    assert (collect_multiset(removed_counts_df), collect_multiset(table.read())) == (
        {(None, 100): 1, (1, 399): 1},
        Counter(set(stored_rows)),
    )
    assert (
        file_counts["day=__HIVE_DEFAULT_PARTITION__"] >= 4 and file_counts["day=1"] == 1
    )
    assert count_rows_read(spark, jobs) == len(stored_rows) + len(skewed_rows) + len(
        identical_rows
    )


def test_deduplication_sizes_partitions_with_string_columns_by_bytes(spark, tmp_path):
    stored_rows = [
        (day, n % 50, note)
        for day, note in [(1, "long" * 50), (2, "")]
        for n in range(60)
    ]
    table = create_fact_table(
        spark,
        tmp_path / "fact",
        *stored_rows,
        layout=replace(DAY_LAYOUT, task_bytes=4_000),
    )

    remove_doubled_rows(table)

    assert count_files_per_folder(table.location) == {"day=1": 3, "day=2": 1}


@pytest.mark.parametrize(
    "keys",
    [{}, {"partition_by": ("day",)}, {"partition_by": ("day",), "cluster_by": ("id",)}],
)
def test_deduplication_distinguishes_null_from_empty_and_keeps_repeated_ids_in_any_layout(
    spark, tmp_path, keys
):
    stored_rows = [
        *[(None, None, None)] * 3,
        (None, None, ""),
        (1, 1, "a"),
        (1, 1, "a"),
        (1, 1, "b"),
        (2, 1, "a"),
    ]
    table = create_fact_table(
        spark, tmp_path / "fact", *stored_rows, layout=Layout(**keys, task_bytes=100)
    )
    empty_table = replace(table, location=str(tmp_path / "empty"))
    empty_table.create_if_absent()

    assert collect_multiset(remove_doubled_rows(table)) == (
        {(None, 2): 1, (1, 1): 1} if keys else {(3,): 1}
    )
    assert collect_multiset(table.read()) == Counter(set(stored_rows))
    assert (
        remove_doubled_rows(table).count()
        == remove_doubled_rows(empty_table).count()
        == 0
    )


def test_delete_date_ranges_removes_files_only_from_matching_partitions(
    spark, tmp_path
):
    table = create_fact_table(spark, tmp_path / "fact", *EXISTING_ROWS)
    unaffected_files = {
        name: mtime
        for name, mtime in list_data_files(table.location).items()
        if not name.startswith("day=2")
    }
    date_dim_df = spark.range(9).selectExpr(
        "id AS d_date_sk", "date_add('1997-12-31', int(id)) AS d_date"
    )
    date_ranges_df = spark.sql("SELECT '1998-01-02' AS date1, '1998-01-04' AS date2")

    assert [
        delete_date_ranges(table, date_ranges_df, date_dim_df).collect()
        for _ in range(2)
    ] == [[(2, 3)], []]
    assert list_data_files(table.location) == unaffected_files


def test_compaction_fails_on_malformed_json_instead_of_writing_nulls(spark, tmp_path):
    table = create_fact_table(spark, tmp_path / "fact", *EXISTING_ROWS, format="json")
    write_lines(
        tmp_path / "fact/day=5/z.json", '{"id":9,"note":"cut off, made up for this te'
    )
    files_before = list_data_files(tmp_path)

    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        compact_table(table)

    assert list_data_files(tmp_path) == files_before


def test_batched_compaction_preserves_progress_after_crash(fragmented):
    rows_before = collect_multiset(fragmented.read())

    simulate_crash_at(
        FileTable,
        "rewrite_partitions",
        lambda: compact_table(fragmented, step_bytes=1),
        calls_allowed=1,
    )

    assert compact_table(fragmented, step_bytes=1).filter("fragmented").count() == 1
    assert (
        collect_multiset(fragmented.read()),
        set(count_files_per_folder(fragmented.location).values()),
    ) == (rows_before, {1})


def test_compaction_batch_is_unaffected_by_earlier_batches(fragmented):
    rows_before = collect_multiset(fragmented.read())

    compact_table(fragmented, step_bytes=1)

    assert (
        collect_multiset(fragmented.read()),
        set(count_files_per_folder(fragmented.location).values()),
    ) == (rows_before, {1})


def test_compaction_skips_large_files(fragmented):
    files_before = list_data_files(fragmented.location)

    compact_table(fragmented, small_file_bytes=10)

    assert list_data_files(fragmented.location) == files_before


def test_compaction_recovers_from_crash_between_deleting_and_committing_files(
    fragmented, tmp_path
):
    rows_before = collect_multiset(fragmented.read())
    simulate_crash_at(FileTable, "adopt_files", lambda: compact_table(fragmented))
    for path in (tmp_path / "fact/day=2").iterdir():
        path.unlink()

    compact_table(fragmented)

    assert collect_multiset(fragmented.read()) == rows_before
    assert set(count_files_per_folder(fragmented.location).values()) == {1}


@pytest.mark.parametrize(
    ("step", "calls_allowed"), [("write_note", 0), ("move", 0), ("move", 2)]
)
def test_append_with_commit_marker_writes_exactly_once(
    spark, tmp_path, step, calls_allowed
):
    table = create_fact_table(spark, tmp_path / "fact")
    df = make_fact_df(spark, *EXISTING_ROWS)
    marker_path = str(tmp_path / "receipt.json")

    simulate_crash_at(
        Storage, step, lambda: table.append_once(df, marker_path), calls_allowed
    )

    assert [table.append_once(df, marker_path) for _ in range(2)] == [
        len(EXISTING_ROWS)
    ] * 2
    assert collect_multiset(table.read()) == Counter(EXISTING_ROWS)


def test_append_by_delivery_writes_separate_files_per_batch(spark, tmp_path):
    table = create_fact_table(spark, tmp_path / "fact")
    df = make_fact_df(
        spark, (1, 1, "a"), (1, 2, "b"), (1, 3, "b"), (2, 4, "b")
    ).selectExpr("*", "note AS delivery")

    assert table.append_by_delivery(df, "delivery") == 4
    assert count_files_per_folder(table.location) == {"day=1": 2, "day=2": 1}


def _run_incremental_load(spark, request, **options):
    files_df, lines_df = (
        read(spark, request.input_prefix, SHOP_TABLES)
        for read in (list_raw_files, read_raw_lines)
    )
    return load_new_files(
        files_df,
        lines_df,
        SHOP_TABLES,
        request.output_prefix,
        f"{request.output_prefix}_ledger",
        **options,
    )


def _read_shop_rows(spark, request):
    return {
        table.name: collect_multiset(
            FileTable.under(spark, request.output_prefix, table).read()
        )
        for table in SHOP_TABLES
    }


def test_incremental_load_ingests_each_file_once_including_late_arrivals(
    spark, shop_load
):
    _run_incremental_load(spark, shop_load)
    write_lines(
        Path(shop_load.input_prefix) / "sale/late folder/a+b %.dat", "1|11||", " "
    )

    assert [_run_incremental_load(spark, shop_load) for _ in range(2)] == [2, 3]

    new_entries_df = (
        FileLedger(spark, f"{shop_load.output_prefix}_ledger")
        .entries()
        .filter("run_no > 1")
    )
    assert collect_multiset(new_entries_df) == {
        ("sale", "late folder/a+b %.dat", 2, 1): 1
    }
    assert _read_shop_rows(spark, shop_load)["sale"] == SHOP_ROWS["sale"] + Counter(
        [(1, 11, None)]
    )


@pytest.mark.parametrize("n_new", [1, 5])
def test_incremental_load_does_not_reopen_loaded_files(spark, shop_load, n_new):
    input_dir = Path(shop_load.input_prefix) / SALE_TABLE.name
    spark.sql("SELECT '1|11||'").write.mode("append").text(
        str(input_dir), compression="gzip"
    )
    _run_incremental_load(spark, shop_load)
    for path in input_dir.glob("*.gz"):
        path.write_text("made unreadable for this test")
    for file_index in range(n_new):
        write_lines(input_dir / f"c{file_index}.dat", "1|11||")

    _run_incremental_load(spark, shop_load, files_per_scan=2)

    assert _read_shop_rows(spark, shop_load)["sale"][1, 11, None] == 2 + n_new


@pytest.mark.parametrize(
    ("owner", "step"),
    [(Storage, "write_note"), (FileTable, "adopt_files"), (FileLedger, "mark_done")],
)
def test_interrupted_incremental_load_creates_no_duplicates_on_retry(
    spark, shop_load, owner, step
):
    simulate_crash_at(owner, step, lambda: _run_incremental_load(spark, shop_load))
    write_lines(Path(shop_load.input_prefix) / "store/c.dat", "3|new|")

    _run_incremental_load(spark, shop_load)

    assert _read_shop_rows(spark, shop_load) == {
        **SHOP_ROWS,
        "store": SHOP_ROWS["store"] + Counter([(3, "new")]),
    }


@pytest.fixture
def refresh_inputs(spark, awkward_extract):
    input_names = {
        "archive": "raw_refresh_lines",
        "date_dim": "date_dim",
        "item": "item",
    }
    return {
        arg_name: read_input(spark, awkward_extract, input_name)
        for arg_name, input_name in input_names.items()
    }


def test_inventory_refresh_is_idempotent_and_records_reject_reasons(
    spark, awkward_extract, refresh_inputs, tmp_path
):
    inventory_table = create_file_table(
        read_input(spark, awkward_extract, "inventory"),
        "inventory",
        INVENTORY_DATE_LAYOUT,
    )
    warehouse_df = read_input(spark, awkward_extract, "warehouse_dim")
    rejects_path = str(tmp_path / "rejects")

    def run_refresh():
        refresh_inventory(
            inventory_table,
            **refresh_inputs,
            warehouse=warehouse_df,
            rejects_location=rejects_path,
        )
        return collect_multiset(inventory_table.read())

    assert run_refresh() == run_refresh()
    reason_counts = collect_multiset(
        spark.read.parquet(rejects_path).select("reject_reason")
    )
    assert reason_counts == {
        ("unknown_date",): 3,
        ("unknown_item",): 1,
        ("unknown_warehouse",): 1,
    }


def test_purchases_are_appended_exactly_once_across_retry(
    spark, awkward_extract, refresh_inputs, tmp_path
):
    sales_table = create_sales_table(spark, awkward_extract)
    row_count_before = sales_table.read().count()
    files_before = list_data_files(sales_table.location)

    def run_append(run_name):
        return append_purchases(
            sales_table, **refresh_inputs, run_location=str(tmp_path / run_name)
        ).count()

    simulate_crash_at(Storage, "move", lambda: run_append("first"), calls_allowed=1)

    assert (run_append("first"), run_append("second")) == (4, 0)
    assert sales_table.read().count() == row_count_before + 4
    assert files_before.items() < list_data_files(sales_table.location).items()
