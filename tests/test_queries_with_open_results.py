"""Test built-in jobs whose results include timings, sizes or file counts that reference SQL cannot reproduce."""

import math
from pathlib import Path

import pytest

from loadbay.queries import layouts, round_trips, save_modes
from loadbay.queries.extract import create_sales_table, read_input
from loadbay.queries.sql_parts import IS_RECORD_SQL, SALES_TOTALS_SQL
from tests.support import assert_matches_sql, list_data_files, run_sql


def _record_counts_sql(tables):
    return f"""SELECT table_name, count(*) AS n_rows FROM raw_{tables.name}_lines
               WHERE table_name IN {tuple(tables.names)} AND {IS_RECORD_SQL} GROUP BY table_name"""


def test_compression_codecs_preserve_values(spark, extract):
    result_df = round_trips.sink_compressed(spark, extract)

    totals_sql = """SELECT count(*) AS n_rows, count(inv_quantity_on_hand) AS n_filled,
                        sum(inv_quantity_on_hand)::BIGINT AS quantity FROM inventory"""
    assert_matches_sql(
        result_df.select("n_rows", "n_filled", "quantity").distinct(),
        extract,
        totals_sql,
    )
    assert result_df.filter("n_bytes > 0").count() == 5


def test_only_hot_partitions_are_split(spark, extract):
    partition_stats_df = layouts.split_hot_partitions(spark, extract)

    totals_sql = (
        f"SELECT ss_sold_date_sk, {SALES_TOTALS_SQL} FROM store_sales GROUP BY ALL"
    )
    assert_matches_sql(
        partition_stats_df.drop("n_files", "max_file_rows"), extract, totals_sql
    )
    row_limit = math.ceil(read_input(spark, extract, "store_sales").count() / 30)
    for row in partition_stats_df.collect():
        assert row.max_file_rows <= row_limit
        assert row.n_files <= (
            1 if row.n_rows <= row_limit else 2 * math.ceil(row.n_rows / row_limit)
        )


def test_compaction_leaves_one_file_per_partition(spark, extract):
    partition_stats_df = layouts.compact_small_files(spark, extract)

    assert_matches_sql(
        partition_stats_df.drop("n_files_before", "n_files_after"),
        extract,
        save_modes.UPDATES_BY_DATE_SQL,
    )
    batch_counts_sql = "SELECT ss_sold_date_sk AS day, count(DISTINCT batch_no) AS n FROM store_sales_updates GROUP BY ALL"
    batch_counts = {row["day"]: row["n"] for row in run_sql(extract, batch_counts_sql)}
    for row in partition_stats_df.collect():
        assert row.n_files_before >= batch_counts[row.ss_sold_date_sk]
        assert row.n_files_after == 1


def test_single_day_report_prunes_other_partitions(spark, sample_extract):
    sales_table = create_sales_table(spark, sample_extract)
    table_dir = Path(sales_table.location.removeprefix("file:"))
    for name in list_data_files(table_dir):
        if not name.startswith("ss_sold_date_sk=2450817/"):
            (table_dir / name).write_text("made unreadable for this test")
    date_df = read_input(spark, sample_extract, "date_dim").filter(
        "d_date = '1998-01-03'"
    )

    assert layouts.sales_by_day_and_category(
        sales_table.read(), date_df, read_input(spark, sample_extract, "item")
    ).collect()
