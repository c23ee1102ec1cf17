"""Test row distribution across tasks and output files, especially with skewed partition keys."""

import math
import re

import pytest
from pyspark.sql import functions as F

from loadbay import FileTable, Layout
from loadbay.operators.file_layout import build_clustering_report, count_rows_per_file
from loadbay.operators.layout import MIB, PASSTHROUGH_LAYOUT, balanced_task_bytes
from loadbay.session import scoped_settings
from loadbay.storage import materialize
from tests.support import (
    DAY_LAYOUT,
    collect_multiset,
    executed_plan,
    make_fact_df,
    count_files_per_folder,
)


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    """Yield a DataFrame of 90,000 rows: a third identical, a third with a null day, the rest spread over ten days."""
    df = spark.range(0, 90_000, numPartitions=24).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0L WHEN 1 THEN NULL ELSE 1 + id % 10 END AS day",
        "IF(id % 3 = 0, 0, id) AS id",
        "sha2(string(IF(id % 3 = 0, 0, id)), 512) AS note",
    )
    with scoped_settings(spark, {"spark.sql.files.minPartitionNum": "24"}):
        yield materialize(df, str(tmp_path_factory.mktemp("skewed") / "rows"))


def _write(df, path, layout):
    table = FileTable(df.sparkSession, str(path / "t"), df.schema, layout)
    table.write(df)
    assert collect_multiset(table.read()) == collect_multiset(df)
    return table


def _count_shuffles(df):
    return len(re.findall(r"\bExchange ", executed_plan(df)))


def test_only_partitions_over_task_size_are_split(skewed, tmp_path):
    _write(skewed, tmp_path, Layout(("day",), task_bytes=MIB))

    file_counts = count_files_per_folder(tmp_path / "t")
    assert file_counts["day=__HIVE_DEFAULT_PARTITION__"] >= 3
    assert [file_counts[f"day={day}"] for day in range(1, 11)] == [1] * 10


def test_small_partition_is_not_split_on_hash_collision_with_hot_key(skewed, tmp_path):
    df = skewed.withColumn("day", F.expr("IF(id % 500 = 1, 2452556L, 2450816L)"))
    assert df.select(F.pmod(F.hash("day"), F.lit(1024))).distinct().count() == 1

    _write(df, tmp_path, Layout(("day",), task_bytes=MIB))

    file_counts = count_files_per_folder(tmp_path / "t")
    assert file_counts["day=2452556"] == 1 and file_counts["day=2450816"] > 8


def test_each_partition_split_gets_its_own_task(skewed):
    assignments_df = (
        Layout(("day",), max_file_rows=3000)
        .distribute(skewed)
        .select("day", F.spark_partition_id().alias("task"))
    )

    splits = assignments_df.distinct().collect()

    assert len(splits) == len({row.task for row in splits}) >= 28


def test_keys_beyond_task_assignment_limit_are_not_split(skewed, tmp_path, monkeypatch):
    monkeypatch.setattr("loadbay.operators.layout._MAX_PLACED_KEYS", 3)

    _write(skewed, tmp_path, Layout(("day",), task_bytes=MIB))

    assert [
        count_files_per_folder(tmp_path / "t")[f"day={day}"] for day in range(1, 11)
    ] == [1] * 10


def test_max_file_rows_is_enforced_with_bounded_file_count(skewed, tmp_path):
    table = _write(skewed, tmp_path, Layout(("day",), max_file_rows=3000))

    for _, row_counts in (
        count_rows_per_file(table.read(), "day")
        .groupBy("day")
        .agg(F.collect_list("n_rows"))
        .collect()
    ):
        min_files = math.ceil(sum(row_counts) / 3000)
        assert max(row_counts) <= 3000
        assert len(row_counts) <= (1 if min_files == 1 else 2 * min_files)


def test_salting_distributes_identical_rows_deterministically(skewed):
    def collect_assignments():
        return collect_multiset(
            Layout(("day",), max_file_rows=3000)
            .distribute(skewed)
            .select("id", F.spark_partition_id())
        )

    first_assignments = collect_assignments()
    duplicates_per_task = [
        n for (row_id, _), n in first_assignments.items() if row_id == 0
    ]

    assert max(duplicates_per_task) < sum(duplicates_per_task) / 2
    assert collect_assignments() == first_assignments


@pytest.mark.parametrize(
    ("task_bytes", "fewest", "most"), [(None, 1, 1), (3 * MIB, 2, 4)]
)
def test_unpartitioned_table_is_split_only_above_task_size(
    skewed, tmp_path, task_bytes, fewest, most
):
    _write(skewed, tmp_path, Layout(task_bytes=task_bytes))

    assert fewest <= count_files_per_folder(tmp_path / "t")["."] <= most


def test_partitioned_layout_shuffles_once_and_passthrough_avoids_shuffle(skewed):
    assert (
        _count_shuffles(DAY_LAYOUT.arrange(skewed)),
        _count_shuffles(PASSTHROUGH_LAYOUT.arrange(skewed)),
    ) == (1, 0)


def test_balanced_task_bytes_is_clamped_to_min_and_max(spark):
    assert (balanced_task_bytes(spark, 0), balanced_task_bytes(spark, 10**14)) == (
        16 * MIB,
        512 * MIB,
    )


def test_write_preserves_session_config(spark, tmp_path):
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        original_conf = spark.conf.getAll
        _write(make_fact_df(spark, (1, 1, "a")), tmp_path, DAY_LAYOUT)

        assert spark.conf.getAll == original_conf


def test_rows_are_sorted_ascending_within_files(spark, tmp_path):
    df = make_fact_df(
        spark, (1, 3, "a"), (1, None, "b"), (2, 9, "c"), (1, 2, "d"), (2, 1, "e")
    )

    table = _write(df, tmp_path, Layout(("day",), sort_by=("id",)))

    assert (
        build_clustering_report(table.read(), "id").filter("n_out_of_order > 0").count()
        == 0
    )


@pytest.mark.parametrize("rows_per_stretch", [1, 2, 100])
def test_clustering_report_detects_out_of_order_rows_across_chunks(
    spark, tmp_path, rows_per_stretch
):
    for days in ([2, 1, 1, None, 3], [1]):
        make_fact_df(spark, *[(day, 0, "") for day in days]).coalesce(1).write.mode(
            "append"
        ).parquet(str(tmp_path))

    report_df = build_clustering_report(
        spark.read.parquet(str(tmp_path)), "day", rows_per_stretch
    )

    assert set(collect_multiset(report_df)) == {
        (None, 1, 1, 1),
        (1, 3, 2, 1),
        (2, 1, 1, 0),
        (3, 1, 1, 0),
    }
