"""Test cluster-scale behavior on small data: lookups too large to broadcast, skewed keys and task failures."""

import re
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from loadbay import FileTable, Layout, merge_rows
from loadbay.operators.keys import filter_by_keys, find_common_keys, filter_to_key_range
from loadbay.operators.layout import PASSTHROUGH_LAYOUT, repartition_across_cores
from loadbay.operators.refresh import resolve_inventory_keys, convert_purchases_to_sales
from loadbay.session import scoped_settings
from loadbay.storage import materialize
from tests.support import DAY_LAYOUT, collect_multiset, executed_plan

N_ROWS = 60_000
# A third of the rows have key 0; the rest are spread over up to 2,000 keys.
SKEWED_KEY_SQL = "IF(id % 3 = 0, 0, id % 2000)"
DELIVERY_ORDER = ("1 AS batch_no", "'a.dat' AS file_name", "id AS line_no")


@pytest.fixture
def like_a_cluster(spark):
    """Disable automatic broadcast joins and lower AQE thresholds so small inputs trigger skew handling."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    }
    with scoped_settings(spark, settings):
        yield


@pytest.fixture
def dimensions(spark):
    date_dim = spark.range(2000).selectExpr(
        "id AS d_date_sk", "date_add('1998-01-01', int(id)) AS d_date"
    )
    return date_dim, spark.range(4000).selectExpr(
        "id AS i_item_sk", "string(id % 2000) AS i_item_id"
    )


def _generate_rows(spark, *columns):
    return spark.range(0, N_ROWS, numPartitions=12).selectExpr(*columns)


def _count_skew_joins(df):
    return executed_plan(df).count("Join(skew=true)")


@pytest.mark.usefixtures("like_a_cluster")
def test_resolve_inventory_keys_uses_skew_joins_for_date_warehouse_and_item(
    spark, dimensions
):
    inventory_df = _generate_rows(
        spark,
        f"string(date_add('1998-01-01', int({SKEWED_KEY_SQL}))) AS invn_date",
        f"string({SKEWED_KEY_SQL}) AS invn_warehouse_id",
        f"string({SKEWED_KEY_SQL}) AS invn_item_id",
        "xxhash64(id) AS invn_qty_on_hand",
    )
    warehouse_df = spark.range(2000).selectExpr(
        "id AS w_warehouse_sk", "string(id) AS w_warehouse_id"
    )

    resolved_df = resolve_inventory_keys(inventory_df, *dimensions, warehouse_df)

    assert _count_skew_joins(resolved_df) == 3
    assert (
        resolved_df.filter(
            "inv_item_sk = inv_date_sk + 2000 AND inv_warehouse_sk = inv_date_sk"
        ).count()
        == N_ROWS
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_convert_purchases_to_sales_uses_skew_joins_for_purchase_and_item(
    spark, dimensions
):
    purchases_df = spark.range(2000).selectExpr(
        "id AS purc_purchase_id",
        "string(id) AS purc_purchase_date",
        "0 AS purc_purchase_time",
        *DELIVERY_ORDER,
    )
    amounts = (
        "hash(id) AS plin_quantity",
        "1.5 AS plin_sale_price",
        "0.0 AS plin_coupon_amt",
    )
    keys = (
        f"{SKEWED_KEY_SQL} AS plin_purchase_id",
        "id AS plin_line_number",
        f"string({SKEWED_KEY_SQL}) AS plin_item_id",
    )

    sales_df = convert_purchases_to_sales(
        purchases_df,
        _generate_rows(spark, *keys, *amounts, *DELIVERY_ORDER),
        *dimensions,
    )

    assert _count_skew_joins(sales_df) == 2
    assert sales_df.count() == N_ROWS


@pytest.mark.usefixtures("like_a_cluster")
def test_merge_uses_skew_join_for_hot_key_in_target(spark, tmp_path, monkeypatch):
    target_df = _generate_rows(
        spark, f"{SKEWED_KEY_SQL} AS key", "xxhash64(id) AS value"
    )
    table = FileTable(spark, str(tmp_path / "t"), target_df.schema, PASSTHROUGH_LAYOUT)
    table.write(target_df)
    skew_join_counts = []
    monkeypatch.setattr(
        FileTable,
        "rewrite_partitions",
        lambda _, rows, **__: skew_join_counts.append(_count_skew_joins(rows)),
    )

    merge_rows(
        table,
        spark.range(1, 1000).selectExpr("id AS key", "0L AS value", "1 AS version"),
        ["key"],
        ["version"],
    )

    assert skew_join_counts == [1]


@pytest.mark.usefixtures("like_a_cluster")
def test_find_common_keys_deduplicates_before_shuffle_for_large_batch(spark):
    common_keys_df = find_common_keys(
        _generate_rows(spark, f"{SKEWED_KEY_SQL} AS key"),
        _generate_rows(spark, f"-{SKEWED_KEY_SQL} AS key"),
        ["key"],
    )

    scan_stages = [
        stage
        for stage in executed_plan(common_keys_df).split("Exchange")
        if "Range" in stage
    ]

    assert [
        stage.index("HashAggregate") < stage.index("Range") for stage in scan_stages
    ] == [True, True]
    assert collect_multiset(common_keys_df) == {(0,): 1}


def test_find_common_keys_broadcasts_small_batch_before_shuffle(spark):
    common_keys_df = find_common_keys(
        _generate_rows(spark, f"{SKEWED_KEY_SQL} AS key"),
        spark.range(-1, 2).toDF("key"),
        ["key"],
    )

    assert "BroadcastHashJoin" in executed_plan(common_keys_df).partition("Exchange")[2]
    assert collect_multiset(common_keys_df) == {(0,): 1, (1,): 1}


def test_key_range_filter_is_pushed_down_to_scan(spark, tmp_path):
    df = materialize(_generate_rows(spark, "nullif(id, 0) AS key"), str(tmp_path / "t"))

    filtered_df = filter_to_key_range(
        df, spark.sql("SELECT explode(array(5L, 7L, NULL)) AS key"), ["key"]
    )

    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(key,5\)", executed_plan(filtered_df)
    )
    assert set(collect_multiset(filtered_df)) == {(5,), (6,), (7,), (None,)}


@pytest.mark.usefixtures("like_a_cluster")
def test_filter_by_keys_avoids_shuffle_above_literal_key_limit(spark):
    filtered_df = filter_by_keys(
        _generate_rows(spark, "id"), spark.range(100), max_literal_keys=10
    )

    assert "Exchange hashpartitioning" not in executed_plan(filtered_df)


def test_repartition_across_cores_only_affects_small_inputs(spark, tmp_path):
    small_df = materialize(
        spark.range(0, 20_000, numPartitions=1).selectExpr("md5(string(id))"),
        str(tmp_path / "small"),
    )
    large_df = spark.range(10**12)

    assert repartition_across_cores(large_df) is large_df
    if spark.sparkContext.defaultParallelism > 2:
        assert (
            repartition_across_cores(small_df)
            .select(F.spark_partition_id())
            .distinct()
            .count()
            > 2
        )


@pytest.mark.parametrize(
    "layout",
    [PASSTHROUGH_LAYOUT, DAY_LAYOUT, Layout(("day",), max_file_rows=5000)],
    ids=["copied", "shuffled", "salted"],
)
def test_task_retries_write_and_count_rows_exactly_once(spark, tmp_path, layout):
    def fail_on_first_attempt(batches):
        yield next(batches)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for this test")
        yield from batches

    df = spark.range(0, N_ROWS, numPartitions=2).selectExpr(
        f"{SKEWED_KEY_SQL} % 5 AS day", "id"
    )
    table = FileTable(spark, str(tmp_path / "t"), df.schema, layout)

    assert table.write(df.mapInArrow(fail_on_first_attempt, df.schema)) == N_ROWS
    assert collect_multiset(table.read().select("id")) == Counter(zip(range(N_ROWS)))
