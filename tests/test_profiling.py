"""Test control totals, statistics and sketches against reference computations in Python."""

import math
import random
import statistics
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest

from loadbay.frames import create_local_dataframe
from loadbay.operators.integrity import (
    compare_fingerprints,
    find_duplicate_keys,
    reconcile,
)
from loadbay.operators.sketches import (
    estimate_distinct_counts,
    find_hot_keys,
    estimate_range_bounds,
)
from loadbay.operators.statistics import compute_exact_column_statistics, exact_median
from loadbay.operators.timings import fit_load_times, stalled_timings
from loadbay.operators.totals import compute_control_totals
from loadbay.operators.versions import get_latest_rows
from loadbay.queries import profiling
from loadbay.queries.extract import read_input
from tests.support import collect_multiset, executed_plan, make_fact_df

LONG_MAX = 2**63 - 1
TIMING_SCHEMA = "report_key string, table_name string, output_format string, cores bigint, gpu boolean, seconds double"


def test_control_totals_stay_exact_beyond_64_bits(spark):
    rows = [(LONG_MAX, Decimal("0.01"), "📦é")] * 3 + [(-LONG_MAX - 1, None, None)]

    totals_df = compute_control_totals(
        create_local_dataframe(spark, rows, "id bigint, paid decimal(7,2), note string")
    )

    assert collect_multiset(totals_df) == {
        (4, 2, 2 * LONG_MAX - 1 + Decimal("0.03"), 6): 1
    }


def test_statistics_list_numeric_columns_of_empty_table(spark):
    assert set(
        collect_multiset(compute_exact_column_statistics(make_fact_df(spark)))
    ) == {(name, 0, 0, 0, None, None, None) for name in ("day", "id")}


def test_medians_are_exact(spark):
    rng = random.Random(1)
    groups = {
        "spread": [rng.uniform(-1e6, 1e6) for _ in range(1000)],
        "narrow": [100 + rng.random() / 1000 for _ in range(501)],
        "repeats": [0.0] * 50 + [-1.0] * 50,
        "far apart": [1e-300, 1e300],
        None: [-2.5],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]

    medians_df = exact_median(
        create_local_dataframe(spark, rows, "name string, value double"),
        ["name"],
        "value",
    )

    assert set(collect_multiset(medians_df)) == {
        (name, len(values), statistics.median(values))
        for name, values in groups.items()
    }


def test_load_time_model_matches_least_squares_fit(spark):
    rng = random.Random(2)
    runs = [
        (rng.choice([4, 16, 64]), rng.random() < 0.4, rng.uniform(1, 900))
        for _ in range(200)
    ]
    collinear_rows = [
        ("", "gpu runs are the large ones", "orc", 4 + 4 * gpu, gpu, 9.0)
        for gpu in (False, True, True)
    ]
    timings_df = create_local_dataframe(
        spark,
        [("", "sale", "orc", *run) for run in runs] + collinear_rows,
        TIMING_SCHEMA,
    )

    (fit,) = fit_load_times(timings_df).collect()

    design_matrix = np.array([[1, math.log(cores), gpu] for cores, gpu, _ in runs])
    weights, (squared_error,), *_ = np.linalg.lstsq(
        design_matrix, np.log([seconds for *_, seconds in runs])
    )
    assert fit[1:] == pytest.approx((200, *weights, math.sqrt(squared_error / 200)))


def test_stall_detection_only_compares_runs_with_same_config(spark):
    runs = {
        "usual": (64, 10.0),
        "also usual": (64, 11.0),
        "stalled": (64, 66.0),
        "small cluster": (4, 150.0),
    }
    rows = [
        (key, "sale", "orc", cores, False, seconds)
        for key, (cores, seconds) in runs.items()
    ]

    stalls_df = stalled_timings(create_local_dataframe(spark, rows, TIMING_SCHEMA))

    assert collect_multiset(stalls_df.select("report_key", "slowdown")) == {
        ("stalled", 6.0): 1
    }


def test_find_duplicate_keys_shuffles_only_keys_and_hashes(spark):
    plan = executed_plan(
        find_duplicate_keys(
            make_fact_df(spark, (1, 1, "a"), (1, 2, "b"), (1, 2, "c")), ["id"]
        )
    )

    assert "Exchange" in plan and "Join" not in plan and "note" not in plan


def test_find_duplicate_keys_distinguishes_exact_duplicates_from_conflicts(spark):
    df = make_fact_df(
        spark, *[(1, None, None)] * 3, (1, 2, None), (1, 2, ""), (1, 2, ""), (1, 3, "a")
    )

    assert collect_multiset(find_duplicate_keys(df, ["id"])) == {
        (None, 3, 1): 1,
        (2, 3, 2): 1,
    }


def test_reconcile_matches_duplicates_one_to_one(spark):
    source_df = make_fact_df(spark, *[(1, 1, None)] * 3, (None, 2, "a"), (3, 3, "c"))
    target_df = make_fact_df(
        spark, *[(1, 1, None)] * 2, (1, 1, ""), (None, 2, "a"), (4, 4, "d")
    )

    assert set(collect_multiset(reconcile(source_df, target_df, "day"))) == {
        (1, 3, 3, 1, 1, "differs"),
        (None, 1, 1, 0, 0, "match"),
        (3, 1, 0, 1, 0, "source_only"),
        (4, 0, 1, 0, 1, "target_only"),
    }


def test_fingerprints_are_sensitive_to_null_position(spark):
    schema = "day int, a int, b int, list array<int>, lookup map<string,int>"
    source_rows = [
        (1, 7, None, None, None),
        (2, None, None, [7, None], None),
        (3, None, None, None, [("k", 1)]),
    ]
    target_rows = [
        (1, None, 7, None, None),
        (2, None, None, [None, 7], None),
        source_rows[2],
    ]

    comparison_df = compare_fingerprints(
        create_local_dataframe(spark, source_rows, schema),
        create_local_dataframe(spark, target_rows, schema),
        "day",
    )

    assert dict(comparison_df.select("partition", "matches").collect()) == {
        "1": False,
        "2": False,
        "3": True,
    }


def test_get_latest_rows_prunes_old_versions_before_shuffle(spark):
    latest_df = get_latest_rows(
        spark.range(1000).selectExpr("id % 2 AS key", "id AS version"),
        ["key"],
        ["version"],
    )

    pre_shuffle_plan = executed_plan(latest_df).partition("Exchange")[2]

    assert "WindowGroupLimit" in pre_shuffle_plan
    assert set(collect_multiset(latest_df)) == {(0, 998), (1, 999)}


@pytest.fixture(scope="module")
def large_extract(spark, tmp_path_factory):
    """Write an extract whose cardinality exceeds every sketch's capacity, with a few hot keys and an all-null column."""
    extract_dir = tmp_path_factory.mktemp("large")
    spark.range(0, 200_000, numPartitions=5).selectExpr(
        "IF(id % 20 = 0, NULL, id % 7) AS ss_sold_date_sk",
        "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 32 = 1 THEN 2 WHEN id % 70 = 2 THEN 3 ELSE id END AS ss_item_sk",
        "bigint(NULL) AS ss_customer_sk",
        "id % 101 AS ss_store_sk",
        "xxhash64(id) AS ss_ticket_number",
    ).write.parquet(str(extract_dir / "store_sales.parquet"))
    return str(extract_dir)


@pytest.fixture(
    scope="module", params=["sample_extract", "awkward_extract", "large_extract"]
)
def sketched(request, spark):
    """Return an extract path and its store_sales data as a dict of column name to values."""
    extract = request.getfixturevalue(request.param)
    return extract, read_input(spark, extract, "store_sales").toArrow().to_pydict()


def test_distinct_counts_are_within_five_percent(spark, sketched):
    extract, columns = sketched
    days = columns["ss_sold_date_sk"]

    profile = profiling.approx_distinct_profile(spark, extract).collect()

    assert len(profile) == 3 * (len(set(days)) + 1)
    for scope, day, name, n_rows, estimate in profile:
        values = [
            value
            for value, row_day in zip(columns[name], days)
            if scope == "all" or row_day == day
        ]
        exact_count = len(set(values) - {None})
        assert n_rows == len(values)
        assert estimate == (
            pytest.approx(exact_count, rel=0.05, abs=2) if exact_count else 0
        )


def test_range_bounds_rank_error_is_within_half_a_percent(spark, sketched):
    extract, columns = sketched

    bounds = profiling.approx_range_bounds(spark, extract).collect()

    assert len(bounds) == 3 * 15
    for name, bound_no, n_values, bound in bounds:
        values = np.array([value for value in columns[name] if value is not None])
        assert n_values == len(values) and bound in values
        assert (
            np.mean(values < bound) - 0.005
            <= bound_no / 16
            <= np.mean(values <= bound) + 0.005
        )


def test_hot_keys_include_frequent_values_and_exclude_rare_values(spark, sketched):
    extract, columns = sketched

    estimated_counts = {
        (name, value): n_rows
        for name, value, n_rows in profiling.approx_hot_keys(spark, extract).collect()
    }

    column_names = ("ss_sold_date_sk", "ss_item_sk", "ss_customer_sk", "ss_store_sk")
    exact_counts = Counter(
        (name, value) for name in column_names for value in columns[name]
    )
    total_rows = len(columns["ss_item_sk"])
    assert {
        key for key, count in exact_counts.items() if count >= 0.02 * total_rows
    } <= estimated_counts.keys()
    assert all(
        exact_counts[key] >= 0.01 * total_rows
        and abs(estimate - exact_counts[key]) <= 0.005 * total_rows
        for key, estimate in estimated_counts.items()
    )


def test_sketches_handle_empty_table(spark):
    assert collect_multiset(
        estimate_distinct_counts(make_fact_df(spark), "day", ["id"])
    ) == {(True, None, "id", 0, 0): 1}
    assert (
        estimate_range_bounds(make_fact_df(spark, (1, None, "")), ["id"]).collect()
        == find_hot_keys(make_fact_df(spark), ["id"]).collect()
        == []
    )
