"""Test the helpers that keep jobs safe at scale: bounded broadcasts and filters, shared storage, scoped settings."""

import os
import threading
from unittest.mock import Mock

import pytest

from loadbay import InvalidRequestError
from loadbay.operators.keys import broadcast_if_small, exclude_keys, filter_by_keys
from loadbay.session import (
    JOB_DESCRIPTION_KEY,
    described_jobs,
    run_concurrently,
    scoped_settings,
)
from loadbay.storage import SHARED_FOLDER_SETTING, Storage, shared_root
from tests.support import SimulatedCrash, collect_multiset, executed_plan, make_fact_df

SETTING = "spark.sql.files.minPartitionNum"


@pytest.mark.parametrize("max_literal_keys", [100, 1], ids=["filter", "join"])
def test_key_filter_and_exclusion_are_complementary_and_null_safe(
    spark, max_literal_keys
):
    matched_rows = [(1, 1, "a"), (None, 2, None), (1, 3, None)]
    unmatched_rows = [(None, 4, "a"), (2, 5, None), (1, 6, "b")]
    df = make_fact_df(spark, *matched_rows, *unmatched_rows)
    keys_df = make_fact_df(spark, *matched_rows, *matched_rows).select("day", "note")

    assert collect_multiset(
        filter_by_keys(df, keys_df, max_literal_keys)
    ) == dict.fromkeys(matched_rows, 1)
    assert collect_multiset(
        exclude_keys(df, keys_df, max_literal_keys)
    ) == dict.fromkeys(unmatched_rows, 1)


def test_filter_by_keys_uses_broadcast_join_for_many_composite_keys(spark):
    df = spark.range(3000).selectExpr("id", "-id AS other")

    filtered_df = filter_by_keys(df, df.filter("id < 2000"))

    assert filtered_df.count() == 2000
    assert "BroadcastHashJoin" in executed_plan(filtered_df)


@pytest.mark.parametrize(("n_rows", "broadcast"), [(10, True), (11, False)])
def test_broadcast_if_small_respects_max_rows(spark, n_rows, broadcast):
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = spark.range(100).join(
            broadcast_if_small(spark.range(n_rows), max_rows=10), "id"
        )

        assert ("BroadcastHashJoin" in executed_plan(joined_df), joined_df.count()) == (
            broadcast,
            n_rows,
        )


def test_shared_root_must_be_configured_on_cluster():
    context = Mock(master="yarn", getCheckpointDir=lambda: None)

    assert (
        shared_root(
            Mock(conf={SHARED_FOLDER_SETTING: "hdfs:///shared"}, sparkContext=context)
        )
        == "hdfs:///shared"
    )
    with pytest.raises(InvalidRequestError, match=SHARED_FOLDER_SETTING):
        shared_root(Mock(conf={}, sparkContext=context))


def test_scratch_folder_is_removed_only_on_success(spark, tmp_path):
    with Storage(spark).scratch_folder(str(tmp_path), "done"):
        pass
    with pytest.raises(SimulatedCrash), Storage(spark).scratch_folder(
        str(tmp_path), "failed"
    ) as failed_scratch_dir:
        raise SimulatedCrash

    assert os.listdir(tmp_path) == [os.path.basename(failed_scratch_dir)]


def test_read_note_returns_none_for_truncated_json(spark, tmp_path):
    (tmp_path / "note.json").write_text('{"made up and cut": ')

    assert Storage(spark).read_note(str(tmp_path / "note.json")) is None


def test_scoped_settings_are_restored_when_scopes_exit_out_of_order(spark):
    first_scope = scoped_settings(spark, {SETTING: "3"})
    second_scope = scoped_settings(spark, {SETTING: "5"})
    first_scope.__enter__()
    second_scope.__enter__()

    first_scope.__exit__(None, None, None)
    assert spark.conf.get(SETTING) == "5"
    second_scope.__exit__(None, None, None)
    assert spark.conf.get(SETTING, None) is None


def test_job_description_is_restored_on_exit(spark):
    with described_jobs(spark, "outer"):
        with pytest.raises(SimulatedCrash), described_jobs(spark, "inner"):
            raise SimulatedCrash
        assert spark.sparkContext.getLocalProperty(JOB_DESCRIPTION_KEY) == "outer"
    assert spark.sparkContext.getLocalProperty(JOB_DESCRIPTION_KEY) is None


def test_concurrent_jobs_overlap_and_return_in_order(spark):
    barrier = threading.Barrier(3, timeout=30)

    def job(number):
        barrier.wait()
        return -number

    assert run_concurrently(spark, job, [1, 2, 3]) == [-1, -2, -3]


def test_no_job_starts_after_failure(spark):
    job = Mock(side_effect=SimulatedCrash)

    with pytest.raises(SimulatedCrash):
        run_concurrently(spark, job, range(10), concurrency=2)

    assert job.call_count <= 2
