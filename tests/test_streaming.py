"""Test that streaming loads produce the same table regardless of batching, arrival order or restarts."""

import os
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from loadbay import FileTable
from loadbay.frames import create_local_dataframe
from loadbay.storage import Storage
from loadbay.streaming import (
    ArrivalAudit,
    append_stream,
    await_streams,
    stream_delimited,
    stream_parquet,
    upsert_stream,
)
from tests.support import (
    DAY_LAYOUT,
    SALE_TABLE,
    SHOP_ROWS,
    collect_multiset,
    simulate_crash_at,
    write_lines,
)

CHANGE_SCHEMA = "change_seq bigint, batch_no int, changed_at timestamp_ntz, day bigint, id int, paid decimal(7,2)"
NINE = datetime(1998, 2, 3, 9)
TEN = datetime(1998, 2, 4, 10)
ORIGINAL_SALE = (1, 1, NINE.replace(minute=5), 1, 7, Decimal("1.00"))
UPDATED_SALE = (2, 2, NINE.replace(minute=59), None, 7, Decimal("2.00"))
OTHER_SALE = (3, 3, TEN, 1, 8, None)
MICRO_BATCH_SCENARIOS = {
    "in order": [
        [ORIGINAL_SALE, ORIGINAL_SALE],
        [UPDATED_SALE],
        [OTHER_SALE, UPDATED_SALE],
    ],
    "newest first": [
        [OTHER_SALE, UPDATED_SALE],
        [ORIGINAL_SALE],
        [UPDATED_SALE, ORIGINAL_SALE],
    ],
}


def _append_sales(spark, shop_load, tmp_path):
    table = FileTable.under(spark, shop_load.output_prefix, SALE_TABLE)
    stream_df = stream_delimited(
        spark, f"{shop_load.input_prefix}/sale", SALE_TABLE.schema, files_per_batch=1
    )
    await_streams([append_stream(stream_df, table, str(tmp_path / "progress"))])
    return collect_multiset(table.read())


@pytest.mark.parametrize("step", ["write_note", "move"])
def test_append_stream_writes_exactly_once_after_mid_batch_failure(
    spark, shop_load, tmp_path, step
):
    simulate_crash_at(
        Storage,
        step,
        lambda: _append_sales(spark, shop_load, tmp_path),
        1,
        raised=StreamingQueryException,
    )

    assert _append_sales(spark, shop_load, tmp_path) == SHOP_ROWS["sale"]


def test_stream_loads_file_with_old_modification_time(spark, shop_load, tmp_path):
    _append_sales(spark, shop_load, tmp_path)
    write_lines(tmp_path / "raw/sale/backlog.dat", "0|0||")
    os.utime(tmp_path / "raw/sale/backlog.dat", (1e9, 1e9))

    assert _append_sales(spark, shop_load, tmp_path) - SHOP_ROWS["sale"] == {
        (0, 0, None): 1
    }


def _write_batch_and_read_stream(spark, tmp_path, batch):
    """Append a batch to the landing directory and return a streaming DataFrame over that directory."""
    batch_df = create_local_dataframe(spark, batch, CHANGE_SCHEMA)
    batch_df.write.mode("append").parquet(str(tmp_path / "landing"))
    return stream_parquet(spark, str(tmp_path / "landing"), batch_df.schema)


@pytest.mark.parametrize("order", MICRO_BATCH_SCENARIOS)
def test_upsert_stream_keeps_latest_version_regardless_of_arrival_order(
    spark, tmp_path, order
):
    for batch in MICRO_BATCH_SCENARIOS[order]:
        changes_df = _write_batch_and_read_stream(spark, tmp_path, batch)
        table = FileTable(
            spark, str(tmp_path / "current"), changes_df.schema, DAY_LAYOUT
        )
        upsert_stream(
            changes_df, table, ["id"], "change_seq", str(tmp_path / "progress")
        ).awaitTermination()

    assert collect_multiset(table.read()) == {UPDATED_SALE: 1, OTHER_SALE: 1}


@pytest.mark.parametrize("order", MICRO_BATCH_SCENARIOS)
def test_arrival_audit_is_idempotent_on_batch_replay(spark, tmp_path, order):
    audit = ArrivalAudit(spark, str(tmp_path / "audit"), amount="paid")
    assert audit.totals().collect() == []

    def crash_and_restart_audit(changes_df):
        def run_audit():
            audit.start(changes_df).awaitTermination()

        simulate_crash_at(
            ArrivalAudit, "_store_totals", run_audit, raised=StreamingQueryException
        )
        run_audit()

    for batch in MICRO_BATCH_SCENARIOS[order]:
        crash_and_restart_audit(_write_batch_and_read_stream(spark, tmp_path, batch))

    assert collect_multiset(audit.totals()) == {
        (NINE, 4, 2, 2, Decimal("3.00")): 1,
        (TEN, 1, 1, 3, None): 1,
    }
