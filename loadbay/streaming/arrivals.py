"""Hourly control totals for detecting gaps and duplicate deliveries in a running stream."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loadbay.frames import create_local_dataframe
from loadbay.operators.keys import filter_by_keys
from loadbay.operators.layout import Layout
from loadbay.sinks import FileTable
from loadbay.storage import Storage, join_path, materialize, shared_scratch, unique_name
from loadbay.streaming.loads import start_foreach_batch

_TOTALS_SCHEMA = "hour_start timestamp_ntz, n_received bigint, n_changes bigint, last_batch int, amount decimal(38,2)"
_SEEN_CHANGES_SCHEMA = "change_id bigint, micro_batch bigint, day date"


@dataclass(frozen=True)
class ArrivalAudit:
    """Control totals per event-time hour, stored under ``location``.

    The other attributes name the stream's columns. Rows with the same ``change_id`` must be duplicates.

    Duplicates must be detected however late they arrive. A watermark cannot guarantee that, and the
    executors' state store could not retain IDs for long. Previously seen IDs are instead stored in a
    table partitioned by day, and each micro-batch reads only the partitions for the days it contains.
    """

    spark: SparkSession
    location: str
    change_id: str = "change_seq"
    event_time: str = "changed_at"
    delivery: str = "batch_no"
    amount: str = "ss_net_paid"

    def start(
        self, changes_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the audit query. Without a trigger ``interval``, process the available data and stop."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            replace(self, spark=batch_df.sparkSession).add_batch(batch_df, batch_id)

        return start_foreach_batch(changes_df, process_batch, self.location, interval)

    def totals(self) -> DataFrame:
        """Return the latest ``n_received``, ``n_changes``, ``last_batch`` and ``amount`` for each ``hour_start``.

        ``n_received`` counts all rows, while ``n_changes`` and ``amount`` exclude duplicates. Every micro-batch
        writes a new snapshot of this small table, so it can be read at any time.
        """
        batch_ids = sorted(
            map(int, Storage(self.spark).children(join_path(self.location, "totals"))),
            reverse=True,
        )
        return self._totals_after(
            next((batch_id for batch_id in batch_ids if self._version(batch_id)), -1)
        )

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add a micro-batch to the totals. Batch IDs must be sequential from 0; replaying the last batch is a no-op."""
        if self._version(batch_id):
            return
        seen_table = FileTable(
            self.spark,
            join_path(self.location, "seen"),
            StructType.fromDDL(_SEEN_CHANGES_SCHEMA),
            Layout(("day",)),
        )
        with shared_scratch(self.spark, "arrivals") as scratch_dir:
            changes_df = materialize(
                self._distinct_changes(batch_df, seen_table, batch_id),
                join_path(scratch_dir, "changes"),
            )
            new_ids_df = changes_df.filter("is_new").selectExpr(
                "change_id", f"{batch_id}L AS micro_batch", "day"
            )
            seen_table.append_once(
                new_ids_df,
                receipt=join_path(self.location, "receipts", f"{batch_id}.json"),
            )
            self._store_totals(changes_df, batch_id)

    def _distinct_changes(
        self, batch_df: DataFrame, seen_table: FileTable, batch_id: int
    ) -> DataFrame:
        """Deduplicate the batch by change ID, adding each change's row count and an ``is_new`` flag."""
        event_time = F.col(self.event_time)
        # Build from the wall-clock fields, because date_trunc would convert through the session time zone.
        hour_start = F.to_date(event_time).cast("timestamp_ntz") + F.make_dt_interval(
            hours=F.hour(event_time)
        )
        events_df = batch_df.withColumns(
            {
                "change_id": F.col(self.change_id),
                "day": F.to_date(event_time),
                "hour_start": hour_start,
            }
        )
        changes_df = events_df.groupBy("change_id").agg(
            F.count("*").alias("n_received"),
            F.max("day").alias("day"),
            F.max("hour_start").alias("hour_start"),
            F.max(self.delivery).alias("last_batch"),
            F.max(self.amount).alias("amount"),
        )
        if not seen_table.exists():
            return changes_df.withColumn("is_new", F.lit(True))
        seen_df = (
            filter_by_keys(seen_table.read(), events_df.select("day"))
            .filter(F.col("micro_batch") < batch_id)
            .drop("day")
        )
        # Semi-join to the batch's IDs first, or every small batch would shuffle all the IDs in its day partitions.
        duplicates_df = seen_df.join(
            events_df.select("change_id").distinct(), "change_id", "left_semi"
        )
        return changes_df.join(duplicates_df, "change_id", "left").withColumn(
            "is_new", F.col("micro_batch").isNull()
        )

    def _store_totals(self, changes_df: DataFrame, batch_id: int) -> None:
        increments_df = changes_df.selectExpr(
            "hour_start",
            "n_received",
            "bigint(is_new) AS n_changes",
            "last_batch",
            "IF(is_new, amount, NULL) AS amount",
        )
        totals_df = (
            self._totals_after(batch_id - 1)
            .unionByName(increments_df)
            .groupBy("hour_start")
            .agg(
                F.sum("n_received").alias("n_received"),
                F.sum("n_changes").alias("n_changes"),
                F.max("last_batch").cast("int").alias("last_batch"),
                F.sum("amount").cast("decimal(38,2)").alias("amount"),
            )
        )
        snapshot_name = unique_name("rows")
        totals_df.write.parquet(join_path(self._folder(batch_id), snapshot_name))
        Storage(self.spark).write_note(
            join_path(self._folder(batch_id), "complete.json"), {"rows": snapshot_name}
        )

    def _totals_after(self, batch_id: int) -> DataFrame:
        if batch_id < 0:
            return create_local_dataframe(self.spark, [], _TOTALS_SCHEMA)
        return self.spark.read.schema(_TOTALS_SCHEMA).parquet(self._version(batch_id))

    def _version(self, batch_id: int) -> str | None:
        """Return the path of a micro-batch's totals snapshot, or None if it has not been committed."""
        commit_marker = Storage(self.spark).read_note(
            join_path(self._folder(batch_id), "complete.json")
        )
        return (
            join_path(self._folder(batch_id), commit_marker["rows"])
            if commit_marker
            else None
        )

    def _folder(self, batch_id: int) -> str:
        return join_path(self.location, "totals", str(batch_id))
