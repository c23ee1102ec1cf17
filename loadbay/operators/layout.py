"""Control how rows are partitioned across write tasks and sorted within them.

By default, every task writes a file to every date partition it has rows for. A layout instead colocates
each key's rows in one task, producing one file per key. A size limit handles skew: a peak day or the
null key may account for a third of a table, and is then split across as many tasks and files as needed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from loadbay.errors import InvalidRequestError
from loadbay.frames import quoted
from loadbay.functions.hashing import row_hash
from loadbay.jvm import estimate_input_bytes
from loadbay.operators.keys import join_on_keys

MIB = 1 << 20

# Bulk loads and compaction aim to minimize file count, so they keep a key in one task up to this size.
BULK_TASK_BYTES = 1024 * MIB
# Effectively unlimited task size: one file per key, or per unkeyed table, regardless of size.
NO_SPLIT_BYTES = 1 << 80
# Other writes target a few tasks per core, within these bounds, so a skewed key does not leave cores idle.
_TASKS_PER_CORE = 3
_MIN_BALANCED_BYTES = 16 * MIB
_MAX_BALANCED_BYTES = 512 * MIB
# Spark does not split smaller inputs, so a shuffle would not increase scan parallelism.
_MIN_SPLIT_BYTES = 4 * MIB
# Below this size, parsing compressed text takes no longer than starting a task.
_MIN_PARTITION_BYTES = 64 * 1024

# If no key needs splitting, keys are hashed into this many shuffle partitions, which AQE coalesces by size.
_SHUFFLE_SLOTS = 1024
# The largest keys get dedicated tasks. This bounds the assignment table that is collected and broadcast.
_MAX_PLACED_KEYS = 20_000
# Above this count, tasks grow in size instead of number. At 100 TB, default-sized splits would produce
# nearly a billion tiny shuffle blocks.
_MAX_TASKS = 100_000
_MAX_SPLITS_SETTING = "spark.sql.files.maxPartitionNum"

_TEXT_TYPES = (StringType, BinaryType)
_NESTED_TYPES = (ArrayType, MapType, StructType)


@dataclass(frozen=True)
class Layout:
    """Partitioning, clustering and file sizing options for writing a table.

    Attributes:
        partition_by: Partition columns, with one directory per value.
        cluster_by: Columns whose equal values are colocated in a file, without creating directories.
            Each file is sorted by them in ascending order.
        sort_by: Additional sort columns within each file.
        task_bytes: Approximate maximum bytes per write task. Defaults to :func:`balanced_task_bytes`.
        max_file_rows: Hard limit on rows per file. Overrides ``task_bytes`` for keyed tables.
        gather: If false, keep the existing partitioning, for a plain copy without a shuffle.
        key_counts: Precomputed row counts (``_n_rows``) per key, valid for a single write.
            When they are enough to determine key sizes, the sizing scan is skipped.
    """

    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    task_bytes: int | None = None
    max_file_rows: int | None = None
    gather: bool = True
    key_counts: DataFrame | None = None

    def __post_init__(self) -> None:
        if any(
            limit is not None and limit < 1
            for limit in (self.task_bytes, self.max_file_rows)
        ):
            raise InvalidRequestError("task_bytes and max_file_rows must be positive")

    @property
    def keys(self) -> tuple[str, ...]:
        return self.partition_by + self.cluster_by

    def task_limit(self, rows: DataFrame) -> int:
        """Return the maximum bytes per write task for this input."""
        return self.task_bytes or balanced_task_bytes(
            rows.sparkSession, estimate_input_bytes(rows)
        )

    def settings(self, rows: DataFrame) -> dict[str, str]:
        """Return the session settings to apply while writing the output of :meth:`arrange`."""
        if not (self.gather and self.keys):
            return {}
        return {
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.coalescePartitions.enabled": "true",
            # AQE would split an entire shuffle partition, including small keys that share it with a skewed key.
            "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(
                min(self.task_limit(rows), BULK_TASK_BYTES)
            ),
            # Opening a file has a fixed cost, so even small keys are distributed across all cores.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            _MAX_SPLITS_SETTING: rows.sparkSession.conf.get(
                _MAX_SPLITS_SETTING, str(_MAX_TASKS)
            ),
        }

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Repartition and sort the rows for writing."""
        return self.sort(self.distribute(rows))

    def distribute(self, rows: DataFrame) -> DataFrame:
        """Partition the rows into write tasks, shuffling them at most once.

        An input larger than one task may contain skewed keys, so it is first scanned to measure each key's size.
        """
        if not self.gather:
            return rows
        if not self.keys:
            return coalesce_small_partitions(rows, self.task_limit(rows))
        if self.max_file_rows is not None:
            # The writer's per-file row limit splits any partition that ends up slightly too large.
            return repartition_by_key_weight(
                rows, self.keys, F.lit(1), self.max_file_rows, self.key_counts
            )
        if estimate_input_bytes(rows) > (max_task_bytes := self.task_limit(rows)):
            is_variable_width = any(
                isinstance(field.dataType, _TEXT_TYPES + _NESTED_TYPES)
                for field in rows.schema
            )
            return repartition_by_key_weight(
                rows,
                self.keys,
                _estimate_row_bytes(rows.schema),
                max_task_bytes,
                None if is_variable_width else self.key_counts,
            )
        return rows.hint(
            "rebalance", _SHUFFLE_SLOTS, *[F.col(quoted(key)) for key in self.keys]
        )

    def sort(self, rows: DataFrame) -> DataFrame:
        """Sort within partitions in ascending order, nulls first.

        This lets each task write one directory at a time with a single open file.
        """
        sort_columns = self.keys + self.sort_by
        return (
            rows.sortWithinPartitions(*map(quoted, sort_columns))
            if sort_columns
            else rows
        )


PASSTHROUGH_LAYOUT = Layout(gather=False)


def balanced_task_bytes(spark: SparkSession, n_bytes: int) -> int:
    """Return a task size that uses all cores for an input of ``n_bytes`` while avoiding tiny or oversized files."""
    bytes_per_task = n_bytes // (
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return min(max(bytes_per_task, _MIN_BALANCED_BYTES), _MAX_BALANCED_BYTES)


def coalesce_small_partitions(rows: DataFrame, task_bytes: int) -> DataFrame:
    """Coalesce to one write task per ``task_bytes`` of input, so a small table becomes a single file.

    ``coalesce`` also reduces scan parallelism. When that would leave cores idle, ``repartition`` is used
    instead, so the input is parsed in parallel and then shuffled to the few write tasks.
    """
    n_bytes = estimate_input_bytes(rows)
    n_write_tasks = min(max(math.ceil(n_bytes / task_bytes), 1), _MAX_TASKS)
    n_scan_tasks = min(
        math.ceil(n_bytes / _MIN_SPLIT_BYTES),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        rows.repartition(n_write_tasks)
        if n_write_tasks < n_scan_tasks
        else rows.coalesce(n_write_tasks)
    )


def repartition_across_cores(text_df: DataFrame) -> DataFrame:
    """Repartition compressed text before parsing if Spark would otherwise use too few tasks.

    Spark splits input by its size on disk, and one compressed megabyte can take seconds to parse. An input
    already large enough to use half of the cores is returned unchanged, without a shuffle.
    """
    n_bytes = estimate_input_bytes(text_df)
    n_cores = text_df.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(n_bytes // _MIN_PARTITION_BYTES, n_cores)
    return (
        text_df.repartition(n_tasks)
        if n_tasks > 2 * math.ceil(n_bytes / _MIN_SPLIT_BYTES)
        else text_df
    )


def repartition_by_key_weight(
    rows: DataFrame,
    keys: tuple[str, ...],
    weight: Column,
    max_weight: int,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Split each key evenly across the fewest tasks that keep its total ``weight`` per task within ``max_weight``.

    Weights are computed per key by scanning the required columns, so small keys are never split. Skewed keys
    are salted with a hash of the row and its input partition ID. This also spreads heavily duplicated rows,
    and is deterministic, so a task retried after executor loss sends every row to the same partition.
    If all rows have the same weight, pass ``key_counts`` (``_n_rows`` per key) to skip the scan.
    """
    columns = [quoted(key) for key in keys]
    if key_counts is None:
        weighted_df = rows.select(*columns, weight.alias("_weight"))
        key_weights = weighted_df.groupBy(*columns).agg(
            F.sum("_weight").alias("_weight")
        )
    else:
        weighted_df = key_weights = key_counts.select(
            *columns, (weight * F.col("_n_rows")).alias("_weight")
        )
    top_keys = (
        key_weights.orderBy(F.desc("_weight"), *columns)
        .limit(_MAX_PLACED_KEYS)
        .toArrow()
    )
    top_weights = top_keys["_weight"].to_pylist()
    total_weight = (
        sum(top_weights)
        if len(top_keys) < _MAX_PLACED_KEYS
        else weighted_df.agg(F.sum("_weight")).first()[0]
    )
    max_weight = max(max_weight, math.ceil(total_weight / _MAX_TASKS))

    tasks_per_key = [
        max(math.ceil(key_weight / max_weight), 1) for key_weight in top_weights
    ]
    *first_task_ids, n_dedicated_tasks = accumulate(tasks_per_key, initial=0)
    n_shared_tasks = max(math.ceil((total_weight - sum(top_weights)) / max_weight), 1)
    assignments = top_keys.drop_columns("_weight").append_column(
        "_slices", pa.array(tasks_per_key, pa.int64())
    )
    assignments = assignments.append_column(
        "_first_task", pa.array(first_task_ids, pa.int64())
    )
    assignments_schema = (
        StructType(key_weights.schema.fields[:-1])
        .add("_slices", "long")
        .add("_first_task", "long")
    )
    assignments_df = F.broadcast(
        rows.sparkSession.createDataFrame(assignments, assignments_schema)
    )

    dedicated_task_id = F.col("_first_task") + F.pmod(
        F.xxhash64(row_hash(rows.schema), "_reader"), "_slices"
    )
    shared_task_id = n_dedicated_tasks + F.pmod(
        F.xxhash64(*columns), F.lit(n_shared_tasks)
    )
    return (
        join_on_keys(
            rows.withColumn("_reader", F.spark_partition_id()),
            assignments_df,
            keys,
            "left",
        )
        .select(
            *map(quoted, rows.columns),
            F.coalesce(dedicated_task_id, shared_task_id).cast("int").alias("_task"),
        )
        .repartitionById(n_dedicated_tasks + n_shared_tasks, "_task")
        .drop("_task")
    )


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate uncompressed row size as 4 bytes per column plus the length of string, binary and nested values."""
    size = F.lit(4 * len(schema)).cast("long")
    for field in schema:
        if isinstance(field.dataType, _TEXT_TYPES):
            size += F.coalesce(F.octet_length(quoted(field.name)), F.lit(0))
        elif isinstance(field.dataType, _NESTED_TYPES):
            size += F.coalesce(F.octet_length(F.to_json(quoted(field.name))), F.lit(0))
    return size
