"""Low-cost approximate statistics for planning and validating loads.

Each estimate takes one scan and shuffles only bounded-size sketches, regardless of row count or skew.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadbay.errors import InvalidRequestError
from loadbay.frames import prepend_literal_columns, quoted, to_sql_literal

# Partial sketches are first merged into this many groups, so that no single task receives them all.
_MERGE_GROUPS = 256


def estimate_distinct_counts(
    df: DataFrame, group_by: str, columns: Sequence[str], precision_bits: int = 14
) -> DataFrame:
    """Estimate each column's distinct count, per value of ``group_by`` and for the whole table.

    The result has ``whole_table``, the ``group_by`` column, ``column_name``, the exact ``n_rows`` and the
    estimated ``n_distinct``. At 14 bits, HyperLogLog has a standard error of 0.8% and is nearly exact at low
    cardinality. The table-level estimate merges the group sketches to avoid a second scan.
    """
    quoted_columns = [quoted(column) for column in columns]
    sketch_exprs = [
        f"hll_sketch_agg({name}, {precision_bits}) AS _sketch_{i}"
        for i, name in enumerate(quoted_columns)
    ]
    merge_exprs = ["coalesce(sum(n_rows), 0) AS n_rows"]
    merge_exprs += [
        f"hll_union_agg(_sketch_{i}) AS _sketch_{i}" for i in range(len(quoted_columns))
    ]
    grouped = df.groupBy(
        quoted(group_by), F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS))
    )
    partial_sketches_df = grouped.agg(
        F.count("*").alias("n_rows"), *map(F.expr, sketch_exprs)
    )
    group_sketches_df = partial_sketches_df.groupBy(quoted(group_by)).agg(
        *map(F.expr, merge_exprs)
    )
    table_sketches_df = group_sketches_df.selectExpr(*merge_exprs)
    all_sketches_df = prepend_literal_columns(
        group_sketches_df, whole_table=False
    ).unionByName(
        prepend_literal_columns(table_sketches_df, whole_table=True),
        allowMissingColumns=True,
    )
    estimates_sql = _unpivot_sketches_sql(
        columns, "coalesce(hll_sketch_estimate({sketch}), 0)", "n_distinct"
    )
    return all_sketches_df.selectExpr(
        "whole_table", quoted(group_by), "n_rows", estimates_sql
    ).select("whole_table", quoted(group_by), "column_name", "n_rows", "n_distinct")


def estimate_range_bounds(
    df: DataFrame, columns: Sequence[str], n_ranges: int = 16, sketch_size: int = 4096
) -> DataFrame:
    """Estimate the quantile boundaries that split integer columns into ranges with roughly equal row counts.

    The result has ``column_name``, a 1-based ``bound_no``, the exact ``n_values`` and the ``bound``. A KLL
    sketch preserves 64-bit values exactly, and its rank error at the default size is at most about 0.1%.
    """
    if n_ranges < 2:
        raise InvalidRequestError("there must be at least two pieces")
    ranks_sql = ", ".join(
        f"{bound_no / n_ranges!r}D" for bound_no in range(1, n_ranges)
    )
    return (
        _build_partial_sketches(
            df, columns, f"kll_sketch_agg_bigint({{column}}, {sketch_size})"
        )
        .groupBy("column_name")
        .agg(F.expr(f"kll_merge_agg_bigint(sketch, {sketch_size}) AS sketch"))
        .withColumn("n_values", F.expr("kll_sketch_get_n_bigint(sketch)"))
        .filter("n_values > 0")
        .selectExpr(
            "*",
            f"posexplode(kll_sketch_get_quantile_bigint(sketch, array({ranks_sql}))) AS (position, bound)",
        )
        .selectExpr("column_name", "position + 1 AS bound_no", "n_values", "bound")
    )


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.02
) -> DataFrame:
    """Return high-frequency values, including null, as ``column_name``, ``key_value`` and ``n_rows``.

    Every value in at least ``min_share`` of the rows is returned, and none below half that threshold. The
    columns must have a common type. A frequent-items sketch with m counters miscounts or omits at most
    7 / m of its rows for any value, so it is sized to keep the error below a tenth of ``min_share``.
    """
    if not 0.001 <= min_share <= 1:
        raise InvalidRequestError("min_share must lie between 0.001 and 1")
    n_counters = math.ceil(70 / min_share)
    # Explode and sum the partial counts, because Spark's merge of these sketches fails in a task with no input.
    counts_df = (
        _build_partial_sketches(
            df, columns, f"approx_top_k({{column}}, {n_counters}, {n_counters})"
        )
        .selectExpr(
            "column_name", "n_rows", "posexplode_outer(sketch) AS (position, entry)"
        )
        .groupBy("column_name", F.col("entry.item").alias("key_value"))
        .agg(
            F.sum("entry.count").alias("n_rows"),
            F.expr("sum(IF(position > 0, 0, n_rows)) AS part_of_table"),
        )
    )
    total_rows = F.sum("part_of_table").over(Window.partitionBy("column_name"))
    return (
        counts_df.withColumn("share", F.col("n_rows") / total_rows)
        .filter(F.col("share") >= 0.75 * min_share)
        .select("column_name", "key_value", "n_rows")
    )


def _build_partial_sketches(
    df: DataFrame, columns: Sequence[str], sketch_template: str
) -> DataFrame:
    """Return ``column_name``, ``n_rows`` and ``sketch`` for each of a bounded number of input partition groups."""
    sketch_exprs = [
        sketch_template.format(column=quoted(column)) + f" AS _sketch_{i}"
        for i, column in enumerate(columns)
    ]
    return (
        df.groupBy(F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)))
        .agg(F.count("*").alias("n_rows"), *map(F.expr, sketch_exprs))
        .selectExpr("n_rows", _unpivot_sketches_sql(columns, "{sketch}", "sketch"))
    )


def _unpivot_sketches_sql(columns: Sequence[str], template: str, alias: str) -> str:
    """Build SQL that unpivots sketches into one row per ``column_name``, applying ``template`` to each sketch."""
    pairs = [
        f"{to_sql_literal(column)}, {template.format(sketch=f'_sketch_{i}')}"
        for i, column in enumerate(columns)
    ]
    return f"stack({len(columns)}, {', '.join(pairs)}) AS (column_name, {alias})"
