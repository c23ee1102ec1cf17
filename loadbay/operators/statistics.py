"""Exact statistics computed without collecting all values of a column or group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField

from loadbay.errors import InvalidRequestError
from loadbay.frames import create_local_dataframe, quoted
from loadbay.operators.keys import join_on_keys
from loadbay.operators.totals import is_exact_number, get_total_type

_LONG_DIGITS = 18
# Medians use a log-scale histogram whose buckets each span about 0.1% of their values' magnitude.
_BUCKETS_PER_DOUBLING = 512


def compute_exact_column_statistics(df: DataFrame) -> DataFrame:
    """Compute exact row, null and distinct counts, minimum, maximum and sum for each integer or decimal column.

    A single scan counts the occurrences of each value per column, with decimals represented as unscaled
    integers. All statistics are derived from those counts, which are distributed evenly across the cluster
    regardless of skew.
    """
    fields = [field for field in df.schema if is_exact_number(field)]
    if not fields:
        raise InvalidRequestError("the table has no integer or decimal column")
    total_type = get_total_type(df.schema)

    value_counts_df = (
        df.selectExpr(
            *[
                f"{_unscaled_value_sql(field)} AS `{index}`"
                for index, field in enumerate(fields)
            ]
        )
        .selectExpr("posexplode(array(*)) AS (number, units)")
        .groupBy("number", "units")
        .agg(F.count("*").alias("n"))
    )
    # Add a zero count per column so that an empty table still produces a row for each column.
    zero_counts_df = create_local_dataframe(
        df.sparkSession,
        [(index, 0) for index in range(len(fields))],
        "number int, n bigint",
    )
    scale_factor = F.array(
        *[F.expr(f"CAST(1E-{_get_scale(field)}BD AS {total_type})") for field in fields]
    )[F.col("number")]
    return (
        value_counts_df.unionByName(zero_counts_df, allowMissingColumns=True)
        .groupBy("number")
        .agg(
            F.sum("n").alias("n_rows"),
            F.expr("sum(IF(units IS NULL, n, 0))").alias("n_nulls"),
            F.count("units").alias("n_distinct"),
            F.min("units").alias("min_value"),
            F.max("units").alias("max_value"),
            F.expr("sum(CAST(units AS decimal(38,0)) * n)").alias("total"),
        )
        .select(
            F.lit([field.name for field in fields])[F.col("number")].alias(
                "column_name"
            ),
            "n_rows",
            "n_nulls",
            "n_distinct",
            *[
                (F.col(name) * scale_factor).cast(total_type).alias(name)
                for name in ("min_value", "max_value", "total")
            ],
        )
    )


def _get_scale(field: StructField) -> int:
    return field.dataType.scale if isinstance(field.dataType, DecimalType) else 0


def _unscaled_value_sql(field: StructField) -> str:
    if not isinstance(field.dataType, DecimalType):
        return f"CAST({quoted(field.name)} AS bigint)"
    unscaled_type = (
        "bigint" if field.dataType.precision <= _LONG_DIGITS else "decimal(38,0)"
    )
    return f"CAST({quoted(field.name)} * {10 ** _get_scale(field)} AS {unscaled_type})"


def exact_median(
    df: DataFrame, group_by: Sequence[str], value_column: str
) -> DataFrame:
    """Compute the non-null count ``n`` and the exact ``median`` per group. Values must be finite.

    Spark's built-in median buffers a group's values in the memory of one task. This function first uses a
    histogram to locate each group's narrow median bucket, then ranks only that bucket's distinct values.
    """
    value = F.col("_value")
    magnitude = F.floor(F.log2(F.abs(value)) * _BUCKETS_PER_DOUBLING)
    bucket = F.struct(
        F.signum(value).alias("sign"), (F.signum(value) * magnitude).alias("magnitude")
    )
    value_counts_df = (
        df.select(*group_by, F.col(value_column).cast("double").alias("_value"))
        .filter(value.isNotNull())
        .groupBy(*group_by, "_value")
        .agg(F.count("*").alias("_count"))
        .withColumn("_bucket", bucket)
    )

    # A bucket or value covers the ranks from `_before` (exclusive) to `_before + _count` (inclusive).
    contains_median_rank = F.expr(
        "_before < n div 2 + 1 AND _before + _count >= (n + 1) div 2"
    )
    group_window = Window.partitionBy(*group_by)
    median_buckets_df = (
        value_counts_df.groupBy(*group_by, "_bucket")
        .agg(F.sum("_count").alias("_count"))
        .withColumn("n", F.sum("_count").over(group_window))
        .withColumn(
            "_before",
            F.sum("_count").over(group_window.orderBy("_bucket")) - F.col("_count"),
        )
        .filter(contains_median_rank)
        .drop("_count")
    )
    cumulative_window = Window.partitionBy(*group_by, "_bucket").orderBy("_value")
    return (
        join_on_keys(value_counts_df, median_buckets_df, [*group_by, "_bucket"])
        .withColumn(
            "_before",
            F.col("_before")
            + F.sum("_count").over(cumulative_window)
            - F.col("_count"),
        )
        .filter(contains_median_rank)
        .groupBy(*group_by, "n")
        .agg(F.avg("_value").alias("median"))
    )
