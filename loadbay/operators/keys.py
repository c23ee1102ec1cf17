"""Filter and join large tables by key while minimizing the data scanned and shuffled.

All key comparisons are null-safe, because a null date key identifies a valid partition.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import batched
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, TimestampNTZType

from loadbay.frames import quoted, union_all

# Maximum number of keys in a literal filter. Longer lists use a join.
MAX_LITERAL_KEYS = 5_000
# A literal filter uses a set lookup for the last column, but one OR branch per combination of the other columns.
_MAX_BRANCHES = 100
# Maximum row count for broadcasting a narrow lookup table.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(
    lookup_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Eagerly evaluate a narrow lookup table and mark it for broadcast if it has at most ``max_rows`` rows.

    Larger tables are returned unchanged. Spark cannot estimate the size of an aggregate in advance, and would
    shuffle the large side of the join before finding out.
    """
    head = lookup_df.limit(max_rows + 1).toArrow()
    return (
        F.broadcast(lookup_df.sparkSession.createDataFrame(head, lookup_df.schema))
        if len(head) <= max_rows
        else lookup_df
    )


def join_on_keys(
    left: DataFrame, right: DataFrame, key_columns: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join on columns of the same name, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in key_columns}
    join_condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(join_condition), how
    ).drop(*right_aliases.values())


def filter_to_key_range(
    df: DataFrame, incoming_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to the min/max range of ``incoming_df`` on each integer key column.

    Ticket and order numbers increase over time, so file statistics let the scan skip most historical data.
    """
    integer_columns = [
        quoted(name)
        for name in key_columns
        if isinstance(df.schema[name].dataType, IntegralType)
    ]
    if not integer_columns:
        return df
    ranges = incoming_df.selectExpr(
        *[
            f"(min({name}), max({name}), bool_or({name} IS NULL))"
            for name in integer_columns
        ]
    ).first()
    for name, (min_value, max_value, has_null) in zip(
        integer_columns, ranges, strict=True
    ):
        in_range = F.col(name).between(min_value, max_value)
        df = df.filter(in_range | F.col(name).isNull() if has_null else in_range)
    return df


def find_common_keys(
    df: DataFrame, incoming_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the distinct keys of a large table that also appear in ``incoming_df``.

    If Spark can broadcast ``incoming_df``, it pushes the join below the aggregate and the table is not
    shuffled. Otherwise both sides are deduplicated before the shuffle, which avoids hot keys.
    """
    columns = [quoted(name) for name in key_columns]
    existing_keys = (
        filter_to_key_range(df, incoming_df, key_columns).select(*columns).distinct()
    )
    return join_on_keys(
        existing_keys, incoming_df.select(*columns).distinct(), key_columns, "left_semi"
    )


def has_key_in(fields: Sequence[StructField], keys: Iterable[Sequence]) -> Column:
    """Build a predicate that tests whether ``fields`` match one of ``keys``.

    The predicate never evaluates to null, and supports partition pruning and file skipping.
    """
    if not fields:
        return F.lit(bool(list(keys)))
    values_by_prefix = defaultdict(list)
    for *prefix, last in keys:
        values_by_prefix[tuple(prefix)].append(last)
    branches = [
        reduce(and_, map(_has_value_in, fields, [*zip(prefix), values]))
        for prefix, values in values_by_prefix.items()
    ]
    return _any_of(branches)


def _has_value_in(field: StructField, values: Sequence) -> Column:
    column, non_null_values = F.col(quoted(field.name)), [
        value for value in values if value is not None
    ]
    if isinstance(field.dataType, TimestampNTZType):
        # Spark would interpret a Python datetime as an instant in the local time zone.
        non_null_values = [
            F.lit(value.isoformat()).cast(field.dataType) for value in non_null_values
        ]
    return (
        column.isNull() | column.isin(non_null_values)
        if None in values
        else column.isNotNull() & column.isin(non_null_values)
    )


def _any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR as a balanced tree. A chain of thousands would overflow the optimizer's stack."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else F.lit(False)
    return _any_of(conditions[: len(conditions) // 2]) | _any_of(
        conditions[len(conditions) // 2 :]
    )


def collect_distinct_keys(
    keys_df: DataFrame, max_keys: int = MAX_LITERAL_KEYS
) -> list[Row] | None:
    """Collect the distinct rows of ``keys_df``, or return None if there are too many for a literal filter."""
    distinct_keys = keys_df.distinct().limit(max_keys + 1).collect()
    return (
        distinct_keys
        if len(distinct_keys) <= max_keys
        and len({key[:-1] for key in distinct_keys}) <= _MAX_BRANCHES
        else None
    )


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, max_literal_keys: int = MAX_LITERAL_KEYS
) -> DataFrame:
    """Return the rows that match a row of ``keys_df`` on all of its columns, using null-safe equality.

    A small key set becomes a literal filter, which enables partition pruning and file skipping.
    """
    literal_keys = collect_distinct_keys(keys_df, max_literal_keys)
    if literal_keys is None:
        return join_on_keys(
            df, broadcast_if_small(keys_df.distinct()), keys_df.columns, "left_semi"
        )
    return df.filter(has_key_in(keys_df.schema.fields, literal_keys))


def filter_by_keys_in_batches(
    df: DataFrame, keys_df: DataFrame, batch_size: int = MAX_LITERAL_KEYS
) -> DataFrame:
    """Filter like :func:`filter_by_keys` on keys that identify files, opening only those files at any key count.

    Each batch is a separate scan with its own literal filter. Collecting the keys is safe because there are
    fewer of them than the files Spark already lists.
    """
    batches = list(batched(keys_df.distinct().collect(), batch_size)) or [()]
    return union_all(
        df.filter(has_key_in(keys_df.schema.fields, batch)) for batch in batches
    )


def exclude_keys(
    df: DataFrame, keys_df: DataFrame, max_literal_keys: int = MAX_LITERAL_KEYS
) -> DataFrame:
    """Return the rows with no match in ``keys_df``, the complement of :func:`filter_by_keys`."""
    literal_keys = collect_distinct_keys(keys_df, max_literal_keys)
    if literal_keys is None:
        return join_on_keys(
            df, broadcast_if_small(keys_df.distinct()), keys_df.columns, "left_anti"
        )
    return df.filter(~has_key_in(keys_df.schema.fields, literal_keys))
