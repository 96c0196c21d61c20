"""Exact ranks, running totals and quantile groups over a whole table, without a global window.

An unpartitioned window sorts all rows in one task. Instead, a small sample of the sort keys splits the
table into range buckets, called *slices*. Windows run per slice, and one summary row per slice gives the
global offsets. The sample affects only how balanced the slices are, never the result.

These functions scan their input several times, so it should be checkpointed. A sort key is a list
of columns, sorted ascending with nulls first, that together uniquely identify each row.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import add

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from comptoir.functions.quoting import collection_literal
from comptoir.operators.columns import with_columns_no_pushdown
from comptoir.session import num_shuffle_partitions

SLICE = "_slice"
MAX_SLICES = 1 << 16
MIN_SLICE_ROWS = 5_000
# Sampling produces uneven slices, so use enough of them that even a large one is cheap to process.
_SLICES_PER_TASK = 64


def with_slices(
    df: DataFrame, key: Sequence[Column | str], row_count: int | None = None
) -> DataFrame:
    """Add a ``SLICE`` range bucket id such that every row sorts before all rows of later slices.

    No shuffle is needed: each row is assigned by binary search over the sampled bounds. The bounds are
    embedded in the plan as literals, so the assignment is deterministic across passes and task retries.
    Pass ``row_count``, if known, to avoid counting ``df``.
    """
    [(_, key_type)] = df.select(F.struct(*key)).dtypes
    keyed = df.withColumns({"_key": F.struct(*key).cast(key_type), SLICE: F.lit(0)})
    target_slices = min(
        _SLICES_PER_TASK * num_shuffle_partitions(df.sparkSession), MAX_SLICES // 2
    )
    fraction = 1 / max(
        (df.count() if row_count is None else row_count) / target_slices, MIN_SLICE_ROWS
    )
    sample = (
        keyed.sample(fraction=fraction, seed=0).orderBy("_key").limit(MAX_SLICES - 1)
    )
    bounds = [row[0] for row in sample.select(F.to_json("_key")).collect()]

    # Each binary search step determines one bit of the slice id and needs only the midpoints at that depth.
    for bit in reversed(range(len(bounds).bit_length())):
        midpoints_json = "[" + ",".join(bounds[(1 << bit) - 1 :: 2 << bit]) + "]"
        midpoint = F.get(
            F.from_json(F.lit(midpoints_json), f"array<{key_type}>"), SLICE
        )
        keyed = keyed.withColumn(
            SLICE, 2 * F.col(SLICE) + F.when(midpoint <= F.col("_key"), 1).otherwise(0)
        )
    return with_columns_no_pushdown(keyed.drop("_key"), {SLICE: F.col(SLICE)})


def with_running_total(
    df: DataFrame, key: Sequence[Column | str], measure: str
) -> DataFrame:
    """Add a 1-based ``rank``, the inclusive ``running_total`` of ``measure``, and its ``grand_total``."""
    sliced = with_slices(df, key)
    amount = F.sum(F.coalesce(measure, F.lit(0)))
    summary = sliced.groupBy(SLICE).agg(
        F.count("*").alias("size"), amount.alias("amount")
    )
    total_type = summary.schema["amount"].dataType.simpleString()
    slice_stats = summary.collect()
    row_offsets = _prefix_sums({row[SLICE]: row.size for row in slice_stats})
    amount_offsets = _prefix_sums({row[SLICE]: row.amount for row in slice_stats})

    window = (
        Window.partitionBy(SLICE)
        .orderBy(*key)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sliced.select(
        *df.columns,
        (_lookup_by_slice(row_offsets, "bigint") + F.row_number().over(window)).alias(
            "rank"
        ),
        (_lookup_by_slice(amount_offsets, total_type) + amount.over(window)).alias(
            "running_total"
        ),
        F.lit(str(amount_offsets[-1])).cast(total_type).alias("grand_total"),
    )


def quantile_groups(
    df: DataFrame, values: Sequence[Column], tiebreak: Column, num_groups: int
) -> list[Column]:
    """Build an ``ntile(num_groups)`` equivalent over ``df`` for each value, ordered by it and ``tiebreak``.

    Both sort ascending with nulls last, and ``tiebreak`` must be unique. Only slices containing a group
    boundary are sorted, to find each group's first row. Rows are then assigned to groups by comparison
    with those bounds. The orderings are stacked into one DataFrame so they share the same passes.
    """
    row_count = df.count()
    base_size, remainder = divmod(row_count, num_groups)
    group_starts = [
        group * base_size + min(group, remainder)
        for group in range(1, min(num_groups, row_count))
    ]
    bounds = _rows_at_positions(
        df.select(
            F.posexplode(F.array(*values)).alias("ordering", "value"),
            tiebreak.alias("tiebreak"),
        ),
        ["ordering", F.isnull("value"), "value", F.isnull("tiebreak"), "tiebreak"],
        [
            ordering * row_count + start
            for ordering in range(len(values))
            for start in group_starts
        ],
        row_count * len(values),
    )

    def reaches_bound(bound: Row) -> Column:
        value = values[bound.ordering]
        when_tied = F.when(
            value.eqNullSafe(bound.value), _at_or_after(tiebreak, bound.tiebreak)
        )
        return when_tied.otherwise(_at_or_after(value, bound.value)).cast("bigint")

    return [
        reduce(
            add,
            (reaches_bound(bound) for bound in bounds if bound.ordering == ordering),
            F.lit(1).cast("bigint"),
        )
        for ordering in range(len(values))
    ]


def top(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows with a leading ``rank`` column, in one pass. Each task emits at most ``n`` rows."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(rank.alias("rank"), "*")


def _rows_at_positions(
    df: DataFrame, key: Sequence[Column | str], positions: list[int], row_count: int
) -> list[Row]:
    """Collect the rows at the given 0-based positions in the global sort order."""
    sliced = with_slices(df, key, row_count)
    offsets = _prefix_sums(dict(sliced.groupBy(SLICE).count().collect()))
    slice_ids = [bisect_right(offsets, position) - 1 for position in positions]
    position = (
        _lookup_by_slice(offsets, "bigint")
        + F.row_number().over(Window.partitionBy(SLICE).orderBy(*key))
        - 1
    )
    ranked = sliced.filter(F.col(SLICE).isin(slice_ids)).withColumn(
        "position", position
    )
    return ranked.filter(F.col("position").isin(positions)).collect()


def _prefix_sums(slice_totals: dict) -> list:
    """Return the exclusive prefix sum for each slice id, followed by the grand total."""
    num_slices = max(slice_totals, default=-1) + 1
    return list(
        accumulate(
            (slice_totals.get(slice_id, 0) for slice_id in range(num_slices)), initial=0
        )
    )


def _lookup_by_slice(values: list, data_type: str) -> Column:
    return collection_literal(values, f"array<{data_type}>")[F.col(SLICE)]


def _at_or_after(column: Column, bound: object) -> Column:
    return column.isNull() if bound is None else column.isNull() | (column >= bound)
