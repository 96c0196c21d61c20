"""Exact quantiles of a low-cardinality column, such as a number of days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comptoir.functions.money import ratio


def distribution_stats(
    df: DataFrame, group_cols: Sequence[str], column: str, **quantiles: float
) -> DataFrame:
    """Compute the row count (``rows``), non-null count (``known``), ``mean`` and named quantiles per group.

    Quantile ``q`` is the value at position ``q * (known - 1)``, linearly interpolated. Rows are aggregated
    map-side into a histogram, so each group needs only one row per distinct value regardless of its size.
    """
    value = F.col(column)
    window = Window.partitionBy(*group_cols)
    histogram = (
        df.groupBy(*group_cols, column)
        .agg(F.count("*").alias("rows"), F.count(column).alias("known"))
        .withColumns(
            {
                "through": F.sum("known").over(window.orderBy(column)),
                "size": F.sum("known").over(window),
            }
        )
    )

    def value_at(position: Column) -> Column:
        return F.min(F.when(F.col("through") > position, value))

    def interpolate_quantile(q: float) -> Column:
        position = (F.col("size") - 1) * q
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return histogram.groupBy(*group_cols).agg(
        F.sum("rows").alias("rows"),
        F.sum("known").alias("known"),
        ratio(F.sum(value * F.col("known")), F.sum("known")).alias("mean"),
        *(interpolate_quantile(q).alias(name) for name, q in quantiles.items()),
    )
