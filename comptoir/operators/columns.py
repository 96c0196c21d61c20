"""Helpers to avoid re-evaluating expensive column expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown so later filters reuse the values.

    Spark pushes a filter below a projection by inlining a column's full expression at every reference.
    It does not push one below a generator, so the values are emitted by a single-row generator.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select(
        *(name for name in df.columns if name not in columns), F.inline(F.array(values))
    )
