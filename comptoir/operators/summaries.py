"""Helpers for aggregated tables: totals, shares, date spines and column profiles."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.money import ratio
from comptoir.functions.quoting import collection_literal
from comptoir.session import checkpoint


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def small_table(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows of strings and numbers without starting a Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.inline(collection_literal(rows, f"array<struct<{schema}>>"))
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return small_table(spark, [], schema).limit(0)


def add_increments(totals: DataFrame, increments: DataFrame, *keys: str) -> DataFrame:
    """Add ``increments`` to ``totals`` by key, summing every non-key column of ``increments``."""
    sums = (
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in increments.dtypes
        if name not in keys
    )
    return union_all([totals, increments]).groupBy(*keys).agg(*sums)


def scalar_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate of ``df`` as a scalar subquery. This rescans ``df``, so checkpoint it first."""
    return df.agg(aggregate).scalar()


def with_shares(df: DataFrame, **shares: str) -> DataFrame:
    """For each ``name=source`` pair, add the source column's share of its total, or null if the total is 0."""
    df = checkpoint(df)
    return df.withColumns(
        {
            name: ratio(source, scalar_aggregate(df, F.sum(source)))
            for name, source in shares.items()
        }
    )


def date_spine(df: DataFrame) -> DataFrame:
    """Return every date from the earliest to the latest ``jour``."""
    return df.agg(F.sequence(F.min("jour"), F.max("jour")).alias("days")).select(
        F.explode("days").alias("jour")
    )


def month_spine(df: DataFrame) -> DataFrame:
    """Return the first day of every month from the earliest to the latest ``month``."""
    days = date_spine(df.select(F.col("month").alias("jour")))
    return days.filter(F.dayofmonth("jour") == 1).toDF("month")


def fill_missing_months(
    monthly: DataFrame, lag: int = 1, **lag_columns: str
) -> DataFrame:
    """Add zero-filled rows for the missing months of a table with one row per ``month``.

    Each ``name=source`` pair in ``lag_columns`` adds the source column's value from ``lag`` months
    earlier, or null if that month is before the start of the series.
    """
    monthly = checkpoint(monthly)
    fill_exprs = {
        name: F.coalesce(name, F.lit(0)).cast(dtype)
        for name, dtype in monthly.dtypes
        if name != "month"
    }
    filled = month_spine(monthly).join(monthly, "month", "left").withColumns(fill_exprs)
    if not lag_columns:
        return filled
    shifted = filled.select(
        F.add_months("month", lag).alias("month"),
        *(F.col(source).alias(name) for name, source in lag_columns.items()),
    )
    return filled.join(shifted, "month", "left")


def row_counts(
    tables: Mapping[str, DataFrame], name_col: str, count_col: str = "row_count"
) -> DataFrame:
    """Return one row per table, with its name in ``name_col`` and its row count in ``count_col``."""
    return union_all(
        df.agg(F.lit(name).alias(name_col), F.count("*").alias(count_col))
        for name, df in tables.items()
    )


def profile_columns(tables: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Return each column's position, data type, row count and null count, scanning each table once."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        counts = df.agg(
            F.count("*").alias("row_count"),
            F.array(*map(F.count, df.columns)).alias("filled"),
        )
        position = F.col("place")
        return counts.select(
            "row_count", F.posexplode("filled").alias("place", "filled")
        ).select(
            F.lit(name).alias(name_col),
            collection_literal(df.columns, "array<string>")[position].alias(
                "column_name"
            ),
            (position + 1).alias("column_no"),
            collection_literal([dtype for _, dtype in df.dtypes], "array<string>")[
                position
            ].alias("data_type"),
            "row_count",
            (F.col("row_count") - F.col("filled")).alias("null_count"),
        )

    return union_all(profile_table(name, df) for name, df in tables.items())
