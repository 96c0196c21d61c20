"""Data quality check types. Each ``check_`` function returns its violations, so an empty result is a pass.

Null values fail only ``not_null``.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = NOT_NULL, UNIQUE, ACCEPTED_VALUES, EXPRESSION = (
    "not_null",
    "unique",
    "accepted_values",
    "expression",
)
WEIGHT = "_weight"


@dataclass(frozen=True)
class Check:
    """A data quality check on the ``target`` column of a model.

    ``rule`` is the tuple of values for ``accepted_values`` and the SQL condition for ``expression``.
    """

    model: str
    kind: str
    target: str
    rule: tuple | str | None = None

    def __post_init__(self) -> None:
        if self.kind not in KINDS:
            raise ValueError(
                f"Unknown check {self.kind!r} on {self.model}; choose from {', '.join(KINDS)}"
            )
        if self.rule is None and self.kind in (ACCEPTED_VALUES, EXPRESSION):
            raise ValueError(f"Check {self.label} on {self.model} needs a rule")

    @property
    def label(self) -> str:
        """The check's short name, such as ``not_null:city``."""
        return f"{self.kind}:{self.target}"

    @property
    def counts_values(self) -> bool:
        """Whether failures are counted once per distinct value rather than once per row."""
        return self.kind in (UNIQUE, ACCEPTED_VALUES)

    def fails(self, count_column: str = "n_records") -> Column:
        """Return a predicate that matches violations. ``unique`` reads each value's count from ``count_column``."""
        value = F.col(self.target)
        if self.kind == NOT_NULL:
            return value.isNull()
        if self.kind == UNIQUE:
            return value.isNotNull() & (F.col(count_column) > 1)
        if self.kind == ACCEPTED_VALUES:
            return _is_unaccepted(value, self.rule)
        return ~F.expr(self.rule)


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return rows where ``column`` is null."""
    return df.filter(F.col(column).isNull())


def count_rows(df: DataFrame, condition: Column | None = None) -> Column:
    """Build a row count aggregate, optionally filtered by ``condition`` and weighted by ``WEIGHT`` if present."""
    weight = F.col(WEIGHT) if WEIGHT in df.columns else F.lit(1)
    return F.zeroifnull(
        F.sum(weight if condition is None else F.when(condition, weight))
    )


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate values of ``column``, as ``unique_field`` and ``n_records``."""
    return _value_counts(df, column, "unique_field").filter(F.col("n_records") > 1)


def check_accepted_values(
    df: DataFrame, column: str, values: Iterable[object]
) -> DataFrame:
    """Return values of ``column`` that are not in ``values``, as ``value_field`` and ``n_records``."""
    return _value_counts(
        df.filter(_is_unaccepted(F.col(column), values)), column, "value_field"
    )


def check_expression(df: DataFrame, condition: Column | str) -> DataFrame:
    """Return rows where ``condition`` is false. Rows where it evaluates to null pass."""
    return df.filter(~(F.expr(condition) if isinstance(condition, str) else condition))


def check_relationship(df: DataFrame, column: str, parent_df: DataFrame) -> DataFrame:
    """Return keys in ``column`` missing from the same column of ``parent_df``, as ``missing_id`` and ``n_records``."""
    parent_keys = parent_df.select(F.col(column).alias("missing_id")).distinct()
    return _value_counts(df, column, "missing_id").join(
        parent_keys, "missing_id", "left_anti"
    )


def _value_counts(df: DataFrame, column: str, alias: str) -> DataFrame:
    value = F.col(column)
    return (
        df.filter(value.isNotNull())
        .groupBy(value.alias(alias))
        .agg(count_rows(df).alias("n_records"))
    )


def _is_unaccepted(value: Column, accepted_values: Iterable[object]) -> Column:
    return value.isNotNull() & ~value.isin(list(accepted_values))
