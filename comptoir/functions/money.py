"""Helpers for monetary amounts, which stay exact decimals and are cast to double only for the final division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(38,2)"

# Smallest absolute value that overflows AMOUNT_TYPE after rounding to cents.
_OVERFLOW_THRESHOLD = 99_999_999.995


def amount_sql(expr: str) -> str:
    """Build SQL that rounds a double (a column name or SQL expression) to cents, half away from zero.

    Rounding follows the decimal representation, so 1.005 gives 1.01 although its double is slightly smaller.
    Comparing against the double nearest to the half cent gives the exact result at half the cost
    of a cast, which converts every value to a string first.

    NaN and infinity become null. A finite amount that overflows fails the job regardless of
    ANSI mode, because converting it to null would silently lose revenue.
    """
    abs_value = f"abs({expr})"
    whole_cents = f"floor({abs_value} * 100)"
    cents = f"({whole_cents} + int({abs_value} >= ({whole_cents} + 0.5D) / 100)) * if({expr} < 0, -1, 1)"
    return f"""CASE
        WHEN {abs_value} < {_OVERFLOW_THRESHOLD}D THEN cast(cast({cents} AS decimal(10,0)) * 0.01 AS {AMOUNT_TYPE})
        WHEN {abs_value} < double('inf') THEN raise_error('Amount does not fit {AMOUNT_TYPE}: ' || string({expr}))
    END"""


def total(amount: Column | str) -> Column:
    """Sum amounts as ``TOTAL_TYPE``, returning null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL_TYPE)


def or_zero(amount: Column | str) -> Column:
    """Cast an amount to ``TOTAL_TYPE``, replacing null with 0.00."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def to_cents(amount: Column) -> Column:
    """Convert an amount to integer cents, which sort several times faster than a high-precision decimal."""
    return (amount * 100).cast("bigint")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is zero or null."""
    dividend, divisor = (
        F.col(operand) if isinstance(operand, str) else operand
        for operand in (numerator, denominator)
    )
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))
