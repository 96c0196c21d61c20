"""Standard dashboard measures, as aggregate expressions reusable across any grouping of orders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from comptoir.functions.money import or_zero, ratio


def total_revenue() -> Column:
    """Return the sum of payments, or 0.00 if there are none."""
    return or_zero(F.sum("payment")).alias("revenue")


def orders() -> Column:
    """Return the order count, including unpaid orders."""
    return F.count("*").alias("orders")


def customers() -> Column:
    """Return the exact count of distinct non-null customer IDs."""
    return F.count_distinct("customer_id").alias("customers")


def average_order_value() -> Column:
    """Return the average order value, or null if there are no orders."""
    return ratio(F.sum("payment"), F.count("*")).alias("aov")
