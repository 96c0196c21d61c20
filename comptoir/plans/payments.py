"""Payment behaviour jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comptoir.analytics import payments
from comptoir.models.facts import order_ids, with_items
from comptoir.shop import Shop
from comptoir.sources.raw import SourceLike


def payment_mix(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute the distribution of payments by payment method."""
    return payments.payment_mix(Shop(spark, source).payments)


def basket_by_payment_type(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compare average order value across payment methods."""
    shop = Shop(spark, source)
    return payments.basket_by_payment_type(order_ids(shop.orders), shop.payments)


def purchase_behavior(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Summarize order value, basket size and split payments by instalment plan."""
    shop = Shop(spark, source)
    return payments.purchase_behavior(
        with_items(order_ids(shop.orders), shop.items), shop.payments_with_installments
    )


def category_payment_allocation(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Allocate revenue by category and payment method without double counting."""
    shop = Shop(spark, source)
    return payments.category_payment_allocation(
        shop.items, shop.payments, shop.products
    )
