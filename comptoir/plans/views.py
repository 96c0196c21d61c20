"""Staging and intermediate models. These are views and are not materialized."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comptoir.models import facts, staging
from comptoir.shop import Shop
from comptoir.sources.raw import Source, SourceLike


def stg_orders(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Clean the orders: fill missing statuses, rename timestamp columns, and derive year and month."""
    return Shop(spark, source).orders


def stg_customers(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Clean the customers and label each with city and state."""
    return Shop(spark, source).customers


def stg_order_items(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Clean the order items: round amounts to cents, fill null amounts with zero, and add a total per item."""
    return Shop(spark, source).items


def stg_order_items_nullable(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Clean the order items, preserving null amounts."""
    return staging.stg_order_items_nullable(
        Source.of(spark, source).read("raw_order_items")
    )


def stg_payments(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Clean the payments: round amounts to cents and fill null amounts with zero."""
    return Shop(spark, source).payments


def stg_products(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Clean the products, filling missing categories with a default."""
    return Shop(spark, source).products


def int_sales(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Join all five tables into the wide sales fact table, with one row per item and payment pair of an order."""
    return Shop(spark, source).sales


def int_delivery(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Enrich each order with customer location and days to delivery."""
    return Shop(spark, source).delivery


def int_customers_orders(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return a customer-oriented view of the sales fact table, with full state names."""
    return Shop(spark, source).model("int_customers_orders")


def order_facts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Build the fact table at order grain, without double counting items or payments."""
    shop = Shop(spark, source)
    return facts.order_facts(shop.orders, shop.items, shop.payments, shop.customers)
