"""Delivery and logistics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comptoir.analytics import delivery
from comptoir.models.staging import stg_order_items
from comptoir.shop import Shop
from comptoir.sources.raw import SourceLike


def delivery_performance(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute the mean, median and 90th percentile of days to delivery by state."""
    return delivery.delivery_performance(Shop(spark, source).facts("state"))


def on_time_delivery(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compare actual and promised delivery dates by state and month."""
    return delivery.on_time_delivery(Shop(spark, source).facts("promise", "state"))


def delivery_backlog(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute the count and age of orders awaiting delivery by day and state."""
    return delivery.delivery_backlog(Shop(spark, source).facts("state"))


def order_funnel(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Build the monthly order funnel from purchase through approval to delivery or cancellation."""
    return delivery.order_funnel(Shop(spark, source).facts("payments"))


def seller_performance(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute sales, delivery time and on-time performance by seller."""
    shop = Shop(spark, source)
    items = stg_order_items(shop.source.read("raw_order_items"), keep=["seller_id"])
    return delivery.seller_performance(shop.facts("promise"), items)
