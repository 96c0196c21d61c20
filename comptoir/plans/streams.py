"""Structured Streaming jobs. Pass a ``database`` to resume from the previous run.

Each job processes the available files and returns its table or, given a trigger interval in ``every``,
runs until it is stopped. ``files_per_batch`` limits the number of files per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comptoir.models.staging import stg_orders, stg_payments
from comptoir.shop import Shop
from comptoir.sources.raw import Source, SourceLike
from comptoir.storage.warehouse import Warehouse
from comptoir.streaming import checks, customers, marts, totals


def stream_mart_general(
    spark: SparkSession,
    source: SourceLike,
    database: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append to the wide sales mart as orders arrive."""
    shop = Shop(spark, source)
    warehouse = Warehouse.named_or_new(spark, database)
    orders = stg_orders(shop.source.stream("raw_orders", files_per_batch))
    return marts.stream_mart_general(
        orders,
        shop.items,
        shop.payments,
        shop.customers,
        shop.products,
        warehouse,
        every,
    )


def stream_delivery_mart(
    spark: SparkSession,
    source: SourceLike,
    database: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply streaming order updates to the delivery mart, handling out-of-order events."""
    shop = Shop(spark, source)
    warehouse = Warehouse.named_or_new(spark, database)
    updates = shop.source.stream("raw_order_updates", files_per_batch)
    return marts.stream_delivery_mart(
        updates, shop.orders, shop.customers, warehouse, every
    )


def stream_daily_revenue(
    spark: SparkSession,
    source: SourceLike,
    database: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update daily revenue incrementally as payments arrive."""
    shop = Shop(spark, source)
    warehouse = Warehouse.named_or_new(spark, database)
    payments = stg_payments(shop.source.stream("raw_payments", files_per_batch))
    return totals.stream_daily_revenue(payments, shop.orders, warehouse, every)


def stream_hourly_orders(
    spark: SparkSession,
    source: SourceLike,
    database: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain distinct order counts by hour and state, handling duplicate and late-arriving rows."""
    shop = Shop(spark, source)
    warehouse = Warehouse.named_or_new(spark, database)
    orders = stg_orders(shop.source.stream("raw_orders", files_per_batch))
    return totals.stream_hourly_orders(orders, shop.customers, warehouse, every)


def stream_customer_metrics(
    spark: SparkSession,
    source: SourceLike,
    database: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each customer's last order, order count and spend as orders and payments arrive."""
    raw = Source.of(spark, source)
    warehouse = Warehouse.named_or_new(spark, database)
    orders = stg_orders(raw.stream("raw_orders", files_per_batch))
    payments = stg_payments(raw.stream("raw_payments", files_per_batch))
    return customers.stream_customer_metrics(orders, payments, warehouse, every)


def stream_payment_checks(
    spark: SparkSession,
    source: SourceLike,
    database: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Validate payments as they arrive, quarantine invalid rows and maintain running failure counts."""
    payments = stg_payments(
        Source.of(spark, source).stream("raw_payments", files_per_batch)
    )
    return checks.stream_checks(
        "stg_payments", payments, Warehouse.named_or_new(spark, database), every=every
    )
