"""Maintains the sales and logistics marts from streams of orders and order updates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from comptoir.maintenance.updates import replace_orders, create_order_keyed_table
from comptoir.models.changes import latest_updates, non_deleted_orders
from comptoir.models.intermediate import int_delivery, int_sales
from comptoir.models.staging import stg_orders
from comptoir.operators.summaries import empty_table
from comptoir.storage.incremental import AppendTable
from comptoir.storage.warehouse import Warehouse, schema_to_ddl
from comptoir.streaming.runner import StaticLookupTable, MicroBatch, run_stream

LIVE_SALES = "live_mart_general"
LIVE_DELIVERY = "live_mart_delivery_delay"


def stream_mart_general(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> DataFrame:
    """Append sales rows from a stream of cleaned ``orders`` to ``live_mart_general`` and return the table."""
    inputs = (orders, items, payments, customers, products)
    empty_sales = int_sales(
        *(empty_table(warehouse.spark, schema_to_ddl(df.schema)) for df in inputs)
    )
    table = AppendTable(warehouse, LIVE_SALES, schema_to_ddl(empty_sales.schema))
    order_lookups = StaticLookupTable(items, "order_id"), StaticLookupTable(
        payments, "order_id"
    )
    customer_lookup = StaticLookupTable(customers, "customer_id")
    product_lookup = StaticLookupTable(products, "product_id")

    def append_sales(batch: MicroBatch) -> None:
        batch_items, batch_payments = batch.look_up(
            batch.rows.select("order_id"), *order_lookups
        )
        [batch_customers] = batch.look_up(
            batch.rows.select("customer_id"), customer_lookup
        )
        [batch_products] = batch.look_up(
            batch_items.select("product_id"), product_lookup
        )
        table.append(
            int_sales(
                batch.rows, batch_items, batch_payments, batch_customers, batch_products
            ),
            batch.number,
        )

    run_stream(LIVE_SALES, orders, warehouse, append_sales, every)
    return table.read()


def stream_delivery_mart(
    updates: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> DataFrame:
    """Apply a stream of order ``updates`` to ``live_mart_delivery_delay`` and return the table.

    The table is seeded from the cleaned ``orders``. Stale and duplicate updates are ignored.
    """
    table = create_order_keyed_table(
        warehouse, LIVE_DELIVERY, lambda: int_delivery(orders, customers)
    )
    customer_lookup = StaticLookupTable(customers, "customer_id")

    def upsert_deliveries(batch: MicroBatch) -> None:
        order_ids = batch.rows.select("order_id")
        [applied_updates] = batch.narrow(order_ids, table.changed_keys(near=order_ids))
        new_updates = batch.spool(latest_updates(batch.rows, applied_updates))
        [batch_customers] = batch.look_up(
            new_updates.select("customer_id"), customer_lookup
        )
        replace_orders(
            table,
            new_updates,
            int_delivery(stg_orders(non_deleted_orders(new_updates)), batch_customers),
            batch.number,
        )

    run_stream(LIVE_DELIVERY, updates, warehouse, upsert_deliveries, every)
    return table.read()
