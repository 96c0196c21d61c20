"""Streaming aggregations of daily revenue and hourly order counts for the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.functions.dates import truncate_to_hour
from comptoir.functions.money import TOTAL_TYPE
from comptoir.models.facts import with_state
from comptoir.models.rollups import daily_payments
from comptoir.operators.summaries import add_increments, empty_table
from comptoir.storage.incremental import StateTable, SummaryTable
from comptoir.storage.warehouse import Warehouse
from comptoir.streaming.runner import StaticLookupTable, MicroBatch, run_stream

LIVE_REVENUE = "live_daily_revenue"
LIVE_ORDERS = "live_hourly_orders"


def stream_daily_revenue(
    payments: DataFrame,
    orders: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> DataFrame:
    """Aggregate a stream of cleaned ``payments`` by purchase date into ``live_daily_revenue`` and return the table."""
    table = SummaryTable(
        warehouse,
        LIVE_REVENUE,
        empty_table(warehouse.spark, f"jour date, ca {TOTAL_TYPE}, payments bigint"),
    )
    order_lookup = StaticLookupTable(
        orders.select("order_id", "ordered_at"), "order_id"
    )

    def process_batch(batch: MicroBatch) -> None:
        [paid_orders] = batch.look_up(batch.rows.select("order_id"), order_lookup)
        table.update(
            lambda totals: add_increments(
                totals, daily_payments(paid_orders, batch.rows), "jour"
            ),
            batch.number,
        )

    run_stream(
        LIVE_REVENUE,
        payments.select("order_id", "payment"),
        warehouse,
        process_batch,
        every,
    )
    return table.read()


def stream_hourly_orders(
    orders: DataFrame,
    customers: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> DataFrame:
    """Count distinct order IDs from a stream of cleaned ``orders`` into ``live_hourly_orders`` and return the table.

    Each ID is counted once per purchase hour and customer state. A state table deduplicates across micro-batches.
    """
    group_key_schema = "hour_start timestamp_ntz, etat string"
    table = SummaryTable(
        warehouse,
        LIVE_ORDERS,
        empty_table(warehouse.spark, f"{group_key_schema}, orders bigint"),
    )
    dedup_state = StateTable(
        warehouse,
        f"{LIVE_ORDERS}_seen",
        "order_id",
        f"order_id string, {group_key_schema}",
    )
    customer_lookup = StaticLookupTable(
        customers.select("customer_id", "etat"), "customer_id"
    )

    def process_batch(batch: MicroBatch) -> None:
        [batch_customers] = batch.look_up(
            batch.rows.select("customer_id"), customer_lookup
        )
        order_ids = batch.rows.select("order_id")
        # Orders arrive roughly in purchase order, so Parquet predicate pushdown on this bound often skips all compacted data.
        min_hour = F.lit(
            batch.rows.agg(F.min("hour_start").cast("string")).first()[0]
        ).cast("timestamp_ntz")
        recent_orders = dedup_state.before(batch.number, near=order_ids).filter(
            F.col("hour_start") >= min_hour
        )
        [seen_orders] = batch.narrow(order_ids, recent_orders)
        batch_orders = (
            with_state(batch.rows, batch_customers)
            .select(*seen_orders.columns)
            .distinct()
        )
        join_conditions = [
            batch_orders[name].eqNullSafe(seen_orders[name])
            for name in seen_orders.columns
        ]
        new_orders = dedup_state.append(
            batch_orders.join(seen_orders, join_conditions, "left_anti"), batch.number
        )
        increments = new_orders.groupBy("hour_start", "etat").agg(
            F.count("*").alias("orders")
        )
        table.update(
            lambda totals: add_increments(totals, increments, "hour_start", "etat"),
            batch.number,
        )

    valid_orders = orders.dropna(subset=["order_id", "ordered_at"])
    orders_with_hour = valid_orders.select(
        "order_id", "customer_id", truncate_to_hour("ordered_at").alias("hour_start")
    )
    run_stream(LIVE_ORDERS, orders_with_hour, warehouse, process_batch, every)
    return table.read()
