"""Maintains each customer's last order time, order count and spend from the order and payment streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.functions.money import TOTAL_TYPE, or_zero, total
from comptoir.operators.joins import lookup_join
from comptoir.operators.summaries import empty_table, union_all
from comptoir.session import run_concurrently
from comptoir.storage.incremental import KeyedTable, StateTable
from comptoir.storage.warehouse import Warehouse
from comptoir.streaming.runner import MicroBatch, run_stream

LIVE_CUSTOMERS = "live_customer_metrics"

_METRICS_SCHEMA = f"customer_id string, last_order_at timestamp_ntz, frequency bigint, monetary {TOTAL_TYPE}"
_PURCHASES_SCHEMA = (
    "order_id string, customer_id string, ordered_at timestamp_ntz, is_new boolean"
)
_PAYMENTS_SCHEMA = f"order_id string, payment {TOTAL_TYPE}"


def stream_customer_metrics(
    orders: DataFrame,
    payments: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> DataFrame:
    """Upsert customer metrics into ``live_customer_metrics`` from streams of cleaned orders and payments.

    Two state tables track each order's customers and payments. A new purchase is joined to all
    payments received for its order so far, and a new payment is joined to the order's purchases
    from earlier batches, so the result does not depend on which arrives first.
    """
    table = KeyedTable(
        warehouse,
        LIVE_CUSTOMERS,
        ["customer_id"],
        lambda: empty_table(warehouse.spark, _METRICS_SCHEMA),
    )
    purchase_state = StateTable(
        warehouse, f"{LIVE_CUSTOMERS}_purchases", "order_id", _PURCHASES_SCHEMA
    )
    payment_state = StateTable(
        warehouse, f"{LIVE_CUSTOMERS}_payments", "order_id", _PAYMENTS_SCHEMA
    )

    def upsert_metrics(batch: MicroBatch) -> None:
        order_ids = batch.rows.select("order_id")
        prior_purchases, prior_payments = batch.narrow(
            order_ids,
            purchase_state.before(batch.number, near=order_ids)
            .filter("is_new")
            .select("order_id", "customer_id"),
            payment_state.before(batch.number, near=order_ids),
        )
        batch_purchases, batch_payments = run_concurrently(
            warehouse.spark,
            lambda: purchase_state.append(
                _extract_purchases(batch.rows, prior_purchases), batch.number
            ),
            lambda: payment_state.append(
                _sum_payments_by_order(batch.rows), batch.number
            ),
        )
        order_deltas = [
            lookup_join(
                batch_purchases,
                "order_id",
                _sum_payments_by_order(batch_payments.union(prior_payments)),
            ),
            lookup_join(prior_purchases, "order_id", batch_payments, how="inner"),
        ]
        deltas = batch.spool(_customer_deltas(*order_deltas))
        customer_ids = deltas.select("customer_id")
        [current_metrics] = batch.narrow(customer_ids, table.read(near=customer_ids))
        table.replace(
            customer_ids, _apply_deltas(current_metrics, deltas), batch.number
        )

    events = union_all(
        [
            orders.select("order_id", "customer_id", "ordered_at"),
            payments.select("order_id", "payment"),
        ]
    )
    run_stream(
        LIVE_CUSTOMERS,
        events.dropna(subset="order_id"),
        warehouse,
        upsert_metrics,
        every,
    )
    return table.read()


def _extract_purchases(events: DataFrame, prior_purchases: DataFrame) -> DataFrame:
    """Return one row per order and customer in ``events``, flagged ``is_new`` if not in ``prior_purchases``."""
    return (
        events.dropna(subset="customer_id")
        .groupBy("order_id", "customer_id")
        .agg(F.max("ordered_at").alias("ordered_at"))
        .join(
            prior_purchases.withColumn("is_new", F.lit(False)),
            ["order_id", "customer_id"],
            "left",
        )
        .fillna({"is_new": True})
    )


def _sum_payments_by_order(events: DataFrame) -> DataFrame:
    return (
        events.dropna(subset="payment")
        .groupBy("order_id")
        .agg(total("payment").alias("payment"))
    )


def _customer_deltas(purchases: DataFrame, late_payments: DataFrame) -> DataFrame:
    """Aggregate a batch into per-customer deltas. A previously seen purchase only affects the last order time."""
    purchase_deltas = purchases.withColumn(
        "payment", F.when(F.col("is_new"), F.col("payment"))
    )
    return (
        union_all([purchase_deltas, late_payments])
        .groupBy("customer_id")
        .agg(
            F.max("ordered_at").alias("latest"),
            F.count_if("is_new").alias("orders"),
            total("payment").alias("spend"),
        )
    )


def _apply_deltas(current_metrics: DataFrame, deltas: DataFrame) -> DataFrame:
    return deltas.join(current_metrics, "customer_id", "left").select(
        "customer_id",
        F.greatest("last_order_at", "latest").alias("last_order_at"),
        (F.zeroifnull("frequency") + F.col("orders")).alias("frequency"),
        (or_zero("monetary") + or_zero("spend")).cast(TOTAL_TYPE).alias("monetary"),
    )
