"""The order-grain fact table, which counts every line item and payment exactly once.

It is built from composable steps, so a job joins only the tables it needs. Each table is aggregated to
one row per key before the join, which collapses duplicates and hot keys on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.functions.dates import days_between
from comptoir.functions.money import or_zero
from comptoir.models.staging import UNKNOWN
from comptoir.operators.joins import lookup_join

_PROGRESS_COLUMNS = ("delivered_at", "approved_at", "ordered_at")


def order_facts(
    orders: DataFrame, items: DataFrame, payments: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return one row per order, regardless of status, with location, delivery time, and item and payment totals."""
    orders_with_totals = with_payments(
        with_items(deduplicate_orders(orders), items), payments
    )
    return with_location(orders_with_totals, customers, like=orders).select(
        *orders.columns,
        "city",
        "etat",
        "city_etat",
        "delai_livraison",
        "item_count",
        "item_amount",
        "payment_count",
        "payment",
    )


def deduplicate_orders(orders: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return one row per non-null order id, with its days to delivery.

    Among duplicates, keep the row with the greatest delivery, approval and purchase time, then status
    and customer, compared in that order. ``extra_aggs`` adds aggregates over all rows with the same id.
    """
    sort_key = F.struct(*_PROGRESS_COLUMNS, "order_status", "customer_id")
    return (
        orders.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.max(sort_key).alias("winner"),
            *(expr.alias(name) for name, expr in extra_aggs.items()),
        )
        .select(
            "order_id",
            "winner.*",
            F.year("winner.ordered_at").alias("annee_de_commande"),
            F.month("winner.ordered_at").alias("mois_de_commande"),
            days_between("winner.ordered_at", "winner.delivered_at").alias(
                "delai_livraison"
            ),
            *extra_aggs,
        )
    )


def order_ids(orders: DataFrame) -> DataFrame:
    """Return the distinct non-null ``order_id`` values, matching :func:`deduplicate_orders`."""
    return orders.select("order_id").dropna().distinct()


def purchase_times(orders: DataFrame) -> DataFrame:
    """Return ``order_id`` and ``ordered_at`` as in :func:`deduplicate_orders`. Status and customer cannot affect them."""
    return (
        orders.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.max(F.struct(*_PROGRESS_COLUMNS))["ordered_at"].alias("ordered_at"))
    )


def payment_totals(payments: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Aggregate payments by order id into ``payment_count``, total ``payment`` and any ``extra_aggs``."""
    return payments.groupBy("order_id").agg(
        F.count("*").alias("payment_count"),
        F.sum("payment").alias("payment"),
        *(expr.alias(name) for name, expr in extra_aggs.items()),
    )


def with_payments(
    facts: DataFrame, payments: DataFrame, **extra_aggs: Column
) -> DataFrame:
    """Add :func:`payment_totals` to deduplicated orders. Count and amount are 0 for orders without payments."""
    return facts.join(
        payment_totals(payments, **extra_aggs), "order_id", "left"
    ).withColumns(
        {
            "payment_count": F.coalesce("payment_count", F.lit(0)),
            "payment": or_zero("payment"),
        }
    )


def with_items(facts: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``item_count`` and ``item_amount`` to deduplicated orders. Both are 0 for orders without line items."""
    totals = items.groupBy("order_id").agg(
        F.count("*").alias("item_count"),
        F.sum("total_item_amount").alias("item_amount"),
    )
    return facts.join(totals, "order_id", "left").withColumns(
        {
            "item_count": F.coalesce("item_count", F.lit(0)),
            "item_amount": or_zero("item_amount"),
        }
    )


def customer_locations(customers: DataFrame) -> DataFrame:
    """Return one location per customer id, taking the maximum by state, then city."""
    location = F.max(F.struct("etat", "city", "city_etat"))
    return (
        customers.groupBy("customer_id")
        .agg(location.alias("place"))
        .select("customer_id", "place.*")
    )


def with_location(
    facts: DataFrame, customers: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Add ``etat``, ``city`` and ``city_etat``. Hot customer keys are detected from ``like``, if given."""
    return lookup_join(facts, "customer_id", customer_locations(customers), like=like)


def with_state(
    facts: DataFrame, customers: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Add only the ``etat`` column of :func:`with_location`, to avoid reading and shuffling the city columns."""
    states = customers.groupBy("customer_id").agg(F.max("etat").alias("etat"))
    return lookup_join(facts, "customer_id", states, like=like)


def product_categories(products: DataFrame) -> DataFrame:
    """Return one category per product id, taking the minimum if there are several."""
    return products.groupBy("product_id").agg(F.min("category").alias("category"))


def with_category(
    items: DataFrame, products: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Add one ``category`` to each line item, defaulting to ``unknown`` for a null or unmatched product id."""
    return lookup_join(
        items, "product_id", product_categories(products), like=like
    ).fillna({"category": UNKNOWN})
