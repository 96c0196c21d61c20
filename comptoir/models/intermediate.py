"""Intermediate joined models. Duplicate join keys fan out rows, and null keys never match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.functions.dates import days_between
from comptoir.functions.money import TOTAL_TYPE
from comptoir.functions.states import state_name
from comptoir.models.facts import payment_totals
from comptoir.operators.joins import (
    balanced_left_join,
    should_broadcast,
    lookup_join,
    salted_left_join,
)
from comptoir.operators.skew import verify_key_counts_many, find_hot_keys
from comptoir.session import (
    COMPRESSION,
    is_small,
    materialize_with_stats,
    spooled,
    run_concurrently,
)

ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "ordered_at",
    "annee_de_commande",
    "mois_de_commande",
)
_LOCATION_COLUMNS = ("city", "etat", "city_etat")
_LINE_COLUMNS = (
    "product_id",
    "category",
    "price",
    "shipping_charges",
    "total_item_amount",
)
SALES_COLUMNS = (
    *ORDER_COLUMNS,
    *_LOCATION_COLUMNS,
    *_LINE_COLUMNS,
    "payment",
    "typepaiement",
)


def materialize_order_locations(
    orders: DataFrame, customers: DataFrame, folder: str
) -> DataFrame | None:
    """Join orders to customers and write the result to ``folder`` for :func:`int_sales` and :func:`int_delivery`.

    Returns None if the customers can be broadcast, since joining twice is then cheaper than materializing.
    """
    if is_small(customers) or should_broadcast(customers, orders):
        return None
    return spooled(
        _join_customers(orders, customers).drop("approved_at"), folder, COMPRESSION
    )


def int_sales(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    shared: DataFrame | None = None,
) -> DataFrame:
    """The wide sales fact: every order row with each of its lines, payments, customer rows and product rows.

    A side without a match contributes one row of nulls. Customers and products are attached before
    lines and payments meet, so the multiplied rows are produced last and never shuffled.
    ``shared`` may be the :func:`shared_locations` of these orders and customers.
    """
    order_locations, enriched_items = run_concurrently(
        orders.sparkSession,
        lambda: (
            balanced_left_join(orders, customers, "customer_id", keep_salt=True)
            if shared is None
            else shared
        ),
        lambda: balanced_left_join(items, products, "product_id", keep_salt=True),
    )
    # A heavily duplicated customer or product id creates hot order keys that only appear after the join.
    order_key_counts, item_key_counts, payment_key_counts = verify_key_counts_many(
        (
            (
                order_locations
                if order_locations is shared
                or find_hot_keys(customers, "customer_id").keys() - {None}
                else orders
            ),
            "order_id",
        ),
        (
            (
                enriched_items
                if find_hot_keys(products, "product_id").keys() - {None}
                else items
            ),
            "order_id",
        ),
        (payments, "order_id"),
    )
    order_payments = salted_left_join(
        order_locations,
        payments,
        "order_id",
        order_key_counts,
        payment_key_counts,
        keep_salt=True,
    )
    return salted_left_join(
        order_payments,
        enriched_items,
        "order_id",
        order_key_counts.joined(payment_key_counts),
        item_key_counts,
    ).select(*SALES_COLUMNS)


def int_delivery(
    orders: DataFrame, customers: DataFrame, shared: DataFrame | None = None
) -> DataFrame:
    """Return every order row with its customer's location and delivery time in calendar days.

    ``customer_id`` reflects the customer table, so it is null for orders with no matching customer.
    ``shared`` is the optional result of :func:`materialize_order_locations` for these orders and customers.
    """
    order_locations = (
        _join_customers(orders, customers.select("customer_id", "city", "etat"))
        if shared is None
        else shared
    )
    return order_locations.select(
        "order_id",
        F.when(F.col("is_listed"), F.col("customer_id")).alias("customer_id"),
        "city",
        "etat",
        "ordered_at",
        "delivered_at",
        days_between("ordered_at", "delivered_at").alias("delai_livraison"),
    )


def int_customers_orders(sales: DataFrame) -> DataFrame:
    """Select the customer-related columns of every sales fact row and add the state name as ``etat_1``."""
    return sales.select(
        "customer_id",
        "order_id",
        "ordered_at",
        "etat",
        state_name("etat").alias("etat_1"),
        "city",
        "city_etat",
        "payment",
        "typepaiement",
    )


def sales_by_order_row(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    customers: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Compute each order row's contribution to :func:`int_sales` without join fan-out.

    ``sales_rows`` is its row count in that model, and ``payment`` and ``total_item_amount`` are the sums
    over those rows. An order with a million line items and a million payments costs two million rows, not 10**12.
    """
    item_totals = (
        lookup_join(items, "product_id", _duplicate_key_counts(products, "product_id"))
        .groupBy("order_id")
        .agg(
            F.sum(_one_if_null("copies")).alias("line_rows"),
            F.sum(_one_if_null("copies") * F.col("total_item_amount")).alias(
                "line_amount"
            ),
        )
    )
    orders_with_totals = lookup_join(
        orders, "order_id", item_totals, payment_totals(payments)
    )
    orders_with_totals = lookup_join(
        orders_with_totals,
        "customer_id",
        _duplicate_key_counts(customers, "customer_id"),
        like=orders,
    )
    customer_rows, line_rows, payment_rows = map(
        _one_if_null, ("copies", "line_rows", "payment_count")
    )
    return orders_with_totals.select(
        "order_id",
        "customer_id",
        "ordered_at",
        (customer_rows * line_rows * payment_rows).alias("sales_rows"),
        (customer_rows * line_rows * F.col("payment"))
        .cast(TOTAL_TYPE)
        .alias("payment"),
        (customer_rows * payment_rows * F.col("line_amount"))
        .cast(TOTAL_TYPE)
        .alias("total_item_amount"),
    )


def sales_outline(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    customers: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Summarize the null patterns of :func:`int_sales` in a few rows per order row, weighted by ``sales_rows``.

    ``ORDER_COLUMNS`` keep their values. In the other sales columns, non-null values are replaced with true.
    """
    enriched_items = lookup_join(
        items,
        "product_id",
        materialize_with_stats(
            _count_null_patterns(products, "product_id", "listings")
        ),
    )
    item_patterns = _count_null_patterns(
        enriched_items, "order_id", "line_rows", weight="listings"
    )
    joined = lookup_join(
        orders,
        "order_id",
        item_patterns,
        _count_null_patterns(payments, "order_id", "payment_rows"),
    )
    joined = lookup_join(
        joined,
        "customer_id",
        _count_null_patterns(customers, "customer_id", "copies"),
        like=orders,
    )
    customer_rows, line_rows, payment_rows = map(
        _one_if_null, ("copies", "line_rows", "payment_rows")
    )
    sales_rows = customer_rows * line_rows * payment_rows
    return joined.select(
        *SALES_COLUMNS, F.col("etat").alias("etat_1"), sales_rows.alias("sales_rows")
    )


def _join_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return balanced_left_join(
        orders, customers.withColumn("is_listed", F.lit(True)), "customer_id"
    )


def _count_null_patterns(
    rows: DataFrame, key: str, count: str, weight: str | None = None
) -> DataFrame:
    not_null_flags = (
        F.when(F.col(name).isNotNull(), True).alias(name)
        for name in rows.columns
        if name not in (key, weight)
    )
    return rows.groupBy(key, *not_null_flags).agg(
        (F.sum(_one_if_null(weight)) if weight else F.count("*")).alias(count)
    )


def _duplicate_key_counts(rows: DataFrame, key: str) -> DataFrame:
    return materialize_with_stats(
        rows.groupBy(key).agg(F.count("*").alias("copies")).filter(F.col("copies") > 1)
    )


def _one_if_null(count: str) -> Column:
    return F.coalesce(count, F.lit(1))
