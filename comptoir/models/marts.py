"""The dashboard marts.

Despite their names, most are projections of the sales fact: the dashboard does the ranking and
aggregation. See ``comptoir.analytics`` for aggregated metrics.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from comptoir.models.rfm import rfm_metrics, rfm_scores, rfm_segments
from comptoir.operators.joins import balanced_left_join, salted_left_join
from comptoir.operators.skew import plan_join_salts, estimate_key_counts_many
from comptoir.session import num_shuffle_partitions


def mart_general(sales: DataFrame) -> DataFrame:
    """Return the sales fact unchanged as the dashboard's general table."""
    return sales


def mart_delivery_delay(delivery: DataFrame) -> DataFrame:
    """Return the logistics table: every order row with its location and days to delivery."""
    return delivery


def mart_ca(sales: DataFrame) -> DataFrame:
    """Select the columns used by the monthly and yearly revenue views."""
    return sales.select(
        "order_id",
        "ordered_at",
        "annee_de_commande",
        "mois_de_commande",
        "total_item_amount",
        "payment",
    )


def mart_10category_winners(sales: DataFrame) -> DataFrame:
    """Select the columns the dashboard uses to rank categories."""
    return sales.select("order_id", "product_id", "category", "total_item_amount")


def mart_customer_metrics(sales: DataFrame) -> DataFrame:
    """Select the inputs for recency, frequency and spend. A customer can have multiple rows."""
    return sales.select("customer_id", "order_id", "ordered_at", "payment")


def mart_topcity(sales: DataFrame) -> DataFrame:
    """Select the columns the dashboard uses to rank cities."""
    return sales.select("order_id", "city", "etat", "city_etat", "payment")


# Marts that are projections of the sales fact: all of its rows and some or all of its columns.
SALES_MART_BUILDERS = {
    "mart_general": mart_general,
    "mart_ca": mart_ca,
    "mart_10category_winners": mart_10category_winners,
    "mart_customer_metrics": mart_customer_metrics,
    "mart_topcity": mart_topcity,
}


def mart_avgbasket(sales: DataFrame) -> DataFrame:
    """Return the distinct payment amounts per city, from the sales fact or :func:`payments_with_location`."""
    return sales.select("etat", "city_etat", "payment").distinct()


def payments_with_location(
    orders: DataFrame, payments: DataFrame, customers: DataFrame
) -> DataFrame:
    """Join orders to locations and payments. Items and products would only add duplicates that the basket mart drops."""
    order_key_counts, payment_key_counts = estimate_key_counts_many(
        (orders, "order_id"), (payments, "order_id")
    )
    order_keys = orders.select("order_id", "customer_id")
    amounts = payments.select("order_id", "payment")
    # Duplicates do not affect a distinct result, but deduplicating the large tables is only worth a shuffle with hot keys.
    if any(
        hot_key_salts.keys() - {None}
        for hot_key_salts in plan_join_salts(
            order_key_counts,
            payment_key_counts,
            num_shuffle_partitions(orders.sparkSession),
        )
    ):
        order_keys = order_keys.distinct()
        amounts = amounts.distinct()
    locations = customers.select("customer_id", "etat", "city_etat").distinct()
    order_locations = balanced_left_join(
        order_keys, locations, "customer_id", like=(orders, customers), keep_salt=True
    )
    return salted_left_join(
        order_locations, amounts, "order_id", order_key_counts, payment_key_counts
    )


def mart_customer_rfm(
    sales: DataFrame, as_of: date | None = None, weight: str | None = None
) -> DataFrame:
    """Return RFM scores and a segment for each customer in the sales fact. Null ids are grouped as one customer.

    Frequency counts sales rows, not orders, and 1 is the best score; see ``comptoir.models.rfm``.
    """
    return rfm_segments(rfm_scores(rfm_metrics(sales, as_of, weight)))
