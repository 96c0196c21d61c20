"""Staging models: one cleaned row per raw row, with no filtering, trimming or deduplication.

Columns are defined as SQL expressions so that these DataFrames and the database views share one definition.
The ``keep`` parameter, where present, lists additional raw columns to pass through.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from comptoir.functions.money import amount_sql

UNKNOWN = "unknown"

_PRICE = "coalesce(price, 0)"
_SHIPPING = "coalesce(shipping_charges, 0)"

# Column expressions for each ``stg_<name>`` model, selected from the ``raw_<name>`` table.
COLUMNS = {
    "stg_orders": (
        "order_id",
        "customer_id",
        f"coalesce(order_status, '{UNKNOWN}') AS order_status",
        "order_purchase_timestamp AS ordered_at",
        "order_approved_at AS approved_at",
        "order_delivered_timestamp AS delivered_at",
        "year(order_purchase_timestamp) AS annee_de_commande",
        "month(order_purchase_timestamp) AS mois_de_commande",
    ),
    "stg_order_items": (
        "order_id",
        "product_id",
        f"{amount_sql(_PRICE)} AS price",
        f"{amount_sql(_SHIPPING)} AS shipping_charges",
        f"{amount_sql(f'{_PRICE} + {_SHIPPING}')} AS total_item_amount",
    ),
    "stg_payments": (
        "order_id",
        "payment_type AS typepaiement",
        f"{amount_sql('coalesce(payment_value, 0)')} AS payment",
    ),
    "stg_customers": (
        "customer_id",
        "customer_city AS city",
        "customer_state AS etat",
        "concat_ws('', customer_city, ' - ', customer_state) AS city_etat",
    ),
    "stg_products": (
        "product_id",
        f"coalesce(product_category_name, '{UNKNOWN}') AS category",
    ),
}


def stg_orders(raw_orders: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Fill null statuses, rename the timestamp columns and derive the purchase year and month."""
    return raw_orders.selectExpr(*COLUMNS["stg_orders"], *keep)


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    """Rename city and state and build the ``city - state`` label, treating nulls as empty strings."""
    return raw_customers.selectExpr(*COLUMNS["stg_customers"])


def stg_order_items(raw_order_items: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Fill null amounts with zero, round them to cents and compute each line item's total.

    The total is rounded after adding, so it can differ by a cent from the sum of the rounded parts.
    """
    return raw_order_items.selectExpr(*COLUMNS["stg_order_items"], *keep)


def stg_order_items_nullable(raw_order_items: DataFrame) -> DataFrame:
    """Round amounts to cents, preserving nulls. The total is the unrounded sum of the raw amounts."""
    return raw_order_items.selectExpr(
        "order_id",
        "product_id",
        f"{amount_sql('price')} AS price",
        f"{amount_sql('shipping_charges')} AS shipping_charges",
        "price + shipping_charges AS total_item_amount",
    )


def stg_payments(raw_payments: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Fill null amounts with zero and round them to cents."""
    return raw_payments.selectExpr(*COLUMNS["stg_payments"], *keep)


def stg_products(raw_products: DataFrame) -> DataFrame:
    """Fill null product categories with ``UNKNOWN``."""
    return raw_products.selectExpr(*COLUMNS["stg_products"])
