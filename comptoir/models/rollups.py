"""Daily and monthly revenue. Each rollup joins orders to one child table, avoiding item-by-payment fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.functions.dates import truncate_to_day, truncate_to_month
from comptoir.functions.money import ratio, total
from comptoir.models.facts import payment_totals
from comptoir.operators.joins import lookup_join


def daily_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Sum (``ca``) and count (``payments``) payments by purchase date (``jour``), once per order row."""
    return (
        _join_payment_totals(orders, payments)
        .groupBy(truncate_to_day("ordered_at").alias("jour"))
        .agg(total("payment").alias("ca"), F.sum("payment_count").alias("payments"))
    )


def mart_daily_revenue(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Sum payments by order date. Days without payments are omitted."""
    return daily_payments(orders, payments).select("jour", "ca")


def mart_monthly_revenue(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Sum payments by order year and month."""
    return (
        _join_payment_totals(orders, payments)
        .groupBy(
            F.col("annee_de_commande").alias("annee"),
            F.col("mois_de_commande").alias("mois"),
        )
        .agg(total("payment").alias("ca"))
    )


def mart_axe1(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute distinct orders, line item revenue and the mean amount per *line item* by purchase month."""
    item_totals = items.groupBy("order_id").agg(
        F.count("total_item_amount").alias("priced_lines"),
        F.sum("total_item_amount").alias("amount"),
    )
    monthly = (
        lookup_join(orders, "order_id", item_totals, how="inner")
        .groupBy(truncate_to_month("ordered_at").alias("month"))
        .agg(
            F.count_distinct("order_id").alias("nombre_de_commandes"),
            total("amount").alias("ca_total"),
            F.sum("priced_lines").alias("priced_lines"),
        )
    )
    return monthly.select(
        F.trunc("month", "year").cast("timestamp_ntz").alias("annee_de_commande"),
        F.col("month").cast("timestamp_ntz").alias("mois_de_commande"),
        "nombre_de_commandes",
        "ca_total",
        ratio("ca_total", "priced_lines").alias("panier_moyen"),
    )


def _join_payment_totals(orders: DataFrame, payments: DataFrame) -> DataFrame:
    return lookup_join(orders, "order_id", payment_totals(payments), how="inner")
