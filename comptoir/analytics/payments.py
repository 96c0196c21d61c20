"""Payment metrics. Payment types are matched exactly, and null is treated as a separate type."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comptoir.analytics import measures
from comptoir.functions.money import or_zero, ratio, total
from comptoir.models.facts import payment_totals, with_category, with_payments
from comptoir.operators.summaries import with_shares


def payment_mix(payments: DataFrame) -> DataFrame:
    """Return the payment count and amount per payment type, with their shares of the total."""
    type_totals = payments.groupBy("typepaiement").agg(
        F.count("*").alias("payments"), total("payment").alias("amount")
    )
    return with_shares(type_totals, payment_share="payments", amount_share="amount")


def basket_by_payment_type(facts: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the count and average full value of the orders in ``facts`` that used each payment type.

    An order with several payment types counts once under each. Its collected set of types is
    bounded by the number of payment methods, regardless of how many payments it has.
    """
    return (
        payment_totals(payments, types=F.collect_set(F.struct("typepaiement")))
        .join(facts, "order_id", "left_semi")
        .select(F.inline("types"), or_zero("payment").alias("payment"))
        .groupBy("typepaiement")
        .agg(measures.orders(), measures.average_order_value())
    )


def purchase_behavior(facts: DataFrame, payments: DataFrame) -> DataFrame:
    """Return average order value, mean item count and split-payment share by an order's maximum instalment count.

    ``facts`` must include line totals, and ``payments`` must include the raw ``payment_installments``.
    """
    return (
        with_payments(facts, payments, installments=F.max("payment_installments"))
        .groupBy("installments")
        .agg(
            measures.orders(),
            measures.average_order_value(),
            F.avg("item_count").alias("mean_items"),
            ratio(F.count_if(F.col("payment_count") > 1), F.count("*")).alias(
                "split_share"
            ),
        )
    )


def category_payment_allocation(
    items: DataFrame, payments: DataFrame, products: DataFrame
) -> DataFrame:
    """Return revenue by category and payment type, allocating each payment pro rata to its order's line amounts.

    A payment whose order has no line with a positive amount is allocated to a null category. Lines are
    pre-aggregated by category and payments by type, which limits join fan-out on very large orders.
    """
    lines = items.filter(
        F.col("order_id").isNotNull() & (F.col("total_item_amount") > 0)
    )
    category_weights = (
        with_category(lines, products, like=items)
        .groupBy("order_id", "category")
        .agg(F.sum("total_item_amount").alias("amount"))
        .withColumn(
            "portion",
            ratio("amount", F.sum("amount").over(Window.partitionBy("order_id"))),
        )
    )
    return (
        payments.groupBy("order_id", "typepaiement")
        .agg(F.sum("payment").cast("double").alias("paid"))
        .join(category_weights, "order_id", "left")
        .groupBy("category", "typepaiement")
        .agg(
            F.sum(F.col("paid") * F.coalesce("portion", F.lit(1.0))).alias("revenue"),
            F.count("order_id").alias("orders"),
        )
    )
