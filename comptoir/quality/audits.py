"""Audits beyond the check suite: orphaned keys, payment reconciliation, join fan-out and spelling variants."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comptoir.functions.dates import truncate_to_month
from comptoir.functions.money import TOTAL_TYPE, or_zero, ratio
from comptoir.operators.summaries import union_all
from comptoir.quality.checks import check_relationship

# Foreign key relationships between raw tables: (child table, key column, parent table).
RELATIONS = {
    "orders_customers": ("raw_orders", "customer_id", "raw_customers"),
    "items_orders": ("raw_order_items", "order_id", "raw_orders"),
    "items_products": ("raw_order_items", "product_id", "raw_products"),
    "payments_orders": ("raw_payments", "order_id", "raw_orders"),
}
# Categorical columns that reports group by.
LABEL_COLUMNS = {
    "stg_orders": ("order_status",),
    "stg_customers": ("city", "etat"),
    "stg_payments": ("typepaiement",),
    "stg_products": ("category",),
}


def find_orphaned_keys(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return foreign keys with no matching parent row, which cause dropped rows or nulls in the marts."""
    return union_all(
        check_relationship(raw_tables[child], column, raw_tables[parent]).select(
            F.lit(name).alias("relation"), "*"
        )
        for name, (child, column, parent) in RELATIONS.items()
    )


def payment_reconciliation(facts: DataFrame) -> DataFrame:
    """Return orders whose payments differ from their line item total, with the likely cause."""
    difference = (F.col("payment") - F.col("item_amount")).cast(TOTAL_TYPE)
    reason = (
        F.when(F.col("item_count") == 0, "no_items")
        .when(F.col("payment_count") == 0, "no_payment")
        .when(difference < 0, "underpaid")
        .otherwise("overpaid")
    )
    return facts.filter(difference != 0).select(
        "order_id",
        "order_status",
        "item_amount",
        "payment",
        difference.alias("difference"),
        reason.alias("verdict"),
    )


def fanout_audit(sales_by_order_row: DataFrame, facts: DataFrame) -> DataFrame:
    """Compare revenue mart totals with order-level totals by purchase month to measure join fan-out."""
    month = truncate_to_month("ordered_at").alias("month")
    mart_totals = sales_by_order_row.groupBy(month).agg(
        F.sum("sales_rows").alias("mart_rows"),
        F.sum("payment").alias("mart_payment"),
        F.sum("total_item_amount").alias("mart_item_amount"),
    )
    order_totals = facts.groupBy(month).agg(
        F.count("*").alias("orders"),
        F.sum("payment").alias("true_payment"),
        F.sum("item_amount").alias("true_item_amount"),
    )
    combined = union_all([mart_totals, order_totals])
    totals = (
        (F.zeroifnull if name in ("mart_rows", "orders") else or_zero)(
            F.sum(name)
        ).alias(name)
        for name in combined.columns[1:]
    )
    return (
        combined.groupBy("month")
        .agg(*totals)
        .withColumn("payment_inflation", ratio("mart_payment", "true_payment"))
    )


def spelling_variants(
    models: Mapping[str, DataFrame], labels: Mapping[str, Sequence[str]] = LABEL_COLUMNS
) -> DataFrame:
    """Return labels that differ from the most frequent spelling only by case or surrounding spaces.

    Reports group by exact string value, so each variant produces a separate group.
    """
    values = union_all(
        models[model].unpivot(
            F.lit(model).alias("model"), list(columns), "column_name", "variant"
        )
        for model, columns in labels.items()
    )
    label_window = Window.partitionBy(
        "model", "column_name", F.lower(F.trim("variant"))
    )
    return (
        values.dropna()
        .groupBy("model", "column_name", "variant")
        .agg(F.count("*").alias("n_records"))
        .withColumn(
            "usual_spelling",
            F.first("variant").over(
                label_window.orderBy(F.desc("n_records"), "variant")
            ),
        )
        .filter(F.col("variant") != F.col("usual_spelling"))
    )
