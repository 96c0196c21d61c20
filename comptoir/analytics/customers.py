"""Customer value and retention metrics. Orders without a customer are excluded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comptoir.analytics import measures
from comptoir.functions.dates import (
    truncate_to_day,
    days_between,
    month_index,
    truncate_to_month,
)
from comptoir.functions.money import to_cents, ratio, total
from comptoir.operators.ordering import quantile_groups
from comptoir.operators.quantiles import distribution_stats
from comptoir.operators.summaries import fill_missing_months, with_shares
from comptoir.session import checkpoint


def customer_value(facts: DataFrame) -> DataFrame:
    """Return each customer's order count, total spend, average order value, and first and last order times."""
    return (
        facts.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(
            measures.orders(),
            total("payment").alias("ca_total"),
            measures.average_order_value(),
            F.min("ordered_at").alias("first_order_at"),
            F.max("ordered_at").alias("last_order_at"),
            (F.count("*") > 1).alias("is_repeat"),
        )
    )


def cohort_retention(facts: DataFrame) -> DataFrame:
    """Return monthly active customers and retention rate for each cohort, defined by first-order month."""
    return (
        _get_active_months(facts)
        .groupBy("cohort_month", _months_since_cohort())
        .agg(F.count("*").alias("active_customers"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention_rate", ratio("active_customers", "cohort_size"))
    )


def monthly_customer_flow(facts: DataFrame) -> DataFrame:
    """Count each calendar month's new, retained and reactivated customers, and those lapsed since the prior month."""
    monthly_counts = (
        _get_active_months(facts)
        .groupBy("month")
        .agg(
            F.count("*").alias("active"),
            F.count_if(F.col("month") == F.col("cohort_month")).alias("new"),
            F.count_if(F.array_contains("months", F.add_months("month", -1))).alias(
                "retained"
            ),
        )
    )
    active, new, retained = map(F.col, ("active", "new", "retained"))
    return fill_missing_months(monthly_counts, active_before="active").select(
        "month",
        active.alias("active_customers"),
        new.alias("new_customers"),
        retained.alias("retained_customers"),
        (active - new - retained).alias("reactivated_customers"),
        (F.zeroifnull("active_before") - retained).alias("lapsed_customers"),
    )


def cohort_value(facts: DataFrame) -> DataFrame:
    """Return monthly revenue and cumulative revenue per customer for each cohort, defined by first-order month."""
    customer_months = (
        facts.dropna(subset=["customer_id", "ordered_at"])
        .groupBy("customer_id", truncate_to_month("ordered_at").alias("month"))
        .agg(measures.total_revenue())
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    cumulative_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        customer_months.groupBy("cohort_month", _months_since_cohort())
        .agg(total("revenue").alias("revenue"), F.count("*").alias("active_customers"))
        .withColumn("cohort_size", F.first("active_customers").over(cumulative_window))
        .withColumn(
            "value_per_customer",
            ratio(F.sum("revenue").over(cumulative_window), "cohort_size"),
        )
        .drop("active_customers")
    )


def repurchase_delay(facts: DataFrame) -> DataFrame:
    """Count each monthly cohort's customers who reordered on a later day, and summarise the days to repurchase."""
    purchase_days = (
        facts.select("customer_id", truncate_to_day("ordered_at").alias("day"))
        .dropna()
        .distinct()
    )
    customer_delays = (
        purchase_days.withColumn(
            "visit",
            F.row_number().over(Window.partitionBy("customer_id").orderBy("day")),
        )
        .filter(F.col("visit") <= 2)
        .groupBy("customer_id")
        .agg(
            truncate_to_month(F.min("day")).alias("cohort_month"),
            F.nullifzero(days_between(F.min("day"), F.max("day"))).alias("days"),
        )
    )
    delay_stats = distribution_stats(
        customer_delays, ["cohort_month"], "days", median_days=0.5, p90_days=0.9
    )
    return delay_stats.withColumnsRenamed(
        {"rows": "customers", "known": "returned_customers", "mean": "mean_days"}
    )


def customer_concentration(facts: DataFrame, num_groups: int = 10) -> DataFrame:
    """Split customers into ``num_groups`` equal-sized groups by descending spend, with each group's revenue share."""
    customer_spend = checkpoint(
        facts.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(measures.total_revenue())
    )
    [spend_group] = quantile_groups(
        customer_spend, [-to_cents(F.col("revenue"))], F.col("customer_id"), num_groups
    )
    summary = customer_spend.groupBy(spend_group.alias("spend_group")).agg(
        F.count("*").alias("customers"),
        F.min("revenue").alias("least_spend"),
        total("revenue").alias("revenue"),
    )
    return with_shares(summary, revenue_share="revenue")


def _months_since_cohort() -> Column:
    return (month_index("month") - month_index("cohort_month")).alias("months_since")


def _get_active_months(facts: DataFrame) -> DataFrame:
    """Return one row per customer and ``month`` with an order. The size of ``months`` is bounded by the date range."""
    return (
        facts.dropna(subset=["customer_id", "ordered_at"])
        .groupBy("customer_id")
        .agg(F.collect_set(truncate_to_month("ordered_at")).alias("months"))
        .select(
            "months",
            F.array_min("months").alias("cohort_month"),
            F.explode("months").alias("month"),
        )
    )
