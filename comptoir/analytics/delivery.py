"""Logistics metrics: delivery time, on-time rate and open order backlog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comptoir.functions.dates import truncate_to_day, days_between, truncate_to_month
from comptoir.functions.money import or_zero, ratio, total
from comptoir.operators.joins import lookup_join
from comptoir.operators.quantiles import distribution_stats
from comptoir.operators.summaries import scalar_aggregate
from comptoir.session import checkpoint

# Orders in these statuses will never be delivered.
ABANDONED_STATUSES = ("canceled", "unavailable")


def delivery_performance(facts: DataFrame) -> DataFrame:
    """Return the mean, exact median and exact 90th percentile of days from purchase to delivery, per state."""
    delay_stats = distribution_stats(
        facts, ["etat"], "delai_livraison", median_days=0.5, p90_days=0.9
    )
    return delay_stats.withColumnsRenamed(
        {"rows": "orders", "known": "delivered_orders", "mean": "mean_days"}
    )


def on_time_delivery(facts: DataFrame) -> DataFrame:
    """Return on-time metrics by state and purchase month. Delivery at any time on ``promised_on`` is on time."""
    days_late = days_between("promised_on", "delivered_at")
    return (
        facts.dropna(subset=["promised_on", "delivered_at"])
        .groupBy("etat", truncate_to_month("ordered_at").alias("month"))
        .agg(
            F.count("*").alias("delivered_orders"),
            F.count_if(days_late > 0).alias("late_orders"),
            ratio(F.count_if(days_late <= 0), F.count("*")).alias("on_time_rate"),
            F.avg(F.when(days_late > 0, days_late)).alias("mean_days_late"),
        )
    )


def order_funnel(facts: DataFrame) -> DataFrame:
    """Count approved, delivered and abandoned orders per purchase month, and sum the payments on abandoned orders."""
    is_abandoned = F.col("order_status").isin(*ABANDONED_STATUSES)
    seconds_to_approval = (F.col("approved_at") - F.col("ordered_at")).cast("bigint")
    return facts.groupBy(truncate_to_month("ordered_at").alias("month")).agg(
        F.count("*").alias("orders"),
        F.count("approved_at").alias("approved_orders"),
        F.count("delivered_at").alias("delivered_orders"),
        F.count_if(is_abandoned).alias("abandoned_orders"),
        or_zero(F.sum(F.when(is_abandoned, F.col("payment")))).alias(
            "abandoned_revenue"
        ),
        F.avg(seconds_to_approval / 3600).alias("mean_hours_to_approval"),
    )


def seller_performance(facts: DataFrame, items: DataFrame) -> DataFrame:
    """Return each seller's sales, mean delivery time and late rate, over their orders present in ``facts``.

    ``facts`` must include ``promised_on``, and ``items`` must include the raw ``seller_id``.
    """
    sales = (
        items.dropna(subset=["order_id", "seller_id"])
        .groupBy("order_id", "seller_id")
        .agg(F.count("*").alias("units"), F.sum("total_item_amount").alias("revenue"))
    )
    is_late = days_between("promised_on", "delivered_at") > 0
    deliveries = facts.select(
        "order_id", "delai_livraison", is_late.cast("int").alias("late")
    )
    return (
        lookup_join(sales, "order_id", deliveries, how="inner", like=items)
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("orders"),
            F.sum("units").alias("units"),
            total("revenue").alias("revenue"),
            F.avg("delai_livraison").alias("mean_days"),
            F.avg("late").alias("late_rate"),
        )
    )


def delivery_backlog(facts: DataFrame) -> DataFrame:
    """Return the count and mean age of orders placed but not yet delivered, per day and state.

    The series ends on the latest purchase date. To avoid exploding each order into one row per open
    day, a running count is incremented on its purchase date and decremented on its delivery date.
    """
    intervals = checkpoint(
        facts.filter(
            F.col("ordered_at").isNotNull()
            & ~F.col("order_status").isin(*ABANDONED_STATUSES)
        )
        .groupBy(
            "etat",
            truncate_to_day("ordered_at").alias("opens"),
            truncate_to_day("delivered_at").alias("closes"),
        )
        .count()
    )

    def build_delta(date_col: str, sign: int) -> Column:
        return F.struct(
            F.col(date_col).alias("day"), (sign * F.col("count")).alias("orders")
        )

    daily_deltas = (
        intervals.filter(F.col("closes").isNull() | (F.col("closes") > F.col("opens")))
        .select(
            "etat",
            "opens",
            F.inline(F.array(build_delta("opens", 1), build_delta("closes", -1))),
        )
        .groupBy("etat", "day")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum(F.col("orders") * F.unix_date("opens")).alias("opening_days"),
        )
        .withColumn("last_day", scalar_aggregate(intervals, F.max("opens")))
        .filter(F.col("day") <= F.col("last_day"))
    )
    state_window = Window.partitionBy("etat").orderBy("day")
    running_totals = daily_deltas.select(
        "etat",
        F.sequence(
            "day",
            F.coalesce(F.date_sub(F.lead("day").over(state_window), 1), "last_day"),
        ).alias("days"),
        F.sum("orders").over(state_window).alias("open_orders"),
        F.sum("opening_days").over(state_window).alias("opening_days"),
    )
    total_age_days = F.col("open_orders") * F.unix_date("jour") - F.col("opening_days")
    return (
        running_totals.filter(F.col("open_orders") > 0)
        .withColumn("jour", F.explode("days"))
        .select(
            "jour",
            "etat",
            "open_orders",
            ratio(total_age_days, "open_orders").alias("mean_age_days"),
        )
    )
