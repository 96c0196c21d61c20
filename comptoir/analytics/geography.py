"""Sales by geography. States and cities are matched exactly, so ``sp`` and ``SP`` are different states."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.analytics import measures
from comptoir.functions.money import ratio
from comptoir.functions.states import state_name
from comptoir.operators.ordering import top
from comptoir.operators.summaries import scalar_aggregate, with_shares
from comptoir.session import checkpoint


def revenue_by_state(facts: DataFrame) -> DataFrame:
    """Return revenue, orders, customers and revenue share per state. Orders without a state are grouped under null."""
    states = facts.groupBy("etat").agg(
        measures.total_revenue(), measures.orders(), measures.customers()
    )
    named_states = states.select(
        "etat", state_name("etat").alias("state_name"), "revenue", "orders", "customers"
    )
    return with_shares(named_states, revenue_share="revenue")


def top_cities(facts: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` cities by revenue, breaking ties by name."""
    cities = (
        facts.dropna(subset="city_etat")
        .groupBy("city_etat")
        .agg(measures.total_revenue(), measures.orders())
    )
    return top(cities, [F.desc("revenue"), "city_etat"], n)


def basket_by_city(facts: DataFrame) -> DataFrame:
    """Return the order count and average order value per city."""
    return facts.groupBy("etat", "city_etat").agg(
        measures.orders(), measures.average_order_value()
    )


def underperforming_zones(facts: DataFrame) -> DataFrame:
    """Return states with revenue below the per-state average or mean delivery time above the per-order average."""
    states = checkpoint(
        facts.dropna(subset="etat")
        .groupBy("etat")
        .agg(
            measures.total_revenue(),
            F.sum("delai_livraison").alias("days"),
            F.count("delai_livraison").alias("delivered"),
        )
    )
    mean_days = ratio("days", "delivered")
    # Multiplying instead of dividing keeps the comparison in exact cents.
    low_revenue = F.col("revenue") * scalar_aggregate(
        states, F.count("*")
    ) < scalar_aggregate(states, F.sum("revenue"))
    slow_delivery = mean_days > scalar_aggregate(
        states, ratio(F.sum("days"), F.sum("delivered"))
    )
    return states.select(
        "etat",
        "revenue",
        mean_days.alias("mean_days"),
        low_revenue.alias("low_revenue"),
        F.coalesce(slow_delivery, F.lit(False)).alias("slow_delivery"),
    ).filter(F.col("low_revenue") | F.col("slow_delivery"))
