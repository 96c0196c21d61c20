"""Revenue metrics: KPIs, growth, seasonality, the revenue cube, rolling windows and anomalies."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comptoir.analytics import measures
from comptoir.functions.dates import truncate_to_day, truncate_to_month
from comptoir.functions.money import or_zero, ratio, total
from comptoir.operators.summaries import (
    date_spine,
    fill_missing_months,
    scalar_aggregate,
)
from comptoir.session import checkpoint

TRAILING_DAYS = 30
# Approximate ratio of standard deviation to mean absolute deviation for a normal distribution.
_ABS_DEVIATION_TO_STDDEV = 1.25


def kpi_overview(facts: DataFrame) -> DataFrame:
    """Return a single row with revenue, orders, customers and average order value."""
    return facts.agg(
        measures.total_revenue(),
        measures.orders(),
        measures.customers(),
        measures.average_order_value(),
    )


def monthly_kpis(facts: DataFrame) -> DataFrame:
    """Return revenue, orders and average order value for each month with orders. Undated orders have a null month."""
    by_month = facts.groupBy(truncate_to_month("ordered_at").alias("month"))
    return by_month.agg(
        measures.total_revenue(), measures.orders(), measures.average_order_value()
    )


def revenue_growth(facts: DataFrame, months: int = 1) -> DataFrame:
    """Compare each calendar month's revenue with that of ``months`` months earlier, filling missing months with 0.

    ``growth`` is a fraction, and is null if the earlier month is out of range or has zero revenue.
    """
    series = fill_missing_months(
        _monthly_revenue(facts), months, previous_revenue="revenue"
    )
    return series.withColumn(
        "growth",
        ratio(F.col("revenue") - F.col("previous_revenue"), "previous_revenue"),
    )


def seasonality(facts: DataFrame) -> DataFrame:
    """Return the mean revenue for each month of the year, and its ratio to the overall monthly mean."""
    series = fill_missing_months(_monthly_revenue(facts))
    mean_revenue = ratio(F.sum("revenue"), F.count("*"))
    return (
        series.groupBy(F.month("month").alias("month_of_year"))
        .agg(F.count("*").alias("months"), mean_revenue.alias("mean_revenue"))
        .withColumn(
            "seasonal_index",
            ratio("mean_revenue", scalar_aggregate(series, mean_revenue)),
        )
    )


def revenue_cube(facts: DataFrame) -> DataFrame:
    """Return the KPIs for every combination of month, state and status, including subtotals.

    Flags such as ``all_months`` distinguish subtotals from null dimension values. Each customer has
    one state, so distinct customer counts are additive across states. Only four of the eight grouping
    sets are therefore computed from the orders; the rest are rolled up from those.
    """
    dimensions = ["month", "order_status", "all_months", "all_statuses"]
    by_state = (
        facts.withColumn("month", truncate_to_month("ordered_at"))
        .groupingSets(
            [
                ["etat", "month", "order_status"],
                ["etat", "month"],
                ["etat", "order_status"],
                ["etat"],
            ],
            "etat",
            "month",
            "order_status",
        )
        .agg(
            F.grouping("month").cast("boolean").alias("all_months"),
            F.grouping("order_status").cast("boolean").alias("all_statuses"),
            measures.total_revenue(),
            measures.orders(),
            measures.customers(),
        )
    )
    return (
        by_state.groupingSets([[*dimensions, "etat"], dimensions], *dimensions, "etat")
        .agg(
            F.grouping("etat").cast("boolean").alias("all_states"),
            total("revenue").alias("revenue"),
            F.sum("orders").alias("orders"),
            F.sum("customers").alias("customers"),
        )
        .select(
            *(
                "month",
                "etat",
                "order_status",
                "all_months",
                "all_states",
                "all_statuses",
            ),
            *(
                "revenue",
                "orders",
                "customers",
                ratio("revenue", "orders").alias("aov"),
            ),
        )
    )


def rolling_kpis(facts: DataFrame) -> DataFrame:
    """Return revenue, year-to-date revenue and trailing 30-day KPIs for every calendar day.

    Distinct customer counts are exact without exploding orders into 30 windows. Each purchase day
    counts its customer until their next purchase day, for at most 30 days. Every window therefore
    counts each customer exactly once, which makes the counts additive.
    """
    customer_days = (
        facts.filter(F.col("ordered_at").isNotNull())
        .groupBy("customer_id", truncate_to_day("ordered_at").alias("jour"))
        .agg(measures.total_revenue(), measures.orders())
    )
    # Pre-aggregating limits skew: each customer's window partition has at most one row per day.
    days_to_next_order = F.datediff(
        F.lead("jour").over(Window.partitionBy("customer_id").orderBy("jour")), "jour"
    )
    partial_totals = checkpoint(
        customer_days.withColumn(
            "stands_for", F.least(days_to_next_order, F.lit(TRAILING_DAYS))
        )
        .groupBy("jour", "stands_for")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("orders").alias("orders"),
            F.count("customer_id").alias("buyers"),
        )
    )

    age = F.col("age")
    trailing_totals = (
        partial_totals.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(TRAILING_DAYS - 1)))
        )
        .groupBy(F.date_add("jour", age).alias("jour"))
        .agg(
            F.sum(F.when(age == 0, F.col("revenue"))).alias("revenue"),
            F.sum("revenue").alias("revenue_30d"),
            F.sum("orders").alias("orders_30d"),
            F.sum(F.when(age < F.col("stands_for"), F.col("buyers"))).alias(
                "customers_30d"
            ),
        )
    )
    ytd_window = Window.partitionBy(F.year("jour")).orderBy("jour")
    return (
        date_spine(partial_totals)
        .join(trailing_totals, "jour", "left")
        .select(
            "jour",
            or_zero("revenue").alias("revenue"),
            or_zero(F.sum("revenue").over(ytd_window)).alias("revenue_ytd"),
            or_zero("revenue_30d").alias("revenue_30d"),
            F.zeroifnull("orders_30d").alias("orders_30d"),
            F.zeroifnull("customers_30d").alias("customers_30d"),
        )
    )


def revenue_anomalies(
    facts: DataFrame, as_of: date | None = None, weeks: int = 8, threshold: float = 4.0
) -> DataFrame:
    """Return the days before ``as_of`` (default: today) with zero revenue (outages) or outlier revenue.

    An outlier is more than ``threshold`` standard deviations from the baseline. The baseline is the median of
    the previous ``weeks`` same weekdays with positive revenue, so neither a promotion nor an outage of any length
    distorts it. The standard deviation is estimated from their mean absolute deviation around that median, with a
    floor of 10% of the median. Outlier detection needs all ``weeks`` observations; outage detection needs only two.
    """
    last_day = (as_of or date.today()) - timedelta(1)
    daily = (
        facts.groupBy(truncate_to_day("ordered_at").alias("jour"))
        .agg(measures.total_revenue())
        .filter(F.col("jour") <= last_day)
    )
    daily = checkpoint(daily)
    calendar = daily.select(
        F.explode(F.sequence(F.min("jour"), F.lit(last_day))).alias("jour")
    )

    revenue = F.col("revenue").cast("double")
    baseline = F.col("usual_revenue")
    history_window = (
        Window.partitionBy(F.weekday("jour"))
        .orderBy("jour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history = F.array_sort(
        F.slice(
            F.reverse(
                F.collect_list(F.when(revenue > 0, revenue)).over(history_window)
            ),
            1,
            weeks,
        )
    )
    history_size = F.size("earlier")
    middle_values = (
        F.get("earlier", F.shiftright(index, 1))
        for index in (history_size - 1, history_size)
    )
    mean_abs_dev = ratio(
        F.aggregate("earlier", F.lit(0.0), lambda acc, x: acc + F.abs(x - baseline)),
        history_size,
    )
    return (
        calendar.join(daily, "jour", "left")
        .withColumns({"revenue": or_zero("revenue"), "earlier": history})
        .filter(history_size >= 2)
        .withColumn("usual_revenue", sum(middle_values) / 2)
        .withColumn(
            "deviations",
            (revenue - baseline)
            / F.greatest(_ABS_DEVIATION_TO_STDDEV * mean_abs_dev, baseline / 10),
        )
        .withColumn("is_outage", revenue == 0)
        .filter(
            F.col("is_outage")
            | ((history_size == weeks) & (F.abs("deviations") > threshold))
        )
        .drop("earlier")
    )


def _monthly_revenue(facts: DataFrame) -> DataFrame:
    return monthly_kpis(facts.filter(F.col("ordered_at").isNotNull())).select(
        "month", "revenue"
    )
