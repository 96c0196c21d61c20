"""Jobs that report revenue by time period and location."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from comptoir.analytics import geography, revenue
from comptoir.plans.periods import YEAR_END
from comptoir.shop import Shop
from comptoir.sources.raw import SourceLike


def kpi_overview(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute the overall KPIs: revenue, orders, customers and average order value."""
    return revenue.kpi_overview(Shop(spark, source).facts("payments"))


def monthly_kpis(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute revenue, order count and average order value by month."""
    return revenue.monthly_kpis(Shop(spark, source).paid_purchases())


def mom_growth(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute month-over-month revenue growth for every calendar month."""
    return revenue.revenue_growth(Shop(spark, source).paid_purchases(), months=1)


def yoy_growth(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute year-over-year revenue growth for every calendar month."""
    return revenue.revenue_growth(Shop(spark, source).paid_purchases(), months=12)


def revenue_anomalies(
    spark: SparkSession,
    source: SourceLike,
    as_of: date | None = YEAR_END,
    weeks: int = 8,
    threshold: float = 4.0,
) -> DataFrame:
    """Detect days with no revenue or with revenue far from the baseline for that day of the week."""
    return revenue.revenue_anomalies(
        Shop(spark, source).paid_purchases(), as_of, weeks, threshold
    )


def seasonality(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compare revenue for each month of the year with the monthly average."""
    return revenue.seasonality(Shop(spark, source).paid_purchases())


def rolling_kpis(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute daily revenue with year-to-date and trailing 30-day metrics."""
    return revenue.rolling_kpis(Shop(spark, source).facts("payments"))


def revenue_cube(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Pre-aggregate the KPIs for every combination of month, state and status filters."""
    return revenue.revenue_cube(Shop(spark, source).facts("payments", "state"))


def revenue_by_state(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute revenue, order count, customer count and revenue share by state."""
    return geography.revenue_by_state(Shop(spark, source).facts("payments", "state"))


def top_cities(spark: SparkSession, source: SourceLike, n: int = 10) -> DataFrame:
    """Return the top cities by revenue."""
    return geography.top_cities(Shop(spark, source).facts("payments", "city"), n)


def basket_by_city(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute average order value by city, counting each order once."""
    return geography.basket_by_city(Shop(spark, source).facts("payments", "city"))


def underperforming_zones(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Flag the states with low revenue or slow deliveries."""
    return geography.underperforming_zones(
        Shop(spark, source).facts("payments", "state")
    )
