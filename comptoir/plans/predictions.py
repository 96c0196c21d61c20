"""Forecasting and ML jobs. Jobs with a cutoff log their holdout metrics and write them to ``<job>_accuracy``."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from comptoir.learning import clusters, customers, delivery, forecasts, influence
from comptoir.models.facts import purchase_times
from comptoir.models.rfm import customer_metrics
from comptoir.plans.periods import HALF_YEAR, THIRD_QUARTER_END, YEAR_END
from comptoir.shop import Shop
from comptoir.sources.raw import SourceLike
from comptoir.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


def revenue_forecast(
    spark: SparkSession, source: SourceLike, horizon: int = 3
) -> DataFrame:
    """Forecast each state's monthly revenue using a linear trend."""
    return forecasts.revenue_forecast(
        Shop(spark, source).facts("payments", "state"), "etat", horizon
    )


def product_demand_smoothing(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Forecast next month's demand per product from the smoothed level and trend of monthly units sold."""
    shop = Shop(spark, source)
    return forecasts.product_demand_smoothing(purchase_times(shop.orders), shop.items)


def daily_revenue_forecast(
    spark: SparkSession,
    source: SourceLike,
    cutoff: date = THIRD_QUARTER_END,
    days: int = 92,
    database: str | None = None,
) -> DataFrame:
    """Forecast each state's daily revenue from trend, day of week and seasonality."""
    predictions = forecasts.daily_revenue_forecast(
        Shop(spark, source).facts("payments", "state"), cutoff, days
    )
    return _publish_model_results(
        "daily_revenue_forecast",
        predictions,
        forecasts.daily_revenue_accuracy,
        database,
    )


def delivery_delay_model(
    spark: SparkSession,
    source: SourceLike,
    cutoff: date = HALF_YEAR,
    database: str | None = None,
) -> DataFrame:
    """Predict each order's days to delivery from features known at purchase time."""
    predictions = delivery.predict_delivery_days(
        Shop(spark, source).facts("promise", "state"), cutoff
    )
    return _publish_model_results(
        "delivery_delay_model", predictions, delivery.delivery_accuracy, database
    )


def churn_risk(
    spark: SparkSession,
    source: SourceLike,
    cutoff: date = HALF_YEAR,
    days: int = 180,
    database: str | None = None,
) -> DataFrame:
    """Predict customer churn, defined as placing no order within the forecast horizon."""
    predictions = customers.predict_churn(Shop(spark, source).facts(), cutoff, days)
    return _publish_model_results(
        "churn_risk", predictions, customers.churn_accuracy, database
    )


def customer_spend_forecast(
    spark: SparkSession,
    source: SourceLike,
    cutoff: date = HALF_YEAR,
    days: int = 180,
    database: str | None = None,
) -> DataFrame:
    """Predict each customer's spend over the forecast horizon."""
    predictions = customers.predict_spend(
        Shop(spark, source).facts("payments"), cutoff, days
    )
    return _publish_model_results(
        "customer_spend_forecast", predictions, customers.spend_accuracy, database
    )


def rfm_clusters(
    spark: SparkSession, source: SourceLike, as_of: date | None = YEAR_END, k: int = 5
) -> DataFrame:
    """Cluster customers by recency, frequency and monetary value using k-means."""
    return clusters.rfm_clusters(
        customer_metrics(Shop(spark, source).facts("payments"), as_of), k
    )


def revenue_drivers(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Rank category, price, location, payment method, instalments and season by how well they explain order value."""
    shop = Shop(spark, source)
    features = influence.order_profiles(
        shop.facts("state"), shop.items, shop.payments_with_installments, shop.products
    )
    return influence.rank_factors(features)


def _publish_model_results(
    job_name: str,
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
    database: str | None,
) -> DataFrame:
    warehouse = Warehouse.named_or_sandbox(predictions.sparkSession, database)
    for metric, value, baseline in warehouse.replace(
        f"{job_name}_accuracy", evaluate(predictions)
    ).collect():
        logger.info(
            "%s: held-out %s is %s (baseline %s)", job_name, metric, value, baseline
        )
    return predictions.drop("baseline")
