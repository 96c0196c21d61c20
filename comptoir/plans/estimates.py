"""Jobs that compute approximate aggregates using data sketches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from comptoir.analytics import sketches
from comptoir.models.rfm import customer_metrics
from comptoir.plans.periods import YEAR_END
from comptoir.shop import Shop
from comptoir.sources.raw import SourceLike
from comptoir.storage.warehouse import Warehouse


def approx_active_customers(
    spark: SparkSession, source: SourceLike, database: str | None = None
) -> DataFrame:
    """Store a customer sketch per month and state, and estimate distinct customer counts with subtotals."""
    sketches_df = sketches.customer_sketches(Shop(spark, source).facts("state"))
    stored_df = Warehouse.named_or_sandbox(spark, database).replace(
        "customer_sketches", sketches_df
    )
    return sketches.approx_active_customers(stored_df)


def approx_basket_percentiles(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute approximate order value percentiles by state."""
    return sketches.approx_basket_percentiles(
        Shop(spark, source).facts("payments", "state")
    )


def approx_rfm_scores(
    spark: SparkSession, source: SourceLike, as_of: date | None = YEAR_END
) -> DataFrame:
    """Score customers against approximate quintile thresholds, giving tied values the same score."""
    return sketches.approx_rfm_scores(
        customer_metrics(Shop(spark, source).facts("payments"), as_of)
    )


def approx_best_sellers(
    spark: SparkSession, source: SourceLike, min_share: float = 0.001
) -> DataFrame:
    """Find the best-selling products without computing a count for every product."""
    return sketches.approx_best_sellers(Shop(spark, source).items, min_share)
