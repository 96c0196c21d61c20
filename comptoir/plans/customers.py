"""Customer value, retention and segmentation jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from comptoir.analytics import customers, segments
from comptoir.models import rfm
from comptoir.plans.periods import HALF_YEAR, YEAR_END
from comptoir.session import run_concurrently
from comptoir.shop import Shop
from comptoir.sources.raw import SourceLike


def customer_value(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Summarize each customer's orders, spend, and first and last purchase."""
    return customers.customer_value(Shop(spark, source).facts("payments"))


def cohort_retention(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute monthly customer retention for each cohort, defined by first-order month."""
    return customers.cohort_retention(Shop(spark, source).facts())


def cohort_value(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute average cumulative spend per customer for each cohort, defined by first-order month."""
    return customers.cohort_value(Shop(spark, source).facts("payments"))


def repurchase_delay(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Measure the time between customers' first and second orders."""
    return customers.repurchase_delay(Shop(spark, source).facts())


def customer_concentration(
    spark: SparkSession, source: SourceLike, groups: int = 10
) -> DataFrame:
    """Compute revenue share by customer quantile (deciles by default)."""
    return customers.customer_concentration(
        Shop(spark, source).facts("payments"), groups
    )


def monthly_customer_flow(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count each month's new, retained, reactivated and lapsed customers."""
    return customers.monthly_customer_flow(Shop(spark, source).facts())


def rfm_metrics(
    spark: SparkSession, source: SourceLike, as_of: date | None = YEAR_END
) -> DataFrame:
    """Compute recency, frequency and monetary value from the sales fact table (first stage of the RFM mart)."""
    return rfm.rfm_metrics(
        Shop(spark, source).sales_by_order_row, as_of, weight="sales_rows"
    )


def rfm_scores(
    spark: SparkSession, source: SourceLike, as_of: date | None = YEAR_END
) -> DataFrame:
    """Add exact quintile scores, where 1 is best (second stage of the RFM mart)."""
    return rfm.rfm_scores(rfm_metrics(spark, source, as_of))


def rfm_segments(
    spark: SparkSession, source: SourceLike, as_of: date | None = YEAR_END
) -> DataFrame:
    """Add segment labels and return the RFM mart without materializing it."""
    return rfm.rfm_segments(rfm_scores(spark, source, as_of))


def rfm_conventional(
    spark: SparkSession, source: SourceLike, as_of: date | None = YEAR_END
) -> DataFrame:
    """Segment customers using conventional RFM: orders and payments count once, and 5 is the best score."""
    return rfm.rfm_conventional(Shop(spark, source).facts("payments"), as_of)


def rfm_segment_summary(
    spark: SparkSession, source: SourceLike, as_of: date | None = YEAR_END
) -> DataFrame:
    """Summarize each segment under both mart and conventional RFM scoring."""
    shop = Shop(spark, source)
    facts = shop.facts("payments")
    mart, conventional = run_concurrently(
        spark,
        lambda: shop.model("mart_customer_rfm", as_of),
        lambda: rfm.rfm_conventional(facts, as_of),
    )
    return segments.rfm_segment_summary({"mart": mart, "conventional": conventional})


def rfm_segment_migration(
    spark: SparkSession,
    source: SourceLike,
    start: date = HALF_YEAR,
    end: date = YEAR_END,
) -> DataFrame:
    """Compute customer transitions between conventional RFM segments from one date to another."""
    return segments.rfm_segment_migration(
        Shop(spark, source).facts("payments"), start, end
    )
