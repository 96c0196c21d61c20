"""Data quality checks and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comptoir.maintenance.refresh import check_models
from comptoir.maintenance.stored import load_stored_marts
from comptoir.models.facts import with_items
from comptoir.quality import audits, checks
from comptoir.quality.checks import Check
from comptoir.quality.quarantine import quarantine
from comptoir.quality.suite import DEFAULT_SUITE, get_default_rule
from comptoir.shop import SALES_MODELS, Shop
from comptoir.sources.raw import Source, SourceLike
from comptoir.storage.warehouse import Warehouse

_ORDER_STATUSES = get_default_rule("stg_orders", "accepted_values:order_status")


def quality_report(
    spark: SparkSession,
    source: SourceLike,
    extra_checks: tuple[Check, ...] = (),
    from_database: str | None = None,
) -> DataFrame:
    """Run the data quality suite on all sixteen models, rebuilding the marts or reading them from a database."""
    marts = load_stored_marts(spark, from_database) if from_database else None
    return check_models(Shop(spark, source), DEFAULT_SUITE + extra_checks, marts)


def check_not_null(
    spark: SparkSession,
    source: SourceLike,
    model: str = "int_delivery",
    column: str = "delivered_at",
) -> DataFrame:
    """Return the rows of a model where the given column is null."""
    return checks.check_not_null(Shop(spark, source).model(model), column)


def check_unique(
    spark: SparkSession,
    source: SourceLike,
    model: str = "mart_customer_metrics",
    column: str = "customer_id",
) -> DataFrame:
    """Return the duplicate values in a model's column."""
    shop = Shop(spark, source)
    if model in SALES_MODELS and column in ("order_id", "customer_id"):
        return checks.check_unique(
            shop.sales_by_order_row.withColumnRenamed("sales_rows", checks.WEIGHT),
            column,
        )
    return checks.check_unique(shop.model(model), column)


def check_accepted_values(
    spark: SparkSession,
    source: SourceLike,
    model: str = "stg_orders",
    column: str = "order_status",
    values: tuple[str, ...] = _ORDER_STATUSES,
) -> DataFrame:
    """Return the values in a model's column that are not in the accepted set."""
    return checks.check_accepted_values(
        Shop(spark, source).model(model), column, values
    )


def check_expression(
    spark: SparkSession,
    source: SourceLike,
    model: str = "stg_payments",
    condition: str = "payment >= 0",
) -> DataFrame:
    """Return the rows of a model that violate a SQL condition."""
    return checks.check_expression(Shop(spark, source).model(model), condition)


def check_relationships(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find orphaned foreign keys that reference a missing order, customer or product."""
    return audits.find_orphaned_keys(Source.of(spark, source).read_all())


def quarantine_staging_rows(
    spark: SparkSession, source: SourceLike, database: str | None = None
) -> DataFrame:
    """Write each staging table's valid and invalid rows separately, and count them by reason."""
    return quarantine(
        Shop(spark, source).staging_models, Warehouse.named_or_sandbox(spark, database)
    )


def payment_reconciliation(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the orders whose payment total does not match their item total."""
    return audits.payment_reconciliation(Shop(spark, source).facts("items", "payments"))


def fanout_audit(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Measure how much join fan-out in the revenue mart overstates each month's revenue."""
    shop = Shop(spark, source)
    return audits.fanout_audit(
        shop.sales_by_order_row, with_items(shop.paid_purchases(), shop.items)
    )


def spelling_variants(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find statuses, locations, payment types and categories with inconsistent case or surrounding whitespace."""
    return audits.spelling_variants(Shop(spark, source).staging_models)
