"""Jobs that materialize a single mart. Each overwrites the table of the same name and returns it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.models import rollups
from comptoir.plans.periods import YEAR_END
from comptoir.shop import Shop
from comptoir.sources.raw import SourceLike
from comptoir.storage.warehouse import Warehouse


def mart_general(
    spark: SparkSession, source: SourceLike, database: str | None = None
) -> DataFrame:
    """Materialize the full sales fact table for the dashboard."""
    return _materialize_model(spark, source, "mart_general", database)


def mart_ca(
    spark: SparkSession, source: SourceLike, database: str | None = None
) -> DataFrame:
    """Materialize the mart for the dashboard's monthly and yearly revenue views."""
    return _materialize_model(spark, source, "mart_ca", database)


def mart_10category_winners(
    spark: SparkSession, source: SourceLike, database: str | None = None
) -> DataFrame:
    """Materialize the mart for the dashboard's category ranking."""
    return _materialize_model(spark, source, "mart_10category_winners", database)


def mart_customer_metrics(
    spark: SparkSession, source: SourceLike, database: str | None = None
) -> DataFrame:
    """Materialize the mart for the dashboard's customer views."""
    return _materialize_model(spark, source, "mart_customer_metrics", database)


def mart_topcity(
    spark: SparkSession, source: SourceLike, database: str | None = None
) -> DataFrame:
    """Materialize the mart for the dashboard's city ranking."""
    return _materialize_model(spark, source, "mart_topcity", database)


def mart_avgbasket(
    spark: SparkSession, source: SourceLike, database: str | None = None
) -> DataFrame:
    """Materialize the distinct payment amounts per city."""
    return _materialize_model(spark, source, "mart_avgbasket", database)


def mart_delivery_delay(
    spark: SparkSession, source: SourceLike, database: str | None = None
) -> DataFrame:
    """Materialize each order's location and days to delivery."""
    return _materialize_model(spark, source, "mart_delivery_delay", database)


def mart_customer_rfm(
    spark: SparkSession,
    source: SourceLike,
    database: str | None = None,
    as_of: date | None = YEAR_END,
) -> DataFrame:
    """Materialize the dashboard's RFM scores and segments, where 1 is the best score."""
    return _materialize_model(spark, source, "mart_customer_rfm", database, as_of)


def mart_daily_revenue(
    spark: SparkSession, source: SourceLike, database: str | None = None
) -> DataFrame:
    """Materialize payment totals by purchase date."""
    shop = Shop(spark, source)
    return _save_table(
        "mart_daily_revenue",
        rollups.mart_daily_revenue(shop.orders, shop.payments),
        database,
    )


def mart_monthly_revenue(
    spark: SparkSession, source: SourceLike, database: str | None = None
) -> DataFrame:
    """Materialize payment totals by purchase year and month."""
    shop = Shop(spark, source)
    return _save_table(
        "mart_monthly_revenue",
        rollups.mart_monthly_revenue(shop.orders, shop.payments),
        database,
    )


def mart_axe1(
    spark: SparkSession, source: SourceLike, database: str | None = None
) -> DataFrame:
    """Materialize monthly order count, item revenue and average item amount, and return them sorted by month."""
    shop = Shop(spark, source)
    stored_df = _save_table(
        "mart_axe1", rollups.mart_axe1(shop.orders, shop.items), database
    )
    return stored_df.orderBy(F.asc_nulls_last("mois_de_commande"))


def _materialize_model(
    spark: SparkSession,
    source: SourceLike,
    name: str,
    database: str | None,
    as_of: date | None = None,
) -> DataFrame:
    return _save_table(name, Shop(spark, source).model(name, as_of), database)


def _save_table(table: str, rows: DataFrame, database: str | None) -> DataFrame:
    return Warehouse.named_or_sandbox(rows.sparkSession, database).replace(table, rows)
