"""Order file ingestion and change data capture (CDC) jobs. Pass a ``database`` to resume from the previous run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comptoir.maintenance import updates
from comptoir.models import changes
from comptoir.models.staging import stg_payments
from comptoir.sources.order_files import ingest_order_lines
from comptoir.sources.raw import Source, SourceLike
from comptoir.storage.warehouse import Warehouse


def ingest_order_files(
    spark: SparkSession, source: SourceLike, database: str | None = None
) -> DataFrame:
    """Load order CSV files into a typed table and quarantine malformed lines."""
    lines = Source.of(spark, source).read("raw_order_file_lines")
    return ingest_order_lines(lines, Warehouse.named_or_new(spark, database))


def merge_order_updates(
    spark: SparkSession, source: SourceLike, database: str | None = None
) -> DataFrame:
    """Merge the change log's inserts, updates and deletes into the stored orders."""
    orders, change_log = (
        Source.of(spark, source).read_all(["raw_orders", "raw_order_updates"]).values()
    )
    return updates.merge_order_updates(
        orders, change_log, Warehouse.named_or_new(spark, database)
    )


def incremental_monthly_revenue(
    spark: SparkSession, source: SourceLike, database: str | None = None
) -> DataFrame:
    """Refresh the monthly revenue table, overwriting only the months affected by the change log."""
    tables = ["raw_orders", "raw_payments", "raw_order_updates"]
    orders, payments, change_log = Source.of(spark, source).read_all(tables).values()
    warehouse = Warehouse.named_or_new(spark, database)
    return updates.incremental_monthly_revenue(
        orders, stg_payments(payments), change_log, warehouse
    )


def order_status_history(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Build each order's status history from the change log, with one row per status interval."""
    return changes.order_status_history(
        Source.of(spark, source).read("raw_order_updates")
    )
