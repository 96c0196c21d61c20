"""Derive the current orders and their status history from the order change log.

The log may contain duplicate and out-of-order updates. An order's latest update is the one with
the greatest ``updated_at``, with ties broken by ``update_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.models.staging import UNKNOWN
from comptoir.operators.joins import lookup_join
from comptoir.operators.runs import value_runs
from comptoir.sources.schemas import ORDER_COLUMNS

VERSION_COLUMNS = ("updated_at", "update_id")
DELETED = "deleted"


def latest_updates(updates: DataFrame, applied: DataFrame | None = None) -> DataFrame:
    """Return the latest update for each order, skipping orders with the same or a newer version in ``applied``."""
    payload_columns = [
        name for name in updates.columns if name not in ("order_id", *VERSION_COLUMNS)
    ]
    latest = updates.groupBy("order_id").agg(
        F.max(F.struct(*VERSION_COLUMNS, *payload_columns)).alias("latest")
    )
    latest = latest.select("order_id", "latest.*")
    if applied is not None:
        applied_versions = applied.groupBy("order_id").agg(
            F.max(F.struct(*VERSION_COLUMNS)).alias("known")
        )
        is_newer = F.col("known").isNull() | (
            F.struct(*VERSION_COLUMNS) > F.col("known")
        )
        latest = latest.join(applied_versions, "order_id", "left").filter(is_newer)
    return latest.select(*updates.columns)


def non_deleted_orders(latest: DataFrame) -> DataFrame:
    """Convert the output of :func:`latest_updates` to raw order rows, excluding deletes."""
    return latest.filter(~F.col("is_deleted")).select(*ORDER_COLUMNS)


def apply_order_updates(raw_orders: DataFrame, latest: DataFrame) -> DataFrame:
    """Apply :func:`latest_updates` to the raw orders. Other rows are preserved, including duplicates and null ids."""
    unchanged_orders = lookup_join(
        raw_orders, "order_id", latest.select("order_id"), how="left_anti"
    )
    return unchanged_orders.unionByName(non_deleted_orders(latest))


def order_status_history(updates: DataFrame) -> DataFrame:
    """Return one row per order and continuous period in a status (SCD Type 2). Deletes get the status ``deleted``."""
    status = F.when(F.col("is_deleted"), DELETED).otherwise(
        F.coalesce("order_status", F.lit(UNKNOWN))
    )
    events = updates.select(
        "order_id", *VERSION_COLUMNS, status.alias("order_status")
    ).distinct()
    return value_runs(events, "order_id", *VERSION_COLUMNS, "order_status").select(
        "order_id",
        F.col("run").alias("version"),
        "order_status",
        F.col("starts").alias("valid_from"),
        F.col("ends").alias("valid_to"),
        F.col("ends").isNull().alias("is_current"),
    )
