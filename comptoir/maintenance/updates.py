"""Apply the order change log to stored tables incrementally, writing only the affected rows.

The tables track the applied version of each order, so updates are idempotent: a log can be
replayed, split into batches or applied out of order with the same result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.functions.dates import truncate_to_month
from comptoir.models.changes import (
    VERSION_COLUMNS,
    latest_updates,
    non_deleted_orders,
    apply_order_updates,
)
from comptoir.models.rollups import mart_monthly_revenue
from comptoir.models.staging import stg_orders
from comptoir.operators.joins import lookup_join
from comptoir.operators.summaries import union_all
from comptoir.session import materialize_with_stats, spooled
from comptoir.sources.schemas import SCHEMAS, schema_ddl
from comptoir.storage.incremental import AppendTable, KeyedTable
from comptoir.storage.warehouse import Warehouse


def create_order_keyed_table(
    warehouse: Warehouse, name: str, initial_load: Callable[[], DataFrame]
) -> KeyedTable:
    """Create a table keyed by ``order_id``, with any number of rows per order, for :func:`replace_orders`."""
    version_ddl = [
        f"{column} {SCHEMAS['raw_order_updates'][column]}" for column in VERSION_COLUMNS
    ]
    return KeyedTable(warehouse, name, ["order_id"], initial_load, version_ddl)


def replace_orders(
    table: KeyedTable,
    new_updates: DataFrame,
    new_rows: DataFrame,
    batch: int | None = None,
) -> None:
    """Atomically replace all rows of the orders in ``new_updates`` with ``new_rows`` and record their versions."""
    if not new_updates.isEmpty():
        table.replace(new_updates.select("order_id", *VERSION_COLUMNS), new_rows, batch)


def merge_order_updates(
    raw_orders: DataFrame, updates: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Upsert the change log into the ``orders`` table, initialized from ``raw_orders``, and return the table."""
    table = create_order_keyed_table(warehouse, "orders", lambda: raw_orders)
    new_updates = spooled(latest_updates(updates, applied=table.changed_keys()))
    replace_orders(table, new_updates, non_deleted_orders(new_updates))
    return table.read()


def incremental_monthly_revenue(
    raw_orders: DataFrame, payments: DataFrame, updates: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Incrementally update the ``monthly_revenue`` table and return each month's ``ca_before`` and ``ca_after``.

    Only the old and new purchase months of changed orders are recomputed. New updates are logged
    before the table is modified, and the table records the last log batch it applied, so if a run
    fails between the two steps, the next run completes the work.
    """
    revenue = KeyedTable(
        warehouse,
        "monthly_revenue",
        ["annee", "mois"],
        lambda: mart_monthly_revenue(stg_orders(raw_orders), payments),
    )
    revenue_before = revenue.read()
    update_log = AppendTable(
        warehouse, "monthly_revenue_updates", schema_ddl("raw_order_updates")
    )
    update_log.append(latest_updates(updates, update_log.read()))

    applied = update_log.read(last=revenue.last_batch)
    pending = update_log.read(first=revenue.last_batch + 1)
    if not pending.isEmpty():
        months = spooled(_affected_months(raw_orders, applied, pending))
        orders = stg_orders(
            _updated_orders_in_months(
                months, raw_orders, latest_updates(update_log.read())
            )
        )
        keys = months.select(
            F.year("month").alias("annee"), F.month("month").alias("mois")
        )
        revenue.replace(
            keys, mart_monthly_revenue(orders, payments), update_log.last_batch
        )

    combined = union_all(
        [
            revenue_before.withColumnRenamed("ca", "ca_before"),
            revenue.read().withColumnRenamed("ca", "ca_after"),
        ]
    )
    return combined.groupBy("annee", "mois").agg(
        F.max("ca_before").alias("ca_before"), F.max("ca_after").alias("ca_after")
    )


def _affected_months(
    raw_orders: DataFrame, applied: DataFrame, pending: DataFrame
) -> DataFrame:
    """Return the distinct purchase months of the changed orders, before and after the ``pending`` updates."""
    latest = latest_updates(pending)
    current_orders = apply_order_updates(raw_orders, latest_updates(applied))
    old_versions = lookup_join(
        current_orders,
        "order_id",
        latest.select("order_id"),
        how="left_semi",
        like=raw_orders,
    )
    affected_orders = old_versions.unionByName(non_deleted_orders(latest))
    return affected_orders.select(
        truncate_to_month("order_purchase_timestamp").alias("month")
    ).distinct()


def _updated_orders_in_months(
    months: DataFrame, raw_orders: DataFrame, latest: DataFrame
) -> DataFrame:
    """Return the orders in ``months`` with updates applied. Other months are filtered out before any shuffle."""
    same_month = truncate_to_month("order_purchase_timestamp").eqNullSafe(
        F.col("month")
    )
    updated_orders = apply_order_updates(
        raw_orders.join(months, same_month, "left_semi"), latest
    )
    return materialize_with_stats(updated_orders.join(months, same_month, "left_semi"))
