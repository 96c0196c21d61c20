"""Incrementally update all eight marts from the order change log, without rejoining the sales history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from comptoir.maintenance.refresh import MARTS, Tables
from comptoir.models import marts
from comptoir.models.changes import latest_updates, non_deleted_orders
from comptoir.models.intermediate import int_delivery, int_sales
from comptoir.models.staging import stg_orders
from comptoir.session import map_concurrently, temporary_folder
from comptoir.shop import Shop
from comptoir.sources.schemas import schema_ddl
from comptoir.storage.incremental import AppendTable, KeyedTable
from comptoir.storage.warehouse import Warehouse
from comptoir.streaming.runner import MicroBatch

_DELIVERY_MART = "mart_delivery_delay"


class LiveMarts:
    """Incrementally maintained marts in ``warehouse``, initialized from a full build of ``shop`` if they do not exist.

    Six marts are keyed by ``order_id``, so only the rows of updated orders are recomputed. The basket and RFM marts
    depend on all orders, so they are re-aggregated from a few stored columns of the general mart.

    Updates go to a write-ahead log before any mart is modified, and each mart tracks its position in that log, so
    the next run completes an interrupted one. Do not combine this with full refreshes of the same database.
    """

    def __init__(
        self, shop: Shop, warehouse: Warehouse, as_of: date | None = None
    ) -> None:
        self._shop = shop
        self._warehouse = warehouse
        self._as_of = as_of or date.today()
        self._log = AppendTable(
            warehouse, "mart_updates", schema_ddl("raw_order_updates")
        )
        self._keyed: dict[str, KeyedTable] = {}
        shop.source.read_all()
        for mart_names in (["mart_general", _DELIVERY_MART], marts.SALES_MART_BUILDERS):
            self._keyed |= map_concurrently(
                shop.spark,
                self._open,
                [name for name in mart_names if name not in self._keyed],
            )

    def apply(self, updates: DataFrame | None = None) -> Tables:
        """Apply ``updates`` and any pending logged batches, then return the marts. Stale updates are ignored."""
        with temporary_folder(self._shop.spark, "load") as temp_dir:
            if updates is not None:
                [logged_updates] = MicroBatch(updates, 0, temp_dir).narrow(
                    updates.select("order_id"), self._log.read()
                )
                self._log.append(latest_updates(updates, logged_updates))
            pending_updates = self._log.read(
                first=1 + min(table.last_batch for table in self._keyed.values())
            )
            if not pending_updates.isEmpty():
                self._replace_orders(
                    MicroBatch(pending_updates, self._log.last_batch, temp_dir)
                )
        tables = {name: table.read() for name, table in self._keyed.items()}
        tables |= map_concurrently(
            self._shop.spark, self._summed_up, MARTS.keys() - tables.keys()
        )
        return {name: tables[name] for name in MARTS}

    def _open(self, name: str) -> KeyedTable:
        def build_initial_mart() -> DataFrame:
            sales = self._keyed.get("mart_general")
            return (
                self._shop.model(name)
                if sales is None
                else marts.SALES_MART_BUILDERS[name](sales.read())
            )

        return KeyedTable(self._warehouse, name, ["order_id"], build_initial_mart)

    def _replace_orders(self, batch: MicroBatch) -> None:
        shop = self._shop
        updates = batch.spool(latest_updates(batch.rows))
        orders = stg_orders(non_deleted_orders(updates))
        items, payments = batch.narrow(
            orders.select("order_id"), shop.items, shop.payments
        )
        [customers] = batch.narrow(orders.select("customer_id"), shop.customers)
        [products] = batch.narrow(items.select("product_id"), shop.products)
        sales = batch.spool(int_sales(orders, items, payments, customers, products))

        def update_mart(name: str) -> None:
            mart_df = (
                int_delivery(orders, customers)
                if name == _DELIVERY_MART
                else marts.SALES_MART_BUILDERS[name](sales)
            )
            self._keyed[name].replace(updates.select("order_id"), mart_df, batch.number)

        map_concurrently(shop.spark, update_mart, self._keyed)

    def _summed_up(self, name: str) -> DataFrame:
        metadata = {
            "batch": self._keyed["mart_general"].last_batch,
            "as_of": self._as_of.isoformat(),
        }
        if (build := self._warehouse.current(name)) and build.notes == metadata:
            return self._warehouse.table(name)
        sales = self._keyed["mart_general"].read()
        mart_df = (
            marts.mart_avgbasket(sales)
            if name == "mart_avgbasket"
            else marts.mart_customer_rfm(sales, self._as_of)
        )
        return self._warehouse.replace(name, mart_df, **metadata)
