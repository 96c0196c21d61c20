"""Publish the staging and joined models as persistent views that any session can query.

The views store no rows or data samples, so they always reflect the current raw tables. For the
same reason their joins are not salted; they rely on adaptive query execution (AQE) to handle skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from comptoir.functions.quoting import to_sql_literal
from comptoir.functions.states import STATE_NAMES
from comptoir.models import intermediate, staging
from comptoir.session import map_concurrently
from comptoir.sources.raw import Source
from comptoir.storage.warehouse import Warehouse


def publish_views(source: Source, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Create or replace the five staging and three joined views over ``source``, and return them."""
    source.read_all()

    def build_staging_query(model: str) -> str:
        raw_table = model.replace("stg_", "raw_")
        source_query = source.as_sql(
            raw_table, helper_table=warehouse.full_name(f"{raw_table}_files")
        )
        return f"SELECT {', '.join(staging.COLUMNS[model])} FROM ({source_query})"

    views = map_concurrently(
        source.spark,
        lambda name: warehouse.publish_view(name, build_staging_query(name)),
        staging.COLUMNS,
    )
    return views | {
        name: warehouse.publish_view(name, query)
        for name, query in _joined(warehouse).items()
    }


def _joined(warehouse: Warehouse) -> dict[str, str]:
    orders, items, payments, customers, products = map(
        warehouse.full_name, staging.COLUMNS
    )
    state_names = ", ".join(
        to_sql_literal(text) for pair in STATE_NAMES.items() for text in pair
    )
    return {
        "int_sales": f"""
            SELECT {", ".join(intermediate.SALES_COLUMNS)}
            FROM {orders}
            LEFT JOIN {customers} USING (customer_id)
            LEFT JOIN {payments} USING (order_id)
            LEFT JOIN (SELECT * FROM {items} LEFT JOIN {products} USING (product_id)) USING (order_id)
        """,
        "int_delivery": f"""
            SELECT order_id, listed.customer_id, city, etat, ordered_at, delivered_at,
                   bigint(datediff(date(delivered_at), date(ordered_at))) AS delai_livraison
            FROM {orders} AS placed LEFT JOIN {customers} AS listed ON placed.customer_id = listed.customer_id
        """,
        "int_customers_orders": f"""
            SELECT customer_id, order_id, ordered_at, etat,
                   coalesce(try_element_at(map({state_names}), etat), etat) AS etat_1,
                   city, city_etat, payment, typepaiement
            FROM {warehouse.full_name("int_sales")}
        """,
    }
