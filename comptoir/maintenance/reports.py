"""Publish the dashboard's order-level reports in one batch.

Nearly all the cost of these reports comes from joining the raw tables into one row per order.
Running them separately repeats that work. This module materializes the order facts once, and each
report reads only the columns it needs.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from comptoir.analytics import customers, delivery, geography, revenue
from comptoir.models.rfm import rfm_conventional
from comptoir.quality.audits import payment_reconciliation
from comptoir.session import map_concurrently
from comptoir.shop import Shop
from comptoir.storage.warehouse import Warehouse

Report = Callable[[DataFrame], DataFrame]


def standard_reports(as_of: date | None = None) -> dict[str, Report]:
    """Return the reports that depend only on the order facts, keyed by table name."""
    return {
        "kpi_overview": revenue.kpi_overview,
        "monthly_kpis": revenue.monthly_kpis,
        "mom_growth": partial(revenue.revenue_growth, months=1),
        "seasonality": revenue.seasonality,
        "rolling_kpis": revenue.rolling_kpis,
        "revenue_cube": revenue.revenue_cube,
        "revenue_by_state": geography.revenue_by_state,
        "top_cities": geography.top_cities,
        "basket_by_city": geography.basket_by_city,
        "underperforming_zones": geography.underperforming_zones,
        "delivery_performance": delivery.delivery_performance,
        "on_time_delivery": delivery.on_time_delivery,
        "customer_value": customers.customer_value,
        "cohort_retention": customers.cohort_retention,
        "rfm_conventional": partial(rfm_conventional, as_of=as_of),
        "payment_reconciliation": payment_reconciliation,
    }


def refresh_reports(
    shop: Shop, warehouse: Warehouse, reports: dict[str, Report]
) -> dict[str, DataFrame]:
    """Replace the ``order_facts`` table, then each report's table, and return the reports."""
    facts = warehouse.replace(
        "order_facts", shop.facts("promise", "items", "payments", "city")
    )
    return map_concurrently(
        shop.spark, lambda name: warehouse.replace(name, reports[name](facts)), reports
    )
