"""A shop's models, built lazily from its raw tables."""

from __future__ import annotations

from datetime import date
from functools import cached_property
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.models import facts, intermediate, marts, staging
from comptoir.quality.checks import WEIGHT
from comptoir.sources.raw import Source, SourceLike

STAGING_MODELS = (
    "stg_orders",
    "stg_order_items",
    "stg_payments",
    "stg_customers",
    "stg_products",
)
JOINED_MODELS = ("int_sales", "int_delivery", "int_customers_orders")
# Models whose rows map one-to-one to those of the sales fact.
SALES_MODELS = ("int_sales", "int_customers_orders", *marts.SALES_MART_BUILDERS)

FactPart = Literal["items", "payments", "state", "city", "promise"]
_PART_TABLES = {
    "items": "raw_order_items",
    "payments": "raw_payments",
    "state": "raw_customers",
    "city": "raw_customers",
    "promise": "raw_orders",
}


class Shop:
    """Staging and intermediate DataFrames built from the raw tables at ``source``.

    Raw tables are loaded lazily, when an attribute that depends on them is first accessed.
    """

    def __init__(self, spark: SparkSession, source: SourceLike) -> None:
        self.spark = spark
        self.source = Source.of(spark, source)

    @cached_property
    def orders(self) -> DataFrame:
        """The ``stg_orders`` model."""
        return staging.stg_orders(self.source.read("raw_orders"))

    @cached_property
    def items(self) -> DataFrame:
        """The ``stg_order_items`` model."""
        return staging.stg_order_items(self.source.read("raw_order_items"))

    @cached_property
    def payments(self) -> DataFrame:
        """The ``stg_payments`` model."""
        return staging.stg_payments(self.source.read("raw_payments"))

    @cached_property
    def payments_with_installments(self) -> DataFrame:
        """The ``stg_payments`` model with the raw ``payment_installments`` column."""
        return staging.stg_payments(
            self.source.read("raw_payments"), keep=["payment_installments"]
        )

    @cached_property
    def customers(self) -> DataFrame:
        """The ``stg_customers`` model."""
        return staging.stg_customers(self.source.read("raw_customers"))

    @cached_property
    def products(self) -> DataFrame:
        """The ``stg_products`` model."""
        return staging.stg_products(self.source.read("raw_products"))

    @cached_property
    def staging_models(self) -> dict[str, DataFrame]:
        """The five staging models by name, in the argument order the intermediate models expect."""
        self.source.read_all()
        return {name: self.model(name) for name in STAGING_MODELS}

    @cached_property
    def sales(self) -> DataFrame:
        """The ``int_sales`` model."""
        return intermediate.int_sales(*self.staging_models.values())

    @cached_property
    def sales_by_order_row(self) -> DataFrame:
        """The row count and sums of ``int_sales`` for each order row."""
        return intermediate.sales_by_order_row(*self.staging_models.values())

    @cached_property
    def sales_outline(self) -> DataFrame:
        """A weighted summary of ``int_sales`` for quality checks, preserving its order columns and null patterns."""
        return intermediate.sales_outline(
            *self.staging_models.values()
        ).withColumnRenamed("sales_rows", WEIGHT)

    @cached_property
    def delivery(self) -> DataFrame:
        """The ``int_delivery`` model."""
        return intermediate.int_delivery(self.orders, self.customers)

    @cached_property
    def views(self) -> dict[str, DataFrame]:
        """The five staging and three intermediate models by name."""
        return self.staging_models | {name: self.model(name) for name in JOINED_MODELS}

    def model(self, name: str, as_of: date | None = None) -> DataFrame:
        """Return one of the eight views or eight marts, using the cheapest query over the raw tables."""
        match name:
            case "stg_orders":
                return self.orders
            case "stg_order_items":
                return self.items
            case "stg_payments":
                return self.payments
            case "stg_customers":
                return self.customers
            case "stg_products":
                return self.products
            case "int_sales":
                return self.sales
            case "int_delivery":
                return self.delivery
            case "int_customers_orders":
                return intermediate.int_customers_orders(self.sales)
            case "mart_delivery_delay":
                return marts.mart_delivery_delay(self.delivery)
            case "mart_avgbasket":
                return marts.mart_avgbasket(
                    marts.payments_with_location(
                        self.orders, self.payments, self.customers
                    )
                )
            case "mart_customer_rfm":
                return marts.mart_customer_rfm(
                    self.sales_by_order_row, as_of, weight="sales_rows"
                )
            case _ if name in marts.SALES_MART_BUILDERS:
                return marts.SALES_MART_BUILDERS[name](self.sales)
        raise ValueError(f"There is no model called {name}")

    def paid_purchases(self) -> DataFrame:
        """Return only ``ordered_at`` and payment totals for each order: the cheapest input for revenue metrics."""
        return facts.with_payments(facts.purchase_times(self.orders), self.payments)

    def facts(self, *parts: FactPart) -> DataFrame:
        """Return one row per order, joining only the requested ``parts``.

        ``items`` and ``payments`` add their totals, ``state`` adds ``etat``, ``city`` adds all location
        columns, and ``promise`` adds ``promised_on``, the order's latest estimated delivery date.
        """
        self.source.read_all({"raw_orders", *(_PART_TABLES[part] for part in parts)})
        if "promise" in parts:
            orders = staging.stg_orders(
                self.source.read("raw_orders"), keep=["order_estimated_delivery_date"]
            )
            df = facts.deduplicate_orders(
                orders, promised_on=F.max("order_estimated_delivery_date")
            )
        else:
            df = facts.deduplicate_orders(self.orders)
        if "items" in parts:
            df = facts.with_items(df, self.items)
        if "payments" in parts:
            df = facts.with_payments(df, self.payments)
        if "city" in parts:
            df = facts.with_location(df, self.customers, like=self.orders)
        elif "state" in parts:
            df = facts.with_state(df, self.customers, like=self.orders)
        return df
