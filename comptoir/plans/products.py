"""Product, category and market basket analysis jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comptoir.analytics import baskets, products
from comptoir.models.facts import purchase_times
from comptoir.shop import Shop
from comptoir.sources.raw import SourceLike


def top_categories(spark: SparkSession, source: SourceLike, n: int = 10) -> DataFrame:
    """Return the top categories by revenue."""
    shop = Shop(spark, source)
    return products.top_categories(shop.items, shop.products, n)


def top_products(spark: SparkSession, source: SourceLike, n: int = 3) -> DataFrame:
    """Return the top products by revenue in each category."""
    shop = Shop(spark, source)
    return products.top_products(shop.items, shop.products, n)


def price_vs_demand(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Measure the relationship between price and units sold within each category."""
    shop = Shop(spark, source)
    return products.price_vs_demand(shop.items, shop.products)


def category_trend(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute monthly sales by category, with a trailing three-month total."""
    shop = Shop(spark, source)
    return products.category_trend(
        purchase_times(shop.orders), shop.items, shop.products
    )


def revenue_bridge(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Decompose each category's year-over-year revenue change into volume and price effects."""
    shop = Shop(spark, source)
    return products.revenue_bridge(
        purchase_times(shop.orders), shop.items, shop.products
    )


def product_abc(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Rank sold products and assign ABC classes by cumulative revenue share."""
    return products.product_abc(Shop(spark, source).items)


def products_bought_together(
    spark: SparkSession, source: SourceLike, min_orders: int = 3
) -> DataFrame:
    """Find product pairs that co-occur in orders and compute their lift."""
    return baskets.products_bought_together(Shop(spark, source).items, min_orders)


def product_recommendations(
    spark: SparkSession, source: SourceLike, n: int = 3, min_orders: int = 3
) -> DataFrame:
    """Recommend the products most frequently bought together with each product."""
    return baskets.product_recommendations(
        products_bought_together(spark, source, min_orders), n
    )


def frequent_category_sets(
    spark: SparkSession,
    source: SourceLike,
    min_support: float = 0.001,
    min_orders: int = 10,
) -> DataFrame:
    """Mine frequent itemsets of categories bought in the same order."""
    shop = Shop(spark, source)
    return baskets.frequent_category_sets(
        shop.items, shop.products, min_support, min_orders
    )
