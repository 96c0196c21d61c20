"""Market basket analysis. A basket is the set of distinct products or categories in one order."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comptoir.functions.money import ratio
from comptoir.models.facts import with_category
from comptoir.operators.itemsets import frequent_itemsets
from comptoir.operators.pairs import frequent_pairs
from comptoir.session import spooled


def products_bought_together(items: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return the product pairs that co-occur in at least ``min_orders`` baskets.

    ``lift`` is the ratio of observed co-occurrences to those expected if the products were bought independently.
    """
    observed = F.col("shared").cast("double") * F.col("baskets")
    expected = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return frequent_pairs(items, "order_id", "product_id", min_orders).select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        F.col("shared").alias("orders_both"),
        F.col("baskets_a").alias("orders_a"),
        F.col("baskets_b").alias("orders_b"),
        ratio(observed, expected).alias("lift"),
    )


def product_recommendations(pairs: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` co-purchased products for each product, from :func:`products_bought_together`.

    ``confidence`` is the share of a product's orders that contain the recommended product. Pairs with
    a lift of 1 or less are excluded; otherwise the best seller would be recommended for every product.
    """

    def build_rule(antecedent: str, consequent: str) -> Column:
        return F.struct(
            F.col(f"product_{antecedent}").alias("product_id"),
            F.col(f"product_{consequent}").alias("recommended_id"),
            ratio("orders_both", f"orders_{antecedent}").alias("confidence"),
        )

    rank_window = Window.partitionBy("product_id").orderBy(
        F.desc("orders_both"), "recommended_id"
    )
    return (
        pairs.filter(F.col("lift") > 1)
        .select(
            F.inline(F.array(build_rule("a", "b"), build_rule("b", "a"))),
            "orders_both",
            "lift",
        )
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= n)
        .select(
            "product_id", "rank", "recommended_id", "orders_both", "confidence", "lift"
        )
    )


def frequent_category_sets(
    items: DataFrame,
    products: DataFrame,
    min_support: float = 0.001,
    min_orders: int = 10,
) -> DataFrame:
    """Return category itemsets of any size that meet both ``min_support`` (a share of baskets) and ``min_orders``.

    Basket size is bounded by the number of categories, regardless of how many lines an order has.
    """
    lines = with_category(
        items.select("order_id", "product_id").dropna(subset="order_id"), products
    )
    orders = lines.groupBy("order_id").agg(
        F.sort_array(F.collect_set("category")).alias("items")
    )
    baskets = spooled(orders.groupBy("items").agg(F.count("*").alias("weight")))
    basket_count = baskets.agg(F.sum("weight")).first()[0] or 0
    min_support_count = max(
        math.ceil(Fraction(str(min_support)) * basket_count), min_orders
    )
    return frequent_itemsets(baskets, min_support_count).select(
        F.col("members").alias("categories"),
        F.size("members").alias("set_size"),
        F.col("weight").alias("orders"),
        ratio("weight", F.lit(basket_count)).alias("support"),
    )
