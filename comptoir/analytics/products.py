"""Product and category sales metrics. Each order line counts as one unit, even if it has no matching order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comptoir.functions.dates import month_index, truncate_to_month
from comptoir.functions.money import TOTAL_TYPE, to_cents, or_zero, ratio, total
from comptoir.models.facts import product_categories, with_category
from comptoir.models.staging import UNKNOWN
from comptoir.operators.joins import lookup_join
from comptoir.operators.ordering import top, with_running_total
from comptoir.operators.summaries import scalar_aggregate
from comptoir.session import checkpoint

# A product qualifies for a class if higher-ranked products account for less than this percentage of revenue.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95


def top_categories(items: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` categories by revenue, breaking ties by name."""
    categories = (
        with_category(items, products)
        .groupBy("category")
        .agg(*_revenue_and_units_aggs(), F.count_distinct("order_id").alias("orders"))
    )
    return top(categories, [F.desc("revenue"), "category"], n)


def top_products(items: DataFrame, products: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` products by revenue in each category, breaking ties by product ID.

    Spark also applies the rank limit on the map side, so a large category shuffles only ``n`` rows per task.
    """
    sales = _with_category(
        _aggregate_by_product(items, *_revenue_and_units_aggs()), products
    )
    rank = F.row_number().over(
        Window.partitionBy("category").orderBy(F.desc("revenue"), "product_id")
    )
    return sales.select(
        "category", rank.alias("rank"), "product_id", "revenue", "units"
    ).filter(F.col("rank") <= n)


def price_vs_demand(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return the regression slope and correlation of units sold against mean price across each category's products."""
    # Divide in whole cents so that equal means produce identical doubles.
    mean_price = ratio(F.sum("price") * 100, F.count("*")) / 100
    sales = _aggregate_by_product(
        items.dropna(subset="price"),
        mean_price.alias("price"),
        F.count("*").alias("units"),
    )
    prices_vary, units_vary = (F.min(name) < F.max(name) for name in ("price", "units"))
    covariance = F.covar_pop("units", "price")
    slope = F.when(units_vary, ratio(covariance, F.var_pop("price"))).otherwise(0.0)
    correlation = ratio(covariance, F.stddev_pop("price") * F.stddev_pop("units"))
    return (
        _with_category(sales, products)
        .groupBy("category")
        .agg(
            F.count("*").alias("products"),
            F.when(prices_vary, slope).alias("slope"),
            F.when(prices_vary & units_vary, correlation).alias("correlation"),
        )
    )


def category_trend(
    facts: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Return revenue and units per category and purchase month, with rolling revenue over three calendar months."""
    lines = with_purchase_month(with_category(items, products), facts, like=items)
    rolling_window = (
        Window.partitionBy("category").orderBy(month_index("month")).rangeBetween(-2, 0)
    )
    return (
        lines.groupBy("category", "month")
        .agg(*_revenue_and_units_aggs())
        .withColumn(
            "revenue_3m", F.sum("revenue").over(rolling_window).cast(TOTAL_TYPE)
        )
    )


def revenue_bridge(
    facts: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Decompose each category's year-over-year revenue change into volume and price effects.

    ``volume_effect`` values the change in units at the previous year's mean line amount, and ``price_effect``
    is the remainder. If a category starts or stops selling, the whole change is attributed to volume.
    """
    lines = with_purchase_month(with_category(items, products), facts, like=items)
    yearly = checkpoint(
        lines.groupBy("category", F.year("month").alias("year")).agg(
            *_revenue_and_units_aggs()
        )
    )
    previous_year = yearly.withColumn("year", F.col("year") + 1).toDF(
        "category", "year", "previous", "previous_units"
    )
    revenue = or_zero("revenue")
    previous_revenue = or_zero("previous")
    price_effect = F.zeroifnull(
        revenue - F.col("units") * ratio(previous_revenue, "previous_units")
    )
    return (
        yearly.join(previous_year, ["category", "year"], "full")
        .filter(
            F.col("year").between(
                scalar_aggregate(yearly, F.min("year") + 1),
                scalar_aggregate(yearly, F.max("year")),
            )
        )
        .select(
            "category",
            "year",
            previous_revenue.alias("previous_revenue"),
            revenue.alias("revenue"),
            (revenue - previous_revenue - price_effect).alias("volume_effect"),
            price_effect.alias("price_effect"),
        )
    )


def product_abc(items: DataFrame) -> DataFrame:
    """Rank sold products by revenue and classify them as A, B or C by cumulative revenue share.

    Share and class are null unless total revenue is positive.
    """
    sales = checkpoint(
        _aggregate_by_product(items, total("total_item_amount").alias("revenue"))
    )
    ranked = with_running_total(
        sales,
        [F.isnull("revenue"), -to_cents(F.col("revenue")), "product_id"],
        "revenue",
    )
    grand_total = F.col("grand_total")
    scaled_preceding_total = (F.col("running_total") - or_zero("revenue")) * 100
    abc_class = (
        F.when(scaled_preceding_total < grand_total * CLASS_A_PERCENT, "A")
        .when(scaled_preceding_total < grand_total * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        "revenue",
        "rank",
        F.when(grand_total > 0, ratio("running_total", grand_total)).alias(
            "cumulative_share"
        ),
        F.when(grand_total > 0, abc_class).alias("abc_class"),
    )


def with_purchase_month(
    lines: DataFrame, facts: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Add the purchase ``month`` to each order line, dropping lines whose order is missing or undated."""
    order_months = facts.dropna(subset="ordered_at").select(
        "order_id", truncate_to_month("ordered_at").alias("month")
    )
    return lookup_join(
        lines.dropna(subset="order_id"),
        "order_id",
        order_months,
        how="inner",
        like=like,
    )


def _revenue_and_units_aggs() -> tuple[Column, Column]:
    return total("total_item_amount").alias("revenue"), F.count("*").alias("units")


def _aggregate_by_product(items: DataFrame, *aggregates: Column) -> DataFrame:
    return items.dropna(subset="product_id").groupBy("product_id").agg(*aggregates)


def _with_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Add each product's category. Both sides have one row per product, so the join key cannot be skewed."""
    return sales.join(product_categories(products), "product_id", "left").fillna(
        {"category": UNKNOWN}
    )
