"""Approximate metrics from bounded-size sketches, for when an exact result is not worth the shuffle cost."""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.analytics import measures
from comptoir.functions.dates import truncate_to_month
from comptoir.models.rfm import SCORE_LEVELS, SCORES, rfm_segments
from comptoir.session import checkpoint

BASKET_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}

# 2**14 HyperLogLog registers take at most 16 KB and give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000
# Item sketches are merged in this many groups first, so that no task receives one from every input split.
_MERGE_GROUPS = 256


def customer_sketches(facts: DataFrame) -> DataFrame:
    """Return the exact ``orders`` count and a HyperLogLog ``sketch`` of customer IDs, per month and state."""
    return (
        facts.dropna(subset=["ordered_at", "etat"])
        .groupBy(truncate_to_month("ordered_at").alias("month"), "etat")
        .agg(
            measures.orders(),
            F.hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def approx_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers by month and state using only :func:`customer_sketches`. Null marks a subtotal.

    The estimate has a floor of 1, since any group with orders has at least one customer.
    """
    estimate = F.greatest(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(1))
    return sketches.cube("month", "etat").agg(
        F.sum("orders").alias("orders"), estimate.alias("customers")
    )


def approx_basket_percentiles(facts: DataFrame) -> DataFrame:
    """Return the order count and five approximate order value percentiles per state, without interpolation."""
    estimates = F.percentile_approx(
        "payment", list(BASKET_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return facts.groupBy("etat").agg(
        measures.orders(),
        *(estimates[index].alias(name) for index, name in enumerate(BASKET_QUANTILES)),
    )


def approx_rfm_scores(metrics: DataFrame) -> DataFrame:
    """Score and segment customers using approximate quintile thresholds, with 5 as the best score.

    No sort is needed. Equal values get equal scores, so the groups may be uneven or empty.
    """
    metrics = checkpoint(metrics)
    metric_cols = [
        F.coalesce(metric.cast("double"), F.lit(-math.inf))
        for metric in (-F.col("recency"), F.col("frequency"), F.col("monetary"))
    ]
    quantiles = [level / SCORE_LEVELS for level in range(1, SCORE_LEVELS)]
    thresholds = metrics.agg(
        *(
            F.percentile_approx(metric, quantiles, _QUANTILE_ACCURACY)
            for metric in metric_cols
        )
    ).first()
    scores = {
        name: reduce(
            add,
            ((metric > cutoff).cast("bigint") for cutoff in cutoffs or ()),
            F.lit(1).cast("bigint"),
        )
        for name, metric, cutoffs in zip(SCORES, metric_cols, thresholds)
    }
    return rfm_segments(metrics.withColumns(scores))


def approx_best_sellers(items: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find the products with at least ``min_share`` of all units, in one scan and without shuffling by product.

    Every such product is returned, and none with less than half that share. A frequent-items sketch
    tracking ``k`` products has a count error below ``4 / k`` of all units. ``k`` is chosen to make that
    error a quarter of ``min_share``, and the filter threshold lies midway between the two bounds.
    """
    max_items_tracked = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    partial_sketches = (
        items.dropna(subset="product_id")
        .select(
            "product_id", (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
        )
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(product_id, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("units"),
        )
    )
    # Group by a constant: in a global aggregate, an empty partition emits an empty sketch that Spark cannot serialise.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("units").alias("total_units"),
    )
    return (
        merged_sketch.select(
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")), "total_units"
        )
        .toDF("product_id", "units", "total_units")
        .filter(F.col("units") >= F.col("total_units") * min_share * 0.75)
    )
