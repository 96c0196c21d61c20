"""Exact frequent itemset mining for low-cardinality items, such as product categories.

FP-growth builds each item's conditional tree in a single task, so a few dozen items yield only a few
dozen tasks, whose memory grows with the data. Here identical baskets are aggregated into one weighted
row and itemsets are mined level by level: only frequent itemsets are extended, by one later item from
the same basket. Each level uses map-side aggregation, so only the counts are shuffled.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.operators.joins import lookup_join
from comptoir.operators.summaries import union_all
from comptoir.session import spooled


def frequent_itemsets(baskets: DataFrame, min_weight: int) -> DataFrame:
    """Return each non-empty itemset (``members``) whose support (``weight``) is at least ``min_weight``.

    ``baskets`` must have a sorted array of distinct ``items`` and a ``weight``. It is scanned once per level.
    """
    suffixes = baskets.select(
        F.lit(0).alias("parent"), F.col("items").alias("later"), "weight"
    )
    levels = []
    for size in count(1):
        candidates = suffixes.select("*", F.posexplode("later").alias("place", "item"))
        support = candidates.groupBy("parent", "item").agg(
            F.sum("weight").alias("weight")
        )
        frequent = support.filter(F.col("weight") >= min_weight)
        members = F.array("item")
        if levels:
            frequent = frequent.join(
                levels[-1].select(F.col("id").alias("parent"), "members"), "parent"
            )
            members = F.concat("members", members)
        level = spooled(
            frequent.withColumns(
                {"id": F.monotonically_increasing_id(), "members": members}
            )
        )
        levels.append(level)
        # Apriori property: a frequent itemset on the next level needs size + 1 frequent subsets on this one.
        if level.count() <= size:
            return union_all(levels).select("members", "weight")
        key = F.concat_ws(" ", "parent", "item").alias("name")
        suffixes = lookup_join(
            candidates.select("*", key), "name", level.select(key, "id"), how="inner"
        ).select(
            F.col("id").alias("parent"),
            F.slice("later", F.col("place") + 2, F.size("later")).alias("later"),
            "weight",
        )
