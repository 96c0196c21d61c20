"""Exact co-occurrence counts for frequent item pairs, without a full self-join of very large baskets.

Infrequent items are pruned first, and the rest are encoded as integers. Pairs from short baskets
are generated directly, which produces a bounded number of rows per input row.

Long baskets use prefix filtering. A pair that shares ``n`` baskets still shares one after excluding
each item's ``n - 1`` longest baskets, so the excluded entries generate no candidates and are only used
to verify candidates found elsewhere. The remaining items of a long basket are split into blocks, and
each pair of blocks is processed independently. No basket or qualifying pair is ever dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comptoir.operators.joins import lookup_join
from comptoir.session import num_shuffle_partitions, spooled, run_concurrently


def frequent_pairs(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    min_baskets: int,
    block_size: int = 256,
) -> DataFrame:
    """Return one row per pair of items that co-occur in at least ``min_baskets`` baskets.

    The columns are ``item_a`` (the smaller), ``item_b``, the co-occurrence count (``shared``), each item's
    basket count (``baskets_a``, ``baskets_b``) and the total basket count (``baskets``). Duplicate rows and
    rows with a null basket or item are ignored. A basket is long if it has more than ``block_size`` rows.
    """
    df = df.select(
        F.col(basket_col).alias("basket"), F.col(item_col).alias("item")
    ).dropna()
    codes, basket_stats = run_concurrently(
        df.sparkSession,
        lambda: spooled(_item_codes(df, min_baskets)),
        lambda: spooled(_basket_size_stats(df, block_size)),
    )
    basket_count, long_basket_count = basket_stats.agg(
        F.sum("baskets"), F.count("basket")
    ).first()

    entries = lookup_join(df, "item", codes, how="inner").select("basket", "code")
    if long_basket_count:
        entries = lookup_join(
            entries, "basket", basket_stats.dropna().select("basket", "length"), like=df
        )
        pairs, members = _count_with_long_baskets(
            spooled(entries), min_baskets, block_size
        )
    else:
        short_pairs, members = _expand_short_baskets(entries)
        pairs = _count_pairs(short_pairs)

    pairs, item_counts = run_concurrently(
        df.sparkSession,
        lambda: spooled(pairs.filter(F.col("shared") >= min_baskets)),
        lambda: spooled(codes.join(members.groupBy("code").count(), "code")),
    )
    decoded_pairs = _join_pair_values(
        pairs, item_counts.select("code", F.struct("item", "count"))
    )
    first = F.least("of_a", "of_b")
    second = F.greatest("of_a", "of_b")
    return decoded_pairs.select(
        first["item"].alias("item_a"),
        second["item"].alias("item_b"),
        "shared",
        first["count"].alias("baskets_a"),
        second["count"].alias("baskets_b"),
        F.lit(basket_count).cast("bigint").alias("baskets"),
    )


def _item_codes(df: DataFrame, min_baskets: int) -> DataFrame:
    frequent_items = df.groupBy("item").count().filter(F.col("count") >= min_baskets)
    return frequent_items.select("item", F.monotonically_increasing_id().alias("code"))


def _basket_size_stats(df: DataFrame, block_size: int) -> DataFrame:
    """Return one row per long ``basket`` with its ``length``, plus a null-keyed row counting all short baskets."""
    return (
        df.groupBy("basket")
        .count()
        .groupBy(F.when(F.col("count") > block_size, F.col("basket")).alias("basket"))
        .agg(F.count("*").alias("baskets"), F.max("count").alias("length"))
    )


def _expand_short_baskets(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Explode short baskets into pairs ``a < b`` and individual item codes, both deduplicated per basket."""
    baskets = spooled(
        entries.groupBy("basket")
        .agg(F.collect_set("code").alias("codes"))
        .select("codes")
    )
    pairs = baskets.select(F.explode("codes").alias("a"), "codes").select(
        "a", F.explode("codes").alias("b")
    )
    return pairs.filter(F.col("a") < F.col("b")), baskets.select(
        F.explode("codes").alias("code")
    )


def _count_with_long_baskets(
    entries: DataFrame, min_baskets: int, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return counts for the pairs that can reach ``min_baskets``, and the item codes deduplicated per basket."""
    short_pairs, members = _expand_short_baskets(
        entries.filter(F.col("length").isNull())
    )
    long_entries = spooled(entries.dropna().distinct())
    length_rank = F.row_number().over(
        Window.partitionBy("code").orderBy(F.desc("length"), "basket")
    )
    excluded = spooled(
        long_entries.withColumn("place", length_rank).filter(
            F.col("place") < min_baskets
        )
    )
    prefix_entries = spooled(
        long_entries.join(excluded, ["basket", "code"], "left_anti")
    )
    candidates = spooled(
        _count_pairs(
            short_pairs.unionByName(_pairs_by_blocks(prefix_entries, block_size))
        )
    )

    with_excluded = _join_pair_values(
        candidates, excluded.groupBy("code").agg(F.collect_list("basket"))
    )
    baskets_to_verify = F.array_union(
        *(F.coalesce(side, F.array()) for side in ("of_a", "of_b"))
    )
    viable = spooled(
        with_excluded.select(
            "a", "b", "shared", baskets_to_verify.alias("to_consult")
        ).filter(F.col("shared") + F.size("to_consult") >= min_baskets)
    )
    verified = _filter_pairs_in_basket(
        viable.select("a", "b", F.explode("to_consult").alias("basket")), long_entries
    )
    pairs = viable.drop("to_consult").unionByName(
        verified.select("a", "b", F.lit(1).alias("shared"))
    )
    return pairs.groupBy("a", "b").agg(F.sum("shared").alias("shared")), members.union(
        long_entries.select("code")
    )


def _pairs_by_blocks(entries: DataFrame, block_size: int) -> DataFrame:
    """Generate the pairs ``a < b`` of long baskets, partitioned by block pair (tile)."""
    block_counts = entries.groupBy("basket").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    blocks = (
        lookup_join(entries, "basket", block_counts)
        .groupBy(
            "basket", "blocks", F.pmod(F.xxhash64("code"), "blocks").alias("block")
        )
        .agg(F.collect_list("code").alias("codes"))
    )
    tile_keys = ["basket", "row", "column"]
    row_blocks = blocks.select(
        "basket", "block", F.explode(F.sequence("block", F.col("blocks") - 1)), "codes"
    )
    column_blocks = blocks.select(
        "basket", F.explode(F.sequence(F.lit(0), "block")), "block", "codes"
    )
    # Tiles are small but explode into many pairs, so set the partition count to prevent AQE coalescing.
    return (
        row_blocks.toDF(*tile_keys, "row_codes")
        .repartition(num_shuffle_partitions(entries.sparkSession), *tile_keys)
        .join(column_blocks.toDF(*tile_keys, "column_codes").hint("merge"), tile_keys)
        .withColumn("x", F.explode("row_codes"))
        .withColumn("y", F.explode("column_codes"))
        .filter((F.col("row") < F.col("column")) | (F.col("x") < F.col("y")))
        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
    )


def _filter_pairs_in_basket(candidates: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the rows of ``candidates`` whose ``basket`` contains both ``a`` and ``b``."""
    entry_keys = entries.select(F.concat_ws(":", "code", "basket").alias("entry"))
    verified = candidates
    for side in ("a", "b"):
        join_key = F.concat_ws(":", side, "basket")
        proxy = candidates.select(join_key.alias("entry"))
        verified = lookup_join(
            verified.withColumn("entry", join_key),
            "entry",
            entry_keys,
            how="left_semi",
            like=proxy,
        )
    return verified


def _join_pair_values(pairs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join ``a`` and ``b`` to a (code, value) lookup table, adding ``of_a`` and ``of_b``."""
    joined = lookup_join(pairs, "a", lookup.toDF("a", "of_a"))
    return lookup_join(joined, "b", lookup.toDF("b", "of_b"), like=pairs)


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(F.count("*").alias("shared"))
