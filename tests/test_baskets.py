"""Test that frequent pairs and itemsets are exact regardless of the large-basket threshold."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from comptoir.operators.itemsets import frequent_itemsets
from comptoir.operators.pairs import frequent_pairs
from tests.comparing import assert_same_rows
from tests.shops import make_df


def brute_force_pairs(rows, min_baskets):
    baskets = defaultdict(set)
    for basket, item in rows:
        if basket is not None and item is not None:
            baskets[basket].add(item)
    item_counts = Counter(item for items in baskets.values() for item in items)
    pair_counts = Counter(
        pair for items in baskets.values() for pair in combinations(sorted(items), 2)
    )
    return [
        (a, b, n, item_counts[a], item_counts[b], len(baskets))
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    ]


@pytest.mark.parametrize("min_baskets, block_size", [(3, 1000), (3, 6), (1, 6), (5, 2)])
def test_frequent_pairs_match_brute_force(spark, min_baskets, block_size):
    rng = random.Random(block_size)
    basket_sizes = [rng.randrange(1, 6) for _ in range(120)] + [8, 15, 30, 30, 60, 200]
    rows = [
        (f"b{basket}", f"i{rng.randrange(45)}")
        for basket, size in enumerate(basket_sizes)
        for _ in range(size)
    ]
    rows += [
        (None, "i1"),
        (None, "i2"),
        ("b1", None),
        ("only nulls", None),
        ("alone", "rare"),
    ]
    result_df = frequent_pairs(
        make_df(spark, rows, "cart string, good string"),
        "cart",
        "good",
        min_baskets,
        block_size,
    )
    assert_same_rows(result_df, brute_force_pairs(rows, min_baskets))


def test_two_huge_baskets_do_not_cause_pair_explosion(spark):
    """Each basket has five billion pairs, so this finishes only if they are probed without enumerating their pairs."""
    huge_baskets_df = spark.range(200_000).selectExpr(
        "string(id % 2) AS cart", "id div 2 AS good"
    )
    singletons_df = spark.range(100_000).selectExpr(
        "'single' || id AS cart", "id AS good"
    )
    items_df = huge_baskets_df.union(singletons_df).union(
        make_df(spark, [("pair", 5), ("pair", 9)], "cart string, good bigint")
    )
    assert frequent_pairs(items_df, "cart", "good", 3).collect() == [
        (5, 9, 3, 4, 4, 100_003)
    ]


def test_frequent_itemsets_of_all_sizes_match_brute_force(spark):
    rng = random.Random(0)
    baskets = [
        (sorted(rng.sample("abcdefghi", rng.randrange(8))), rng.randrange(1, 4))
        for _ in range(60)
    ]
    baskets.append((list("abcxyz"), 9))
    support_counts = Counter()
    for items, weight in baskets:
        support_counts.update(
            {
                subset: weight
                for size in range(len(items))
                for subset in combinations(items, size + 1)
            }
        )
    result_df = frequent_itemsets(
        make_df(spark, baskets, "items array<string>, weight bigint"), 9
    )
    assert_same_rows(
        result_df,
        [
            (list(itemset), support)
            for itemset, support in support_counts.items()
            if support >= 9
        ],
    )
