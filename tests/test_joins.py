"""Test that salted joins match plain joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from comptoir import Shop
from comptoir.operators.joins import (
    balanced_left_join,
    should_broadcast,
    lookup_join,
    salted_left_join,
)
from comptoir.operators.skew import KeyCounts, find_hot_keys
from tests.comparing import assert_same_rows
from tests.sessions import ONLY_MEASURED_BROADCASTS, simulate_shuffle_loss, settings
from tests.shops import EMPTY_SHOP, write_shop

pytestmark = pytest.mark.usefixtures("without_broadcasts")


def table(spark, value_col, num_rows, hot_key="NULL", hot_every=3):
    """Build a skewed DataFrame with the SQL literal ``hot_key`` as the key of one in ``hot_every`` rows.

    The remaining rows have evenly distributed keys and a few nulls.
    """
    key_expr = f"CASE WHEN id % {hot_every} = 0 THEN {hot_key} WHEN id % 41 <> 0 THEN string(id % 997) END"
    return spark.range(num_rows, numPartitions=16).selectExpr(
        f"{key_expr} AS key", f"id AS {value_col}"
    )


def largest_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_find_hot_keys_returns_only_skewed_keys(spark):
    assert set(find_hot_keys(table(spark, "a", 3000, "'big'"), "key")) == {"big"}
    assert set(find_hot_keys(table(spark, "a", 3000), "key")) == {None}
    assert find_hot_keys(table(spark, "a", 0), "key") == {}


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot", ["'7'", "'unlisted'", "NULL"])
def test_lookup_join_matches_plain_join(spark, how, hot):
    df = table(spark, "a", 600, hot)
    lookup = spark.range(300).selectExpr("string(id) AS key", "id AS b")
    assert_same_rows(
        lookup_join(df, "key", lookup, how=how), df.join(lookup, "key", how)
    )


@pytest.mark.parametrize(
    "hot_left, hot_right",
    [("'7'", "'7'"), ("'7'", "'8'"), ("'unlisted'", "NULL"), ("NULL", "'8'")],
)
def test_many_to_many_join_matches_plain_join(spark, hot_left, hot_right):
    left = table(spark, "a", 300, hot_left)
    right = table(spark, "b", 200, hot_right)
    assert_same_rows(
        balanced_left_join(left, right, "key"), left.join(right, "key", "left")
    )


def test_empty_salt_buckets_add_no_rows(spark):
    left = table(spark, "a", 100)
    right = table(spark, "b", 90, "'8'").coalesce(1)
    assert_same_rows(
        balanced_left_join(left, right, "key"), left.join(right, "key", "left")
    )


def test_salted_join_recovers_from_lost_shuffle_files(spark):
    joined = balanced_left_join(
        table(spark, "a", 300, "'7'"), table(spark, "b", 200, "'7'"), "key"
    )
    expected = joined.collect()
    simulate_shuffle_loss(spark, shuffles=2)
    assert_same_rows(joined.collect(), expected)


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_balanced_join_reduces_partition_skew(spark, hot_side):
    skewed_df = table(spark, "a", 30_000, "'7'").drop("a").dropna()
    unique_df = spark.range(997).selectExpr("string(id) AS key", "id AS b")
    left, right = (
        (skewed_df, unique_df) if hot_side == "left" else (unique_df, skewed_df)
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert largest_partition_share(left.join(right, "key", "left")) > 0.33
        assert largest_partition_share(balanced_left_join(left, right, "key")) < 0.12


@pytest.mark.parametrize("lines, payments", [(30_000, 1), (600, 600)])
def test_hot_order_in_one_file_or_with_join_fanout_is_spread_across_partitions(
    spark, tmp_path, lines, payments
):
    orders = [(f"o{i}",) for i in range(50_000)]
    tables = {
        "raw_order_items": orders + [("o7",)] * lines,
        "raw_payments": orders + [("o7",)] * (payments - 1),
    }
    shop = Shop(
        spark, write_shop(tmp_path, {**EMPTY_SHOP, "raw_orders": orders, **tables})
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert largest_partition_share(shop.sales) < 0.15


@pytest.mark.parametrize("believed_hot", ["7", "unlisted", "500"])
def test_stale_key_counts_do_not_change_join_result(spark, believed_hot):
    left = table(spark, "a", 600, "'unlisted'")
    right = table(spark, "b", 200, "'8'")
    stale_counts = KeyCounts(1_000, {believed_hot: 900})
    assert_same_rows(
        salted_left_join(left, right, "key", stale_counts, stale_counts),
        left.join(right, "key", "left"),
    )


def test_all_hot_keys_are_found_with_many_shuffle_partitions(spark):
    conf = {
        "spark.sql.shuffle.partitions": "800",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
    }
    with settings(spark, conf):
        assert (
            len(
                find_hot_keys(
                    spark.range(12_000, numPartitions=1).selectExpr("id % 1200 AS key"),
                    "key",
                )
            )
            == 1_200
        )


def test_broadcasts_only_when_measured_size_is_within_threshold(spark):
    df = table(spark, "a", 100_000)
    narrow, wide = (
        spark.range(200).selectExpr(f"repeat(string(id), {width}) AS text")
        for width in (1, 500_000)
    )
    assert not should_broadcast(narrow, df)
    with settings(spark, ONLY_MEASURED_BROADCASTS):
        assert should_broadcast(narrow, df)
        assert not should_broadcast(wide, df)
        assert not should_broadcast(df, df)
