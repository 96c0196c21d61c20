"""Tests that the change log can be applied in arbitrary batches, out of order, and after an interruption."""

from decimal import Decimal

import pytest

from comptoir import Shop
from comptoir.maintenance.updates import (
    incremental_monthly_revenue,
    merge_order_updates,
)
from comptoir.sources.schemas import schema_ddl
from tests.comparing import assert_matches_sql_spec, assert_same_rows, fetch_sql_rows
from tests.sessions import stopping_at
from tests.shops import ts, make_df


def make_date_update(update_id, order_id, purchased_at):
    return (
        update_id,
        ts("2019-01-01"),
        False,
        order_id,
        "c1",
        "delivered",
        purchased_at and ts(purchased_at),
    )


def make_delete_update(update_id, order_id):
    return update_id, ts("2019-01-01"), True, order_id


@pytest.fixture
def apply_to_revenue(spark, example, warehouse):
    shop = Shop(spark, example)

    def apply_updates(*updates):
        change_log = make_df(spark, updates, schema_ddl("raw_order_updates"))
        return incremental_monthly_revenue(
            shop.source.read("raw_orders"), shop.payments, change_log, warehouse
        )

    return apply_updates


def test_merge_handles_out_of_order_and_replayed_updates(spark, untidy, warehouse):
    orders, change_log = (
        Shop(spark, untidy)
        .source.read_all(["raw_orders", "raw_order_updates"])
        .values()
    )
    with stopping_at("orders_changes"):
        merge_order_updates(orders, change_log, warehouse)
    assert_same_rows(spark.table(warehouse.full_name("orders")), orders)

    merge_order_updates(
        orders, change_log.filter("updated_at >= '2025-01-05'"), warehouse
    )
    for batch_df in (change_log.filter("updated_at < '2025-01-05'"), change_log):
        assert_matches_sql_spec(
            merge_order_updates(orders, batch_df, warehouse),
            "merge_order_updates",
            untidy,
        )
    assert warehouse.numbers("orders_changes") == [0, 1]


def test_only_affected_months_are_written(spark, warehouse, apply_to_revenue):
    assert_same_rows(
        apply_to_revenue(
            make_date_update(1, "o4", "2018-03-03"), make_delete_update(2, "o5")
        ),
        [
            (2018, 1, Decimal("156.00"), Decimal("156.00")),
            (2018, 2, Decimal("100.00"), None),
            (2018, 3, None, Decimal("30.00")),
            (2018, 4, Decimal("50.00"), Decimal("50.00")),
        ],
    )
    changes_df = spark.table(warehouse.full_name("monthly_revenue_changes"))
    assert {row.mois for row in changes_df.collect()} == {2, 3}


def test_repeated_order_date_changes_leave_no_stale_revenue(
    spark, warehouse, apply_to_revenue
):
    apply_to_revenue(make_date_update(1, "o7", "2018-06-01"))
    with stopping_at("monthly_revenue_changes"):
        apply_to_revenue(make_date_update(3, "o7", None))
    apply_to_revenue(make_date_update(2, "o7", "2018-07-01"))
    revenue_df = spark.table(warehouse.full_name("monthly_revenue"))
    assert dict(revenue_df.select("mois", "ca").collect()) == {
        1: 156,
        2: 100,
        4: 25,
        None: 25,
    }


def test_incremental_revenue_matches_full_rebuild(spark, untidy, warehouse):
    shop = Shop(spark, untidy)
    orders, change_log = shop.source.read_all(
        ["raw_orders", "raw_order_updates"]
    ).values()
    for batch_df in (
        change_log.filter("update_id >= 120"),
        change_log.filter("update_id < 120"),
        change_log,
    ):
        result = incremental_monthly_revenue(orders, shop.payments, batch_df, warehouse)
    rebuild_sql = """-- Uses: incremental_monthly_revenue
        SELECT annee, mois, ca_after, ca_after FROM incremental_monthly_revenue WHERE ca_after IS NOT NULL"""
    assert_same_rows(result, fetch_sql_rows(untidy, rebuild_sql))
