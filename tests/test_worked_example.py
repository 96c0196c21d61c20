"""Tests for error-prone behaviour, checked against hand-calculated results for eight orders."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from comptoir import Shop
from comptoir.models import marts, rollups
from comptoir.plans import quality, revenue
from tests.comparing import assert_same_rows

AS_OF = date(2018, 5, 1)


@pytest.fixture(scope="module")
def shop(spark, example):
    return Shop(spark, example)


def test_null_city_is_blank_in_city_state_label(shop):
    assert shop.customers.filter("customer_id = 'c4'").first().city_etat == " - MG"


def test_line_total_is_rounded_after_summing(shop):
    assert shop.items.filter("order_id = 'o8'").first()[2:] == (
        Decimal("10.00"),
        Decimal("0.00"),
        Decimal("10.01"),
    )


def test_sales_fact_overstates_revenue_and_order_facts_do_not(spark, shop, example):
    totals = shop.sales.agg(
        F.count("*"), F.sum("payment"), F.sum("total_item_amount")
    ).first()
    assert totals == (12, Decimal("496.00"), Decimal("441.01"))
    assert revenue.kpi_overview(spark, example).first() == (
        Decimal("306.00"),
        8,
        7,
        38.25,
    )


def test_null_defaults_apply_only_before_joins(shop):
    categories = dict(shop.sales.select("product_id", "category").collect())
    payments = dict(shop.sales.select("order_id", "payment").collect())
    assert (categories["p2"], categories["p9"]) == ("unknown", None)
    assert (payments["o3"], payments["o8"]) == (Decimal("0.00"), None)


def test_delivery_uses_calendar_days_and_nulls_unmatched_customer_id(shop):
    delivered_df = shop.delivery.dropna(subset="delai_livraison").select(
        "order_id", "customer_id", "delai_livraison"
    )
    assert_same_rows(
        delivered_df,
        [("o1", "c1", 1), ("o2", "c1", 5), ("o6", None, -2), ("o8", "c6", 10)],
    )


def test_unmapped_state_name_falls_back_to_code(shop):
    state_names = dict(
        shop.model("int_customers_orders").select("etat", "etat_1").collect()
    )
    assert (state_names["SP"], state_names["MS"], state_names[None]) == (
        "São Paulo",
        "MS",
        None,
    )


def test_avgbasket_deduplicates_equal_payments_within_city(shop):
    assert shop.model("mart_avgbasket").count() == 8
    assert_same_rows(shop.model("mart_avgbasket"), marts.mart_avgbasket(shop.sales))


def test_monthly_rollups(shop):
    revenue_df = rollups.mart_monthly_revenue(shop.orders, shop.payments)
    item_sales_df = rollups.mart_axe1(shop.orders, shop.items).drop(
        "annee_de_commande", "mois_de_commande"
    )
    assert_same_rows(
        revenue_df,
        [
            (2018, 1, Decimal("156.00")),
            (2018, 2, Decimal("100.00")),
            (2018, 4, Decimal("50.00")),
        ],
    )
    assert_same_rows(
        item_sales_df,
        [
            (3, Decimal("161.00"), 40.25),
            (1, Decimal("30.00"), 30.0),
            (3, Decimal("60.01"), 60.01 / 3),
        ],
    )


@pytest.mark.parametrize("from_sales_fact", [True, False])
def test_rfm_mart_assigns_best_customer_to_lost_segment(shop, from_sales_fact):
    assert_same_rows(
        (
            marts.mart_customer_rfm(shop.sales, AS_OF)
            if from_sales_fact
            else shop.model("mart_customer_rfm", AS_OF)
        ),
        [
            ("c1", 11, 5, Decimal("345.00"), 1, 1, 1, "Perdu"),
            ("c2", 106, 1, Decimal("0.00"), 4, 2, 3, "En developpement"),
            ("c3", 89, 2, Decimal("60.00"), 3, 1, 2, "En developpement"),
            ("c4", 80, 1, Decimal("70.00"), 2, 2, 1, "Perdu"),
            ("c5", 26, 1, Decimal("25.00"), 2, 3, 2, "A risque"),
            ("c6", 21, 1, None, 1, 4, 5, "Fidele"),
            ("c9", 116, 1, Decimal("-4.00"), 5, 5, 4, "Champion"),
        ],
    )


def test_recency_is_relative_to_current_date_by_default(shop):
    recency = (
        shop.model("mart_customer_rfm").filter("customer_id = 'c1'").first().recency
    )
    assert recency == (date.today() - date(2018, 4, 20)).days


def test_quality_report_has_expected_failure_counts(spark, example):
    failures = {
        row[:3]: row.failures
        for row in quality.quality_report(spark, example).collect()
    }
    assert (len(failures), sum(map(bool, failures.values()))) == (66, 30)
    assert failures["int_delivery", "not_null", "delivered_at"] == 4
    assert failures["mart_customer_metrics", "unique", "customer_id"] == 2
    assert failures["stg_orders", "accepted_values", "order_status"] == 1
    assert failures["stg_order_items", "expression", "price"] == 1
