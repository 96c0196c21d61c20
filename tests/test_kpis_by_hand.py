"""Test each report against values computed by hand from a few synthetic orders, independently of its SQL."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from comptoir.analytics.revenue import revenue_anomalies
from comptoir.plans.catalogue import JOBS
from tests.comparing import assert_same_rows
from tests.shops import EMPTY_SHOP, ts, make_df, write_shop

JAN, FEB, MAR, APR = (date(2018, month, 1) for month in range(1, 5))

# Job name -> (query over the job's output, expected rows for the worked example).
WORKED_EXAMPLE_KPIS = {
    "monthly_kpis": (
        "* FROM {}",
        [(JAN, 156, 3, 52), (FEB, 100, 2, 50), (APR, 50, 3, 50 / 3)],
    ),
    "mom_growth": (
        "month, growth FROM {}",
        [(JAN, None), (FEB, -56 / 156), (MAR, -1), (APR, None)],
    ),
    "seasonality": (
        "month_of_year, seasonal_index * 76.5 FROM {}",
        [(1, 156), (2, 100), (3, 0), (4, 50)],
    ),
    "revenue_by_state": (
        "etat, orders, customers, revenue_share * 306 FROM {} WHERE revenue <> 0",
        [("SP", 3, 2, 210), ("MG", 1, 1, 70), ("MS", 1, 1, 30), (None, 1, 1, -4)],
    ),
    "top_cities": (
        "rank, city_etat FROM {}",
        list(
            enumerate(
                [
                    "sao paulo - SP",
                    " - MG",
                    "campo grande - MS",
                    "curitiba - PR",
                    "niteroi - RJ",
                ],
                1,
            )
        ),
    ),
    "basket_by_city": (
        "etat, orders, aov FROM {} WHERE aov <> 0",
        [("SP", 3, 70), ("MG", 1, 70), ("MS", 1, 30), (None, 1, -4)],
    ),
    "delivery_performance": (
        "* FROM {} WHERE delivered_orders > 0",
        [("SP", 3, 2, 3, 3, 4.6), ("PR", 1, 1, 10, 10, 10), (None, 1, 1, -2, -2, -2)],
    ),
    "underperforming_zones": (
        "* FROM {}",
        [
            ("RJ", 0, None, True, False),
            ("MS", 30, None, True, False),
            ("PR", 0, 10, True, True),
        ],
    ),
    "top_categories": (
        "* FROM {}",
        [(1, "toys", 170.01, 4, 4), (2, "unknown", 51, 3, 3), (3, "garden", 30, 1, 1)],
    ),
    "top_products": (
        "rank, product_id, revenue FROM {} WHERE category = 'unknown'",
        [(1, "p2", 55), (2, "p9", -4)],
    ),
    "price_vs_demand": (
        "* FROM {}",
        [("unknown", 2, 1 / 30, 1), ("toys", 1, None, None), ("garden", 1, None, None)],
    ),
    "category_trend": (
        "month, units, revenue_3m FROM {} WHERE category = 'toys'",
        [(JAN, 1, 110), (APR, 3, 60.01)],
    ),
    "payment_mix": (
        "typepaiement, payment_share * 8, amount_share * 306 FROM {}",
        [
            ("credit_card", 3, 170),
            ("voucher", 2, 36),
            ("wallet", 2, 70),
            ("debit_card", 1, 30),
        ],
    ),
    "basket_by_payment_type": (
        "* FROM {}",
        [
            ("credit_card", 3, 70),
            ("voucher", 2, 78),
            ("wallet", 2, 35),
            ("debit_card", 1, 30),
        ],
    ),
    "purchase_behavior": (
        "* FROM {}",
        [(1, 5, 24.2, 0.8, 0), (2, 1, 25, 1, 0), (3, 1, 160, 2, 1), (None, 1, 0, 1, 0)],
    ),
    "customer_value": (
        "* FROM {} WHERE is_repeat",
        [("c1", 2, 185, 92.5, ts("2018-01-01 23:50"), ts("2018-04-20 10:00"), True)],
    ),
    "cohort_retention": (
        "* FROM {}",
        [
            (JAN, 0, 3, 3, 1),
            (JAN, 3, 1, 3, 1 / 3),
            (FEB, 0, 2, 2, 1),
            (APR, 0, 2, 2, 1),
        ],
    ),
    "rfm_conventional": (
        "customer_id, r_score * 100 + f_score * 10 + m_score FROM {}",
        [
            ("c1", 555),
            ("c2", 253),
            ("c3", 344),
            ("c4", 445),
            ("c5", 434),
            ("c6", 522),
            ("c9", 111),
        ],
    ),
    "rfm_segment_summary": (
        "segment, customers, monetary FROM {} WHERE scoring = 'conventional'",
        [
            ("Champion", 2, 255),
            ("Fidele", 2, 30),
            ("En developpement", 2, 25),
            ("Perdu", 1, -4),
        ],
    ),
    "revenue_forecast": (
        "step, sum(forecast) FROM {} GROUP BY step",
        [(1, -28), (2, -69.8), (3, -111.6)],
    ),
    "order_funnel": (
        "month, delivered_orders, abandoned_revenue FROM {}",
        [(JAN, 2, 0), (FEB, 0, 30), (APR, 2, 0)],
    ),
    "cohort_value": (
        "months_since, value_per_customer FROM {} WHERE cohort_size = 3",
        [(0, 52), (3, 181 / 3)],
    ),
    "repurchase_delay": (
        "* FROM {} WHERE returned_customers > 0",
        [(JAN, 3, 1, 109, 109, 109)],
    ),
    "customer_concentration": (
        "spend_group, revenue_share * 306 FROM {} WHERE spend_group < 3",
        [(1, 185), (2, 70)],
    ),
}

# Kites are bought with string in both years and cost more in the second. Soap is bought alone, in the second year only.
TWO_YEAR_SHOP = {
    "raw_orders": [
        (
            "a",
            "c",
            "delivered",
            ts("2017-01-10"),
            None,
            ts("2017-01-12"),
            date(2017, 1, 15),
        ),
        (
            "b",
            "c",
            "delivered",
            ts("2018-01-10"),
            None,
            ts("2018-01-16"),
            date(2018, 1, 15),
        ),
        ("c", "c", "Delivered ", ts("2018-01-11")),
        ("d", "c", "delivered", ts("2018-01-12")),
    ],
    "raw_order_items": [
        *(
            ("a", "kite", "s1", 10.0),
            ("b", "kite", "s1", 12.0),
            ("c", "kite", "s1", 12.0),
        ),
        *((order_id, "string", "s2", 1.0) for order_id in "abc"),
        ("d", "soap", None, 7.0),
    ],
    "raw_payments": [
        (order_id, 1, "wallet", 1, amount)
        for order_id, amount in zip("abcd", (11.0, 13.0, 13.0, 7.0))
    ],
    "raw_products": [("kite", "toys"), ("string", "tools"), ("soap", "bath")],
}
TWO_YEAR_KPIS = {
    "yoy_growth": ("* FROM {} WHERE growth IS NOT NULL", [(JAN, 33, 11, 2)]),
    "revenue_bridge": (
        "category, volume_effect, price_effect FROM {}",
        [("toys", 10, 4), ("tools", 1, 0), ("bath", 7, 0)],
    ),
    "product_recommendations": (
        "* FROM {}",
        [("kite", 1, "string", 3, 1, 4 / 3), ("string", 1, "kite", 3, 1, 4 / 3)],
    ),
    "seller_performance": (
        "* FROM {}",
        [("s1", 3, 3, 34, 4, 0.5), ("s2", 3, 3, 3, 4, 0.5)],
    ),
    "spelling_variants": (
        "* FROM {}",
        [("stg_orders", "order_status", "Delivered ", 1, "delivered")],
    ),
}


@pytest.fixture(scope="module")
def two_years(tmp_path_factory):
    return write_shop(
        tmp_path_factory.mktemp("two_years"), {**EMPTY_SHOP, **TWO_YEAR_SHOP}
    )


def as_doubles(rows):
    return [
        [float(value) if isinstance(value, int | Decimal) else value for value in row]
        for row in rows
    ]


@pytest.mark.parametrize("job", WORKED_EXAMPLE_KPIS | TWO_YEAR_KPIS)
def test_report_matches_hand_computed_values(spark, example, two_years, job):
    query, expected = (WORKED_EXAMPLE_KPIS | TWO_YEAR_KPIS)[job]
    result = JOBS[job](spark, example if job in WORKED_EXAMPLE_KPIS else two_years)
    rows = spark.sql("SELECT " + query.format("{result}"), result=result).collect()
    assert_same_rows(as_doubles(rows), as_doubles(expected))


@pytest.mark.parametrize("noise", [0, 9])
def test_flags_only_revenue_spike_and_outages_of_any_length(spark, noise):
    first_day = datetime(2018, 1, 1)
    spike_day = 140
    outages = {20, 70, *range(90, 118), *range(195, 200)}
    revenue = {
        day: 300 if day == spike_day else 100 + noise * (day % 5)
        for day in range(200)
        if day not in outages
    }
    rows = [
        (first_day + timedelta(day), Decimal(amount)) for day, amount in revenue.items()
    ]
    facts = make_df(spark, rows, "ordered_at timestamp_ntz, payment decimal(38,2)")
    actual = revenue_anomalies(facts, as_of=first_day.date() + timedelta(200)).collect()
    assert {(row.jour - JAN).days: row.is_outage for row in actual} == dict.fromkeys(
        outages, True
    ) | {spike_day: False}


def test_flags_early_empty_month_in_sample_data_as_outage(spark, large):
    outages = {
        row.jour
        for row in JOBS["revenue_anomalies"](spark, large).filter("is_outage").collect()
    }
    assert outages == {date(2022, 2, day) for day in range(1, 29)}
