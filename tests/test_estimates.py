"""Test that sketch estimates stay within their documented error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from comptoir.analytics.sketches import BASKET_QUANTILES, approx_best_sellers
from comptoir.plans import estimates
from tests.comparing import assert_same_rows, fetch_sql_rows


@pytest.fixture(params=["large", "untidy", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_active_customers(spark, folder):
    exact = fetch_sql_rows(
        folder,
        """-- Uses: calendar_orders
        SELECT month, etat, count(*), count(DISTINCT customer_id) FROM calendar_orders
        WHERE month IS NOT NULL AND etat IS NOT NULL GROUP BY CUBE (month, etat) HAVING count(*) > 0""",
    )
    estimated = {
        row[:3]: row.customers
        for row in estimates.approx_active_customers(spark, folder).collect()
    }
    assert_same_rows(estimated, (row[:3] for row in exact))
    for *group_key, exact_count in exact:
        assert abs(estimated[tuple(group_key)] - exact_count) <= max(
            0.03 * exact_count, 1
        )


def test_basket_percentiles(spark, folder):
    query = "-- Uses: order_facts\nSELECT etat, list_sort(list(payment)) FROM order_facts GROUP BY 1"
    payments_by_state = dict(fetch_sql_rows(folder, query))
    rows = estimates.approx_basket_percentiles(spark, folder).collect()
    assert {row.etat: row.orders for row in rows} == {
        state: len(values) for state, values in payments_by_state.items()
    }
    for row in rows:
        for name, quantile in BASKET_QUANTILES.items():
            min_rank = bisect_left(payments_by_state[row.etat], row[name]) + 1
            max_rank = bisect_right(payments_by_state[row.etat], row[name])
            tolerance = 0.002 * row.orders + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * row.orders
                <= max_rank + tolerance
            )


def test_rfm_scores(spark, folder):
    customers = estimates.approx_rfm_scores(spark, folder).collect()
    exact = fetch_sql_rows(folder, "-- Uses: rfm_conventional\nFROM rfm_conventional")
    labels = {
        row[:3]: row[3]
        for row in fetch_sql_rows(
            folder, "-- Uses: segment_labels\nFROM segment_labels"
        )
    }
    assert_same_rows((row[:4] for row in customers), (row[:4] for row in exact))
    assert all(row.segment == labels[row[4:7]] for row in customers)

    sort_keys = {
        "r_score": lambda row: (
            -row.recency if row.recency is not None else float("-inf")
        ),
        "f_score": lambda row: row.frequency,
        "m_score": lambda row: row.monetary,
    }
    for score_col, sort_key in sort_keys.items():
        sorted_values = sorted(map(sort_key, customers))
        scores_by_value = defaultdict(set)
        for row in customers:
            scores_by_value[sort_key(row)].add(row[score_col])
        for value, (score,) in scores_by_value.items():
            percentile_rank = bisect_left(sorted_values, value) / len(sorted_values)
            tolerance = 0.01 + 1 / len(sorted_values)
            assert (
                (score - 1) / 5 - tolerance <= percentile_rank < score / 5 + tolerance
            )


def assert_best_sellers(estimated_rows, exact_units):
    exact_total = sum(exact_units.values())
    assert {
        product_id
        for product_id, units in exact_units.items()
        if units >= exact_total / 1000
    } <= {row[0] for row in estimated_rows}
    for product_id, units, total_units in estimated_rows:
        assert total_units == exact_total and exact_units[
            product_id
        ] >= exact_total / 2000 >= abs(units - exact_units[product_id])


def test_best_sellers(spark, folder):
    exact_units = fetch_sql_rows(
        folder,
        "SELECT product_id, count(*) FROM raw_order_items WHERE product_id IS NOT NULL GROUP BY 1",
    )
    assert_best_sellers(
        estimates.approx_best_sellers(spark, folder).collect(), dict(exact_units)
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    product_expr = "string(if(id % 4 = 0, floor(sqrt(id / 4)), id))"
    items_df = spark.range(400_000, numPartitions=4).selectExpr(
        f"{product_expr} AS product_id"
    )
    estimated_rows = approx_best_sellers(items_df).collect()
    assert len(estimated_rows) > 100
    assert_best_sellers(
        estimated_rows, dict(items_df.groupBy("product_id").count().collect())
    )
