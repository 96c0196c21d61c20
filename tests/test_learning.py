"""Test that models beat their baselines on held-out orders, avoid data leakage and handle tiny datasets."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from comptoir import Shop
from comptoir.learning import customers, delivery, forecasts, influence
from comptoir.learning.clusters import rfm_clusters
from comptoir.plans import predictions
from comptoir.plans.periods import HALF_YEAR
from comptoir.session import checkpoint
from tests.comparing import assert_same_rows, fetch_sql_rows

TRAINED_JOBS = [
    "delivery_delay_model",
    "daily_revenue_forecast",
    "churn_risk",
    "customer_spend_forecast",
]
CUSTOMER_OUTCOMES_SQL = """-- Uses: calendar_orders
    SELECT customer_id, count(*) FILTER (past) AS past_orders, count(*) FILTER (coming) = 0,
           sum(payment) FILTER (past), ifnull(sum(payment) FILTER (coming), 0)
    FROM (
        SELECT *, jour < '2024-07-01' AS past, jour - DATE '2024-07-01' BETWEEN 0 AND 179 AS coming FROM calendar_orders
    )
    WHERE customer_id IS NOT NULL GROUP BY 1 HAVING past_orders > 0"""


def stored_accuracy(warehouse, job):
    return {
        row.metric: (row.value, row.baseline)
        for row in warehouse.table(f"{job}_accuracy").collect()
    }


def test_delivery_model_beats_median_baseline(spark, large, warehouse):
    result = predictions.delivery_delay_model(spark, large, database=warehouse.database)
    query = "-- Uses: order_facts\nSELECT order_id, delai_livraison FROM order_facts WHERE ordered_at >= '2024-07-01'"
    assert_same_rows(result.drop("predicted_days"), fetch_sql_rows(large, query))

    [(median,)] = fetch_sql_rows(
        large,
        """-- Uses: order_facts
        SELECT median(delai_livraison) FROM order_facts
        WHERE ordered_at < '2024-07-01' AND delivered_at < '2024-07-01'""",
    )
    pdf = result.toPandas()
    mae, baseline = (
        (y_pred - pdf.actual_days).abs().mean()
        for y_pred in (pdf.predicted_days, median)
    )
    assert mae < 0.7 * baseline
    assert stored_accuracy(warehouse, "delivery_delay_model")[
        "mean_absolute_error"
    ] == pytest.approx((mae, baseline))


def test_daily_forecast_beats_constant_baseline(spark, large, warehouse):
    pdf = predictions.daily_revenue_forecast(
        spark, large, database=warehouse.database
    ).toPandas()
    daily = fetch_sql_rows(
        large,
        """-- Uses: calendar_orders
        SELECT etat, jour, sum(payment) FROM calendar_orders
        WHERE etat IS NOT NULL AND jour IS NOT NULL GROUP BY ALL""",
    )
    revenue = {(state, day): amount for state, day, amount in daily}
    states = {state for state, day in revenue if day < date(2024, 10, 1)}
    quarter = pd.date_range("2024-10-01", "2024-12-31").date
    expected = {
        (state, day): revenue.get((state, day), 0)
        for state in states
        for day in quarter
    }
    assert (
        len(pdf) == len(expected)
        and dict(zip(zip(pdf.etat, pdf.jour), pdf.actual)) == expected
    )

    q3_mean = (
        float(
            sum(
                amount
                for _, day, amount in daily
                if date(2024, 7, 1) <= day < date(2024, 10, 1)
            )
        )
        / 92
    )
    totals = pdf.astype({"actual": float}).groupby("jour")[["actual", "forecast"]].sum()
    mae, baseline = (
        (y_pred - totals.actual).abs().mean() for y_pred in (totals.forecast, q3_mean)
    )
    assert mae < 0.6 * baseline
    metrics = stored_accuracy(warehouse, "daily_revenue_forecast")
    assert metrics["mean_absolute_error"] == pytest.approx((mae, baseline))


def test_churn_risk_has_high_auc_and_is_calibrated(spark, large, warehouse):
    result = predictions.churn_risk(spark, large, database=warehouse.database)
    assert_same_rows(
        result.drop("risk"),
        (row[:3] for row in fetch_sql_rows(large, CUSTOMER_OUTCOMES_SQL)),
    )

    pdf = result.toPandas()
    num_churned = pdf.churned.sum()
    auc = (pdf.risk.rank()[pdf.churned].mean() - (num_churned + 1) / 2) / (
        len(pdf) - num_churned
    )
    assert auc > 0.8 and abs(pdf.risk.mean() - pdf.churned.mean()) < 0.03
    assert stored_accuracy(warehouse, "churn_risk")["area_under_roc"] == pytest.approx(
        (auc, 0.5)
    )


def test_spend_forecast_identifies_top_spenders(spark, large, warehouse):
    result = predictions.customer_spend_forecast(
        spark, large, database=warehouse.database
    )
    assert_same_rows(
        result.drop("predicted_spend"),
        ((row[0], *row[3:]) for row in fetch_sql_rows(large, CUSTOMER_OUTCOMES_SQL)),
    )

    pdf = (
        result.orderBy(F.desc("predicted_spend"), "customer_id")
        .toPandas()
        .astype({"actual_spend": float})
    )
    top_decile_share = (
        pdf.actual_spend[: -(-len(pdf) // 10)].sum() / pdf.actual_spend.sum()
    )
    total_error = pdf.predicted_spend.sum() / pdf.actual_spend.sum() - 1
    assert top_decile_share > 0.5 and abs(total_error) < 0.1
    metrics = stored_accuracy(warehouse, "customer_spend_forecast")
    assert (metrics["top_tenth_share"][0], metrics["total_error"][0]) == pytest.approx(
        (top_decile_share, total_error)
    )


@pytest.mark.parametrize(
    "predict, columns",
    [
        (customers.predict_churn, ["customer_id", "risk"]),
        (customers.predict_spend, ["customer_id", "predicted_spend"]),
        (forecasts.daily_revenue_forecast, ["etat", "jour", "forecast"]),
    ],
)
def test_orders_after_cutoff_do_not_leak_into_predictions(
    spark, small, predict, columns
):
    facts = checkpoint(Shop(spark, small).facts("payments", "state"))
    history = facts.where(F.col("ordered_at") < "2024-07-01")
    assert_same_rows(
        predict(facts, HALF_YEAR).select(columns),
        predict(history, HALF_YEAR).select(columns),
    )


@pytest.mark.parametrize(
    "predict, column",
    [
        (customers.predict_spend, "predicted_spend"),
        (forecasts.daily_revenue_forecast, "forecast"),
    ],
)
def test_forecast_is_robust_to_single_outlier(spark, small, predict, column):
    facts = checkpoint(Shop(spark, small).facts("payments", "state"))
    outlier = (
        facts.dropna()
        .where("annee_de_commande = 2023 AND mois_de_commande = 8")
        .orderBy("order_id")
        .limit(1)
    )
    with_outlier = facts.union(
        outlier.withColumn("payment", F.col("payment") + 50_000_000)
    )
    baseline, perturbed = (
        predict(df, HALF_YEAR).agg(F.sum(column)).first()[0]
        for df in (facts, with_outlier)
    )
    assert perturbed == pytest.approx(baseline, rel=0.1)


def test_deliveries_after_cutoff_do_not_leak_into_predictions(spark, small):
    facts = checkpoint(Shop(spark, small).facts("promise", "state"))
    is_known = F.col("delivered_at") < "2024-07-01"
    masked = facts.withColumns(
        {
            name: F.when(is_known, F.col(name))
            for name in ("delivered_at", "delai_livraison")
        }
    )
    masked = masked.drop("order_status", "approved_at")
    results = (delivery.predict_delivery_days(df, HALF_YEAR) for df in (facts, masked))
    assert_same_rows(*(df.select("order_id", "predicted_days") for df in results))


@pytest.mark.parametrize(
    "shop, cutoff",
    [("untidy", HALF_YEAR), ("example", date(2018, 2, 5)), ("empty", HALF_YEAR)],
)
@pytest.mark.parametrize("job", TRAINED_JOBS)
def test_predictions_are_finite_and_non_negative(spark, request, job, shop, cutoff):
    predicted = [
        row[-1]
        for row in getattr(predictions, job)(
            spark, request.getfixturevalue(shop), cutoff
        ).collect()
    ]
    assert bool(predicted) == (shop != "empty")
    assert all(0 <= value <= (1 if job == "churn_risk" else 1e9) for value in predicted)


def test_predicted_days_are_null_without_delivery_history(spark, example):
    rows = predictions.delivery_delay_model(spark, example, date(2018, 1, 1)).collect()
    assert [row.predicted_days for row in rows] == [None] * 8


@pytest.mark.parametrize("shop", ["large", "untidy"])
def test_clusters_are_compact_converged_and_ordered_by_spend(spark, request, shop):
    source_dir = request.getfixturevalue(shop)
    result = predictions.rfm_clusters(spark, source_dir)
    rfm_rows = fetch_sql_rows(
        source_dir,
        "-- Uses: rfm_conventional\nFROM rfm_conventional WHERE recency IS NOT NULL",
    )
    assert_same_rows(result.drop("cluster", "distance"), (row[:4] for row in rfm_rows))

    pdf = result.toPandas().astype({"monetary": float})
    features = np.c_[
        pdf.recency, np.log(pdf.frequency), np.log1p(pdf.monetary.clip(lower=0))
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = pd.DataFrame(features).groupby(pdf.cluster).mean()
    distances = np.linalg.norm(features[:, None] - centroids.to_numpy(), axis=2)
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and pdf.groupby("cluster").monetary.mean().is_monotonic_increasing
    )
    assert np.allclose(pdf.distance, distances[pdf.index, pdf.cluster - 1])
    assert np.mean(distances.argmin(axis=1) + 1 == pdf.cluster) >= 0.98
    assert np.mean(pdf.distance**2) < 1.0


@pytest.mark.parametrize("size, kinds", [(0, 1), (1, 1), (9, 1), (9, 3)])
def test_fewer_distinct_customers_than_clusters(spark, size, kinds):
    metrics = spark.range(size).selectExpr(
        "id", "7L AS recency", "1L AS frequency", f"id % {kinds} * 10.0 AS monetary"
    )
    expected = [(i, i % kinds + 1, 0.0) for i in range(size)]
    assert_same_rows(
        rfm_clusters(metrics).select("id", "cluster", "distance"), expected
    )


def test_explained_variance_matches_least_squares_on_all_rows(spark, untidy):
    shop = Shop(spark, untidy)
    profiles = influence.order_profiles(
        shop.facts("state"), shop.items, shop.payments_with_installments, shop.products
    )
    pdf = profiles.toPandas()
    ranking = influence.rank_factors(profiles).collect()
    target = np.log(pdf.payment.astype(float))

    def compute_r2(factors):
        design = pd.get_dummies(pdf[list(factors)].astype(str)).to_numpy(float)
        return 1 - np.var(
            target - design @ np.linalg.lstsq(design, target)[0]
        ) / np.var(target)

    full_r2 = compute_r2(influence.FACTORS)
    assert [row.rank for row in sorted(ranking, key=lambda row: -row.importance)] == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]
    assert sum(row.importance for row in ranking) == pytest.approx(full_r2, abs=1e-6)
    for row in ranking:
        assert row.orders == len(pdf)
        assert row.explained_alone == pytest.approx(compute_r2([row.factor]), abs=1e-6)
        reduced_r2 = compute_r2(set(influence.FACTORS) - {row.factor})
        assert row.explained_uniquely == pytest.approx(full_r2 - reduced_r2, abs=1e-6)


def test_rank_factors_recovers_synthetic_effects(spark):
    profiles = spark.range(600).selectExpr(
        "id % 2 AS strong",
        "id % 3 AS weak",
        "id % 5 AS idle",
        "pow(4, id % 2) * pow(1.1, id % 3) AS payment",
    )
    first, second, third = influence.rank_factors(
        profiles, ["idle", "weak", "strong"]
    ).collect()
    assert (first.factor, second.factor, third.factor) == ("strong", "weak", "idle")
    assert (first.best_level, first.best_lift, first.worst_lift) == (
        "1",
        pytest.approx(2),
        pytest.approx(0.5),
    )
    assert third.importance == pytest.approx(0, abs=1e-6)


def test_strong_high_cardinality_factor_ranks_first(spark):
    payment = "exp(id % 400 / 400 + id % 3 / 4 + (id % 997 - 498) / 5000)"
    profiles = spark.range(24_000).selectExpr(
        "id % 400 AS category", "id % 3 AS season", f"{payment} AS payment"
    )
    first, second = influence.rank_factors(profiles, ["season", "category"]).collect()
    assert (first.factor, first.levels) == ("category", 400)
    assert (first.importance, second.importance) == pytest.approx(
        (0.65, 0.325), abs=0.005
    )
    assert int(first.best_level) > 390 and int(first.worst_level) < 10


def test_level_with_single_high_value_order_is_not_ranked_best(spark):
    level = "if(id = 0, 'lucky', string(id % 2))"
    log_payment = "if(id = 0, 1.5, id % 2 / 2 + (id % 7 - 3) / 2)"
    profiles = spark.range(2_000).selectExpr(
        f"{level} AS kind", f"exp({log_payment}) AS payment"
    )
    assert influence.rank_factors(profiles, ["kind"]).first().best_level == "1"


def test_predicts_delivery_time_per_state_at_high_cardinality(spark):
    facts = spark.range(60_000).selectExpr(
        "string(id) AS order_id",
        "string(id % 300) AS etat",
        "if(id < 300, TIMESTAMP_NTZ '2024-08-01', TIMESTAMP_NTZ '2023-08-01') AS ordered_at",
        "ordered_at AS delivered_at",
        "date(NULL) AS promised_on",
        "3 + id % 300 % 20 AS delai_livraison",
    )
    predicted = delivery.predict_delivery_days(facts, HALF_YEAR).collect()
    assert [round(row.predicted_days) for row in predicted] == [
        row.actual_days for row in predicted
    ]


def test_revenue_drivers_returns_no_rows_for_empty_input(spark, empty):
    assert predictions.revenue_drivers(spark, empty).collect() == []
