"""Customer churn and spend prediction.

Both models train on customer snapshots from two earlier dates, labelled with the outcomes that
followed, and then score customers as of the cutoff. One snapshot is from a year earlier and has the
higher weight because it covers the same season. The other is as recent as the horizon allows, and is the
only one available for a new shop. Orders placed on or after the cutoff never leak into a model.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.functions.dates import days_between
from comptoir.functions.money import or_zero, ratio
from comptoir.learning.accuracy import area_under_roc, metric
from comptoir.learning.linear import fit_linear_model
from comptoir.operators.ordering import quantile_groups
from comptoir.session import checkpoint, spooled

# Half-life, in days, of an order's weight in each activity feature.
_HALF_LIVES = {"recent_activity": 90, "lasting_activity": 365}
# Weights are summed as fixed-point integers so that the result does not depend on row order.
_WEIGHT_SCALE = 1_000_000
# Sample weight of the most recent training snapshot, relative to 1 for the same-season snapshot.
_OFF_SEASON_WEIGHT = 1 / 16
# Prior strength, in orders, for shrinking a customer's order value towards the shop average.
_PRIOR_ORDERS = 10
# Number of customer buckets for the median-of-means estimate of order value, which is robust to outliers.
_BASKET_GROUPS = 9
_CELL_WIDTH = 0.1


def predict_churn(facts: DataFrame, cutoff: date, horizon_days: int = 180) -> DataFrame:
    """Predict each customer's ``risk`` of placing no order in the horizon starting at ``cutoff``.

    ``churned`` holds the actual outcome. The risk defaults to 0.5 if there is too little history to train on.
    """
    train_df, scoring_df = _build_customer_histories(
        facts, cutoff, horizon_days, with_spend=False
    )
    features = {
        name: F.log(F.col(name) + 0.01) for name in _HALF_LIVES
    } | _behavior_features()
    churned = F.col("next_orders") == 0
    cells = _aggregate_to_grid(
        train_df, features, outcome=churned.cast("int"), exposure=F.lit(1)
    )
    model = fit_linear_model(cells, "binomial", list(features))
    return scoring_df.withColumns(features).select(
        "customer_id",
        F.col("orders").alias("past_orders"),
        churned.alias("churned"),
        F.round(model.prediction() if model else F.lit(0.5), 6).alias("risk"),
    )


def churn_accuracy(predictions: DataFrame) -> DataFrame:
    """Report ROC AUC, and the mean predicted risk against the observed churn rate."""
    calibration = metric(
        predictions, "mean_risk", F.avg("risk"), F.avg(F.col("churned").cast("int"))
    )
    return area_under_roc(predictions, "churned", "risk").union(calibration)


def predict_spend(facts: DataFrame, cutoff: date, horizon_days: int = 180) -> DataFrame:
    """Return each customer's ``predicted_spend`` in the horizon starting at ``cutoff``, with past and actual spend.

    The prediction is the expected order count times the customer's expected order value. Order count is
    modelled as a multiple of recent activity, so one very large account cannot skew the model for
    other customers. The multiplier defaults to 1 if there is too little history to train on.
    """
    train_df, scoring_df = _build_customer_histories(
        facts, cutoff, horizon_days, with_spend=True
    )
    exposure = F.col("recent_activity") + 0.05
    features = {
        f"low_{name}": 1 / (1 + F.col(name)) for name in _HALF_LIVES
    } | _behavior_features()
    cells = _aggregate_to_grid(
        train_df, features, outcome=F.col("next_orders"), exposure=exposure
    )
    model = fit_linear_model(cells, "poisson", list(features))

    expected_orders = exposure * (model.prediction() if model else 1)
    return scoring_df.withColumns(features).select(
        "customer_id",
        F.col("spend").alias("past_spend"),
        F.col("next_spend").alias("actual_spend"),
        F.round(expected_orders * _expected_order_value(scoring_df), 2).alias(
            "predicted_spend"
        ),
    )


def spend_accuracy(predictions: DataFrame) -> DataFrame:
    """Report the share of actual spend in the top predicted decile, and the relative error of the total."""
    predictions = checkpoint(predictions)
    [decile] = quantile_groups(
        predictions, [-F.col("predicted_spend")], F.col("customer_id"), 10
    )
    actual_total = F.sum("actual_spend")
    top_decile_share = ratio(
        F.sum(F.when(decile == 1, F.col("actual_spend"))), actual_total
    )
    return metric(predictions, "top_tenth_share", top_decile_share, F.lit(0.1)).union(
        metric(
            predictions,
            "total_error",
            ratio(F.sum("predicted_spend"), actual_total) - 1,
            F.lit(None),
        )
    )


def _build_customer_histories(
    facts: DataFrame, cutoff: date, horizon_days: int, with_spend: bool
) -> tuple[DataFrame, DataFrame]:
    """Build the training snapshots, weighted by ``share``, and the cutoff snapshot in a single aggregation."""
    snapshot_weights = {horizon_days: _OFF_SEASON_WEIGHT, max(365, horizon_days): 1.0}
    snapshots = (
        _aggregate_order_history(
            cutoff - timedelta(days_back), horizon_days, with_spend=False
        ).withField("share", F.lit(weight))
        for days_back, weight in snapshot_weights.items()
    )
    histories = spooled(
        facts.dropna(subset=["customer_id", "ordered_at"])
        .groupBy("customer_id")
        .agg(
            F.array(*snapshots).alias("rehearsals"),
            _aggregate_order_history(cutoff, horizon_days, with_spend).alias("present"),
        )
        .filter(F.col("present.orders") > 0)
    )
    train_df = histories.select(F.inline("rehearsals")).filter(F.col("orders") > 0)
    return train_df, histories.select("customer_id", "present.*")


def _aggregate_order_history(
    as_of: date, horizon_days: int, with_spend: bool
) -> Column:
    """Aggregate a customer's orders before ``as_of``, and those in the horizon starting on it, into a struct."""
    age = days_between("ordered_at", F.lit(as_of))
    past_age = F.when(age > 0, age)
    in_horizon = age.between(1 - horizon_days, 0)
    activity = (
        (
            F.sum(F.floor(F.pow(0.5, past_age / half_life) * _WEIGHT_SCALE))
            / _WEIGHT_SCALE
        ).alias(name)
        for name, half_life in _HALF_LIVES.items()
    )
    past_payment = F.when(age > 0, F.col("payment"))
    horizon_payment = F.when(in_horizon, F.col("payment"))
    scaled_log_payment = F.floor(
        F.log1p(F.greatest(past_payment, F.lit(0))) * _WEIGHT_SCALE
    )
    amounts = {
        "spend": or_zero(F.sum(past_payment)),
        "log_spend": F.sum(scaled_log_payment) / _WEIGHT_SCALE,
        "next_spend": or_zero(F.sum(horizon_payment)),
    }
    return F.struct(
        F.count(past_age).alias("orders"),
        F.min(past_age).alias("recency"),
        F.max(past_age).alias("tenure"),
        *activity,
        F.count_if(in_horizon).alias("next_orders"),
        *(amount.alias(name) for name, amount in amounts.items() if with_spend),
    )


def _expected_order_value(customers: DataFrame) -> Column:
    """Estimate each customer's spend per order, clipped at zero.

    Each customer's smoothed geometric mean order value is rescaled to an amount by a median-of-means factor.
    """
    global_log_mean = (
        customers.agg(ratio(F.sum("log_spend"), F.sum("orders"))).first()[0] or 0.0
    )
    smoothed_mean = F.exp(
        (F.col("log_spend") + _PRIOR_ORDERS * global_log_mean)
        / (F.col("orders") + _PRIOR_ORDERS)
    )
    buckets = customers.groupBy(
        F.pmod(F.xxhash64("customer_id"), F.lit(_BASKET_GROUPS))
    )
    scales = buckets.agg(
        ratio(F.sum("spend"), F.sum(smoothed_mean * F.col("orders"))).alias("scale")
    )
    return smoothed_mean * max(scales.agg(F.median("scale")).first()[0] or 0.0, 0.0)


def _behavior_features() -> dict[str, Column]:
    return {
        "log_recency": F.log1p("recency"),
        "log_tenure": F.log1p("tenure"),
        "rarity": 1 / F.col("orders"),
    }


def _aggregate_to_grid(
    customers: DataFrame,
    features: Mapping[str, Column],
    outcome: Column,
    exposure: Column,
) -> DataFrame:
    """Bin customers by their features into weighted cells, labelled with ``outcome`` per unit of ``exposure``."""
    binned = (
        (F.rint(value / _CELL_WIDTH) * _CELL_WIDTH).alias(name)
        for name, value in features.items()
    )
    outcome_sum, weight = (
        F.sum(value * F.col("share")) for value in (outcome, exposure)
    )
    return customers.groupBy(*binned).agg(
        (outcome_sum / weight).alias("label"), weight.alias("weight")
    )
