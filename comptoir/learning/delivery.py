"""Delivery time prediction from features available at purchase time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.functions.dates import truncate_to_day, days_between
from comptoir.learning.accuracy import mean_absolute_error
from comptoir.learning.linear import MONTHS, fit_linear_model
from comptoir.operators.joins import lookup_join
from comptoir.operators.summaries import scalar_aggregate
from comptoir.session import checkpoint, spooled

_PRIOR_ORDERS = 5


def predict_delivery_days(facts: DataFrame, cutoff: date) -> DataFrame:
    """Return ``actual_days`` and ``predicted_days`` for orders placed on or after ``cutoff``.

    The model trains only on deliveries completed before the cutoff; their median is the ``baseline``.
    Features come from the promised date, the state and the month of the year. The target is
    log-transformed, so the linear model predicts the typical delivery time and is robust to slow outliers.
    ``facts`` must include ``etat`` and ``promised_on``.
    """
    placed_before_cutoff = truncate_to_day("ordered_at") < cutoff
    orders = spooled(
        facts.filter(
            ~placed_before_cutoff | (truncate_to_day("delivered_at") < cutoff)
        ).select(
            F.when(~placed_before_cutoff, F.col("order_id")).alias("order_id"),
            placed_before_cutoff.alias("is_training"),
            "etat",
            F.month("ordered_at").alias("month_of_year"),
            days_between("ordered_at", "promised_on").alias("promised_days"),
            F.col("delai_livraison").alias("actual_days"),
        )
    )
    cells = checkpoint(
        orders.filter("is_training")
        .groupBy("etat", "month_of_year", "promised_days", "actual_days")
        .agg(F.count("*").alias("weight"))
    )

    features = {
        "log_promise": F.log1p(F.greatest("promised_days", F.lit(0))),
        "no_promise": F.col("promised_days").isNull().cast("double"),
    }
    train_df = cells.withColumns(
        {**features, "label": F.log1p(F.greatest("actual_days", F.lit(0)))}
    )
    state_offsets = spooled(
        _compute_state_mean_offsets(train_df, ["label", "log_promise"])
    )
    offset_cols = state_offsets.columns[1:]

    def with_state_offsets(df: DataFrame) -> DataFrame:
        return lookup_join(df, "etat", state_offsets).fillna(0.0, offset_cols)

    model = fit_linear_model(
        with_state_offsets(train_df),
        "gaussian",
        [*features, *offset_cols],
        {"month_of_year": MONTHS},
    )
    predicted = (
        F.greatest(F.expm1(model.prediction()), F.lit(0.0))
        if model
        else F.lit(None).cast("double")
    )
    return (
        with_state_offsets(orders.filter(~F.col("is_training")))
        .withColumns(features)
        .select(
            "order_id",
            "actual_days",
            F.round(predicted, 4).alias("predicted_days"),
            scalar_aggregate(
                cells, F.percentile("actual_days", 0.5, F.col("weight"))
            ).alias("baseline"),
        )
    )


def _compute_state_mean_offsets(cells: DataFrame, columns: list[str]) -> DataFrame:
    """Compute each state's offset from each column's global mean, shrunk towards zero for states with few orders.

    The offsets replace per-state coefficients (Mundlak, 1978), so the model supports any number of states.
    """

    def smoothed_offset(column: str) -> Column:
        weighted_sum = F.sum(F.col(column) * F.col("weight"))
        total_weight = F.sum("weight")
        return (weighted_sum - total_weight * F.first(f"mean_{column}")) / (
            total_weight + _PRIOR_ORDERS
        )

    means = {
        f"mean_{name}": scalar_aggregate(
            cells, F.sum(F.col(name) * F.col("weight")) / F.sum("weight")
        )
        for name in columns
    }
    return (
        cells.withColumns(means)
        .groupBy("etat")
        .agg(*(smoothed_offset(name).alias(f"state_{name}") for name in columns))
    )


def delivery_accuracy(predictions: DataFrame) -> DataFrame:
    """Report the mean absolute error in days against a baseline that always predicts the training median."""
    return mean_absolute_error(predictions, "actual_days", "predicted_days")
