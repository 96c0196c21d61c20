"""Holdout evaluation metrics. Every model reports rows of ``metric``, ``value`` and ``baseline``.

The baseline is the value of the same metric without a model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.functions.money import ratio
from comptoir.operators.ordering import with_running_total
from comptoir.session import checkpoint


def metric(df: DataFrame, name: str, value: Column, baseline: Column) -> DataFrame:
    """Build one metric row by evaluating the ``value`` and ``baseline`` aggregates over ``df``."""
    return df.agg(
        F.lit(name).alias("metric"),
        value.cast("double").alias("value"),
        baseline.cast("double").alias("baseline"),
    )


def mean_absolute_error(
    df: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Compute the mean absolute error of ``prediction_col`` and the ``baseline`` column, ignoring null labels."""
    errors = (
        F.avg(F.abs(F.col(column) - F.col(label_col)))
        for column in (prediction_col, "baseline")
    )
    return metric(df, "mean_absolute_error", *errors)


def area_under_roc(df: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """Compute ROC AUC: the probability that a positive row scores above a negative one, with ties counting half."""
    counts = df.groupBy(score_col).agg(
        F.count_if(label_col).alias("hits"),
        F.count_if(~F.col(label_col)).alias("misses"),
    )
    negatives_below = F.col("running_total") - F.col("misses") / 2
    auc = ratio(
        F.sum(F.col("hits") * negatives_below),
        F.sum("hits").cast("double") * F.sum("misses"),
    )
    return metric(
        with_running_total(checkpoint(counts), [score_col], "misses"),
        "area_under_roc",
        auc,
        F.lit(0.5),
    )
