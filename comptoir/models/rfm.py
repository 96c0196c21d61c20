"""Customer segmentation by recency, frequency and monetary value (RFM), in three stages.

Two scoring conventions share these stages. The dashboard mart scores the best customers 1 although the
labels expect 5, so they are labelled ``Perdu``. This is preserved because dashboards depend on it.
Use :func:`rfm_conventional` for business decisions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.functions.dates import days_between
from comptoir.functions.money import to_cents, total
from comptoir.operators.ordering import quantile_groups
from comptoir.session import checkpoint

SCORE_LEVELS = 5
SCORES = ("r_score", "f_score", "m_score")
# Segment labels: champion, loyal, lost, at risk, developing.
SEGMENTS = CHAMPION, LOYAL, LOST, AT_RISK, DEVELOPING = (
    "Champion",
    "Fidele",
    "Perdu",
    "A risque",
    "En developpement",
)


def rfm_metrics(
    purchases: DataFrame, as_of: date | None = None, weight: str | None = None
) -> DataFrame:
    """Compute each customer's days since last purchase, row count and total payment.

    ``as_of`` defaults to today. ``weight`` names a row-count column for pre-aggregated input.
    """
    return purchases.groupBy("customer_id").agg(
        days_between(F.max("ordered_at"), F.lit(as_of or date.today())).alias(
            "recency"
        ),
        (F.sum(weight) if weight else F.count("*")).alias("frequency"),
        total("payment").alias("monetary"),
    )


def rfm_scores(metrics: DataFrame, *, best_is_five: bool = False) -> DataFrame:
    """Add exact quintile scores over all customers, where 1 is best unless ``best_is_five`` is set.

    Null metrics rank worst. Ties are broken by customer id, so group sizes differ by at most one
    and the scores are deterministic.
    """
    customers = checkpoint(metrics.withColumn("cents", to_cents(F.col("monetary"))))
    scores = quintile_scores(
        customers,
        *map(F.col, ("recency", "frequency", "cents")),
        best_is_five=best_is_five,
    )
    return customers.select(*metrics.columns, *scores)


def rfm_segments(scores: DataFrame) -> DataFrame:
    """Add the ``segment`` label derived from the three scores."""
    return scores.withColumn("segment", segment_label(*map(F.col, SCORES)))


def quintile_scores(
    customers: DataFrame,
    recency: Column,
    frequency: Column,
    cents: Column,
    *,
    best_is_five: bool,
) -> list[Column]:
    """Build the three ``SCORES`` column expressions over ``customers``, which should be checkpointed."""
    groups = quantile_groups(
        customers, [recency, -frequency, -cents], F.col("customer_id"), SCORE_LEVELS
    )
    return [
        (SCORE_LEVELS + 1 - group if best_is_five else group).alias(name)
        for name, group in zip(SCORES, groups)
    ]


def segment_label(r_score: Column, f_score: Column, m_score: Column) -> Column:
    """Map the three scores to a segment label, treating 5 as best. The first matching rule applies."""
    return (
        F.when(F.least(r_score, f_score, m_score) >= 4, CHAMPION)
        .when((f_score >= 4) & (m_score >= 3), LOYAL)
        .when(r_score <= 2, F.when(f_score <= 2, LOST).otherwise(AT_RISK))
        .otherwise(DEVELOPING)
    )


def customer_metrics(facts: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute RFM metrics for each non-null customer id, counting each order and payment once."""
    return rfm_metrics(facts.filter(F.col("customer_id").isNotNull()), as_of)


def rfm_conventional(facts: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute standard RFM segments: each order and payment counts once, and 5 is the best score."""
    return rfm_segments(rfm_scores(customer_metrics(facts, as_of), best_is_five=True))
