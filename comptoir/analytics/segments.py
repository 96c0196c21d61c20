"""RFM segment summaries and customer migration between segments."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comptoir.functions.dates import truncate_to_day, days_between
from comptoir.functions.money import to_cents, ratio, total
from comptoir.models.rfm import SCORES, quintile_scores, segment_label
from comptoir.operators.columns import with_columns_no_pushdown
from comptoir.operators.summaries import union_all
from comptoir.session import checkpoint, map_concurrently

NEW = "new"


def rfm_segment_summary(segments_by_scoring: Mapping[str, DataFrame]) -> DataFrame:
    """Return each segment's size, spend, mean recency and mean frequency, for each named customer segmentation."""
    customers = union_all(
        df.withColumn("scoring", F.lit(name))
        for name, df in segments_by_scoring.items()
    )
    share = ratio("customers", F.sum("customers").over(Window.partitionBy("scoring")))
    return (
        customers.groupBy("scoring", "segment")
        .agg(
            F.count("*").alias("customers"),
            total("monetary").alias("monetary"),
            F.avg("recency").alias("mean_recency"),
            F.avg("frequency").alias("mean_frequency"),
        )
        .withColumn("customer_share", share)
        .select(
            "scoring",
            "segment",
            "customers",
            "customer_share",
            "monetary",
            "mean_recency",
            "mean_frequency",
        )
    )


def rfm_segment_migration(facts: DataFrame, start: date, end: date) -> DataFrame:
    """Count customer transitions between conventional RFM segments (5 is best) from ``start`` to ``end``.

    Each snapshot is scored independently on the orders placed before its date. Customers with no orders
    before ``start`` migrate from ``new``. One aggregation computes both snapshots' metrics, avoiding a join.
    """
    if start > end:
        raise ValueError(f"start ({start}) must not be after end ({end})")

    def build_metrics(cutoff: date) -> Column:
        is_before_cutoff = truncate_to_day("ordered_at") < cutoff
        return F.struct(
            days_between(
                F.max(F.when(is_before_cutoff, F.col("ordered_at"))), F.lit(cutoff)
            ).alias("recency"),
            F.count_if(is_before_cutoff).alias("frequency"),
            to_cents(F.sum(F.when(is_before_cutoff, F.col("payment")))).alias("cents"),
        )

    customers = checkpoint(
        facts.filter(
            F.col("customer_id").isNotNull() & (truncate_to_day("ordered_at") < end)
        )
        .groupBy("customer_id")
        .agg(build_metrics(start).alias("start"), build_metrics(end).alias("end"))
    )

    def compute_scores(snapshot: str) -> Column:
        metrics = F.col(snapshot)
        existing_customers = customers.filter(metrics.frequency > 0)
        scores = quintile_scores(
            existing_customers,
            metrics.recency,
            metrics.frequency,
            metrics.cents,
            best_is_five=True,
        )
        return F.when(metrics.frequency > 0, F.struct(*scores))

    def get_segment(snapshot: str) -> Column:
        return F.when(F.isnull(snapshot), NEW).otherwise(
            segment_label(*(F.col(snapshot)[name] for name in SCORES))
        )

    scored = customers
    # Scoring both snapshots in one projection would generate a method too large for the JVM to compile.
    for snapshot, scores in map_concurrently(
        facts.sparkSession, compute_scores, ["start", "end"]
    ).items():
        scored = with_columns_no_pushdown(scored, {snapshot: scores})
    return (
        scored.groupBy(
            get_segment("start").alias("from_segment"),
            get_segment("end").alias("to_segment"),
        )
        .agg(F.count("*").alias("customers"))
        .withColumn(
            "share",
            ratio(
                "customers", F.sum("customers").over(Window.partitionBy("from_segment"))
            ),
        )
    )
