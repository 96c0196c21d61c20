"""K-means customer segmentation, as an alternative to the fixed RFM rules."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from comptoir.functions.money import ratio
from comptoir.session import checkpoint, map_concurrently, spooled

logger = logging.getLogger(__name__)

Point = Sequence[float]

_FEATURE_COLUMNS = ("x", "y", "z")
# Grid cell width, in standard deviations.
_CELL_WIDTH = 0.1
# A single initialisation can converge to a poor local optimum, so keep the best of several.
_NUM_INITIALIZATIONS = 5
# Clustering has converged once at most this fraction of customers is closer to another cluster's mean.
_CONVERGENCE_TOLERANCE = 0.02
_MAX_ITERATIONS = 30


def rfm_clusters(metrics: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Add each customer's ``cluster`` and ``distance`` from its mean, dropping customers with null recency.

    The features are standardised recency, log frequency and log spend. Clusters are numbered
    from 1 by ascending mean spend. K-means is fitted on a weighted grid of the features, then refined
    over all customers until convergence, which normally takes two passes.
    """
    points = _standardize_features(spooled(metrics.dropna(subset="recency")))
    centroids, cluster_stats = _refine_centroids(
        points, _fit_initial_centroids(points, k, seed)
    )

    cluster = F.lit(None).cast("int")
    distance = F.lit(None).cast("double")
    for cluster_id, stats in enumerate(
        sorted(cluster_stats, key=lambda row: row.spend), start=1
    ):
        in_cluster = F.col("centre") == stats.centre
        cluster = F.when(in_cluster, cluster_id).otherwise(cluster)
        distance = F.when(in_cluster, F.sqrt(_squared_distance(stats.mean))).otherwise(
            distance
        )
    assigned = points.withColumn("centre", _nearest_centroid(centroids))
    return assigned.select(
        *metrics.columns, cluster.alias("cluster"), distance.alias("distance")
    )


def _standardize_features(metrics: DataFrame) -> DataFrame:
    spend = F.greatest(F.col("monetary").cast("double"), F.lit(0.0))
    features = [F.col("recency").cast("double"), F.log("frequency"), F.log1p(spend)]
    stat_exprs = (
        F.struct(F.avg(col), F.when(F.min(col) < F.max(col), F.stddev_pop(col)))
        for col in features
    )
    stats = metrics.agg(*stat_exprs).first()
    scaled = (
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, (mean, stddev) in zip(features, stats)
    )
    return metrics.withColumns(dict(zip(_FEATURE_COLUMNS, scaled)))


def _fit_initial_centroids(points: DataFrame, k: int, seed: int) -> list[Point]:
    binned = (
        (F.rint(F.col(name) / _CELL_WIDTH) * _CELL_WIDTH).alias(name)
        for name in _FEATURE_COLUMNS
    )
    # Sort so that the seeded initialisation does not depend on input row order.
    cells = checkpoint(points.groupBy(*binned).count().orderBy(*_FEATURE_COLUMNS))
    first_cells = cells.select(*_FEATURE_COLUMNS).take(k + 1)
    if k == 1 or len(first_cells) <= k:
        return first_cells[:k] or [[0.0] * len(_FEATURE_COLUMNS)]
    train_df = cells.select(
        array_to_vector(F.array(*_FEATURE_COLUMNS)).alias("features"), "count"
    )
    models = map_concurrently(
        points.sparkSession,
        lambda run_seed: KMeans(k=k, weightCol="count", seed=run_seed, tol=0.02).fit(
            train_df
        ),
        range(seed, seed + _NUM_INITIALIZATIONS),
    )
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _refine_centroids(
    points: DataFrame, centroids: list[Point]
) -> tuple[list[Point], list[Row]]:
    """Run Lloyd's algorithm until the fraction of reassigned points is within the convergence tolerance."""
    stats = _compute_cluster_stats(points, centroids, previous=centroids)
    for _ in range(_MAX_ITERATIONS):
        cluster_means = {row.centre: row.mean for row in stats}
        new_centroids = [
            cluster_means.get(index, centroid)
            for index, centroid in enumerate(centroids, start=1)
        ]
        new_stats = _compute_cluster_stats(points, new_centroids, previous=centroids)
        if sum(row.moved for row in new_stats) <= _CONVERGENCE_TOLERANCE * sum(
            row.size for row in stats
        ):
            break
        centroids, stats = new_centroids, new_stats
    else:
        logger.warning(
            "The clusters were still moving after %d passes", _MAX_ITERATIONS
        )
    return centroids, stats


def _compute_cluster_stats(
    points: DataFrame, centroids: Sequence[Point], previous: Sequence[Point]
) -> list[Row]:
    """Return statistics for each non-empty cluster; ``moved`` counts points reassigned to it since ``previous``."""
    stats = points.groupBy(_nearest_centroid(centroids).alias("centre")).agg(
        F.count("*").alias("size"),
        F.count_if(_nearest_centroid(centroids) != _nearest_centroid(previous)).alias(
            "moved"
        ),
        F.array(*map(F.avg, _FEATURE_COLUMNS)).alias("mean"),
        ratio(F.sum("monetary"), F.count("*")).alias("spend"),
    )
    return sorted(stats.collect())


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    distances = F.array(*map(_squared_distance, centroids))
    return F.array_position(distances, F.array_min(distances))


def _squared_distance(centre: Point) -> Column:
    deltas = (
        f"({name} - double('{coordinate!r}'))"
        for name, coordinate in zip(_FEATURE_COLUMNS, centre)
    )
    return F.expr(" + ".join(f"{delta} * {delta}" for delta in deltas))
