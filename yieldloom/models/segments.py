"""Clustering of markets into peer groups by size, utilisation and borrowing cost."""

import warnings

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.frames import aggregate
from yieldloom.functions.statistics import MIN_VALUE_RANGE
from yieldloom.operators.history import MARKET_KEY
from yieldloom.sources.scratch import stage
from yieldloom.sources.store import Store

FEATURE_COLUMNS = ("log_supply", "mean_utilization", "mean_borrow_rate")

_SEEDS = (1, 2, 3)
_MAX_UNEXPLAINED_VARIANCE = 0.6


def compute_market_features(history: DataFrame, min_hours: int = 24) -> DataFrame:
    """Compute ``FEATURE_COLUMNS`` for each market with at least ``min_hours`` complete hours."""
    is_complete = (
        "total_supply_f > 0 AND utilization IS NOT NULL AND borrow_rate_f IS NOT NULL"
    )
    features = aggregate(
        history.filter(is_complete),
        MARKET_KEY,
        "count(*) AS hours",
        "log10(avg(total_supply_f)) AS log_supply",
        "avg(utilization) AS mean_utilization",
        "avg(borrow_rate_f) AS mean_borrow_rate",
    )
    return features.filter(f"hours >= {min_hours}").drop("hours")


def assign_segments(features: DataFrame, segments: int = 4) -> DataFrame:
    """Add each market's ``segment`` using k-means on the standardised features."""
    stats = features.selectExpr(
        *(f"array(avg({c}), stddev_pop({c}))" for c in FEATURE_COLUMNS)
    ).first()
    if all((stddev or 0) <= MIN_VALUE_RANGE for _, stddev in stats):
        return features.selectExpr("*", "0 AS segment")
    standardised = ", ".join(
        f"({column} - {mean!r}D) / {stddev!r}D" if stddev > MIN_VALUE_RANGE else "0D"
        for column, (mean, stddev) in zip(FEATURE_COLUMNS, stats, strict=True)
    )
    points = features.withColumn(
        "features", array_to_vector(F.expr(f"array({standardised})"))
    )
    num_varying_features = sum(stddev > MIN_VALUE_RANGE for _, stddev in stats)
    return (
        _fit_kmeans(points, segments, num_varying_features)
        .transform(points)
        .drop("features")
    )


def _fit_kmeans(
    points: DataFrame, segments: int, num_varying_features: int
) -> KMeansModel:
    """Fit k-means, retrying with a new seed if a cluster is empty or most variance is unexplained.

    Warns if even the best attempt explains too little variance for the segments to be meaningful.
    """
    attempts = []
    for seed in _SEEDS:
        estimator = KMeans(
            k=segments, seed=seed, initSteps=3, maxIter=100, predictionCol="segment"
        )
        model = estimator.fit(points)
        sizes, cost = model.summary.clusterSizes, model.summary.trainingCost
        num_empty = segments - sum(size > 0 for size in sizes)
        attempts.append(((num_empty, cost), model))
        if not num_empty and cost <= num_varying_features * sum(sizes) / 2:
            break
    (_, cost), best_model = min(attempts, key=lambda attempt: attempt[0])
    if (
        unexplained := cost / (num_varying_features * sum(sizes))
    ) > _MAX_UNEXPLAINED_VARIANCE:
        warnings.warn(
            f"segments leave {unexplained:.0%} of the variance unexplained",
            stacklevel=2,
        )
    return best_model


def segment_markets(store: Store, history: DataFrame) -> DataFrame:
    """Assign the segments and publish their sizes and centroids as ``segment_centres``."""
    assignments = assign_segments(stage(compute_market_features(history)))
    means = (f"avg({column}) AS {column}" for column in FEATURE_COLUMNS)
    centroids = aggregate(assignments, ["segment"], "count(*) AS markets", *means)
    store.publish("segment_centres", centroids)
    return assignments
