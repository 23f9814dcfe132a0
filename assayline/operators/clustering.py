"""K-means with named initial centroids, which MLlib's DataFrame API does not support."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centroids = dict[str, tuple[float, ...]]

# Allows for floating-point error when an unchanged cluster is summed in a different order.
CONVERGENCE_TOLERANCE = 1e-13


def compute_centroids(
    points: DataFrame, cluster: Column, features: Sequence[str], weight: str
) -> Centroids:
    """Collect the weighted mean of each cluster to the driver. Assumes few clusters."""
    means = [
        F.expr(f"sum({feature} * {weight}) / sum({weight})") for feature in features
    ]
    return {
        label: tuple(mean)
        for label, *mean in points.groupBy(cluster).agg(*means).collect()
    }


def nearest_centroid(centroids: Centroids, features: Sequence[str]) -> Column:
    """Return the label of each point's nearest centroid, breaking ties alphabetically."""
    labels = sorted(centroids)
    distances = f"array({', '.join(_squared_distance(centroids[label], features) for label in labels)})"
    position = F.expr(f"int(array_position({distances}, array_min({distances})))")
    return F.element_at(F.lit(labels), position)


def distance_to_centroid(
    centroids: Centroids, cluster: Column, features: Sequence[str]
) -> Column:
    """Return each point's Euclidean distance to the centroid of its assigned ``cluster``."""
    squared_distances = [
        F.when(cluster == label, F.expr(_squared_distance(centroid, features)))
        for label, centroid in centroids.items()
    ]
    return F.sqrt(F.coalesce(*squared_distances))


def fit_kmeans(
    points: DataFrame,
    centroids: Centroids,
    features: Sequence[str],
    weight: str,
    max_iter: int,
) -> tuple[Centroids, Centroids]:
    """Run Lloyd's algorithm and return the centroids before and after the final update.

    Each iteration runs one aggregation and collects only the centroids. An empty cluster keeps
    its previous centroid. Stops on convergence or after ``max_iter`` iterations.
    """
    previous = updated = centroids
    for _ in range(max_iter):
        previous = updated
        updated = previous | compute_centroids(
            points, nearest_centroid(previous, features), features, weight
        )
        if all(
            math.dist(updated[label], previous[label]) < CONVERGENCE_TOLERANCE
            for label in centroids
        ):
            break
    return previous, updated


def _squared_distance(centroid: Sequence[float], features: Sequence[str]) -> str:
    deltas = [
        f"({feature} - {value!r}D)"
        for feature, value in zip(features, centroid, strict=True)
    ]
    return " + ".join(f"{delta} * {delta}" for delta in deltas)
