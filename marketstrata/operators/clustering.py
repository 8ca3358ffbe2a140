"""Weighted 2D k-means that converges to a fixed point with no empty clusters."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstrata.functions.measures import weighted_mean
from marketstrata.operators.frames import named
from marketstrata.storage.scratch import materialize_with_metrics

Point = tuple[float, float]


def _assign_clusters(points: DataFrame, centroids: list[Point]) -> DataFrame:
    """Assign each point to its nearest centroid. Array literals let each iteration reuse the generated code."""
    xs, ys = (F.lit([centroid[axis] for centroid in centroids]) for axis in (0, 1))
    squared_distances = F.zip_with(
        xs, ys, lambda x, y: (F.col("x") - x) ** 2 + (F.col("y") - y) ** 2
    )
    return (
        points.withColumn("squares", squared_distances)
        .select(
            *points.columns,
            F.array_min("squares").alias("square"),
            F.array_position("squares", F.array_min("squares"))
            .cast("int")
            .alias("cluster"),
        )
        .withColumns(
            {
                "centre_x": F.element_at(xs, F.col("cluster")),
                "centre_y": F.element_at(ys, F.col("cluster")),
            }
        )
    )


def _update_centroids(assignments: DataFrame, num_clusters: int) -> list[Point]:
    """Recompute centroids as weighted means, reseeding empty clusters with the highest-cost points."""
    aggregations = {
        "x": weighted_mean("x", "weight"),
        "y": weighted_mean("y", "weight"),
        "can_split": (F.min("x") < F.max("x")) | (F.min("y") < F.max("y")),
        "costliest": F.max(
            F.struct((F.col("weight") * F.col("square")).alias("cost"), "x", "y")
        ),
    }
    cluster_stats = sorted(
        assignments.groupBy("cluster").agg(*named(aggregations)).collect()
    )
    reseed_candidates = sorted(
        (cluster.costliest for cluster in cluster_stats if cluster.can_split),
        reverse=True,
    )
    return [
        (centroid.x, centroid.y)
        for centroid in [*cluster_stats, *reseed_candidates][:num_clusters]
    ]


def weighted_kmeans(
    points: DataFrame, num_clusters: int, tolerance: float, seed: int = 0
) -> DataFrame:
    """Cluster points (``x``, ``y``, ``weight``), adding a 1-based ``cluster``, ``centre_x`` and ``centre_y``.

    Produces ``num_clusters`` centroids, or one per distinct point if that is fewer. Each point is assigned to
    its nearest centroid, and each centroid is within ``tolerance`` of its cluster's weighted mean. MLlib does
    most of the work but guarantees neither property, so Lloyd's algorithm continues until both hold.
    """
    points, metrics = materialize_with_metrics(points, count=F.count("*"))
    centroids = [(0.0, 0.0)]
    if metrics["count"] > 0:
        kmeans = KMeans(
            k=num_clusters,
            weightCol="weight",
            seed=seed,
            tol=tolerance / 2,
            maxIter=100,
        )
        model = kmeans.fit(
            points.select(
                array_to_vector(F.array("x", "y")).alias("features"), "weight"
            )
        )
        centroids = sorted((float(x), float(y)) for x, y in model.clusterCenters())
        while True:
            updated = _update_centroids(
                _assign_clusters(points, centroids), num_clusters
            )
            if (
                len(updated) == len(centroids)
                and max(map(math.dist, centroids, updated)) <= tolerance
            ):
                break
            centroids = updated
    return _assign_clusters(points, centroids).drop("square")
