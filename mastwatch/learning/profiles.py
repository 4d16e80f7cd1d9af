"""Cluster stations by alarm category distribution, to plan maintenance by fault type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, count, expr

from mastwatch.functions.alarms import kind
from mastwatch.model import HUMIDITY_SENSOR, KINDS

CATEGORIES = (*(alarm_kind.name for alarm_kind in KINDS), "humidity", "other")
SHARE_COLUMNS = tuple(f"{category}_share" for category in CATEGORIES)

# Squared distances below this are floating-point noise.
_DISTANCE_EPSILON = 1e-24

Centroids = list[list[float]]


def alarm_mix(alarms: DataFrame) -> DataFrame:
    """Compute the share of each station's alarms in each category."""
    category = coalesce(
        kind(), expr(f"if(datapoint_id = {HUMIDITY_SENSOR}, 'humidity', 'other')")
    )
    shares = (
        expr(f"count_if(category = '{name}') / count(*) AS {name}_share")
        for name in CATEGORIES
    )
    return alarms.withColumn("category", category).groupBy("station_id").agg(*shares)


def _squared_distances_sql(centroids: Centroids) -> str:
    distance_exprs = (
        " + ".join(
            f"pow({name} - {coord!r}D, 2)"
            for name, coord in zip(SHARE_COLUMNS, centroid)
        )
        for centroid in centroids
    )
    return f"array({', '.join(distance_exprs)})"


def nearest(centroids: Centroids) -> Column:
    """Return the index of the centroid closest to a station's category shares."""
    distances = _squared_distances_sql(centroids or [[0.0] * len(SHARE_COLUMNS)])
    return expr(f"int(array_position({distances}, array_min({distances})) - 1)")


def fit_centroids(
    shares_df: DataFrame, min_stable_fraction: float = 0.99, max_iter: int = 1000
) -> Centroids:
    """Run k-means with one centroid per category until ``min_stable_fraction`` of stations keep their cluster.

    Stations are initially grouped by their largest share, an initialization that MLlib's k-means does
    not support. Every iteration improves on that grouping. The result needs no seed and, because the means
    are summed as decimals, is independent of partitioning. Each iteration is one aggregation that returns
    a row per cluster.
    """
    centroids = [
        [float(i == j) for j in range(len(SHARE_COLUMNS))]
        for i in range(len(SHARE_COLUMNS))
    ]
    prev_centroids = None
    means = [
        expr(f"double(avg(CAST({name} AS decimal(18, 17))))") for name in SHARE_COLUMNS
    ]
    for _ in range(max_iter):
        assigned_df = shares_df.withColumns(
            {
                "cluster": nearest(centroids),
                "before": nearest(prev_centroids or centroids),
            }
        )
        stable_count = expr("count_if(cluster = before) AS stayed")
        clusters = sorted(
            assigned_df.groupBy("cluster")
            .agg(count("*").alias("stations"), stable_count, *means)
            .collect()
        )
        if not clusters:
            return []
        if prev_centroids and sum(
            row.stayed for row in clusters
        ) >= min_stable_fraction * sum(row.stations for row in clusters):
            return prev_centroids
        prev_centroids = centroids
        centroids = _reseed_empty_clusters(
            shares_df, [list(row[3:]) for row in clusters]
        )
    raise RuntimeError(f"The station clusters have not settled after {max_iter} passes")


def _reseed_empty_clusters(shares_df: DataFrame, centroids: Centroids) -> Centroids:
    """Reseed each empty cluster with the station farthest from its nearest centroid, unless that distance is negligible."""
    while len(centroids) < len(SHARE_COLUMNS):
        farthest = expr(
            f"max(struct(array_min({_squared_distances_sql(centroids)}), {', '.join(SHARE_COLUMNS)}))"
        )
        distance, *shares = shares_df.agg(farthest).first()[0]
        if distance < _DISTANCE_EPSILON:
            break
        centroids = [*centroids, shares]
    return centroids


def compute_cluster_means(clustered_df: DataFrame) -> DataFrame:
    """Compute each cluster's station count and centroid."""
    means = (avg(name).alias(name) for name in SHARE_COLUMNS)
    return clustered_df.groupBy("cluster").agg(count("*").alias("stations"), *means)
