"""Find usage patterns in completed sessions with k-means on duration, energy and peak power.

Clusters are initialized as equal-sized energy quantiles, and no iteration can increase the error.
The result is therefore deterministic and never worse than that baseline, neither of which random
initialization guarantees. Each iteration is one aggregation that returns a row per cluster.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    ln,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from plugtrace.functions.numbers import exact_mean
from plugtrace.operators.ordered import with_row_number
from plugtrace.runtime import settle

NUM_CLUSTERS = 4
# Stop iterating once at most this fraction of the sessions would be reassigned.
CONVERGENCE_THRESHOLD = 0.005

_FEATURES = ("log_duration", "log_energy", "peak")

Centroids = dict[int, tuple[float, ...]]


def cluster_sessions(
    sessions: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Return the cluster and centroid distance of sessions with positive duration and energy."""
    points, num_points = _standardize_features(sessions)
    distinct_points = (
        points.select(*_FEATURES).distinct().orderBy(*_FEATURES).take(num_clusters + 1)
    )
    if len(distinct_points) <= num_clusters:
        centroids = dict(enumerate(map(tuple, distinct_points))) or {
            0: (0.0,) * len(_FEATURES)
        }
        label = _nearest_centroid(centroids)["cluster"]
    else:
        label, centroids = _fit_kmeans(points, num_points, num_clusters)
    squared_distance = coalesce(
        *[when(label == i, _squared_distance(c)) for i, c in centroids.items()]
    )
    return points.select(
        "start_event_id",
        "charger_id",
        label.alias("cluster"),
        sqrt(squared_distance).alias("distance"),
    )


def _standardize_features(sessions: DataFrame) -> tuple[DataFrame, int]:
    """Return the sessions' z-scored features and rank by energy, along with the row count."""
    features = sessions.filter(
        (col("duration") > 0) & (col("total_energy_kwh") > 0)
    ).select(
        "start_event_id",
        "charger_id",
        "total_energy_kwh",
        ln("duration").alias("log_duration"),
        ln("total_energy_kwh").alias("log_energy"),
        col("peak_power").alias("peak"),
    )
    ranked = settle(
        with_row_number(features, [], ["total_energy_kwh", "start_event_id"], "rank")
    )
    num_points, *moments = ranked.agg(
        count("*"), *[struct(avg(name), stddev_pop(name)) for name in _FEATURES]
    ).first()
    scaled = {
        name: (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(_FEATURES, moments)
    }
    return ranked.withColumns(scaled), num_points


def _fit_kmeans(
    points: DataFrame, num_points: int, num_clusters: int
) -> tuple[Column, Centroids]:
    """Run Lloyd's algorithm and return the final cluster assignment and its centroids."""
    size, remainder = divmod(num_points, num_clusters)
    rank_cutoffs = [size * n + min(n, remainder) for n in range(1, num_clusters)]
    energy_quantile = sum(
        ((col("rank") > cutoff).cast("int") for cutoff in rank_cutoffs), lit(0)
    )
    centroids, _ = _update_centroids(points, energy_quantile, energy_quantile)
    label = lit(-1)
    while True:
        next_label = _nearest_centroid(
            _reseed_empty_clusters(points, centroids, num_clusters)
        )["cluster"]
        next_centroids, num_reassigned = _update_centroids(points, next_label, label)
        if num_reassigned <= num_points * CONVERGENCE_THRESHOLD:
            return label, centroids
        label, centroids = next_label, next_centroids


def _update_centroids(
    points: DataFrame, label: Column, previous_label: Column
) -> tuple[Centroids, int]:
    """Return the centroid of each cluster and the number of reassigned points."""
    rows = (
        points.select("*", label.alias("cluster"), previous_label.alias("previous"))
        .groupBy("cluster")
        .agg(struct(*map(exact_mean, _FEATURES)), count_if(expr("cluster != previous")))
        .collect()
    )
    return {cluster: tuple(mean) for cluster, mean, _ in rows}, sum(
        num_reassigned for *_, num_reassigned in rows
    )


def _reseed_empty_clusters(
    points: DataFrame, centroids: Centroids, num_clusters: int
) -> Centroids:
    """Reseed each empty cluster at the point farthest from its nearest centroid."""
    reseeded = dict(centroids)
    for cluster in sorted(set(range(num_clusters)) - set(centroids)):
        farthest = F.max(struct(_nearest_centroid(reseeded)["squared"], *_FEATURES))
        reseeded[cluster] = tuple(points.agg(farthest).first()[0])[1:]
    return reseeded


def _squared_distance(centroid: tuple[float, ...]) -> Column:
    return sum((col(name) - value) ** 2 for name, value in zip(_FEATURES, centroid))


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct of the ``squared`` distance to the nearest centroid and its ``cluster``."""
    candidates = [
        struct(
            _squared_distance(centroid).alias("squared"), lit(cluster).alias("cluster")
        )
        for cluster, centroid in centroids.items()
    ]
    return array_min(array(*candidates))
