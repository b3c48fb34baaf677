"""Cluster sittings by rapid responses, skipped items and response time to detect disengagement."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from examsieve.concurrency import run_concurrently
from examsieve.operators.grouping import derive_columns, summarize
from examsieve.sources.scratch import stage

FEATURES = ("omitted_share", "unreached_share", "fast_share", "mean_seconds")
# Cap response times, since longer ones reflect idle time rather than working speed.
MAX_RESPONSE_MILLISECONDS = 300_000

# K-means finds a local optimum, so run several initialisations and keep the lowest-cost model.
_NUM_INITIALISATIONS = 3
_MAX_ITERATIONS = 100
_TOLERANCE = 0.01


def compute_behaviour_features(
    responses: DataFrame, fast_milliseconds: float
) -> DataFrame:
    """Compute each sitting's omitted, not-reached and fast response rates, and its mean time."""
    is_fast = f"item_status = 'responded' AND milliseconds_used <= {fast_milliseconds}"
    clamped_ms = f"least(greatest(coalesce(milliseconds_used, 0), 0), {MAX_RESPONSE_MILLISECONDS})"
    return summarize(
        responses.filter("activity_id IS NOT NULL").distinct(),
        ["activity_id"],
        omitted_share="count_if(item_status = 'omitted') / count(*)",
        unreached_share="count_if(item_status = 'not-reached') / count(*)",
        fast_share=f"count_if({is_fast}) / count(*)",
        mean_seconds=f"sum({clamped_ms}) / (1000 * count(*))",
    )


def cluster_sittings(features: DataFrame, k: int, seed: int = 1) -> DataFrame:
    """Add a ``cluster`` column by running k-means on the standardised features.

    All ``k`` clusters are used if there are enough distinct points.
    """
    features = stage(features, "behaviour")
    point_sql = _standardised_features_sql(features)
    # Deduplicate sittings with identical features into one weighted point.
    points = summarize(
        features.selectExpr(f"{point_sql} AS point"), ["point"], weight="count(*)"
    )
    centroids = _fit_centroids(stage(points, "behaviour-points"), k, seed)
    with_distances = derive_columns(
        features, distances=_squared_distances_sql(point_sql, centroids)
    )
    nearest = "int(array_position(distances, array_min(distances))) - 1"
    return with_distances.selectExpr("* EXCEPT (distances)", f"{nearest} AS cluster")


def describe_clusters(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size and feature means."""
    means = {name: f"avg({name})" for name in FEATURES}
    return summarize(clustered, ["cluster"], sittings="count(*)", **means)


def _standardised_features_sql(features: DataFrame) -> str:
    aggregations = {
        name: f"struct(avg({name}), if(min({name}) < max({name}), stddev_pop({name}), NULL))"
        for name in FEATURES
    }
    moments = summarize(features, [], **aggregations).first()
    scaled = (
        f"({name} - {mean!r}D) / {stddev!r}D" if stddev else "0D"
        for name, (mean, stddev) in zip(FEATURES, moments)
    )
    return f"array({', '.join(scaled)})"


def _fit_centroids(points: DataFrame, k: int, seed: int) -> list[list[float]]:
    sample = points.take(k + 1)
    if len(sample) <= k:
        return sorted(row.point for row in sample) or [[0.0] * len(FEATURES)]
    vectors = derive_columns(points, features=array_to_vector(expr("point")))
    options = {
        "k": k,
        "weightCol": "weight",
        "maxIter": _MAX_ITERATIONS,
        "tol": _TOLERANCE,
    }
    fits = [
        partial(KMeans(seed=seed + i, **options).fit, vectors)
        for i in range(_NUM_INITIALISATIONS)
    ]
    model = min(
        run_concurrently(points.sparkSession, fits),
        key=lambda fit: fit.summary.trainingCost,
    )
    sizes = model.summary.clusterSizes
    centroids = [
        centroid.tolist()
        for centroid, size in zip(model.clusterCenters(), sizes)
        if size
    ]
    # Spark may return fewer than k clusters, so add the farthest points as extra centroids.
    while len(centroids) < k:
        by_distance = (
            f"struct(array_min({_squared_distances_sql('point', centroids)}), point)"
        )
        centroids.append(
            summarize(points, [], remote=f"max({by_distance}).point").first().remote
        )
    return sorted(centroids)


def _squared_distances_sql(point_sql: str, centroids: list[list[float]]) -> str:
    squared_distances = (
        " + ".join(
            f"pow({point_sql}[{i}] - {value!r}D, 2)" for i, value in enumerate(centroid)
        )
        for centroid in centroids
    )
    return f"array({', '.join(squared_distances)})"
