"""K-means clustering that guarantees non-empty clusters and reports distances to centroids."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, struct

from bilanlake.session import run_concurrently
from bilanlake.sources.scratch import materialize

Centroid = Sequence[float]

RESTARTS = 3
MAX_ITERATIONS = 30
TOLERANCE = 5e-3


def segment_points(points: DataFrame, dimensions: int, num_clusters: int) -> DataFrame:
    """Cluster rows by their ``position`` array, adding a zero-based ``segment`` and ``distance``.

    Uses the lowest-cost of several k-means runs. Identical positions share a cluster, and no
    cluster is empty as long as there are enough distinct positions.
    """
    points = materialize(points, "points")
    if points.isEmpty():
        return _assign_clusters(points, [[0.0] * dimensions])

    def fit_kmeans(seed: int) -> tuple[float, list[Centroid]]:
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=MAX_ITERATIONS, tol=TOLERANCE
        )
        model = kmeans.fit(points.select(array_to_vector("position").alias("features")))
        return model.summary.trainingCost, sorted(
            centroid.tolist() for centroid in model.clusterCenters()
        )

    _, centroids = min(
        run_concurrently(points.sparkSession, fit_kmeans, range(RESTARTS))
    )
    while True:
        assigned_df = _assign_clusters(points, centroids)
        cluster_means = _compute_centroids(assigned_df, dimensions)
        if len(cluster_means) < len(centroids):
            centroids = [centroids[cluster_id] for cluster_id in cluster_means]
            continue
        if len(centroids) < num_clusters:
            distance, position = assigned_df.agg(
                F.max(struct("distance", "position"))
            ).first()[0]
            if distance > 0:
                centroids.append(position)
                continue
        distances_sql = _centroid_distances_sql(list(cluster_means.values()))
        return assigned_df.withColumn("distance", F.expr(f"{distances_sql}[segment]"))


def _centroid_distances_sql(centroids: Sequence[Centroid]) -> str:
    """Build a SQL array of the Euclidean distances from ``position`` to each centroid."""
    squared_distances = (
        " + ".join(
            f"pow(position[{axis}] - ({coord!r}D), 2)"
            for axis, coord in enumerate(centroid)
        )
        for centroid in centroids
    )
    return "array(" + ", ".join(f"sqrt({expr})" for expr in squared_distances) + ")"


def _assign_clusters(points: DataFrame, centroids: Sequence[Centroid]) -> DataFrame:
    return (
        points.withColumn("_distances", F.expr(_centroid_distances_sql(centroids)))
        .withColumn(
            "segment",
            F.expr("int(array_position(_distances, array_min(_distances)) - 1)"),
        )
        .withColumn("distance", array_min("_distances"))
        .drop("_distances")
    )


def _compute_centroids(assigned_df: DataFrame, dimensions: int) -> dict[int, Centroid]:
    centroid = array(*(F.expr(f"avg(position[{axis}])") for axis in range(dimensions)))
    return dict(sorted(assigned_df.groupBy("segment").agg(centroid).collect()))
