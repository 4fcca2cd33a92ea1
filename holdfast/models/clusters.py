"""Customer segmentation with k-means clustering."""

import json
import math
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from holdfast.actions import run_concurrently
from holdfast.functions.sql import literal, aliased_columns, with_sql
from holdfast.storage.files import SharedPath
from holdfast.storage.scratch import materialize

CLUSTER_FEATURES = (
    "tenure_months",
    "monthly_charges",
    "engagement_score",
    "churn_risk_score",
)

NUM_RESTARTS = 10
MAX_REFINEMENT_ITERATIONS = 100

# A centroid has converged when it is within this many standard deviations of its cluster mean.
CONVERGENCE_TOLERANCE = 0.004


@dataclass(frozen=True)
class Clustering:
    """Each feature's mean and standard deviation, and the centroids in standardised coordinates."""

    scaling: dict[str, list[float]]
    centres: list[list[float]]

    @classmethod
    def fit(cls, features: DataFrame, num_clusters: int = 8) -> "Clustering":
        """Fit the best of several k-means runs on deduplicated points, weighted by count."""
        scaling_exprs = {
            column: f"array(coalesce(avg({column}), 0D), IF(min({column}) < max({column}), "
            f"stddev_pop({column}), 0D))"
            for column in CLUSTER_FEATURES
        }
        initial_model = cls(
            features.agg(*aliased_columns(**scaling_exprs)).first().asDict(),
            [[0.0] * len(CLUSTER_FEATURES)],
        )
        points = (
            features.select(*aliased_columns(**initial_model._standardised()))
            .groupBy(*CLUSTER_FEATURES)
            .count()
        )
        points = materialize(points, "points")
        num_points = points.count()
        centroids = initial_model.centres
        if num_points == 0:
            return initial_model
        if num_points > num_clusters:
            centroids = _fit_best_k_means(points, num_clusters)
        return replace(
            initial_model,
            centres=_refine_centroids(points, sorted(centroids), num_clusters),
        )

    def assign(self, features: DataFrame) -> DataFrame:
        """Return each customer's nearest cluster and the distance to its centroid."""
        assigned_df = _assign_nearest_centroid(
            with_sql(features, **self._standardised()), self.centres
        )
        return assigned_df.select("customer_id", "cluster_id", "distance")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the scaling parameters and centroids to a single JSON file."""
        SharedPath(spark, path).write_text(json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Clustering":
        """Read a clustering written by :meth:`save`."""
        return cls(**json.loads(SharedPath(spark, path).read_text()))

    def _standardised(self) -> dict[str, str]:
        return {
            column: f"coalesce(try_divide({column} - {literal(mean)}, {literal(stddev)}), 0D)"
            for column, (mean, stddev) in self.scaling.items()
        }


def _fit_best_k_means(points: DataFrame, num_clusters: int) -> list[list[float]]:
    vectors = VectorAssembler(
        inputCols=list(CLUSTER_FEATURES), outputCol="features"
    ).transform(points)

    def fit_with_seed(seed: int) -> tuple[float, list[list[float]]]:
        k_means = KMeans(
            k=num_clusters,
            seed=seed,
            weightCol="count",
            maxIter=100,
            tol=CONVERGENCE_TOLERANCE,
        )
        # Spark fails if initialisation finds fewer than k centroids. Each init step finds another.
        model = k_means.setInitSteps(num_clusters).fit(vectors)
        return model.summary.trainingCost, [
            centroid.tolist() for centroid in model.clusterCenters()
        ]

    runs = (partial(fit_with_seed, seed) for seed in range(NUM_RESTARTS))
    _, centroids = min(run_concurrently(points.sparkSession, *runs))
    return centroids


def _assign_nearest_centroid(
    points: DataFrame, centroids: list[list[float]]
) -> DataFrame:
    squared_distances = ", ".join(
        " + ".join(
            f"pow({column} - {literal(value)}, 2)"
            for column, value in zip(CLUSTER_FEATURES, centroid)
        )
        for centroid in centroids
    )
    return with_sql(
        with_sql(points, squares=f"array({squared_distances})"),
        cluster_id="INT(array_position(squares, array_min(squares))) - 1",
        distance="sqrt(array_min(squares))",
    )


def _refine_centroids(
    points: DataFrame, centroids: list[list[float]], num_clusters: int
) -> list[list[float]]:
    """Run Lloyd iterations until the centroids converge and no avoidable empty clusters remain.

    Spark's k-means guarantees neither. An empty cluster is reseeded at the point farthest from its
    assigned centroid.
    """
    weighted_means = ", ".join(
        f"sum({column} * count) / sum(count)" for column in CLUSTER_FEATURES
    )
    aggregations = aliased_columns(
        mean=f"array({weighted_means})",
        farthest=f"max_by(array({', '.join(CLUSTER_FEATURES)}), distance)",
        reach="IF(count(*) > 1, max(distance), 0D)",
    )
    for _ in range(MAX_REFINEMENT_ITERATIONS):
        by_cluster = _assign_nearest_centroid(points, centroids).groupBy("cluster_id")
        cluster_stats = sorted(by_cluster.agg(*aggregations).collect())
        means = [stats.mean for stats in cluster_stats]
        widest_cluster = max(cluster_stats, key=lambda stats: stats.reach)
        if len(cluster_stats) < num_clusters and widest_cluster.reach > 0:
            means.append(widest_cluster.farthest)
        elif (
            len(means) == len(centroids)
            and max(map(math.dist, means, centroids)) < CONVERGENCE_TOLERANCE
        ):
            return centroids
        centroids = means
    raise ArithmeticError(
        f"The clusters did not settle in {MAX_REFINEMENT_ITERATIONS} steps"
    )
