"""Cluster comparisons by error pattern: timing (``r``), amplitude (``alpha``) and volume (``beta``)."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, desc, expr

from gaugeline.plans.validation import Validation
from gaugeline.session import materialize
from gaugeline.variables import DISCHARGE

NUM_CLUSTERS = 5
MIN_POINTS = 10
MAX_RATIO = 3.0

_FEATURE_COLUMNS = ("r", "alpha", "beta")
# At convergence, a row's assigned centre is farther than its nearest one by at most twice this tolerance.
_CONVERGENCE_TOLERANCE = 0.004

Centroid = Sequence[float]


def _array_literal_sql(centre: Centroid) -> str:
    return f"array({', '.join(f'{float(value)!r}D' for value in centre)})"


def _distance_sql(centre: str) -> str:
    return f"sqrt({' + '.join(f'pow({feature} - {centre}[{i}], 2)' for i, feature in enumerate(_FEATURE_COLUMNS))})"


def _assign_clusters(points: DataFrame, centres: Sequence[Centroid]) -> DataFrame:
    """Add the index of the nearest centre as ``cluster`` and the distance to it as ``gap``."""
    candidates = (
        f"struct({_distance_sql(_array_literal_sql(centre))} AS gap, {i} AS cluster)"
        for i, centre in enumerate(centres)
    )
    return points.selectExpr(
        "*", f"inline(array(array_min(array({', '.join(candidates)}))))"
    )


def cluster_patterns(points: DataFrame, num_clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Cluster points with k-means; add ``cluster_no`` (1 is the largest), the centre and the ``distance`` to it.

    MLlib fits the initial centres. Additional iterations of Lloyd's algorithm ensure that no cluster is empty
    while another can be split, and that each reported centre is the mean of its rows.
    """
    points = materialize(points, "patterns")
    centres = means = [[0.0] * len(_FEATURE_COLUMNS)]
    if not points.isEmpty():
        features = VectorAssembler(
            inputCols=list(_FEATURE_COLUMNS), outputCol="features"
        ).transform(points)
        centres = (
            KMeans(k=num_clusters, seed=1, maxIter=100, tol=_CONVERGENCE_TOLERANCE / 2)
            .fit(features)
            .clusterCenters()
        )
        while True:
            cluster_stats = (
                _assign_clusters(points, centres)
                .groupBy("cluster")
                .agg(
                    count("*").alias("size"),
                    array(*map(avg, _FEATURE_COLUMNS)).alias("mean"),
                    F.max(array("gap", *_FEATURE_COLUMNS)).alias("farthest"),
                    (
                        F.min(array(*_FEATURE_COLUMNS))
                        != F.max(array(*_FEATURE_COLUMNS))
                    ).alias("divisible"),
                )
                .orderBy(desc("size"), "cluster")
                .take(num_clusters)
            )
            centres, means = [centres[row.cluster] for row in cluster_stats], [
                row.mean for row in cluster_stats
            ]
            farthest_points = [row.farthest for row in cluster_stats if row.divisible]
            if len(cluster_stats) < num_clusters and farthest_points:
                centres = [*centres, max(farthest_points)[1:]]
            elif max(map(math.dist, centres, means)) > _CONVERGENCE_TOLERANCE:
                centres = means
            else:
                break
    clustered = _assign_clusters(points, centres).withColumn(
        "centre", expr(f"array({', '.join(map(_array_literal_sql, means))})[cluster]")
    )
    return clustered.selectExpr(
        *points.columns,
        "cluster + 1 AS cluster_no",
        *(
            f"centre[{i}] AS centre_{feature}"
            for i, feature in enumerate(_FEATURE_COLUMNS)
        ),
        f"{_distance_sql('centre')} AS distance",
    )


def error_pattern_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the discharge comparisons of all runs into five error-pattern clusters to guide calibration."""
    alignment = Validation.of(spark, data_dir, DISCHARGE).alignment
    metrics = alignment.named(alignment.metrics).filter(col("n_points") >= MIN_POINTS)
    clipped_ratios = (
        f"least(greatest({ratio}, 0D), {MAX_RATIO}D) AS {ratio}"
        for ratio in _FEATURE_COLUMNS[1:]
    )
    return cluster_patterns(
        metrics.dropna(subset=list(_FEATURE_COLUMNS)).selectExpr(
            "run_id", "station_id", "r", *clipped_ratios
        )
    )
