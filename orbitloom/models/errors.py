"""Position error models: per-fix error regression on solver outputs, and clustering of stations by noise level."""

import sys
from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, greatest, least, lit, ln

from orbitloom.analytics.offsets import with_position_labels, offsets
from orbitloom.functions.solutions import is_precise
from orbitloom.models.learning import fit_log_target_regressor, predict
from orbitloom.operators.quantiles import median, summarise
from orbitloom.sources.scratch import materialise

ERROR_FEATURES = ("deviation_class", "solution_kind", "ns", "receiver")

# Errors are clamped to this minimum before taking logarithms.
MIN_ERROR_M = 0.0001

NOISE_CLASSES = 3
MIN_NOISE_FIXES = 20
_KMEANS_SEEDS = range(20)


def _clamp_error(error_column: str) -> Column:
    return least(greatest(error_column, lit(MIN_ERROR_M)), lit(sys.float_info.max))


def add_error_features(fixes: DataFrame) -> DataFrame:
    """Add the `ERROR_FEATURES` to labelled fixes with a `receiver` column. The features do not use coordinates.

    Reported standard deviations are binned in steps of 0.5 on a log2 scale, falling back to `solution_kind` if null.
    """
    return fixes.selectExpr("*", "profile || ' ' || q AS solution_kind").selectExpr(
        "*",
        "coalesce(string(rint(2 * log2(hypot(sdn_m, sde_m)))), solution_kind) AS deviation_class",
    )


def predict_position_errors(
    positions: DataFrame, stations: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on fixes before `cutoff`, and return the actual and predicted horizontal error of the remaining fixes."""
    features = add_error_features(offsets(positions, stations))
    is_before_cutoff = col("timestamp") < int(cutoff.timestamp())
    training = features.filter(is_before_cutoff).withColumn(
        "error", _clamp_error("horizontal")
    )
    predictions = predict(
        fit_log_target_regressor(training, ERROR_FEATURES, "error"),
        features.filter(~is_before_cutoff),
        "predicted_m",
    )
    return predictions.selectExpr(
        "name", "timestamp", "horizontal AS actual_m", "predicted_m"
    )


def station_noise_clusters(positions: DataFrame, stations: DataFrame) -> DataFrame:
    """Cluster stations by k-means on their log median errors, numbering clusters by ascending horizontal noise."""
    precise_fixes = positions.filter(is_precise())
    station_noise = summarise(
        offsets(precise_fixes, stations).selectExpr(
            "station", "horizontal", "abs(up) AS vertical"
        ),
        ["station"],
        {"horizontal_m": median("horizontal"), "vertical_m": median("vertical")},
        others=[count("*").alias("fixes")],
        superset=with_position_labels(precise_fixes),
    )
    log_errors = (ln(_clamp_error(column)) for column in ("horizontal_m", "vertical_m"))
    points = station_noise.filter(f"fixes >= {MIN_NOISE_FIXES}").withColumn(
        "features", array_to_vector(array(*log_errors))
    )
    return cluster_points(materialise(points), NOISE_CLASSES).select(
        "station", "horizontal_m", "vertical_m", "cluster"
    )


def cluster_points(points: DataFrame, n_clusters: int) -> DataFrame:
    """Run k-means on `features` and add a `cluster` column, numbered by ascending first centroid coordinate.

    K-means runs to convergence. No cluster is left empty, and `n_clusters` is capped at the number of distinct points.
    """
    n_clusters = points.select("features").distinct().limit(n_clusters).count()
    if n_clusters < 2:
        return points.withColumn("cluster", lit(0))
    for seed in _KMEANS_SEEDS:
        model = KMeans(k=n_clusters, seed=seed, tol=1e-9, maxIter=2**31 - 1).fit(points)
        if all(model.summary.clusterSizes):
            centroids = [tuple(centroid) for centroid in model.clusterCenters()]
            cluster_ranks = lit(
                [sorted(centroids).index(centroid) for centroid in centroids]
            )
            return model.transform(points).withColumn(
                "cluster", cluster_ranks[col("prediction")]
            )
    raise RuntimeError(
        f"every start of k-means left one of the {n_clusters} clusters empty"
    )
