"""Models fitted from aggregates, so no task has to hold a group's rows in memory."""

from collections.abc import Sequence
from itertools import combinations_with_replacement, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    count_if,
    covar_pop,
    expr,
    lit,
    sequence,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)

from regiometer.sources.literals import create_literal_table

# A feature is collinear if the others leave less than this fraction of its variance unexplained.
COLLINEARITY_TOLERANCE = 1e-11

# K-means has converged when at most this fraction of the points would be reassigned.
CONVERGENCE_THRESHOLD = 0.01


def fit_least_squares(
    df: DataFrame, keys: Sequence[str], features: Sequence[str], target: str
) -> DataFrame:
    """Fit an OLS regression per group, returning `n_rows`, `intercept`, `b_<feature>` and `r2`.

    A single aggregation computes each group's covariance matrix, and a column expression solves
    the normal equations. If the solution is not unique, all results except `n_rows` are null.
    """
    columns = [*features, target]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    moments = df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        array(*(avg(name) for name in columns)).alias("means"),
        array(*(F.min(name) < F.max(name) for name in columns)).alias("varies"),
        *(covar_pop(columns[i], columns[j]).alias(f"c_{i}_{j}") for i, j in pairs),
    )
    indices = range(len(columns))
    cov_rows = (
        array(*(f"c_{min(i, j)}_{max(i, j)}" for j in indices)) for i in indices
    )
    y_idx = len(features)
    pivots = sequence(lit(0), lit(y_idx - 1))
    solved = (
        moments.withColumn("matrix", array(*cov_rows))
        .withColumn("solved", aggregate(pivots, "matrix", _gauss_jordan_step))
        .withColumns(
            {f"b_{name}": col("solved")[i][y_idx] for i, name in enumerate(features)}
        )
    )
    means = col("means")
    linear_term = sum(col(f"b_{name}") * means[i] for i, name in enumerate(features))
    residual_fraction = try_divide(
        col("solved")[y_idx][y_idx], col("matrix")[y_idx][y_idx]
    )
    return solved.select(
        *keys,
        "n_rows",
        (means[y_idx] - linear_term).alias("intercept"),
        *(f"b_{name}" for name in features),
        when(col("varies")[y_idx], 1 - residual_fraction).alias("r2"),
    )


def _gauss_jordan_step(matrix: Column, k: Column) -> Column:
    """Apply one Gauss-Jordan elimination step. A near-zero pivot makes every entry null."""
    is_valid = col("varies")[k] & (
        matrix[k][k] > col("matrix")[k][k] * COLLINEARITY_TOLERANCE
    )
    pivot = when(is_valid, matrix[k][k])

    def reduce_row(row: Column, i: Column) -> Column:
        def reduce_entry(value: Column, pivot_row_value: Column) -> Column:
            return when(i == k, pivot_row_value / pivot).otherwise(
                value - row[k] * pivot_row_value / pivot
            )

        return zip_with(row, matrix[k], reduce_entry)

    return transform(matrix, reduce_row)


def fit_kmeans(
    points: DataFrame, features: Sequence[str], initial_cluster: Column, output_col: str
) -> tuple[DataFrame, DataFrame]:
    """Run k-means starting from the assignments in `initial_cluster`.

    Returns the points with `output_col` and `distance` added, and a DataFrame of centroids.

    Each iteration aggregates `points`, which should be materialized, to one row per cluster.
    Convergence is guaranteed because each iteration lowers the sum of squared distances. MLlib's
    k-means does not accept initial assignments, and its own initialization depends on how the rows
    are partitioned.
    """
    cluster = initial_cluster
    centroids, _ = _compute_centroids(points, features, cluster, cluster)
    for iteration in count() if centroids else ():
        nearest = _nearest_centroid(features, centroids)
        new_centroids, reassigned_fraction = _compute_centroids(
            points, features, nearest, cluster
        )
        if iteration and reassigned_fraction <= CONVERGENCE_THRESHOLD:
            break
        cluster, centroids = nearest, new_centroids

    schema = ", ".join(
        [f"{output_col} int", *(f"{feature} double" for feature in features)]
    )
    centroids_df = create_literal_table(points.sparkSession, centroids, schema)
    centroid_vectors = centroids_df.select(
        output_col, array(*features).alias("_centre")
    )
    squared_diffs = [
        F.pow(col(feature) - col("_centre")[i], 2) for i, feature in enumerate(features)
    ]
    assigned = points.withColumn(output_col, cluster.cast("int")).join(
        broadcast(centroid_vectors), output_col
    )
    return (
        assigned.select(
            *points.columns, output_col, sqrt(sum(squared_diffs)).alias("distance")
        ),
        centroids_df,
    )


def _compute_centroids(
    points: DataFrame, features: Sequence[str], cluster: Column, prev_cluster: Column
) -> tuple[list[tuple], float]:
    """Return each cluster's id and centroid, and the fraction of points that were reassigned."""
    assigned = points.select(
        cluster.alias("cluster"), prev_cluster.alias("before"), *features
    )
    n_changed = count_if(col("cluster") != col("before"))
    rows = (
        assigned.groupBy("cluster")
        .agg(*map(avg, features), n_changed, F.count("*"))
        .collect()
    )
    reassigned_fraction = sum(row[-2] for row in rows) / max(
        sum(row[-1] for row in rows), 1
    )
    return sorted(row[:-2] for row in rows), reassigned_fraction


def _nearest_centroid(features: Sequence[str], centroids: list[tuple]) -> Column:
    """Return the nearest centroid's id, using one SQL string as it is rebuilt every iteration."""
    distances = {
        cluster_id: " + ".join(
            f"pow(`{f}` - double('{x!r}'), 2)" for f, x in zip(features, centroid)
        )
        for cluster_id, *centroid in centroids
    }
    when_clauses = " ".join(
        f"WHEN {distance} THEN {cluster_id}"
        for cluster_id, distance in distances.items()
    )
    return expr(f"CASE least({', '.join(distances.values())}, NULL) {when_clauses} END")
