"""k-means with multiple restarts that share one pass over the points per iteration."""

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_min,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    lit,
    log,
    min_by,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from lakesift.functions.numbers import norm
from lakesift.operators.lookup import Lookup
from lakesift.workspace import materialize, materialize_as_table, repartition_if_needed

RESTARTS = 40
# A restart has converged once an iteration reduces its sum of squared distances by less than this fraction.
TOLERANCE = 1e-3


def k_means(
    points: DataFrame, key: str, n_clusters: int, restarts: int = RESTARTS
) -> DataFrame:
    """Cluster rows by their ``vector`` of doubles, adding ``cluster``, its centroid ``centre`` and the ``distance`` to it.

    Returns the lowest-cost of ``restarts`` runs of Lloyd's algorithm with k-means++ initialization. Randomness comes
    from a hash of ``key``, so results are reproducible under any partitioning. There are fewer than ``n_clusters``
    clusters only if there are fewer distinct vectors. Only partial sums are shuffled, and nothing is collected.
    """
    points = materialize(repartition_if_needed(materialize(points)))
    active_runs = _init_centroids(points, key, n_clusters, restarts)
    converged_runs = None
    while active_runs.n_rows:
        runs = materialize_as_table(_lloyd_step(points, active_runs, restarts))
        newly_converged = runs.where("converged")
        converged_runs = (
            newly_converged
            if converged_runs is None
            else converged_runs.union(newly_converged)
        )
        active_runs = Lookup(
            runs.where(~col("converged")).select(
                "restart", col("means").alias("centres"), "cost"
            )
        )
    if converged_runs is None:
        return points.withColumns(
            {"cluster": lit(0), "centre": col("vector"), "distance": lit(0.0)}
        )

    best_run = Lookup(
        converged_runs.orderBy(
            -size("means"), col("cost").cast("float"), "restart"
        ).limit(1)
    )
    assigned = _assign_clusters(points, best_run, restarts)
    centroid = element_at(
        "means", array_position("clusters", col("cluster")).cast("int")
    )
    with_centroid = assigned.select(
        *points.columns, "cluster", centroid.alias("centre")
    )
    return with_centroid.withColumn(
        "distance", norm(zip_with("vector", "centre", lambda x, mean: x - mean))
    )


def _init_centroids(
    points: DataFrame, key: str, n_clusters: int, restarts: int
) -> Lookup:
    """Sample each new centroid with probability proportional to its squared distance from the nearest existing one."""
    initial_state = {
        "centres": array().cast("array<array<double>>"),
        "cost": lit(float("inf")),
    }
    runs = Lookup(
        points.sparkSession.range(0, restarts, 1, 1)
        .toDF("restart")
        .withColumns(initial_state)
    )
    for centroid_index in range(n_clusters):
        uniform = (
            shiftrightunsigned(xxhash64(key, "restart", lit(centroid_index)), 12) + 0.5
        ) / 2**52
        weight = coalesce("gap", lit(1.0))
        # Weighted sampling: each exponential variate is the minimum with probability proportional to its rate.
        sampled_vector = min_by(
            "vector", when(weight > 0, -log(uniform) / weight)
        ).alias("winner")
        samples = (
            _assign_clusters(points, runs, restarts)
            .groupBy("restart")
            .agg(sampled_vector)
        )
        centroids = array_compact(array_append("centres", col("winner")))
        runs = Lookup(
            runs.onto(samples, "restart").select(
                "restart", centroids.alias("centres"), "cost"
            )
        )
    return runs


def _lloyd_step(points: DataFrame, runs: Lookup, restarts: int) -> DataFrame:
    """Compute each run's ``cost`` for its current ``centres`` and the ``means`` of its non-empty ``clusters``."""
    mean = vector_to_array(Summarizer.mean(array_to_vector(col("vector")))).alias(
        "means"
    )
    per_cluster = (
        _assign_clusters(points, runs, restarts)
        .groupBy("restart", "cluster")
        .agg(mean, F.sum("gap").alias("gap"))
    )
    sorted_means = sort_array(
        collect_list(struct(col("cluster").alias("clusters"), "means"))
    )
    updates = per_cluster.groupBy("restart").agg(
        sorted_means.alias("moved"), F.sum("gap").alias("new_cost")
    )
    converged = (col("new_cost") >= col("cost") * (1 - TOLERANCE)).alias("converged")
    return runs.onto(updates, "restart").select(
        "restart",
        "centres",
        "moved.clusters",
        "moved.means",
        col("new_cost").alias("cost"),
        converged,
    )


def _assign_clusters(points: DataFrame, runs: Lookup, restarts: int) -> DataFrame:
    """Assign each point to its nearest ``cluster`` in each run, with the squared distance in ``gap``."""
    point_runs = runs.onto(
        points.withColumn("restart", explode(sequence(lit(0), lit(restarts - 1)))),
        "restart",
    )
    with_distances = point_runs.withColumn(
        "gaps", arrow_udf(_squared_distances, "array<float>")("vector", "centres")
    )
    min_sq_distance = array_min("gaps")
    return with_distances.withColumns(
        {"gap": min_sq_distance, "cluster": array_position("gaps", min_sq_distance)}
    )


def _squared_distances(vectors: pa.Array, centres: pa.Array) -> pa.Array:
    """Return squared distances to the centroids as float32, so that a mean's summation order does not break ties."""
    n_dims = len(vectors[0])
    point_indices = centres.value_parent_indices().to_numpy()
    points = vectors.flatten().to_numpy().reshape(-1, n_dims)[point_indices]
    sq_distances = np.square(
        points - centres.flatten().flatten().to_numpy().reshape(-1, n_dims)
    ).sum(axis=1)
    return pa.ListArray.from_arrays(centres.offsets, sq_distances.astype(np.float32))
