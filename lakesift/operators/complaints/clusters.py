"""Cluster neighbourhoods by their distribution of complaint types."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    posexplode,
    row_number,
    sequence,
    struct,
    transform,
    try_element_at,
)

from lakesift.operators.complaints.counts import ZIP_CODES, count_types
from lakesift.operators.k_means import k_means
from lakesift.workspace import materialize, materialize_with_count


def cluster_zip_codes(
    requests: DataFrame, zip_codes: Sequence[str] = ZIP_CODES, n_clusters: int = 6
) -> tuple[DataFrame, DataFrame]:
    """Cluster ZIP codes with k-means, using each complaint type's share of their rows as features.

    Returns the assignments ``(incident_zip, n, cluster_id, distance)``, where ``cluster_id`` is the cluster's
    smallest ZIP code, and the centroids ``(cluster_id, complaint_type, mean_share)``.
    """
    counts = materialize(
        count_types(
            requests.where(col("incident_zip").isin(*zip_codes)), "incident_zip"
        )
    )
    # Each type is one vector dimension, so there are few enough to index in a single partition.
    type_index = (
        row_number().over(Window.partitionBy(lit(0)).orderBy("complaint_type")) - 1
    )
    types, n_types = materialize_with_count(
        counts.select("complaint_type").distinct().withColumn("place", type_index)
    )
    clustered = materialize(
        k_means(
            _build_share_vectors(counts.join(types, "complaint_type"), n_types),
            "incident_zip",
            n_clusters,
        )
    )

    clusters = clustered.groupBy("cluster").agg(
        F.min("incident_zip").alias("cluster_id"), any_value("centre").alias("mean")
    )
    assignments = clustered.join(clusters, "cluster").select(
        "incident_zip", "n", "cluster_id", "distance"
    )
    shares = clusters.select(
        "cluster_id", posexplode("mean").alias("place", "mean_share")
    )
    centroids = shares.where(col("mean_share") > 0).join(types, "place")
    return assignments, centroids.select("cluster_id", "complaint_type", "mean_share")


def _build_share_vectors(counts: DataFrame, n_types: int) -> DataFrame:
    """Return each ZIP code's row count ``n`` and its ``vector`` of complaint type shares."""
    counts_by_zip = counts.groupBy("incident_zip").agg(
        F.sum("n").alias("n"),
        map_from_entries(collect_list(struct("place", "n"))).alias("counts"),
    )
    type_indices = sequence(lit(0), lit(n_types - 1))
    vector = transform(
        type_indices, lambda i: coalesce(try_element_at("counts", i), lit(0)) / col("n")
    )
    return counts_by_zip.select("incident_zip", "n", vector.alias("vector"))
