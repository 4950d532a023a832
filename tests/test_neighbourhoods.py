"""Tests for neighbourhood clustering and for explanations of changes in complaint volume."""

import random
from collections import Counter

import numpy as np
import pytest

from lakesift.jobs import complaints
from lakesift.operators.complaints.counts import ZIP_CODES
from lakesift.operators.k_means import k_means
from lakesift.plans.complaints import queries
from lakesift.sources.tables import table_path
from tests.odd_tables import make_service_request
from tests.support import (
    assert_same_rows,
    collect_rows,
    get_reference_rows,
    write_tables,
)


def k_means_cost(vectors, seed):
    rng = np.random.default_rng(seed)
    centroids = vectors[[rng.integers(len(vectors))]]

    def compute_squared_distances():
        return ((vectors[:, None] - centroids) ** 2).sum(axis=2)

    while len(centroids) < 6:
        weights = compute_squared_distances().min(axis=1)
        centroids = np.vstack(
            [centroids, rng.choice(vectors, p=weights / weights.sum())]
        )
    for _ in range(50):
        labels = compute_squared_distances().argmin(axis=1)
        centroids = np.array(
            [vectors[labels == label].mean(axis=0) for label in set(labels)]
        )
    return compute_squared_distances().min(axis=1).sum()


def test_clustering_cost_is_close_to_best_of_ten_runs(spark, data_dir, tmp_path):
    rows = [
        row
        for row in get_reference_rows(data_dir, "reported_requests")
        if row["incident_zip"] in ZIP_CODES
    ]
    counts = Counter((row["incident_zip"], row["complaint_type"]) for row in rows)
    zip_codes, types = (sorted(set(names)) for names in zip(*counts))
    matrix = np.array(
        [
            [counts[zip_code, complaint_type] for complaint_type in types]
            for zip_code in zip_codes
        ]
    )
    vectors = matrix / matrix.sum(axis=1, keepdims=True)

    actual = sorted(
        collect_rows(
            complaints.cluster_neighbourhoods(
                spark, table_path(data_dir, "service_requests"), str(tmp_path)
            )
        )
    )
    labels = np.array([row[2] for row in actual])
    centroids = {
        str(label): vectors[labels == label].mean(axis=0) for label in set(labels)
    }
    expected = [
        (
            zip_code,
            int(n),
            zip_codes[np.argmax(labels == label)],
            float(np.linalg.norm(vector - centroids[label])),
        )
        for zip_code, n, label, vector in zip(
            zip_codes, matrix.sum(axis=1), labels, vectors
        )
    ]
    assert_same_rows(actual, expected)
    assert len(centroids) == 6
    assert sum(row[3] ** 2 for row in actual) <= 1.02 * min(
        k_means_cost(vectors, seed) for seed in range(10)
    )

    expected_means = [
        (label, complaint_type, float(share))
        for label, mean in centroids.items()
        for complaint_type, share in zip(types, mean)
        if share
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/cluster_means").collect(), expected_means
    )


def test_identical_distributions_share_a_cluster(spark, tmp_path):
    types_by_zip = {
        "10001": "aab",
        "10002": "aaaabb",
        "10003": "b",
        "10004": "bbb",
        "99999": "c",
    }
    rows = [
        make_service_request(0, "01/01/2012", kind=kind, zip_code=zip_code)
        for zip_code, types in types_by_zip.items()
        for kind in types
    ]
    clusters_df = queries.zip_complaint_clusters(
        spark, write_tables(tmp_path, service_requests=rows)
    )
    expected = [
        ("10001", 3, "10001", 0.0),
        ("10002", 6, "10001", 0.0),
        ("10003", 1, "10003", 0.0),
        ("10004", 3, "10003", 0.0),
    ]
    assert_same_rows(clusters_df.collect(), expected)


def test_nearly_identical_distributions_get_separate_clusters(spark, tmp_path):
    types_by_zip = {
        "10001": "a" * 10_000 + "b" * 10_001,
        "10002": "a" * 10_001 + "b" * 10_002,
    }
    rows = [
        make_service_request(0, "01/01/2012", kind=kind, zip_code=zip_code)
        for zip_code, types in types_by_zip.items()
        for kind in types
    ]
    clusters_df = queries.zip_complaint_clusters(
        spark, write_tables(tmp_path, service_requests=rows)
    )
    assert sorted(row.cluster_id for row in clusters_df.collect()) == ["10001", "10002"]


def test_clustering_is_independent_of_partitioning(spark):
    grid = [(i, [i % 7 / 7, i // 7 / 7]) for i in range(49)]
    points_df = spark.createDataFrame(grid, "id int, vector array<double>")
    single_partition_df, multi_partition_df = (
        k_means(points_df.repartition(n), "id", 3, restarts=3).select("id", "cluster")
        for n in (1, 5)
    )
    assert_same_rows(single_partition_df.collect(), multi_partition_df.collect())


@pytest.mark.parametrize(
    "query, table",
    [
        (queries.explain_complaint_changes, "lake_lines"),
        (queries.explain_changes_by_series, "series_lines"),
    ],
)
def test_injected_correlations_rank_first(spark, tmp_path, query, table):
    rng = random.Random(1)
    months = [(year, month) for year in range(2011, 2016) for month in range(1, 13)]
    cold_levels, permit_counts, unrelated_counts = (
        [rng.randrange(20) for _ in months] for _ in range(3)
    )
    heating_counts = [level + rng.randrange(3) for level in cold_levels]
    dates = [f"{month:02d}/15/{year}" for year, month in months]
    counts_by_zip = {
        "10001": heating_counts,
        "10002": permit_counts,
        "10003": unrelated_counts,
    }
    requests = [
        make_service_request(0, date, zip_code=zip_code)
        for zip_code, monthly_counts in counts_by_zip.items()
        for date, n in zip(dates, monthly_counts)
        for _ in range(n)
    ]
    files = {
        "weather": [
            "Degrees\tDay",
            "5\t99/99/2012",
            *[
                f"{30 - n}\t{year}-{month:02d}-01"
                for (year, month), n in zip(months, cold_levels)
            ],
        ],
        "permits": [
            "Filed\tIssued",
            *[
                f"{rng.choice(dates)}\t{date}"
                for date, n in zip(dates, permit_counts)
                for _ in range(n)
            ],
        ],
        "undated": ["Size", "1", "2"],
        **{
            f"noise {i}": [
                "When\tAmount",
                *[f"{date}\t{rng.random():.3f}" for date in dates],
            ]
            for i in range(10)
        },
    }
    lines = [
        (name, *line)
        for name, file_lines in files.items()
        for line in enumerate(file_lines)
    ]

    explanations_df = query(
        spark, write_tables(tmp_path, service_requests=requests, **{table: lines})
    )
    significant = sorted(explanations_df.where("is_significant").collect())
    assert [
        (row.incident_zip, row.rank_no, row.dataset_id, row.date_column, row.measure)
        for row in significant
    ] == [
        ("10001", 1, "weather", "Day", "mean of Degrees"),
        ("10002", 1, "permits", "Issued", "rows"),
    ]
    assert significant[0].n_months == len(months) - 1
    assert significant[0].correlation == pytest.approx(
        -np.corrcoef(np.diff(cold_levels), np.diff(heating_counts))[0, 1]
    )
    assert significant[1].correlation == pytest.approx(1)
    assert explanations_df.count() == 3 * len(counts_by_zip)
