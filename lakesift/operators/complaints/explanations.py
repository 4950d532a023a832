"""Search the lake for time series that correlate with a neighbourhood's complaint counts."""

from collections.abc import Iterator, Sequence
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from lakesift.functions.dates import month_index
from lakesift.operators.complaints.counts import REPORT_YEARS, ZIP_CODES
from lakesift.operators.complaints.trends import with_month_in_years
from lakesift.operators.lake.cells import Lake
from lakesift.operators.lake.series import ROW_COUNT_INDEX, build_monthly_series
from lakesift.operators.ranking import top_k
from lakesift.workspace import materialize_with_count

MIN_CHANGES = 12
FALSE_ALARM_RATE = 0.05
# Consecutive differences share a month, so by Bartlett's formula the effective sample size is 2/3 of their count.
_INDEPENDENT_SHARE = 2 / 3


def explain_changes(
    requests: DataFrame,
    lake: Lake,
    years: range = REPORT_YEARS,
    zip_codes: Sequence[str] = ZIP_CODES,
    k: int = 3,
) -> DataFrame:
    """Return the ``k`` lake series most significantly correlated, in either direction, with each ZIP code's complaints.

    A series is a file's monthly row count, or the monthly mean of one of its numeric columns.
    ``correlation`` is computed on month-over-month differences, so a shared long-term trend is not enough.
    ``evidence`` is its Fisher z-score, which accounts for the ``n_months`` compared. Among thousands of
    series some will correlate by chance, so ``is_significant`` applies a Bonferroni correction across all
    comparisons. Even a significant result is only a lead for an analyst and does not imply causation.
    """
    months = range(years.start * 12, years.stop * 12)
    series, n_series = materialize_with_count(
        build_monthly_series(lake, months, MIN_CHANGES + 1)
    )
    # The matrix holds one value per ZIP code and month, regardless of the number of complaints.
    complaint_diffs = np.diff(_monthly_complaints(requests, years, zip_codes), axis=1)

    def correlate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, correlation, z_scores = _correlate_changes(
                np.diff(_build_series_matrix(batch, len(months)), axis=1),
                complaint_diffs,
            )
            kth_best = np.sort(z_scores, axis=0)[-k:][0]
            series_indices, zip_indices = np.nonzero(
                (z_scores >= kth_best) & (z_scores > 0)
            )
            yield pa.record_batch(
                {
                    "incident_zip": pa.array(zip_codes).take(zip_indices),
                    "series": batch["series"].take(series_indices),
                    "n_months": n[series_indices, 0],
                    "correlation": correlation[series_indices, zip_indices],
                    "evidence": z_scores[series_indices, zip_indices],
                }
            )

    series_type = dict(series.dtypes)["series"]
    schema = f"incident_zip string, series {series_type}, n_months long, correlation double, evidence double"
    ranked = top_k(
        series.mapInArrow(correlate, schema),
        ["incident_zip"],
        [desc("evidence"), "series"],
        k,
    )
    critical_z = -NormalDist().inv_cdf(
        FALSE_ALARM_RATE / 2 / max(1, n_series * len(zip_codes))
    )
    is_significant = (col("evidence") > critical_z).alias("is_significant")
    return ranked.select(
        "incident_zip",
        "rank_no",
        "series.*",
        "n_months",
        "correlation",
        "evidence",
        is_significant,
    )


def _monthly_complaints(
    requests: DataFrame, years: range, zip_codes: Sequence[str]
) -> np.ndarray:
    dated = with_month_in_years(
        requests.where(col("incident_zip").isin(*zip_codes)), years
    )
    month = (month_index("month_start") - years.start * 12).alias("month")
    counts = dated.groupBy("incident_zip", month).count().toArrow()
    zip_indices = pc.index_in(counts["incident_zip"], pa.array(zip_codes))
    matrix = np.zeros((len(zip_codes), len(years) * 12))
    matrix[zip_indices.to_numpy(), counts["month"].to_numpy()] = counts[
        "count"
    ].to_numpy()
    return matrix


def _build_series_matrix(batch: pa.RecordBatch, n_months: int) -> np.ndarray:
    """Build a series-by-month matrix with NaN for gaps. Row counts are zero-filled within a file's date range."""
    matrix = np.full((batch.num_rows, n_months), np.nan)
    series_indices = batch["months"].value_parent_indices()
    months = batch["months"].flatten()
    matrix[series_indices.to_numpy(), months.to_numpy()] = (
        batch["levels"].flatten().to_numpy()
    )
    n_observed = np.cumsum(~np.isnan(matrix), axis=1)
    is_row_count = batch["series"].field("measure_index").to_numpy() == ROW_COUNT_INDEX
    matrix[
        is_row_count[:, None]
        & np.isnan(matrix)
        & (n_observed > 0)
        & (n_observed < n_observed[:, -1:])
    ] = 0
    return matrix


def _correlate_changes(
    series_diffs: np.ndarray, complaint_diffs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the number of months compared, correlation and z-score for each series (row) and ZIP code (column)."""
    is_valid = np.isfinite(series_diffs)
    n = is_valid.sum(axis=1, keepdims=True)
    with np.errstate(all="ignore"):
        centred = np.where(
            is_valid,
            series_diffs
            - np.where(is_valid, series_diffs, 0).sum(axis=1, keepdims=True) / n,
            0,
        )
        complaint_sum_squares = (
            is_valid @ (complaint_diffs**2).T - (is_valid @ complaint_diffs.T) ** 2 / n
        )
        correlation = (
            centred
            @ complaint_diffs.T
            / np.sqrt((centred**2).sum(axis=1, keepdims=True) * complaint_sum_squares)
        )
        z_scores = np.arctanh(np.minimum(np.abs(correlation), 1 - 1e-9)) * np.sqrt(
            n * _INDEPENDENT_SHARE - 3
        )
    return (
        n,
        correlation,
        np.where(np.isfinite(correlation) & (n >= MIN_CHANGES), z_scores.round(6), 0),
    )
