"""Validate publisher uploads, select the latest version of each dataset, and detect profile drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from lakesift.functions.names import dataset_id_from_file_name
from lakesift.functions.text import strip
from lakesift.operators.lake.cells import Lake
from lakesift.operators.lake.quality import summarize_column_composition
from lakesift.operators.lake.statistics import compute_completeness
from lakesift.operators.lookup import Lookup
from lakesift.operators.ranking import top_k
from lakesift.sources import archives
from lakesift.workspace import materialize


class UploadBatch:
    """A batch of uploads ``(upload_id, file_name, uploaded_at, gz_bytes)``, each fully validated once.

    ``checked`` holds the validation results ``(upload_id, dataset_id, uploaded_at, status)``.
    """

    def __init__(self, uploads: DataFrame):
        self._uploads = uploads
        status_df = archives.with_status(uploads).withColumn(
            "dataset_id", dataset_id_from_file_name("file_name")
        )
        self.checked = materialize(
            status_df.select("upload_id", "dataset_id", "uploaded_at", "status")
        )

    def having(self, *statuses: str) -> DataFrame:
        """Return the rows of ``checked`` with one of the given statuses."""
        return self.checked.where(col("status").isin(*statuses))

    def newest(self) -> DataFrame:
        """Return the latest valid upload for each dataset, breaking ties by the largest ``upload_id``."""
        latest = F.max(struct("uploaded_at", "upload_id")).alias("latest")
        return (
            self.having(archives.OK)
            .groupBy("dataset_id")
            .agg(latest)
            .select("dataset_id", "latest.*")
        )

    def originals(self, selected: DataFrame) -> DataFrame:
        """Return the raw records of the selected uploads, including their compressed bytes."""
        return Lookup(selected.select("upload_id")).onto(self._uploads, "upload_id")

    def lake(self, selected: DataFrame) -> Lake:
        """Decompress the selected valid uploads into a lake with one file per upload."""
        return Lake(
            materialize(
                archives.decompress_lines(self.originals(selected), "upload_id")
            ),
            key="upload_id",
        )

    def profiles(self, selected: DataFrame) -> DataFrame:
        """Compute the completeness of every column in the selected valid uploads."""
        return compute_completeness(self.lake(selected)).join(selected, "upload_id")


def detect_profile_drift(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """Compare each dataset's latest valid upload with its version in the lake, column by column.

    Columns are matched by stripped name. ``drift`` is ``added``, ``dropped``, ``retyped`` or ``kept``.
    Only datasets with both versions are parsed.
    """
    batch = UploadBatch(uploads)
    latest = batch.newest()
    old_lake = Lake(lines, only=latest)
    matched = latest.join(
        old_lake.files.rows.where(col("header").isNotNull()), "dataset_id", "left_semi"
    )

    old_profile = _summarize_version(old_lake, "old")
    new_profile = _summarize_version(batch.lake(matched), "new").join(
        matched, "upload_id"
    )
    drift = (
        when(col("in_old").isNull(), "added")
        .when(col("in_new").isNull(), "dropped")
        .when(col("old_type") != col("new_type"), "retyped")
        .otherwise("kept")
    )
    return old_profile.join(new_profile, ["dataset_id", "column_name"], "full").select(
        "dataset_id",
        "column_name",
        drift.alias("drift"),
        "old_type",
        "new_type",
        "old_empty_share",
        "new_empty_share",
    )


def _summarize_version(lake: Lake, version: str) -> DataFrame:
    columns = lake.for_every_column(summarize_column_composition(lake)).withColumn(
        "column_name", strip("column_name")
    )
    return top_k(columns, [lake.key, "column_name"], ["column_index"], 1).select(
        lake.key,
        "column_name",
        lit(True).alias(f"in_{version}"),
        col("main_type").alias(f"{version}_type"),
        col("empty_share").alias(f"{version}_empty_share"),
    )
