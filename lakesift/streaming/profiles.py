"""Incrementally update column profiles and semantic histograms as rows and files arrive."""

from pyspark.sql import DataFrame, SparkSession

from lakesift.operators.lake import profile
from lakesift.operators.lake.uploads import UploadBatch
from lakesift.operators.lookup import Lookup
from lakesift.operators.semantic import prediction
from lakesift.operators.semantic.rules import Classifier
from lakesift.sources import archives
from lakesift.sources.batches import AppendTable, UpsertTable
from lakesift.sources.tables import REQUEST_TEXT_COLUMNS
from lakesift.streaming.job import StreamJob


class TableProfile(StreamJob):
    """Maintains the profile of the complaint table in ``summary``, with a few rows per column.

    Each batch is aggregated separately and merged into the stored summary, so earlier rows are never rescanned.
    """

    table = "service_requests"
    columns = REQUEST_TEXT_COLUMNS

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.summary = UpsertTable(
            spark, f"{output}/summary", profile.RUNNING_SUMMARY_SCHEMA, ["column_index"]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.summary.write(
            profile.update_summary(
                self.summary.read(before=batch_id), batch_df, self.columns
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return profile.build_running_profile(self.summary.read(), self.columns)


class UploadProfiles(StreamJob):
    """Appends profiles of valid uploads to ``history`` and records corrupt or empty uploads in ``problems``."""

    table = "lake_uploads"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = (
            "upload_id bigint, column_index int, dataset_id string, column_name string, "
            "n_non_empty bigint, n_empty bigint, n_distinct bigint, is_key boolean, cell_types string"
        )
        self.history = AppendTable(spark, f"{output}/history", schema)
        self.problems = AppendTable(
            spark,
            f"{output}/problems",
            "upload_id bigint, dataset_id string, status string",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        uploads = UploadBatch(batch_df)
        self.problems.write(uploads.having(archives.BROKEN, archives.EMPTY), batch_id)
        self.history.write(uploads.profiles(uploads.having(archives.OK)), batch_id)

    def result(self) -> DataFrame:
        return self.history.read()


class SemanticHistograms(StreamJob):
    """Maintains each extract's semantic type histogram and predicted type in ``histograms``.

    Each batch upserts only the extracts it contains, adding its counts to their stored totals.
    """

    table = "column_values"

    def __init__(self, spark: SparkSession, output: str, classifier: Classifier):
        super().__init__(spark, output)
        self.classifier = classifier
        schema = "file_name string, semantic_type string, n bigint, share double, is_prediction boolean"
        self.histograms = UpsertTable(
            spark, f"{output}/histograms", schema, ["file_name"]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = Lookup(prediction.histograms(batch_df, self.classifier))
        existing_df = self.histograms.read(before=batch_id).select(
            *batch_counts.rows.columns
        )
        affected_df = batch_counts.select("file_name").onto(
            existing_df, "file_name", "left_semi"
        )
        merged_df = prediction.sum_by_type(
            affected_df.union(batch_counts.rows).repartition("file_name"), weight="n"
        )
        self.histograms.write(prediction.with_shares(merged_df), batch_id)

    def result(self) -> DataFrame:
        return self.histograms.read()
