"""Ingest uploaded gzip files into the lake and keep the stored column profiles up to date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from lakesift.operators.lake.cells import Lake
from lakesift.operators.lake.statistics import compute_completeness
from lakesift.operators.lake.structure import summarize_file_structure
from lakesift.operators.lake.uploads import UploadBatch
from lakesift.sources import archives
from lakesift.sources.batches import AppendTable, UpsertTable
from lakesift.sources.lake import read_lines
from lakesift.sources.tables import SCHEMAS, read_parquet

LEDGER_SCHEMA = (
    "upload_id bigint, dataset_id string, status string, n_columns int, n_rows bigint"
)
LINES_SCHEMA = "upload_id bigint, line_no bigint, line_text string"
COLUMN_PROFILE_SCHEMA = (
    "dataset_id string, column_index int, column_name string, upload_id bigint, "
    "n_non_empty bigint, n_empty bigint, n_distinct bigint, uploaded_at timestamp_ntz"
)


def ingest_uploads(spark: SparkSession, uploads: str, output: str) -> DataFrame:
    """Decompress new valid uploads into ``lines``, and write corrupt ones unchanged to ``quarantine``.

    ``ledger`` records every processed upload and is written last, so a rerun skips processed uploads
    and overwrites the partial output of an interrupted run. Returns the ledger.
    """
    ledger = AppendTable(spark, f"{output}/ledger", LEDGER_SCHEMA)
    lines = AppendTable(spark, f"{output}/lines", LINES_SCHEMA)
    quarantine = AppendTable(spark, f"{output}/quarantine", SCHEMAS["lake_uploads"])

    batch = UploadBatch(
        read_parquet(spark, uploads, "lake_uploads").join(
            ledger.read(), "upload_id", "left_anti"
        )
    )
    if not batch.checked.isEmpty():
        batch_no = ledger.next_batch()
        quarantine.write(batch.originals(batch.having(archives.BROKEN)), batch_no)
        lines.write(
            archives.decompress_lines(
                batch.originals(batch.having(archives.OK)), "upload_id"
            ),
            batch_no,
        )
        file_structure = summarize_file_structure(
            Lake(lines.read_batch(batch_no), key="upload_id")
        )
        ledger.write(batch.checked.join(file_structure, "upload_id", "left"), batch_no)
    return ledger.read()


def open_column_profile_table(spark: SparkSession, output: str) -> UpsertTable:
    """Open the ``column_profiles`` upsert table, where a dataset's latest upload supersedes earlier versions."""
    version_columns = ["uploaded_at", "upload_id"]
    return UpsertTable(
        spark,
        f"{output}/column_profiles",
        COLUMN_PROFILE_SCHEMA,
        ["dataset_id"],
        version_columns,
    )


def store_column_profiles(spark: SparkSession, lake: str, output: str) -> DataFrame:
    """Write completeness metrics for every column in the lake to ``column_profiles``."""
    table = open_column_profile_table(spark, output)
    table.write(compute_completeness(Lake(read_lines(spark, lake))), table.next_batch())
    return table.read()


def merge_uploads(
    spark: SparkSession, uploads: str, output: str, n_batches: int = 1
) -> DataFrame:
    """Upsert the profiles of each dataset's latest valid upload into ``column_profiles``.

    Only uploaded datasets are profiled. Each batch is applied atomically, and the merge is idempotent
    and independent of the order in which uploads are processed.
    """
    table = open_column_profile_table(spark, output)
    uploads_df = read_parquet(spark, uploads, "lake_uploads")
    for bucket in range(n_batches):
        batch = UploadBatch(
            uploads_df.where(pmod(xxhash64("upload_id"), lit(n_batches)) == bucket)
        )
        table.write(batch.profiles(batch.newest()), table.next_batch())
    return table.read()
