"""Schemas and readers for the standard tables in a data directory, each a Parquet file or directory."""

from pyspark.sql import DataFrame, SparkSession

# Free-text columns of a complaint record.
REQUEST_TEXT_COLUMNS = (
    "created_date",
    "closed_date",
    "agency",
    "complaint_type",
    "complaint_detail",
    "incident_zip",
    "incident_address",
    "borough",
    "latitude",
    "longitude",
)

SCHEMAS = {
    "lake_lines": "dataset_id string, line_no bigint, line_text string",
    "series_lines": "dataset_id string, line_no bigint, line_text string",
    "lake_catalog": "dataset_id string, title string",
    "finished_files": "file_name string, written_at timestamp_ntz",
    "lake_uploads": "upload_id bigint, file_name string, uploaded_at timestamp_ntz, gz_bytes binary",
    "column_values": "file_name string, line_no bigint, cell_value string, cell_count bigint",
    "column_manifests": "manifest_name string, line_text string",
    "column_labels": "label_no bigint, file_ref string, true_type string",
    "manual_labels": "file_name string, json_text string",
    "vocabulary_sources": "file_name string, semantic_type string",
    "lexicon_terms": "term string, semantic_type string, load_order int",
    "keyword_rules": "keyword string, semantic_type string, rule_order int",
    "service_requests": (
        "request_key bigint, file_year int, "
        + "".join(f"{name} string, " for name in REQUEST_TEXT_COLUMNS)
        + "received_at timestamp_ntz"
    ),
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def is_parquet(path: str) -> bool:
    """Check for a ``.parquet`` suffix. Used by readers that accept both Parquet and raw text input."""
    return path.rstrip("/").endswith(".parquet")


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a standard table under ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet data from ``path`` using the schema of a standard table."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a standard table from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, table_name), table_name)
