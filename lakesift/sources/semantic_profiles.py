"""Read and write semantic profiles as JSON Lines, one document per column extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    inline,
    regexp_extract,
    sort_array,
    struct,
    transform,
)

from lakesift.functions.names import SEMANTIC_RESULT_SUFFIX
from lakesift.sources.documents import parse_documents, read_document_files

SEMANTIC_PROFILE_SCHEMA = """
    file_name string,
    `column name` string,
    semantic_types array<struct<semantic_type: string, label: string, count: bigint>>,
    true_type string,
    prediction_type string
"""


def write_semantic_profiles(profiles: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one document per extract, nesting its types in descending count order."""
    sorted_types = sort_array(
        collect_list(struct(-col("n"), "semantic_type", "label", "n"))
    )
    entries = transform(
        sorted_types,
        lambda entry: struct(
            entry["semantic_type"].alias("semantic_type"),
            entry["label"].alias("label"),
            entry["n"].alias("count"),
        ),
    )
    documents = profiles.groupBy(
        "file_name", "column_name", "true_type", "prediction_type"
    ).agg(entries.alias("semantic_types"))
    documents = documents.select(
        "file_name",
        col("column_name").alias("column name"),
        "semantic_types",
        "true_type",
        "prediction_type",
    )
    documents.write.mode("overwrite").json(path, ignoreNullFields=True)


def read_semantic_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Read profiles with an ``is_readable`` flag. Only ``file_name`` is recovered from corrupt records."""
    documents = parse_documents(spark.read.text(path), SEMANTIC_PROFILE_SCHEMA)
    fallback_file_name = regexp_extract("document", r'\A\{"file_name":"([^"\\]*+)"', 1)
    return documents.withColumn(
        "file_name", coalesce("file_name", fallback_file_name)
    ).drop("document")


def read_semantic_result_files(spark: SparkSession, path: str) -> DataFrame:
    """Read profiles that are kept as one ``<extract>_semantic_result.json`` file each."""
    documents = read_document_files(
        spark, path, SEMANTIC_RESULT_SUFFIX, SEMANTIC_PROFILE_SCHEMA, named="file_name"
    )
    return documents.drop("document")


def flatten_semantic_profiles(documents: DataFrame) -> DataFrame:
    """Flatten readable documents into one row per extract and semantic type."""
    entries = inline("semantic_types").alias("semantic_type", "label", "n")
    flat_df = (
        documents.where("is_readable")
        .withColumnRenamed("column name", "column_name")
        .select("*", entries)
    )
    return flat_df.select(
        "file_name",
        "semantic_type",
        "column_name",
        "n",
        "label",
        "true_type",
        "prediction_type",
    )
