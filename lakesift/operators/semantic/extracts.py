"""Operators for column extracts: weighted values, distinct terms, manifests and manual labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    length,
    lit,
    min_by,
    nullif,
    replace,
    shiftright,
    split,
    translate,
)

from lakesift.functions.names import (
    extract_column,
    dataset_id_from_extract_name,
    table_file,
)
from lakesift.functions.text import fold, null_to_empty
from lakesift.operators.lookup import Lookup
from lakesift.operators.ranking import top_k
from lakesift.workspace import repartition_if_needed


def to_weighted_values(extracts: DataFrame) -> DataFrame:
    """Return ``(file_name, line_no, cell_value, weight)``, filling null values with ``''`` and null counts with 1."""
    weight = coalesce("cell_count", lit(1)).alias("weight")
    return extracts.select(
        "file_name", "line_no", null_to_empty("cell_value").alias("cell_value"), weight
    )


def repartition_lines(extracts: DataFrame) -> DataFrame:
    """Repartition a small input across all cores, keeping blocks of consecutive lines together."""
    return repartition_if_needed(extracts, "file_name", shiftright("line_no", 9))


def get_distinct_terms(extracts: DataFrame) -> DataFrame:
    """Return each extract's distinct trimmed, lower-cased values as ``term``. Empty strings become null."""
    return extracts.select(
        "file_name", nullif(fold("cell_value"), lit("")).alias("term")
    ).distinct()


def summarize_extracts(extracts: DataFrame) -> DataFrame:
    """Return each extract's total weight and its number of lines, null counts, distinct values and characters."""
    value = null_to_empty("cell_value")
    return extracts.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        count_if(col("cell_count").isNull()).alias("n_uncounted"),
        F.sum(coalesce("cell_count", lit(1))).alias("total_weight"),
        count_distinct(value).alias("n_values"),
        F.sum(length(value)).alias("n_characters"),
    )


def parse_manifests(manifests: DataFrame) -> DataFrame:
    """Parse lines of quoted, comma-separated extract names into one row per distinct name."""
    entries = manifests.select(
        explode(split(translate("line_text", " '", ""), ",")).alias("file_name")
    )
    names = (
        entries.where(col("file_name") != "")
        .groupBy("file_name")
        .agg(count("*").alias("n_mentions"))
    )
    return names.select(
        "file_name",
        dataset_id_from_extract_name("file_name").alias("dataset_id"),
        extract_column("file_name").alias("column_name"),
        table_file(dataset_id_from_extract_name("file_name")).alias("table_file"),
        "n_mentions",
    )


def preview_extracts(
    extracts: DataFrame, manifests: DataFrame, k: int = 10
) -> DataFrame:
    """Return the first ``k`` values and weights of each extract in the manifests, for manual labelling."""
    first_rows = top_k(to_weighted_values(extracts), ["file_name"], ["line_no"], k)
    listed_rows = first_rows.join(parse_manifests(manifests), "file_name", "left_semi")
    return listed_rows.select(
        "file_name", col("rank_no").alias("pair_no"), "cell_value", "weight"
    )


def label_key(name: Column | str) -> Column:
    """Build the label join key by removing single quotes, which manually edited sheets use inconsistently."""
    return replace(name, lit("'"))


def deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Return one row per ``label_key`` with the first raw ``true_type``, ``n_labels`` and ``has_conflict``."""
    return labels.groupBy(label_key("file_ref").alias("label_key")).agg(
        min_by("true_type", "label_no").alias("true_type"),
        count("*").alias("n_labels"),
        (F.min("true_type") != F.max("true_type")).alias("has_conflict"),
    )


def attach_labels(per_extract: DataFrame, labels: DataFrame) -> DataFrame:
    """Left join the output of ``deduplicate_labels`` onto a table with one or a few rows per ``file_name``."""
    keyed = per_extract.withColumn("label_key", label_key("file_name"))
    joined = keyed.join(deduplicate_labels(labels), "label_key", "left")
    return joined.drop("label_key").fillna({"n_labels": 0, "has_conflict": False})


def with_true_type(per_extract: DataFrame, labels: DataFrame) -> DataFrame:
    """Add only ``true_type``, which is null for unlabelled extracts."""
    return attach_labels(per_extract, labels).drop("n_labels", "has_conflict")


def filter_labelled_rows(
    df: DataFrame, labels: DataFrame, *true_types: str
) -> DataFrame:
    """Add ``true_type`` and keep labelled rows, restricted to ``true_types`` if any are given.

    Supports any number of rows per extract.
    """
    true_type = col("true_type")
    selected = deduplicate_labels(labels).where(
        true_type.isin(*true_types) if true_types else true_type.isNotNull()
    )
    keyed = df.withColumn("label_key", label_key("file_name"))
    return (
        Lookup(selected.select("label_key", "true_type"))
        .onto(keyed, "label_key")
        .drop("label_key")
    )
