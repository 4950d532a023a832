"""I/O for manual labels: labeling sheets for annotators, and JSON documents that allow multiple types per column."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    concat,
    forall,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from lakesift.functions.names import MANUAL_LABEL_SUFFIX
from lakesift.functions.text import (
    escape_for_encoding,
    json_pair,
    unescape,
    remove_suffix,
)
from lakesift.sources.files import read_whole_files
from lakesift.sources.reports import read_sheet, write_csv
from lakesift.sources.tables import is_parquet, read_parquet

# Using a variant prevents numbers and objects from being coerced to strings and accepted as type names.
MANUAL_LABEL_SCHEMA = (
    "struct<column_name: string, manual_labels: array<struct<semantic_type: variant>>>"
)


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(label_no, file_ref, true_type)`` from a table, or from CSV with columns ``file`` and ``true_type``."""
    if is_parquet(path):
        return read_parquet(spark, path, "column_labels")
    sheet = read_sheet(spark, path)
    return sheet.select(
        col("record_no").alias("label_no"), col("file").alias("file_ref"), "true_type"
    )


def read_vocabulary_sources(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(file_name, semantic_type)`` for extracts of known type, from a table or from CSV with that header."""
    if is_parquet(path):
        return read_parquet(spark, path, "vocabulary_sources")
    return read_sheet(spark, path).select("file_name", "semantic_type").dropna()


def labeling_sheet(pairs: DataFrame, encoding: str = "UTF-8") -> DataFrame:
    """Return ``(file, freq_item)``, with each extract's sample pairs as a JSON array of ``[value, count]``."""
    sorted_pairs = sort_array(collect_list(struct("pair_no", "cell_value", "weight")))
    json_pairs = transform(
        sorted_pairs,
        lambda pair: json_pair(pair["cell_value"], pair["weight"], encoding),
    )
    freq_item = concat(lit("["), array_join(json_pairs, ", "), lit("]"))
    return pairs.groupBy(col("file_name").alias("file")).agg(
        freq_item.alias("freq_item")
    )


def write_labeling_sheet(sheet: DataFrame, path: str, encoding: str = "UTF-8") -> None:
    """Write a labeling sheet as CSV, escaping unencodable characters in every column except ``freq_item``."""
    escaped_cols = {
        name: escape_for_encoding(col(name), encoding)
        for name in sheet.columns
        if name != "freq_item"
    }
    write_csv(
        sheet.sortWithinPartitions("file").withColumns(escaped_cols), path, encoding
    )


def read_filled_sheet(
    spark: SparkSession, path: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Read ``(label_no, file, freq_item, true_type, values)`` from a labeling sheet with a ``true_type`` column.

    Columns are matched by header, and extra columns are ignored. Empty labels are read as null.
    """
    sheet = read_sheet(spark, path, encoding)
    required_cols = ["file", "freq_item", "true_type"]
    if missing_cols := [name for name in required_cols if name not in sheet.columns]:
        raise ValueError(f"{path} has no column {missing_cols[0]!r}.")
    pairs = from_json("freq_item", "array<array<string>>")
    return sheet.select(
        col("record_no").alias("label_no"),
        unescape(col("file")).alias("file"),
        "freq_item",
        unescape(col("true_type")).alias("true_type"),
        transform(pairs, lambda pair: get(pair, 0)).alias("values"),
    ).dropna(subset="file")


def read_manual_labels(spark: SparkSession, path: str) -> DataFrame:
    """Read label documents from a table or a folder; see ``parse_manual_labels`` for the output schema."""
    if is_parquet(path):
        return parse_manual_labels(read_parquet(spark, path, "manual_labels"))
    return parse_manual_labels(
        read_whole_files(spark, path, MANUAL_LABEL_SUFFIX).toDF(
            "file_name", "json_text"
        )
    )


def parse_manual_labels(documents: DataFrame) -> DataFrame:
    """Parse ``(file_name, json_text)`` into ``(file_name, extract_name, types)``.

    ``types`` is sorted and deduplicated, with spaces replaced by underscores. It is null unless the text is a
    single complete JSON object whose ``manual_labels`` is an array of objects.
    """
    # Spark ignores trailing text after a JSON value. Wrap it in an array with a sentinel element to detect that.
    wrapped_json = concat(lit("["), "json_text", lit(', {"column_name": "end"}]'))
    parsed = documents.withColumn(
        "parsed",
        from_json(
            wrapped_json,
            f"array<{MANUAL_LABEL_SCHEMA}>",
            {"allowSingleQuotes": "false"},
        ),
    )
    entries = get("parsed", 0)["manual_labels"]
    is_complete = (size("parsed") == 2) & (get("parsed", 1)["column_name"] == "end")
    names = F.filter(
        entries["semantic_type"], lambda name: schema_of_variant(name) == "STRING"
    )
    types = sort_array(
        array_distinct(
            transform(names, lambda name: translate(name.cast("string"), " ", "_"))
        )
    )
    return parsed.select(
        "file_name",
        remove_suffix(col("file_name"), MANUAL_LABEL_SUFFIX).alias("extract_name"),
        when(
            is_complete & forall(entries, lambda entry: entry.isNotNull()), types
        ).alias("types"),
    )
