"""Parse JSON documents without failing on malformed records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline

from lakesift.functions.text import remove_suffix
from lakesift.sources.files import read_whole_files


def parse_documents(lines: DataFrame, schema: str) -> DataFrame:
    """Rename the column ``value`` to ``document``, and add ``is_readable`` and the parsed fields of ``schema``."""
    parsed = from_json(
        "value", f"{schema}, damaged string", {"columnNameOfCorruptRecord": "damaged"}
    )
    # ``inline`` ensures each line is parsed once, regardless of how many fields are selected or filtered on.
    documents = lines.select("*", inline(array(parsed))).withColumnRenamed(
        "value", "document"
    )
    is_readable = col("damaged").isNull() & col("document").contains("{")
    return documents.withColumn("is_readable", is_readable).drop("damaged")


def read_document_files(
    spark: SparkSession, folder: str, suffix: str, schema: str, named: str
) -> DataFrame:
    """Parse a folder with one document per ``<name><suffix>`` file, storing ``<name>`` in the column ``named``."""
    files = read_whole_files(spark, folder, suffix)
    raw_documents = files.select(
        "value", remove_suffix(col("file_name"), suffix).alias("stem")
    )
    return (
        parse_documents(raw_documents, schema)
        .withColumn(named, col("stem"))
        .drop("stem")
    )
