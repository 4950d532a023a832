"""Read and write human-readable CSV files: reports, score tables and spreadsheets."""

from pyspark.sql import DataFrame, SparkSession

from lakesift.session import overridden
from lakesift.sources.files import position_in_file
from lakesift.workspace import materialize

# RFC 4180 with a header row. Leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_JAVA_CHARSET_SETTINGS = {"spark.sql.legacy.javaCharsets": "true"}


def write_csv(
    df: DataFrame,
    path: str,
    encoding: str = "UTF-8",
    folder_per: str | None = None,
    keep_others: bool = True,
) -> None:
    """Write CSV in any encoding Java supports, such as GBK, overwriting existing output.

    Characters that cannot be encoded are written as ``?``, so escape free text first.
    ``folder_per`` is the partition column; ``keep_others`` preserves other partitions (dynamic partition overwrite).
    """
    writer = df.write.mode("overwrite").options(**_CSV_OPTIONS, encoding=encoding)
    if folder_per:
        writer = writer.partitionBy(folder_per).option(
            "partitionOverwriteMode", "dynamic" if keep_others else "static"
        )
    with overridden(df.sparkSession, _JAVA_CHARSET_SETTINGS):
        writer.csv(path)


def read_sheet(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read a hand-edited CSV with a header as string columns, adding ``record_no`` to track row order."""
    with overridden(spark, _JAVA_CHARSET_SETTINGS):
        df = spark.read.options(**_CSV_OPTIONS, multiLine=True, encoding=encoding).csv(
            path
        )
        numbered_df = df.withColumn("record_no", position_in_file())
        # Spark validates the encoding again at scan time, so materialize while the charset override is active.
        return numbered_df if encoding.upper() == "UTF-8" else materialize(numbered_df)
