"""Read and write lexicons, keyword rules and patterns. All output can be read back as classifier input."""

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, from_json, lit

from lakesift.functions.text import matches_prefix, words
from lakesift.sources.batches import UpsertTable
from lakesift.sources.reports import read_sheet
from lakesift.sources.tables import SCHEMAS, is_parquet, read_parquet

# Capped because every pattern is inlined in the query plan and evaluated against every value.
MAX_PATTERNS = 1000
# Maps proposed-type columns to rule columns. Draft keywords have the lowest priority.
_DRAFT_COLUMNS = {
    "proposed_type": "semantic_type",
    "draft_pattern": "pattern",
    "draft_keywords": "keywords",
}
_DRAFT_RULE_ORDER = 2**31 - 1


def read_lexicon(spark: SparkSession, path: str, load_order: int = 0) -> DataFrame:
    """Read a lexicon as ``(term, semantic_type, load_order)``.

    ``path`` is a Parquet table, a ``.csv`` file with ``term`` and ``semantic_type`` columns, a ``.json`` object
    mapping terms to types, or a store (see ``open_lexicon_store``). ``load_order`` applies only to CSV and JSON.
    """
    if is_parquet(path):
        return read_parquet(spark, path, "lexicon_terms")
    if path.endswith(".csv"):
        terms = read_sheet(spark, path).select("term", "semantic_type")
    elif path.endswith(".json"):
        mapping = from_json("value", "map<string, string>", {"mode": "FAILFAST"})
        terms = spark.read.text(path, wholetext=True).select(
            explode(mapping).alias("term", "semantic_type")
        )
    else:
        store = open_lexicon_store(spark, path)
        if store.next_batch() == 0:
            raise FileNotFoundError(
                f"{path} is not a .parquet, .csv or .json vocabulary, nor a stored lexicon"
            )
        return store.read()
    return terms.dropna().withColumn("load_order", lit(load_order))


def write_lexicon(terms: DataFrame, path: str) -> DataFrame:
    """Write a lexicon to Parquet and read it back. Expects at least ``term``, ``semantic_type`` and ``load_order``."""
    terms.write.mode("overwrite").parquet(path)
    return terms.sparkSession.read.schema(terms.schema).parquet(path)


def open_lexicon_store(spark: SparkSession, path: str) -> UpsertTable:
    """Open a lexicon as an upsert table keyed by term."""
    return UpsertTable(
        spark, path, SCHEMAS["lexicon_terms"], ["term"], newest_by=["load_order"]
    )


def read_keywords(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(keyword, semantic_type, rule_order)`` from Parquet or from a CSV with that header."""
    if is_parquet(path):
        return read_parquet(spark, path, "keyword_rules")
    return (
        read_sheet(spark, path)
        .select("keyword", "semantic_type", col("rule_order").cast("int"))
        .dropna()
    )


def write_keywords(rules: DataFrame, path: str) -> None:
    """Write keyword rules to Parquet."""
    rules.select("keyword", "semantic_type", "rule_order").write.mode(
        "overwrite"
    ).parquet(path)


def read_added_rules(
    spark: SparkSession, path: str
) -> tuple[list[tuple[str, str]], DataFrame]:
    """Read additional patterns (in file order) and keyword rules from Parquet or CSV.

    Expects ``semantic_type`` plus ``pattern`` or space-separated ``keywords``. The proposed-type
    schema is also accepted. Raises ``ValueError`` if a pattern is not a valid regular expression.
    """
    rules = spark.read.parquet(path) if is_parquet(path) else read_sheet(spark, path)
    rules = rules.withColumnsRenamed(_DRAFT_COLUMNS)
    missing_cols = {
        name: lit(None).cast("string")
        for name in ("pattern", "keywords")
        if name not in rules.columns
    }
    if len(missing_cols) == 2:
        raise ValueError(
            f"{path} has neither a column 'pattern' nor a column 'keywords'."
        )
    rules = rules.withColumns(missing_cols)
    patterns = [
        tuple(row)
        for row in rules.select("semantic_type", "pattern")
        .dropna()
        .take(MAX_PATTERNS + 1)
    ]
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(f"{path} has more than {MAX_PATTERNS} patterns.")
    for semantic_type, pattern in patterns:
        try:
            spark.sql("VALUES ('')").select(
                lit("").rlike(pattern), matches_prefix(lit(""), pattern)
            ).collect()
        except PySparkException as error:
            raise ValueError(
                f"The pattern {pattern!r} for {semantic_type} in {path} is invalid."
            ) from error
    keyword = explode(words("keywords")).alias("keyword")
    keyword_rules = rules.select(
        keyword, "semantic_type", lit(_DRAFT_RULE_ORDER).alias("rule_order")
    )
    return patterns, keyword_rules.where(col("keyword") != "").dropna()
