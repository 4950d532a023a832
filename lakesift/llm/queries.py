"""Predefined queries over a data directory containing the ``documents``, ``labels`` and ``benchmark`` tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad, sha2, size

from lakesift.llm.decontamination import Contamination
from lakesift.llm.documents import in_fold
from lakesift.llm.exact_duplicates import find_exact_duplicates
from lakesift.llm.language import identify_languages, train_language_dictionaries
from lakesift.llm.packing import pack_documents
from lakesift.llm.pseudonyms import pseudonymize
from lakesift.llm.quality import co_train, extract_quality_features, score_quality
from lakesift.llm.repeats import remove_repeats
from lakesift.llm.simhash import find_near_duplicates
from lakesift.llm.token_files import read_token_files, write_token_files
from lakesift.llm.tokens import Vocabulary
from lakesift.llm.toxicity import train_toxicity_model, score_toxicity
from lakesift.sources.tables import table_path
from lakesift.workspace import new_scratch_path, repartition_if_needed

SECRET_SETTING = "spark.lakesift.pseudonyms.secret"
# For demos only: this secret is public, so anyone can reverse the pseudonyms it produces.
_DEMO_SECRET = "lakesift-trial"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read all columns of a Parquet table in the data directory."""
    return spark.read.parquet(table_path(data_dir, table))


def load_word_vocabulary(end_id: int, tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the word-level BPE tokenizer from ``tokenizer_dir`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    return Vocabulary.from_file(path, end_id, by_word=True)


def describe_pieces(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each packed piece's placement and token id checksum, followed by ``extra_cols``."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
        *extra_cols
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints over three-word shingles are within Hamming distance 2."""
    groups = find_near_duplicates(
        _load_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out 20% of the labels for evaluation."""
    held_out = in_fold(0, 5)
    features = extract_quality_features(_load_documents(spark, data_dir))
    model = co_train(
        features, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    scored = score_quality(features, model)
    return scored.select(
        "doc_id",
        "keep",
        "score",
        "content_score",
        "metadata_score",
        held_out.alias("held_out"),
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize PII in every document, using the secret configured in ``spark.lakesift.pseudonyms.secret``."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    pseudonymized = pseudonymize(docs, spark.conf.get(SECRET_SETTING, _DEMO_SECRET))
    return pseudonymized.select("doc_id", "text", size("replaced").alias("n_replaced"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens and return one row per piece."""
    return describe_pieces(
        pack_documents(
            _load_documents(spark, data_dir),
            load_word_vocabulary(end_id=2),
            capacity=4096,
        )
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, choosing the largest id in each group as the one to keep."""
    return find_exact_duplicates(_load_documents(spark, data_dir), keep="largest").drop(
        "key"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, using dictionaries trained on 80% of the documents."""
    docs = _load_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    predictions = identify_languages(
        docs.select("doc_id", "text"),
        train_language_dictionaries(docs.where(~held_out)),
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin", "rejected"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained on 75% of the labels."""
    docs = _load_documents(spark, data_dir).select("doc_id", "text")
    held_out = in_fold(2, 4)
    model = train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    return score_toxicity(docs, model, threshold=0.3).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated passages of at least 400 bytes and return removal statistics per document."""
    return remove_repeats(_load_documents(spark, data_dir), min_bytes=400).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all documents' token ids through a new token store and return offsets, counts and checksums."""
    store_path = new_scratch_path(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, data_dir), load_word_vocabulary(end_id=1), store_path
    )
    return read_token_files(spark, store_path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any order."""
    return Contamination(
        _load_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    ).flags()


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(read_corpus_table(spark, data_dir))
