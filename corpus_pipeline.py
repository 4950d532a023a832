"""Turn raw documents into packed training sequences: ``python corpus_pipeline.py DATA_DIR OUTPUT``.

Each stage takes ``(spark, docs, data_dir)`` and consumes the previous stage's full output. All stages except the last
are filters that return rows of ``docs`` unchanged, including any extra columns. Every stage accepts empty input.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakesift.llm.batches import limit_arrow_batch_size
from lakesift.llm.decontamination import Contamination
from lakesift.llm.exact_duplicates import drop_exact_duplicates
from lakesift.llm.language import drop_unidentified, train_language_dictionaries
from lakesift.llm.packing import pack_documents
from lakesift.llm.queries import (
    describe_pieces,
    read_corpus_table,
    load_word_vocabulary,
)
from lakesift.llm.simhash import drop_near_duplicates
from lakesift.session import build_session
from lakesift.sources.files import read_or_compute
from lakesift.workspace import new_scratch_path, repartition_if_needed

# Python workers from all stages stay alive concurrently, so use smaller Arrow batches than a standalone operator would.
BATCH_BYTES = 1024 * 1024


def _repartition_documents(docs: DataFrame) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession, BATCH_BYTES)
    return repartition_if_needed(docs)


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train language dictionaries on ``lang``, then drop texts that are null, have no letters or are unidentified."""
    return drop_unidentified(
        _repartition_documents(docs), train_language_dictionaries(docs)
    )


def remove_exact_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id. Null is treated as empty."""
    return drop_exact_duplicates(_repartition_documents(docs), keep="largest")


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate group. Null and blank texts form a single group."""
    return drop_near_duplicates(
        _repartition_documents(docs), shingle_words=3, max_distance=2
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of any item in the ``benchmark`` table. Null texts are kept."""
    return Contamination(
        _repartition_documents(docs), read_corpus_table(spark, data_dir, "benchmark")
    ).clean_documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the pieces with their ids. Null is treated as empty."""
    return describe_pieces(
        pack_documents(
            _repartition_documents(docs), load_word_vocabulary(end_id=2), capacity=4096
        ),
        "ids",
    )


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, stages_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing intermediate results as Parquet.

    Checkpoints go to ``stages_dir``, which defaults to a new directory in the shared scratch space. Reusing the
    ``stages_dir`` of an interrupted run resumes after its last completed stage, so use a separate one per input.
    """
    stages_dir = stages_dir or new_scratch_path(spark, "pipeline")
    docs = read_corpus_table(spark, sf_dir)
    *filters, (_, last_stage) = STAGES
    for name, stage in filters:
        docs = read_or_compute(
            spark, f"{stages_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return last_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline and write the packed pieces as Parquet."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    parser.add_argument(
        "--stages-dir",
        help="where to keep finished stages; give it again to resume a stopped run",
    )
    args = parser.parse_args()
    run(build_session(), args.data_dir, args.stages_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
