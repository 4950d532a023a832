"""Materialize intermediate results in the cluster's shared directory so they survive executor loss."""

import math
import tempfile
import uuid
from collections.abc import Mapping
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from lakesift.session import overridden

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Number of narrow rows that one task can group or sort without spilling.
ROWS_PER_TASK = 1_000_000
PARQUET_WRITE_OPTIONS = {"compression": "zstd"}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="lakesift-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage with a reliable checkpoint."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    materialized_df = materialize(df.observe(observation, *metric_exprs))
    return materialized_df, observation.get


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows in the same pass."""
    materialized_df, metrics = materialize_with_metrics(df, n_rows=count("*"))
    return materialized_df, metrics["n_rows"]


def materialize_as_table(
    df: DataFrame, options: Mapping[str, str] | None = None, path: str | None = None
) -> DataFrame:
    """Materialize ``df`` as a Parquet table in the shared directory and clean up upstream shuffle files.

    Unlike a checkpoint, a table supports column pruning and resets statistics to its actual size.
    A checkpoint keeps the optimizer's size estimate, which iterative joins multiply until big-integer
    arithmetic stalls planning. ``options`` go to the Parquet writer; a custom ``path`` must not exist yet.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "table")
    with overridden(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.options(**(options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def compute_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that uses every core and targets at most ``ROWS_PER_TASK`` rows per task."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_TASK))


def scale_partitions(spark: SparkSession, n_rows: int) -> AbstractContextManager:
    """Return a context manager that scales scan and shuffle partition counts with ``n_rows`` to limit task size."""
    n_partitions = compute_num_partitions(spark, n_rows)
    conf = {
        "spark.sql.files.minPartitionNum": str(n_partitions),
        "spark.sql.shuffle.partitions": str(
            max(n_partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    }
    return overridden(spark, conf)


def repartition_if_needed(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
    """Repartition a scan or checkpoint to one partition per core if it has too few partitions.

    Useful before steps that fan out rows. Streaming inputs and inputs with enough partitions are unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() * 2 > parallelism:
        return df
    return df.repartition(parallelism, *partition_cols)
