"""Base class for streaming jobs with a file source, a checkpoint and an idempotent sink."""

from abc import ABC, abstractmethod
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakesift.session import overridden
from lakesift.sources.tables import SCHEMAS


class StreamJob(ABC):
    """Streams a standard table's Parquet files from a directory and maintains results under ``output``.

    Spark logs each micro-batch in the checkpoint before running it and retries it with the same batch ID
    after a crash. ``store`` writes idempotently by batch ID, which gives exactly-once semantics.
    ``companions`` are additional jobs that run concurrently on the same input directory.
    """

    table: str
    output_mode = "append"
    settings: dict[str, str] = {}

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output
        self.companions: list[StreamJob] = []

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the transformations that Spark runs incrementally, with any state kept in the checkpoint."""
        return df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored results with one micro-batch of ``transform`` output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the stored result as of the last completed batch."""

    def start(
        self,
        input_dir: str,
        files_per_batch: int | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the query. It stops after the available files unless a trigger ``interval`` is set."""
        reader = self.spark.readStream.schema(SCHEMAS[self.table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = (
            self.transform(reader.parquet(input_dir))
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.store)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with overridden(self.spark, self._state_partitions() | self.settings):
            return writer.option(
                "checkpointLocation", f"{self.output}/checkpoint"
            ).start()

    def run(
        self,
        input_dir: str,
        files_per_batch: int | None = None,
        interval: str | None = None,
    ) -> None:
        """Run this job and its ``companions`` until all of them terminate or one fails."""
        with ExitStack() as stack:
            active_queries = []
            for job in (self, *self.companions):
                active_queries.append(job.start(input_dir, files_per_batch, interval))
                stack.callback(active_queries[-1].stop)
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                ]

    def catch_up(self, input_dir: str, files_per_batch: int | None = None) -> None:
        """Process the files that have landed since the last run, then stop."""
        self.run(input_dir, files_per_batch)

    def _state_partitions(self) -> dict[str, str]:
        """In local mode, default to one partition per core instead of 200, as state cannot be coalesced at runtime."""
        sc = self.spark.sparkContext
        conf_key = "spark.sql.shuffle.partitions"
        needs_override = (
            sc.master.startswith("local")
            and self.spark.conf.get(conf_key, None) is None
        )
        return {conf_key: str(sc.defaultParallelism)} if needs_override else {}
