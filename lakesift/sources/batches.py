"""Crash-safe Parquet tables written in incremental batches.

Each batch has a numbered folder that is visible only once its write commits. Rewriting a batch number
overwrites that batch, so replays after a crash are idempotent. Assumes a single writer at a time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank

from lakesift.sources.files import list_committed_folders, writer_with_success_marker

BATCHES_PER_SNAPSHOT = 16


class AppendTable:
    """A table to which each batch appends rows."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder
        self._no_rows = spark.createDataFrame([], f"{schema}, batch_no bigint").limit(0)

    def next_batch(self) -> int:
        """Return the batch number following the last committed batch."""
        return max(self._finished("batch"), default=-1) + 1

    def write(self, df: DataFrame, batch_no: int) -> None:
        """Write ``df`` as batch ``batch_no``."""
        self._store(df, "batch", batch_no)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before the given batch number."""
        return self._scan(list(self._finished("batch", before).values())).drop(
            "batch_no"
        )

    def read_batch(self, batch_no: int) -> DataFrame:
        """Read the rows of a single committed batch."""
        return self._scan([self._finished("batch")[batch_no]]).drop("batch_no")

    def _store(self, df: DataFrame, kind: str, batch_no: int) -> None:
        batch_df = df.withColumn("batch_no", lit(batch_no)).to(self._no_rows.schema)
        writer_with_success_marker(batch_df).mode("overwrite").parquet(
            f"{self.folder}/{kind}-{batch_no:08d}"
        )

    def _finished(self, kind: str, before: int | None = None) -> dict[int, str]:
        paths = list_committed_folders(self.spark, f"{self.folder}/{kind}-*")
        paths_by_batch = {int(path.rpartition("-")[2]): path for path in paths}
        return {
            batch_no: path
            for batch_no, path in paths_by_batch.items()
            if before is None or batch_no < before
        }

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        return (
            self.spark.read.schema(self._no_rows.schema).parquet(*paths)
            if paths
            else self._no_rows
        )


class UpsertTable(AppendTable):
    """A table in which each batch replaces all rows for the keys it contains.

    The current version of a key is the one with the highest ``newest_by`` values, with ties going to
    the latest batch. Write cost is proportional to batch size. The current rows are periodically
    compacted into a snapshot, after which older folders are no longer read and may be archived.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        newest_by: Sequence[str] = (),
    ):
        super().__init__(spark, folder, schema)
        self._newest_first = Window.partitionBy(*key).orderBy(
            *map(desc, [*newest_by, "batch_no"])
        )

    def write(self, df: DataFrame, batch_no: int) -> None:
        """Upsert ``df`` into the table as batch ``batch_no``."""
        super().write(df, batch_no)
        if (
            batch_no - max(self._finished("snapshot", batch_no), default=0)
            >= BATCHES_PER_SNAPSHOT
        ):
            self._store(
                self._current(batch_no + 1, snapshot_before=batch_no),
                "snapshot",
                batch_no,
            )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest rows for each key, optionally as they were before the given batch number."""
        return self._current(before, snapshot_before=before)

    def _current(self, before: int | None, snapshot_before: int | None) -> DataFrame:
        snapshots = self._finished("snapshot", snapshot_before)
        snapshot_no = max(snapshots, default=-1)
        paths = [
            path
            for batch_no, path in self._finished("batch", before).items()
            if batch_no > snapshot_no
        ]
        versions = self._scan([snapshots[snapshot_no], *paths] if snapshots else paths)
        ranked = versions.withColumn("edition", rank().over(self._newest_first))
        return ranked.where(col("edition") == 1).drop("edition", "batch_no")
