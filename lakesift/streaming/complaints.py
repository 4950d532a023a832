"""Streaming jobs that maintain tables derived from the complaint feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    desc,
    explode,
    lit,
    to_date,
    when,
    year,
)

from lakesift.functions.dates import parse_leading_date
from lakesift.functions.text import null_to_empty
from lakesift.operators.complaints.counts import BOROUGHS, report_year, yearly_counts
from lakesift.operators.complaints.rankings import top_types
from lakesift.operators.ranking import top_k
from lakesift.sources.batches import AppendTable, UpsertTable
from lakesift.sources.tables import SCHEMAS
from lakesift.streaming.job import StreamJob

EARLIEST_YEAR = 1900
LATE_THRESHOLD_DAYS = 7


class BoroughTopComplaints(StreamJob):
    """Maintains the top ``k`` complaint types per borough and year in ``ranking``.

    The state store holds one count per year, borough and type, regardless of complaint volume.
    """

    table = "service_requests"
    output_mode = "complete"

    def __init__(self, spark: SparkSession, output: str, k: int = 5):
        super().__init__(spark, output)
        self.k = k
        schema = "report_year int, borough string, rank_no int, complaint_type string, n bigint"
        self.ranking = UpsertTable(
            spark, f"{output}/ranking", schema, ["report_year", "borough"]
        )

    def transform(self, df: DataFrame) -> DataFrame:
        dated_df = df.withColumn("report_year", report_year()).where(
            col("report_year").isNotNull()
        )
        return yearly_counts(dated_df, "borough", BOROUGHS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.ranking.write(top_types(batch_df, "borough", self.k), batch_id)

    def result(self) -> DataFrame:
        return self.ranking.read()


def _created_day() -> Column:
    day = parse_leading_date(col("created_date"))
    return when(year(day) >= EARLIEST_YEAR, day)


class UndatedRequests(StreamJob):
    """Stateless job that appends every row without a valid creation date, including duplicates."""

    table = "service_requests"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.rows = AppendTable(spark, output, SCHEMAS[self.table])

    def transform(self, df: DataFrame) -> DataFrame:
        return df.where(_created_day().isNull())

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.rows.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.rows.read()


class DailyCounts(StreamJob):
    """Maintains distinct and late complaint counts per creation date and borough in ``daily_counts``.

    A complaint is late if none of its records arrived within a week. Both metrics are derived from counts
    of distinct markers, which are monotonic regardless of arrival order. Duplicates can arrive arbitrarily
    late, so the deduplication state is never evicted and is kept on disk in RocksDB.

    Rows without a valid date never enter that state; a separate stream writes them to ``quarantine``.
    """

    table = "service_requests"
    output_mode = "update"
    settings = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = "created_day date, borough string, n_requests bigint, n_late bigint"
        self.counts = UpsertTable(
            spark, f"{output}/daily_counts", schema, ["created_day", "borough"]
        )
        self.quarantine = UndatedRequests(spark, f"{output}/quarantine")
        self.companions = [self.quarantine]

    def transform(self, df: DataFrame) -> DataFrame:
        day, marker = col("created_day"), col("mark")
        is_on_time = datediff(to_date("received_at"), day) <= LATE_THRESHOLD_DAYS
        markers_df = (
            df.withColumn("created_day", _created_day())
            .where(day.isNotNull())
            .select(
                day,
                null_to_empty("borough").alias("borough"),
                "request_key",
                explode(
                    when(is_on_time, lit(["seen", "in_time"])).otherwise(lit(["seen"]))
                ).alias("mark"),
            )
        )
        n_requests = count_if(marker == "seen")
        return (
            markers_df.dropDuplicates()
            .groupBy(day, "borough")
            .agg(
                n_requests.alias("n_requests"),
                (n_requests - count_if(marker == "in_time")).alias("n_late"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class LatestRequests(StreamJob):
    """Upserts the latest version of each complaint into ``requests``. Older versions never overwrite newer ones."""

    table = "service_requests"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = (
            "request_key bigint, received_at timestamp_ntz, created_date string, closed_date string, "
            "complaint_type string, incident_zip string, borough string"
        )
        self.requests = UpsertTable(
            spark,
            f"{output}/requests",
            schema,
            ["request_key"],
            newest_by=["received_at"],
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.requests.write(
            top_k(batch_df, ["request_key"], [desc("received_at")], 1), batch_id
        )

    def result(self) -> DataFrame:
        return self.requests.read()
