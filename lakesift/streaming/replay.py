"""Backfill a streaming job from a stored table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from lakesift.streaming.job import StreamJob


def replay(job: StreamJob, history_df: DataFrame, n_deliveries: int = 3) -> DataFrame:
    """Write ``history_df`` to the job's ``inbox`` in ``n_deliveries`` hash buckets and return the final result.

    After each bucket the job processes the available files and stops, as it would under a scheduler, so
    each subsequent run resumes from the checkpoint. A live feed can then continue in the same directory.
    """
    input_dir = f"{job.output}/inbox"
    bucket = pmod(xxhash64(*history_df.columns), lit(n_deliveries))
    for bucket_id in range(n_deliveries):
        history_df.where(bucket == bucket_id).write.mode(
            "append" if bucket_id else "errorifexists"
        ).parquet(input_dir)
        job.catch_up(input_dir)
    return job.result()
