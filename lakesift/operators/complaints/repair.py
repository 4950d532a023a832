"""Impute the borough for complaints that the borough reports would otherwise drop."""

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    regexp_extract,
    translate,
    when,
)

from lakesift.functions.numbers import max_by_weight
from lakesift.functions.text import null_to_empty, strip
from lakesift.operators.complaints.counts import BOROUGHS


def fill_boroughs(requests: DataFrame, boroughs: Sequence[str] = BOROUGHS) -> DataFrame:
    """Return the rows without a valid borough, with an imputed ``filled_borough`` and the method in ``filled_by``.

    ``spelling``: the name matches after trimming and ASCII uppercasing. ``zip``: the most frequent
    borough for the first five digits of the row's ZIP code. ``none``: neither method found a match.
    """
    zip_code = regexp_extract(
        strip(null_to_empty("incident_zip")), r"\A(?!00000)(\d{5})", 1
    ).alias("code")
    is_valid = coalesce(col("borough").isin(*boroughs), lit(False))
    raw_zip_counts = (
        requests.where(is_valid)
        .groupBy("incident_zip", "borough")
        .agg(count("*").alias("n"))
    )
    zip_counts = raw_zip_counts.groupBy(zip_code, "borough").agg(F.sum("n").alias("n"))
    most_frequent_borough = when(col("code") != "", max_by_weight("borough", "n"))
    # Five-digit ZIP codes limit the broadcast lookup table to 100,000 rows.
    borough_lookup = zip_counts.groupBy("code").agg(
        most_frequent_borough.alias("by_zip")
    )

    normalized_borough = translate(
        strip("borough"), string.ascii_lowercase, string.ascii_uppercase
    )
    by_spelling = when(normalized_borough.isin(*boroughs), normalized_borough).alias(
        "by_spelling"
    )
    invalid_requests = requests.where(~is_valid).select("*", zip_code, by_spelling)
    filled_by = when(col("by_spelling").isNotNull(), "spelling").when(
        col("by_zip").isNotNull(), "zip"
    )
    return invalid_requests.join(broadcast(borough_lookup), "code", "left").select(
        "request_key",
        "borough",
        coalesce("by_spelling", "by_zip").alias("filled_borough"),
        filled_by.otherwise("none").alias("filled_by"),
    )
