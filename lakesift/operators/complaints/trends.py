"""Year-over-year and monthly trends in the distribution of complaint types."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    signum,
    struct,
    trunc,
    try_element_at,
)

from lakesift.functions.dates import parse_leading_date, month_index
from lakesift.functions.numbers import (
    cross_difference,
    max_by_weight,
    null_to_zero,
    sum_if,
)
from lakesift.operators.complaints.counts import (
    BOROUGHS,
    REPORT_YEARS,
    ZIP_CODES,
    count_types,
    yearly_counts,
)
from lakesift.operators.filters import filter_without_pushdown
from lakesift.workspace import materialize


def _year_on_year(
    dated_df: DataFrame, years: Sequence[int], zip_codes: Sequence[str]
) -> DataFrame:
    """Return the count ``n`` and ZIP code ``total`` per ZIP code, complaint type and year, with prior-year values.

    A total is null for a year in which the ZIP code has no rows.
    """
    counts = materialize(yearly_counts(dated_df, "incident_zip", zip_codes))
    counts_by_year = map_from_entries(collect_list(struct("report_year", "n")))
    type_counts = counts.groupBy("incident_zip", "complaint_type").agg(
        counts_by_year.alias("counts")
    )
    zip_year_counts = counts.groupBy("incident_zip", "report_year").agg(
        F.sum("n").alias("n")
    )
    # Safe to broadcast: the arguments bound the size to one row per ZIP code and one map entry per year.
    totals = broadcast(
        zip_year_counts.groupBy("incident_zip").agg(counts_by_year.alias("totals"))
    )

    year = col("report_year")
    return (
        type_counts.join(totals, "incident_zip")
        .withColumn("report_year", explode(lit(list(years))))
        .select(
            "incident_zip",
            "complaint_type",
            year,
            null_to_zero(try_element_at("counts", year)).alias("n"),
            try_element_at("totals", year).alias("total"),
            null_to_zero(try_element_at("counts", year - 1)).alias("previous_n"),
            try_element_at("totals", year - 1).alias("previous_total"),
        )
    )


def _share_change() -> Column:
    return cross_difference(
        col("n"), col("total"), col("previous_n"), col("previous_total")
    )


def share_trend(
    dated_df: DataFrame,
    years: Sequence[int] = REPORT_YEARS,
    zip_codes: Sequence[str] = ZIP_CODES,
) -> DataFrame:
    """Return each complaint type's share per ZIP code and year, and its direction: up (1), flat (0) or down (-1)."""
    return _year_on_year(dated_df, years, zip_codes).select(
        "incident_zip",
        "complaint_type",
        "report_year",
        "n",
        (col("n") / col("total")).alias("share"),
        (col("previous_n") / col("previous_total")).alias("previous_share"),
        signum(_share_change()).cast("int").alias("direction"),
    )


def mix_shift(
    dated_df: DataFrame,
    years: Sequence[int] = REPORT_YEARS,
    zip_codes: Sequence[str] = ZIP_CODES,
) -> DataFrame:
    """Return each ZIP code's year-over-year total variation distance (0 to 1) and the type that gained most share."""
    comparable = (
        _year_on_year(dated_df, years, zip_codes)
        .dropna()
        .where(col("n") + col("previous_n") > 0)
    )
    change = col("change")
    # Shares sum to 1 in both years, so half the sum of absolute changes equals the sum of the gains.
    changes = comparable.withColumn("change", _share_change())
    shifts = changes.groupBy(
        "incident_zip", "report_year", "total", "previous_total"
    ).agg(
        sum_if(change > 0, "change").cast("double").alias("gained"),
        max_by_weight("complaint_type", change).alias("top_riser"),
    )
    return shifts.select(
        "incident_zip",
        "report_year",
        col("total").alias("n"),
        col("previous_total").alias("previous_n"),
        (col("gained") / (col("total").cast("double") * col("previous_total"))).alias(
            "mix_shift"
        ),
        "top_riser",
    )


def with_month_in_years(
    requests: DataFrame, years: Sequence[int] = REPORT_YEARS
) -> DataFrame:
    """Add ``month_start`` and keep the rows whose ``created_date`` starts with a valid date in the given years."""
    dated_df = requests.withColumn(
        "month_start", trunc(parse_leading_date(col("created_date")), "month")
    )
    return filter_without_pushdown(dated_df, F.year("month_start").isin(*years))


def monthly_spikes(
    requests: DataFrame,
    years: range = REPORT_YEARS,
    boroughs: Sequence[str] = BOROUGHS,
    min_count: int = 5,
    factor: int = 3,
) -> DataFrame:
    """Return the months in which a complaint type's count exceeds ``factor`` times its mean over the prior 12 months."""
    counts = count_types(
        with_month_in_years(requests.where(col("borough").isin(*boroughs)), years),
        "borough",
        "month_start",
    )
    month_window = Window.partitionBy("borough", "complaint_type").orderBy(
        month_index("month_start")
    )
    with_baseline = counts.withColumn(
        "n_previous", null_to_zero(F.sum("n").over(month_window.rangeBetween(-12, -1)))
    )
    is_spike = (col("n") >= min_count) & (col("n") * 12 > col("n_previous") * factor)
    spikes = with_baseline.where((F.year("month_start") > years[0]) & is_spike)
    return spikes.select("borough", "complaint_type", "month_start", "n", "n_previous")
