"""Rank complaint types by location. Ties are always broken by name, in ascending order."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    struct,
    when,
)

from lakesift.functions.numbers import share_at_least, share_sort_key
from lakesift.functions.text import null_to_empty
from lakesift.operators.complaints.counts import (
    BOROUGHS,
    REPORT_YEARS,
    ZIP_CODES,
    count_types,
    yearly_counts,
)
from lakesift.operators.ranking import pivot_ranks, top_k
from lakesift.workspace import materialize


def top_types(counts: DataFrame, place_col: str, k: int) -> DataFrame:
    """Return the ``k`` most frequent types per year and location, ranked in ``rank_no``."""
    ranked = top_k(counts, ["report_year", place_col], [desc("n"), "complaint_type"], k)
    return ranked.select("report_year", place_col, "rank_no", "complaint_type", "n")


def top_types_with_totals(counts: DataFrame, place_col: str, k: int) -> DataFrame:
    """Return ``top_types`` with ``n_<place_col>_rows``, the location's total row count for that year."""
    totals = counts.groupBy("report_year", place_col).agg(
        F.sum("n").alias(f"n_{place_col}_rows")
    )
    return top_types(counts, place_col, k).join(totals, ["report_year", place_col])


def place_report(
    dated: DataFrame,
    years: Sequence[int],
    place_col: str,
    places: Sequence[str],
    k: int,
    with_counts: bool = False,
) -> DataFrame:
    """Return one row per year and location, including those without complaints, with ranks pivoted into columns."""
    group_keys = ["report_year", place_col]
    value_columns = (
        {"type": "complaint_type", "n": "n"}
        if with_counts
        else {"type": "complaint_type"}
    )
    pivoted = pivot_ranks(
        top_types(yearly_counts(dated, place_col, places), place_col, k),
        group_keys,
        value_columns,
        k,
    )
    all_years = dated.sparkSession.tvf.explode(lit(list(years))).toDF("report_year")
    grid = all_years.withColumn(place_col, explode(lit(list(places))))
    # Safe to broadcast: the pivoted table has no more rows than the grid, whose size is set by the arguments.
    return grid.join(broadcast(pivoted), group_keys, "left")


def borough_report(
    dated: DataFrame, years: Sequence[int], k: int = 5, places: Sequence[str] = BOROUGHS
) -> DataFrame:
    """Return the top complaint types per borough and year."""
    return place_report(dated, years, "borough", places, k)


def zip_report(
    dated: DataFrame,
    years: Sequence[int],
    k: int = 3,
    places: Sequence[str] = ZIP_CODES,
) -> DataFrame:
    """Return the top complaint types and their counts per ZIP code (as ``neighbor``) and year."""
    report = place_report(dated, years, "incident_zip", places, k, with_counts=True)
    return report.withColumnRenamed("incident_zip", "neighbor")


def top_zip_pairs(dated: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most frequent (raw ZIP code, complaint type) pairs per year."""
    counts = count_types(
        dated, "report_year", null_to_empty("incident_zip").alias("incident_zip")
    )
    ranked = top_k(
        counts, ["report_year"], [desc("n"), "incident_zip", "complaint_type"], k
    )
    return ranked.select(
        "report_year", "rank_no", "incident_zip", "complaint_type", "n"
    )


def common_top_types(
    dated: DataFrame, boroughs: Sequence[str] = BOROUGHS, k: int = 3
) -> DataFrame:
    """Count the boroughs where each type is in the year's top ``k``, and flag types that rank there in all of them."""
    ranked = top_types(yearly_counts(dated, "borough", boroughs), "borough", k)
    borough_counts = ranked.groupBy("report_year", "complaint_type").agg(
        count("*").cast("int").alias("n_boroughs")
    )
    return borough_counts.withColumn("in_all", col("n_boroughs") == len(boroughs))


def rank_changes(
    dated: DataFrame,
    years: range = REPORT_YEARS,
    boroughs: Sequence[str] = BOROUGHS,
    k: int = 5,
) -> DataFrame:
    """Report which types entered, left, or moved up or down in each borough's top ``k`` year over year."""
    ranked = top_types(yearly_counts(dated, "borough", boroughs), "borough", k)
    years_ago = col("years_ago")
    rank = col("rank_no")
    previous_rank = col("previous_rank")
    exploded = ranked.withColumn("years_ago", explode(lit([0, 1])))
    year = (col("report_year") + years_ago).alias("report_year")
    rank_pairs = exploded.groupBy(year, "borough", "complaint_type").agg(
        F.max(when(years_ago == 0, rank)).alias("rank_no"),
        F.max(when(years_ago == 1, rank)).alias("previous_rank"),
    )
    movement = (
        when(previous_rank.isNull(), "entered")
        .when(rank.isNull(), "left")
        .when(rank < previous_rank, "up")
        .when(rank > previous_rank, "down")
        .otherwise("same")
    )
    return rank_pairs.where(col("report_year").isin(*years[1:])).withColumn(
        "movement", movement
    )


def distinctive_types(
    requests: DataFrame,
    boroughs: Sequence[str] = BOROUGHS,
    k: int = 5,
    min_share: Fraction = Fraction(1, 200),
) -> DataFrame:
    """Return each borough's ``k`` most over-represented types, among those with at least ``min_share`` of its rows.

    ``lift`` is the type's share in the borough divided by its share across all boroughs.
    """
    counts = materialize(
        count_types(requests.where(col("borough").isin(*boroughs)), "borough")
    )
    # One row per borough, so the totals are small enough to collect into a list and broadcast.
    borough_totals = counts.groupBy("borough").agg(F.sum("n").alias("n_borough"))
    city_totals = borough_totals.agg(
        F.sum("n_borough").alias("n_city"), collect_list(struct("*")).alias("boroughs")
    )
    totals = city_totals.select("n_city", inline("boroughs"))

    n = col("n")
    n_type = col("n_type")
    n_borough = col("n_borough")
    with_type_totals = counts.withColumn(
        "n_type", F.sum("n").over(Window.partitionBy("complaint_type"))
    )
    frequent_types = with_type_totals.join(broadcast(totals), "borough").where(
        share_at_least(n, min_share, n_borough)
    )
    ranked = top_k(
        frequent_types,
        ["borough"],
        [share_sort_key(n, n_type).desc(), "complaint_type"],
        k,
    )
    lift = (n / n_borough) / (n_type / col("n_city"))
    return ranked.select(
        "borough", "rank_no", "complaint_type", "n", lift.alias("lift")
    )
