"""Exact edit-distance joins, implemented as equi-joins on substrings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    count,
    explode,
    floor,
    least,
    left,
    length,
    levenshtein,
    lit,
    right,
    sequence,
    sha2,
    sqrt,
    struct,
    substr,
    unhex,
    xxhash64,
)

from lakesift.operators.filters import filter_without_pushdown
from lakesift.operators.lookup import Lookup


def nearest_terms(texts: DataFrame, terms: DataFrame, max_distance: int) -> DataFrame:
    """Match each distinct ``text`` to the nearest row of ``terms`` within ``max_distance`` and add the ``distance``.

    Ties are broken by the smallest ``term``; unmatched texts are dropped. Each term is split into
    ``max_distance + 1`` segments. In any match, at least one segment is unchanged and shifted by a bounded
    offset, so each text needs a fixed number of probes regardless of its length (Li, Deng, Wang and Feng,
    "Pass-Join", 2011).
    """
    n_segments = max_distance + 1

    def extract_segment(text_col: str, shift: Column) -> Column:
        start, end = (
            floor((col("segment_no") + i) * col("term_length") / n_segments)
            for i in (0, 1)
        )
        return substr(
            text_col, (start + shift + 1).cast("int"), (end - start).cast("int")
        )

    segments = (
        terms.withColumn("term_length", length("term"))
        .withColumn("segment_no", explode(sequence(lit(0), lit(max_distance))))
        .withColumn("segment", extract_segment("term", lit(0)))
    )
    probes = (
        texts.withColumn("probe", explode(lit(_probes(max_distance))))
        .withColumns(
            {
                "term_length": length("text") - col("probe")[0],
                "segment_no": col("probe")[1],
            }
        )
        .withColumn("segment", extract_segment("text", col("probe")[2]))
        .drop("probe")
    )
    candidates = Lookup(segments).onto(probes, ["term_length", "segment_no", "segment"])
    with_distance = candidates.withColumn(
        "distance", levenshtein("text", "term", max_distance)
    )
    nearest = F.min(struct("distance", "term", *terms.drop("term").columns)).alias(
        "nearest"
    )
    matches = filter_without_pushdown(with_distance, col("distance") >= 0)
    return (
        matches.groupBy(*texts.columns).agg(nearest).select(*texts.columns, "nearest.*")
    )


def _probes(max_distance: int) -> list[list[int]]:
    """List the feasible combinations of length difference (text minus term), unchanged segment and shift."""
    return [
        [length_diff, segment_no, shift]
        for length_diff in range(-max_distance, max_distance + 1)
        for segment_no in range(max_distance + 1)
        for shift in range(-segment_no, segment_no + 1)
        if abs(length_diff - shift) <= max_distance - segment_no
    ]


def single_edit_edges(texts: DataFrame, scope_col: str) -> DataFrame:
    """Return edges ``(a, b)`` between the ``id`` values of distinct texts in the same scope at edit distance 1.

    Texts that are identical except for one gap of zero or one characters are all one edit apart.
    Each is linked to the smallest id in its group, which yields the same components as linking all pairs.
    Group size is bounded by the alphabet size. To find gaps cheaply, each text is first split into about
    sqrt(length) blocks, and a block is searched only if another text has the same prefix and suffix around it.
    """
    full_length = col("full_length")
    start = col("start")
    block_width = ceil(sqrt(full_length)).cast("int")
    blocks = (
        texts.select(scope_col, "id", "text", length("text").alias("length"))
        .withColumn("missing", explode(lit([0, 1])))
        .withColumn("full_length", col("length") + col("missing"))
        .where(full_length > 0)
        .withColumn("start", explode(sequence(lit(0), full_length - 1, block_width)))
        .withColumn("width", least(block_width, full_length - start))
        .withColumn(
            "around",
            concat(
                left("text", start), right("text", full_length - start - col("width"))
            ),
        )
        .withColumn("block", substr("text", start + 1, col("width") - col("missing")))
        .withColumn("place", xxhash64(scope_col, "full_length", "start", "around"))
        .drop("text", "length")
    )
    bucket_stats = blocks.groupBy("place").agg(
        count("*").alias("n"), F.min("missing").alias("missing")
    )
    candidate_buckets = bucket_stats.where(
        (col("n") > 1) & (col("missing") == 0)
    ).select("place")

    gap = col("gap")
    gaps = (
        Lookup(candidate_buckets)
        .onto(blocks, "place")
        .withColumn("around", unhex(sha2("around", 256)))
        .withColumn("gap", explode(sequence(lit(0), col("width") - 1)))
        .withColumn(
            "rest", concat(left("block", gap), right("block", col("width") - 1 - gap))
        )
    )
    gap_window = Window.partitionBy(
        "around", scope_col, "full_length", "start", "gap", "rest"
    )
    edges = gaps.select(F.min("id").over(gap_window).alias("a"), col("id").alias("b"))
    return edges.where(col("a") != col("b"))
