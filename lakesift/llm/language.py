"""Compression-based language identification: pick the language whose zstandard dictionary compresses a text best."""

import math
from collections.abc import Callable, Mapping
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    substring,
    xxhash64,
)

from lakesift.llm.batches import map_texts
from lakesift.llm.compression import WindowCompressor
from lakesift.llm.documents import doc_id, sanitized_text
from lakesift.llm.training import sample_per_label
from lakesift.llm.words import split_words

UNDETERMINED = "und"
MIN_MARGIN = 0.02
_EXCERPT_CHARS = 256
# Compress each window independently, or a long text would match against itself instead of the dictionary.
_WINDOW_BYTES = 768
_MIN_MATCH = 4
# Softmax temperature: exceeding the best compressed size by this fraction plus this many bytes is e times less likely.
_DOUBT_SHARE, _DOUBT_BYTES = 0.03, 2
_PREDICTION_TYPE = pa.struct(
    [
        ("lang_pred", pa.string()),
        ("score", pa.float64()),
        ("margin", pa.float64()),
        ("rejected", pa.bool_()),
    ]
)


def train_language_dictionaries(
    docs: DataFrame,
    dictionary_bytes: int = 64 * 1024,
    docs_per_language: int = 500,
    max_languages: int = 256,
) -> dict[str, bytes]:
    """Build a raw-content dictionary for each value of ``lang``, ordered by descending document count.

    Each dictionary holds up to ``dictionary_bytes`` of distinct excerpts, taken round-robin from pseudorandom offsets
    in at most ``docs_per_language`` sampled documents. Rows with a null ``lang`` or no letters contribute nothing.
    Raises ``ValueError`` for more than ``max_languages`` values, because every text is compressed once per language.
    """
    labelled = docs.select(
        doc_id(), sanitized_text(), col("lang").cast("string").alias("label")
    ).dropna(subset="label")
    counts = dict(
        labelled.groupBy("label")
        .count()
        .orderBy(desc("count"), "label")
        .take(max_languages + 1)
    )
    if len(counts) > max_languages:
        raise ValueError(f"The column lang has more than {max_languages} values.")
    sample = sample_per_label(
        labelled,
        xxhash64("doc_id", "text"),
        counts,
        dict.fromkeys(counts, docs_per_language),
    )

    max_excerpts = 2 * math.ceil(dictionary_bytes / _EXCERPT_CHARS)
    n_parts = greatest(ceil(length("text") / _EXCERPT_CHARS), lit(1))
    with_offsets = sample.withColumn("n_parts", n_parts).withColumn(
        "first", pmod(xxhash64("text"), "n_parts")
    )
    exploded = with_offsets.withColumn(
        "turn", explode(sequence(lit(1), least("n_parts", lit(max_excerpts))))
    )
    start = (col("first") + col("turn")) % col("n_parts") * _EXCERPT_CHARS + 1
    excerpts = (
        exploded.groupBy(
            "label",
            substring("text", start.cast("int"), _EXCERPT_CHARS).alias("excerpt"),
        )
        .agg(F.min("turn").alias("turn"))
        .withColumn(
            "rank",
            row_number().over(
                Window.partitionBy("label").orderBy("turn", xxhash64("excerpt"))
            ),
        )
        .where(col("rank") <= max_excerpts)
        .toArrow()
        .sort_by("rank")
    )
    words_by_label = {label: [] for label in counts}
    for label, excerpt in zip(
        excerpts["label"].to_pylist(), split_words(excerpts["excerpt"].combine_chunks())
    ):
        words_by_label[label] += excerpt
    return {
        label: b" ".join([b"", *words, b""])[:dictionary_bytes]
        for label, words in words_by_label.items()
        if words
    }


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``margin`` and ``rejected`` to each row, based only on its full text.

    ``margin`` is the fraction of bytes that the best language saves over the second best. A text is ``rejected``
    if that is below ``min_margin``, which is typical of mixed-language, unknown-language and very short texts.
    ``score`` is a confidence from 0 to 1. Ties are broken by the order of ``dictionaries``.

    Null texts and texts without letters are labelled ``und``, score 0 and are rejected. If ``dictionaries`` is empty,
    all other texts are also ``und`` but are not rejected. Rows are processed independently, so ids may be null or
    duplicated, and empty input returns empty output. Existing columns with the four output names are overwritten.
    """
    prediction = _predict_language(dictionaries, min_margin)
    return docs.withColumns({name: prediction[name] for name in _PREDICTION_TYPE.names})


def drop_unidentified(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Filter out the rows that ``identify_languages`` rejects, leaving the remaining rows unchanged."""
    return docs.where(~_predict_language(dictionaries, min_margin)["rejected"])


def _predict_language(dictionaries: Mapping[str, bytes], min_margin: float) -> Column:
    return map_texts(
        sanitized_text(),
        partial(_make_language_predictor, dict(dictionaries), min_margin),
        _PREDICTION_TYPE,
    )


def _make_language_predictor(
    dictionaries: dict[str, bytes], min_margin: float
) -> Callable[[pa.Array], list[tuple]]:
    languages = list(dictionaries)
    compressors = [
        WindowCompressor(dictionary, _MIN_MATCH) for dictionary in dictionaries.values()
    ]

    def predict_text(words: list[bytes], has_letter: bool) -> tuple:
        if not has_letter or not languages:
            return UNDETERMINED, 0.0, 0.0, not has_letter
        text = b" ".join([b"", *words, b""])
        windows = [
            text[offset : offset + _WINDOW_BYTES]
            for offset in range(0, len(text), _WINDOW_BYTES)
        ]
        sizes = [max(1, sum(compressor.of(windows))) for compressor in compressors]
        best, second_best, *_ = *sorted(sizes), math.inf
        score = 1 / sum(
            math.exp((best - size) / (_DOUBT_SHARE * best + _DOUBT_BYTES))
            for size in sizes
        )
        margin = 1 - best / second_best
        return languages[sizes.index(best)], score, margin, margin < min_margin

    def predict_batch(texts: pa.Array) -> list[tuple]:
        return list(
            map(
                predict_text,
                split_words(texts),
                pc.match_substring_regex(texts, r"\pL").to_pylist(),
            )
        )

    return predict_batch
