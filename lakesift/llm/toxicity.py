"""Score toxicity by comparing how well a toxic and a non-toxic dictionary compress windows of a text.

Most of a toxic document is non-toxic prose, so dictionaries built from raw excerpts would differ mainly by noise.
Both therefore start with the most frequent non-toxic words. The toxic dictionary adds the words that distinguish
toxic documents, and the non-toxic one adds as many extra non-toxic words. Toxic phrases made of non-toxic
words are stored intact in the toxic dictionary and as separate words in the non-toxic one.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    desc,
    explode,
    left,
    lit,
    log,
    row_number,
    split,
    when,
    xxhash64,
)

from lakesift.llm.batches import map_texts
from lakesift.llm.compression import WindowCompressor
from lakesift.llm.documents import doc_id, sanitized_text
from lakesift.llm.training import (
    LogisticModel,
    binary_labels,
    sample_labelled,
    sampling_bias,
)
from lakesift.llm.words import split_words
from lakesift.workspace import materialize_as_table, repartition_if_needed

WINDOW_WORDS = 8
# Peak features use the maximum hit count over this many consecutive windows.
PEAK_WINDOWS = 32
# A window is a hit if the toxic dictionary saves at least this many bytes; calibration weights each threshold.
SAVINGS_THRESHOLDS = (1, 2, 3, 4, 5)
_MIN_MATCH = 5
_COMMON_WORDS = 4000
_TOXIC_WORDS = 2000
_MAX_WORD_BYTES = 256
_STEM_CHARS = (4, 5, 6, 7, 8, 10)
_MIN_STEM_LIFT = 5
_MIN_WORD_LIFT = 2
_MIN_LOG_LIKELIHOOD = 7
# Phrases far outnumber stems, so they need a stricter threshold to limit false positives.
_MIN_PHRASE_LOG_LIKELIHOOD = 2 * _MIN_LOG_LIKELIHOOD
_VOTES_PER_DOCUMENT = 3
_CALIBRATION_FOLDS = 3
# Smoothing added to the window count, so one chance match in a very short text does not inflate its hit rate.
_PRIOR_WINDOWS = 12
# Feature layout: whole-text rates, the same number of peak rates, then one length feature.
_N_RATES = 4 * len(SAVINGS_THRESHOLDS)
_N_FEATURES = 2 * _N_RATES + 1
_UNTRAINED_LOGIT = -5.0
_SPACE = ord(" ")


@dataclass(frozen=True)
class ToxicityModel:
    """Toxic and non-toxic dictionaries, with the calibration models that map compression savings to a probability."""

    toxic: bytes = field(repr=False)
    ordinary: bytes = field(repr=False)
    calibration: LogisticModel
    peak_calibration: LogisticModel

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the higher of two probabilities per text: from all features, and from peak and length features only.

        If the training texts are toxic throughout, the full model alone lets a long clean text dilute a toxic passage.
        """
        peak_probability = self.peak_calibration.probability(features[..., _N_RATES:])
        return np.maximum(self.calibration.probability(features), peak_probability)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    docs_per_class: int = 5000,
) -> ToxicityModel:
    """Train on the full text of a sample of at most ``docs_per_class`` documents per class.

    The thresholds are calibrated on a held-out third of the sample, using dictionaries built from the other two
    thirds, and corrected for the true class prior. The final dictionaries are built from the full sample.
    Duplicates count once and null labels are ignored. If either class is missing, every text scores near 0.
    """
    texts = docs.select(doc_id(), sanitized_text())
    raw_sample, class_counts = sample_labelled(
        texts, binary_labels(labels, label_column), docs_per_class
    )
    if len(class_counts) < 2:
        untrained_models = [
            LogisticModel(np.zeros(n), _UNTRAINED_LOGIT)
            for n in (_N_FEATURES, _N_FEATURES - _N_RATES)
        ]
        return ToxicityModel(b"", b"", *untrained_models)
    deduplicated = raw_sample.groupBy("text", "label").agg(
        F.min("doc_id").alias("doc_id")
    )
    is_holdout = xxhash64("text") % _CALIBRATION_FOLDS == 0
    sample = repartition_if_needed(
        materialize_as_table(deduplicated.withColumn("calibrates", is_holdout))
    )
    vocabulary = map_texts(col("text"), lambda: _distinct_words, pa.list_(pa.string()))
    words = materialize_as_table(
        sample.withColumn("word", explode(vocabulary)).drop("text")
    )

    train_dictionaries = _build_dictionaries(
        sample.where(~col("calibrates")), words.where(~col("calibrates"))
    )
    features_col = map_texts(
        col("text"),
        partial(_make_feature_extractor, *train_dictionaries),
        pa.list_(pa.float64()),
    )
    holdout = (
        sample.where("calibrates")
        .select("doc_id", "label", features_col.alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        holdout["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _N_FEATURES)
    )
    holdout_labels = holdout["label"].to_numpy()
    bias = sampling_bias(class_counts, docs_per_class)
    calibrations = [
        LogisticModel.fit(inputs, holdout_labels).shifted(bias)
        for inputs in (features, features[:, _N_RATES:])
    ]
    return ToxicityModel(*_build_dictionaries(sample, words), *calibrations)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and ``predicted``: 1 if ``score >= threshold``, else 0.

    A single toxic passage anywhere in the text is enough to flag it.
    Null texts and texts without words are scored as having no hits. Each row is scored independently from its
    text, so ids may be null or duplicated and empty input gives empty output. Both columns are replaced if present.
    """

    def make_scorer() -> Callable[[pa.Array], np.ndarray]:
        extract_features = _make_feature_extractor(model.toxic, model.ordinary)
        return lambda texts: model.probability(np.array(extract_features(texts)))

    scored = docs.withColumn(
        "score", map_texts(sanitized_text(), make_scorer, pa.float64())
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _distinct_words(texts: pa.Array) -> list[list[bytes]]:
    return [
        [word for word in set(words) if len(word) <= _MAX_WORD_BYTES]
        for words in split_words(texts)
    ]


def _build_dictionaries(sample: DataFrame, words: DataFrame) -> tuple[bytes, bytes]:
    """Build the toxic and non-toxic dictionaries from labelled texts and their ``(doc_id, label, word)`` rows."""
    counts = materialize_as_table(_count_by_label(words, "word"))
    totals = counts.agg(F.sum("toxic"), F.sum("ordinary")).first()
    toxic_words = _select_toxic_words(words, counts, totals) if all(totals) else []
    excluded = set(toxic_words)
    phrases = _select_toxic_phrases(sample, excluded, totals) if all(totals) else []
    ranked_words = (
        counts.where(col("ordinary") > 0)
        .orderBy(desc("ordinary"), "word")
        .select("word")
    )
    ordinary = [
        word
        for (word,) in ranked_words.take(_COMMON_WORDS + len(toxic_words))
        if word not in excluded
    ]
    # Put phrases last, where the match search starts. Padding keeps the offsets of the common words equal.
    split_phrases = _serialize_dictionary(
        [word for phrase in phrases for word in phrase.split(" ")]
    )
    intact_phrases = _serialize_dictionary(phrases).rjust(len(split_phrases), b"\n")
    return (
        _serialize_dictionary(ordinary[:_COMMON_WORDS] + toxic_words) + intact_phrases,
        _serialize_dictionary(ordinary) + split_phrases,
    )


def _select_toxic_words(
    words: DataFrame, counts: DataFrame, totals: tuple[int, int]
) -> list[str]:
    """Select the words whose stems are most associated with toxic text. Stems pool the counts of inflected forms."""
    stems = array_distinct(
        array(*(left(concat("word", lit(" ")), lit(n)) for n in _STEM_CHARS))
    )
    word_stems = counts.withColumn("stem", explode(stems))
    stem_counts = word_stems.groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")
    )
    stem_scores = _score_log_likelihood(stem_counts, totals, _MIN_LOG_LIKELIHOOD)
    candidates = word_stems.where(_has_min_lift(_MIN_WORD_LIFT, *totals)).join(
        stem_scores, "stem"
    )
    return _select_by_vote(
        words,
        candidates.groupBy("word").agg(F.max("evidence").alias("evidence")),
        "word",
    )


def _select_toxic_phrases(
    sample: DataFrame, toxic_words: set[str], totals: tuple[int, int]
) -> list[str]:
    """Select the phrases, up to one window long, that distinguish toxic documents containing none of ``toxic_words``.

    A toxic word already explains its document's label, so that label is not evidence that its phrases are toxic.
    To reach the score threshold, a phrase must occur in a minimum number of toxic documents, and so must each of
    its bigrams. Counting bigrams first therefore prunes most candidates without losing any qualifying phrase.
    """
    toxic_word_bytes = {word.encode() for word in toxic_words}

    def has_no_toxic_words(batch: pa.Array) -> list[bool]:
        return list(map(toxic_word_bytes.isdisjoint, split_words(batch)))

    def explode_phrases(
        texts: DataFrame, extract_phrases: Callable[[list[bytes]], Iterator[bytes]]
    ) -> DataFrame:
        def join_distinct_phrases(batch: pa.Array) -> list[bytes | None]:
            return [
                b"\n".join(set(extract_phrases(words))) or None
                for words in split_words(batch)
            ]

        lines = map_texts(col("text"), lambda: join_distinct_phrases, pa.string())
        return texts.select(
            "doc_id", "label", explode(split(lines, "\n")).alias("phrase")
        )

    def iter_bigrams(words: list[bytes]) -> Iterator[bytes]:
        return (
            b" ".join(bigram)
            for bigram in pairwise(words)
            if max(map(len, bigram)) <= _MAX_WORD_BYTES
        )

    toxic = sample.where(col("label") == 1)
    unmatched_docs = materialize_as_table(
        toxic.where(map_texts(col("text"), lambda: has_no_toxic_words, pa.bool_()))
    )
    min_documents = math.floor(
        _MIN_PHRASE_LOG_LIKELIHOOD / math.log(sum(totals) / totals[0])
    )
    bigram_counts = (
        explode_phrases(unmatched_docs, iter_bigrams).groupBy("phrase").count()
    )
    frequent = bigram_counts.where(col("count") >= min_documents).toArrow()["phrase"]
    frequent_bigrams = set(frequent.cast(pa.binary()).to_pylist())
    if not frequent_bigrams:
        return []

    def iter_candidate_ngrams(words: list[bytes]) -> Iterator[bytes]:
        length = 1
        for end, bigram in enumerate(map(b" ".join, pairwise(words)), 2):
            length = min(length + 1, WINDOW_WORDS) if bigram in frequent_bigrams else 1
            for start in range(end - length, end - 1):
                yield b" ".join(words[start:end])

    phrases = materialize_as_table(
        explode_phrases(
            sample.where(col("label") == 0).unionByName(unmatched_docs),
            iter_candidate_ngrams,
        )
    )
    candidates = _score_log_likelihood(
        _count_by_label(phrases, "phrase"), totals, _MIN_PHRASE_LOG_LIKELIHOOD
    )
    return _select_by_vote(
        phrases, materialize_as_table(candidates), "phrase", F.length("phrase").desc()
    )


def _count_by_label(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("ordinary")
    )


def _has_min_lift(min_lift: float, n_toxic: int, n_ordinary: int) -> Column:
    return col("toxic") / n_toxic >= min_lift * col("ordinary") / n_ordinary


def _score_log_likelihood(
    counts: DataFrame, totals: tuple[int, int], min_score: float
) -> DataFrame:
    """Keep terms strongly associated with toxic text, replacing their class counts with a log-likelihood ratio."""
    toxic = col("toxic")
    ordinary = col("ordinary")

    def log_likelihood_term(observed: Column, total: int) -> Column:
        expected = (toxic + ordinary) * (total / sum(totals))
        return when(observed > 0, observed * log(observed / expected)).otherwise(0)

    score = log_likelihood_term(toxic, totals[0]) + log_likelihood_term(
        ordinary, totals[1]
    )
    candidates = counts.where(_has_min_lift(_MIN_STEM_LIFT, *totals)).withColumn(
        "evidence", score
    )
    return candidates.where(col("evidence") >= min_score).drop("toxic", "ordinary")


def _select_by_vote(
    doc_terms: DataFrame, candidates: DataFrame, key: str, *tiebreakers: Column
) -> list[str]:
    """Return the most-voted candidates, where each toxic document votes for its top few by ``evidence``.

    Voting filters out incidental terms from heavily duplicated toxic texts.
    """
    rank = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("evidence"), *tiebreakers, key)
    )
    ranked = (
        doc_terms.where(col("label") == 1)
        .join(candidates, key)
        .withColumn("rank", rank)
    )
    votes = ranked.where(col("rank") <= _VOTES_PER_DOCUMENT).groupBy(key).count()
    return [row[key] for row in votes.orderBy(desc("count"), key).take(_TOXIC_WORDS)]


def _serialize_dictionary(entries: list[str]) -> bytes:
    """Serialize entries so that no match spans two of them. The first entry goes last, where offsets are cheapest."""
    return "".join(f" {entry} \n" for entry in reversed(entries)).encode()


def _make_phrase_joiner(dictionary: bytes) -> Callable[[list[bytes]], list[bytes]]:
    """Return a function that merges each dictionary phrase into one word, so no window boundary splits it."""
    phrases = {
        entry
        for entry in map(tuple, map(bytes.split, dictionary.splitlines()))
        if len(entry) > 1
    }
    prefixes = {phrase[:2] for phrase in phrases}

    def join_phrases(words: list[bytes]) -> list[bytes]:
        joined, cursor = [], 0
        for start in [
            i for i, bigram in enumerate(pairwise(words)) if bigram in prefixes
        ]:
            ends = [
                end
                for end in range(start + 2, start + WINDOW_WORDS + 1)
                if tuple(words[start:end]) in phrases
            ]
            if ends and start >= cursor:
                joined += [*words[cursor:start], b" ".join(words[start : ends[-1]])]
                cursor = ends[-1]
        return joined + words[cursor:]

    return join_phrases if phrases else list


def _peak_hit_count(hits: np.ndarray) -> int:
    """Return the maximum hit count in ``PEAK_WINDOWS`` consecutive windows, given the hits' sorted window indices."""
    if len(hits) < 2:
        return len(hits)
    return (np.searchsorted(hits, hits + PEAK_WINDOWS) - np.arange(len(hits))).max()


def _make_feature_extractor(
    toxic: bytes, ordinary: bytes
) -> Callable[[pa.Array], list[np.ndarray]]:
    toxic_compressor = WindowCompressor(toxic, _MIN_MATCH)
    ordinary_compressor = WindowCompressor(ordinary, _MIN_MATCH)
    thresholds = np.array(SAVINGS_THRESHOLDS)[:, None]
    join_phrases = _make_phrase_joiner(toxic)

    def compute_savings(phrases: list[bytes]) -> np.ndarray:
        windows = [b" %b " % phrase for phrase in phrases]
        return np.subtract(
            ordinary_compressor.of(windows), toxic_compressor.of(windows)
        )

    def extract_features(words: list[bytes]) -> np.ndarray:
        windows = [
            words[start : start + WINDOW_WORDS]
            for start in range(0, len(words), WINDOW_WORDS)
        ]
        window_savings = compute_savings(list(map(b" ".join, windows)))
        # Chance matches across words can produce savings, so also score each word of a window with savings.
        # Noise can also mask a phrase's small saving, so always score phrases individually.
        has_savings = np.repeat(window_savings > 0, WINDOW_WORDS).tolist()
        candidate_indices = [
            i for i, word in enumerate(words) if has_savings[i] or _SPACE in word
        ]
        word_savings = compute_savings([words[i] for i in candidate_indices])
        n_windows = len(windows) + _PRIOR_WINDOWS
        window_indices = np.array(candidate_indices, int) // WINDOW_WORDS
        hits = [
            *map(np.flatnonzero, window_savings >= thresholds),
            *(window_indices[mask] for mask in word_savings >= thresholds),
        ]
        rates = np.array(list(map(len, hits))) / n_windows
        peaks = np.array(list(map(_peak_hit_count, hits))) / (
            PEAK_WINDOWS + _PRIOR_WINDOWS
        )
        return (
            np.concatenate(
                [rates, np.sqrt(rates), peaks, np.sqrt(peaks), [1 / np.sqrt(n_windows)]]
            )
            * 10
        )

    return lambda texts: [
        extract_features(join_phrases(words)) for words in split_words(texts)
    ]
